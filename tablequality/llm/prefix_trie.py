"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  Conversations are cut into
blocks of a fixed number of turns, and each block gets the digest of all turns
up to its end, so grouping by that digest finds the conversations that agree up
to there.  Where a node at a block's start continues in one block only, all
turns inside have the same members and need no further look.  Only where
several blocks continue it, their turn boundaries are grouped one by one - once
for each distinct block, not for each conversation.

Sums over subtrees use the smallest conversation id of a node.  The nodes with
one smallest member form a chain, which hangs on a node of another chain.
Totals of chains climb this tree by pointer doubling, in a number of passes
that grows with the logarithm of its height.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.session import ensure_checkpoint_dir

BLOCK_TURNS = 4
#: Conversation ids that travel as one string to the task that hashes them.
JOINED_IDS = 512
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["a", "b"]


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) may name conversations without a turn,
    which are members of the root.  Turns are put in order of ``turn`` (null
    first), and turns with one number in an order of their contents; repeated
    rows stay repeated turns.  A null role or text counts as empty, rows with a
    null ``conv_id`` belong to no conversation, and other columns are ignored.
    Without a conversation the result is empty.

    Returns ``conv_id`` (smallest member), ``depth`` (turns; 0 for the root),
    ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of the subtree),
    ``saved_tokens`` (words that need not be processed again if every node of
    the subtree is processed once) and ``ends_sha256`` (digest of the ids of
    the conversations that end here, ascending, joined by commas).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    placed = _place_turns(turns).checkpoint()
    last = placed.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last"))
    everyone = last.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select(F.col("conv_id").cast("long")).dropna()).distinct()
    ends = everyone.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"last.{part}", F.lit(0).cast("long")).alias(part) for part in NODE]
    )
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select("conv_id", zero.cast("int").alias("depth"), *[zero.alias(n) for n in NODE], "n_convs", zero.alias("saved"))
    root = root.withColumns({"parent_a": F.lit(None).cast("long"), "parent_b": F.lit(None).cast("long")})
    nodes = _shared_turns(placed).unionByName(root).checkpoint()
    return (
        _sum_subtrees(nodes)
        .join(_hash_members(ends), NODE, "left")
        .select(
            "conv_id",
            F.col("depth").cast("long"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _place_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` from 1, two 64-bit digests of all turns so far and of those before, and ``words``.

    A digest is the exclusive or of one hash per turn and depth, so it can be
    summed up along a conversation of any length.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = {name: F.xxhash64(F.lit(name), role, text) for name in NODE}
    small = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        *[digest.alias(name) for name, digest in digests.items()],
    )
    order = Window.partitionBy("conv_id").orderBy("turn", *NODE)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    small = small.withColumn("depth", F.row_number().over(order))
    own = {name: F.xxhash64("depth", F.lit(name), *NODE) for name in NODE}
    return small.select(
        "conv_id",
        "depth",
        "words",
        *[F.bit_xor(turn).over(so_far).alias(name) for name, turn in own.items()],
        *[F.bit_xor(turn).over(so_far).bitwiseXOR(turn).alias(f"parent_{name}") for name, turn in own.items()],
    )


def _shared_turns(placed: DataFrame) -> DataFrame:
    """All nodes but the root, with their members' count and smallest id and the words they save."""
    inside = F.sort_array(F.collect_list(F.struct("depth", *NODE, "parent_a", "parent_b", "words")))
    blocks = (
        placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"))
        .agg(inside.alias("turns"))
        .groupBy("turns")
        .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
        .withColumns({"from_a": F.col("turns")[0]["parent_a"], "from_b": F.col("turns")[0]["parent_b"]})
        .checkpoint()
    )
    forks = blocks.groupBy("from_a", "from_b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    split = blocks.join(forks, ["from_a", "from_b"], "left_semi").select("n_convs", "conv_id", F.inline("turns"))
    whole = blocks.join(forks, ["from_a", "from_b"], "left_anti").select("n_convs", "conv_id", F.inline("turns"))
    refined = split.groupBy("depth", *NODE, "parent_a", "parent_b", "words").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    return refined.unionByName(whole).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).drop("words")


def _sum_subtrees(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, ``n_children``, ``n_leaves`` and ``saved_tokens`` to every node."""
    chains = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "parent_a", "parent_b")).alias("top"), F.max("depth").alias("end"), F.sum("saved").alias("saved")
    )
    hosts = nodes.select(F.col("a").alias("host_a"), F.col("b").alias("host_b"), F.col("conv_id").alias("host"))
    on_host = (F.col("top.parent_a") == F.col("host_a")) & (F.col("top.parent_b") == F.col("host_b"))
    chains = (
        chains.join(hosts, on_host, "left")
        .select("conv_id", "host", (F.col("top.depth") - 1).alias("at"), "end", "saved")
        .checkpoint()
    )
    hung = chains.where("host is not null").groupBy(F.col("host").alias("conv_id"), F.col("at").alias("end"))
    open_ends = chains.join(hung.agg(F.count(F.lit(1)).alias("n")), ["conv_id", "end"], "left")
    totals = _climb(open_ends.select("conv_id", "host", "saved", F.col("n").isNull().cast("long").alias("leaves")))

    branches = (
        chains.where("host is not null")
        .drop("saved")
        .join(totals, "conv_id")
        .groupBy(F.col("host").alias("conv_id"), F.col("at").alias("depth"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("saved").alias("hung_saved"), F.sum("leaves").alias("hung_leaves"))
    )
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    known = nodes.join(branches, ["conv_id", "depth"], "left").join(chains.drop("saved"), "conv_id")
    children = _or_zero("n") + (F.col("depth") < F.col("end")).cast("long")
    leaf = (F.col("n_children") == 0).cast("long")
    return known.withColumn("n_children", children).select(
        *NODE,
        "conv_id",
        "depth",
        F.when(F.col("depth") == F.col("at") + 1, F.col("host")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.sum(_or_zero("hung_leaves") + leaf).over(below).alias("n_leaves"),
        F.sum(F.col("saved") + _or_zero("hung_saved")).over(below).alias("saved_tokens"),
    )


def _or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))


def _climb(chains: DataFrame) -> DataFrame:
    """Add up ``saved`` and ``leaves`` over every chain and all that hang on it, directly or not.

    After k passes a chain has the sums of all chains less than 2^k steps below
    it, and ``host`` is the chain 2^k steps above it.
    """
    state = chains.checkpoint()
    while not state.where("host is not null").isEmpty():
        gains = state.where("host is not null").groupBy(F.col("host").alias("conv_id"))
        gains = gains.agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
        above = state.where("host is not null").select(F.col("conv_id").alias("host"), F.col("host").alias("next"))
        state = (
            state.join(gains, "conv_id", "left")
            .join(above, "host", "left")
            .select(
                "conv_id",
                F.col("next").alias("host"),
                (F.col("saved") + _or_zero("more_saved")).alias("saved"),
                (F.col("leaves") + _or_zero("more_leaves")).alias("leaves"),
            )
            .checkpoint()
        )
    return state.drop("host")


def _hash_members(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of the sorted ids at each node.

    Ids are joined in short runs by all tasks first.  One task then reads the
    runs of a node in order and feeds them to the digest, holding one batch.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[tuple] = []
            open_run: list[str] = []
            before = None
            for a, b, conv_id in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if (a, b) != before or len(open_run) == JOINED_IDS:
                    open_run, before = [], (a, b)
                    runs.append((a, b, conv_id, open_run))
                open_run.append(str(conv_id))
            if runs:
                keys = [pa.array(column, pa.int64()) for column in list(zip(*runs, strict=True))[:3]]
                yield pa.record_batch([*keys, pa.array([",".join(run[3]) for run in runs])], [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, hashlib.sha256()
        done: list[tuple[int, int, str]] = []

        def written() -> pa.RecordBatch:
            a, b, digests = zip(*done, strict=True)
            done.clear()
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests)], [*NODE, "ends_sha256"])

        for batch in batches:
            for a, b, ids in zip(*[batch.column(name).to_pylist() for name in (*NODE, "ids")], strict=True):
                if (a, b) == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            if done:
                yield written()
        if node:
            done.append((*node, sha.hexdigest()))
            yield written()

    runs = (
        ends.select(*NODE, "conv_id")
        .repartitionByRange(*NODE, "conv_id")
        .sortWithinPartitions(*NODE, "conv_id")
        .mapInArrow(join_ids, "a long, b long, first long, ids string")
    )
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "a long, b long, ends_sha256 string")
