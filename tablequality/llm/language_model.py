"""Scoring text with a hierarchical Pitman-Yor language model.

Every word of the training texts is a customer in the restaurant of its
context, the word before it; every context has its own restaurant.  Customers at
a table eat the same word, and each table is one customer in the parent
restaurant that all contexts share.  The parent's tables draw from a base measure
that gives half its mass to words not seen in training.

Seating is sampled by Gibbs sweeps: all customers of a word leave a restaurant
and take seats again, given everyone else's.  Given the parent's probabilities,
restaurants do not depend on each other, so words are dealt to buckets, and each
bucket seats the restaurants of its words as contexts.  Between rounds it only
tells the buckets of the words eaten how many tables each has, and these seat the
parent's customers and answer in the same order.  With the parent's probabilities
held in a round, mean seats over its last sweeps give mean probabilities.

Texts are read once.  Words get numbers, small ones if they are frequent, and from
then on texts and pairs of context and word travel as packed numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.llm.segments import text_slices
from tablequality.session import checkpoint_root

STRENGTH = 1.0
UNSEEN_SHARE = 0.5
BURN_IN, SAMPLES, ROUNDS = 2, 4, 2
#: Characters per block of documents, bytes of text per bucket of words, and pairs that are merged or asked for at once.
BLOCK_CHARS, BUCKET_BYTES, MERGED_PAIRS = 16 << 20, 32 << 20, 8 << 20
#: Spark's setting to delete the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Arrays travel packed as bytes; ``sizes`` has the number of followers of each context.
KINDS = {
    "tokens": np.dtype(np.int64),
    "hashes": np.dtype(np.uint64),
    "counts": np.dtype(np.int64),
    "numbers": np.dtype(np.int64),
    "contexts": np.dtype(np.int64),
    "sizes": np.dtype(np.int64),
    "followers": np.dtype(np.int64),
    "seats": np.dtype(np.float32),
    "names": np.dtype(np.int64),
    "customers": np.dtype(np.float64),
    "tables": np.dtype(np.float64),
    "parents": np.dtype(np.float32),
    "guest_tables": np.dtype(np.float32),
    "seated": np.dtype(np.float32),
}
PAIRS = ("contexts", "sizes", "followers", "counts")
#: Of each word, its customers and tables in the parent.
PARENTS = ("names", "customers", "tables")
#: Of each context, its number, training count, parent probability and tables; of each pair, its discounted customers.
ANSWERS = ("contexts", "counts", "parents", "guest_tables", "seated")
SUMS = ("tokens", "once", "twice")
PARENT_SUMS = ("parent_customers", "parent_tables", "parent_once", "parent_twice")
END = b""


def tokens(text: str) -> list[bytes]:
    """Words with A-Z in lower case, and the end of the text."""
    return [*text.encode().lower().split(), END]


def hashed_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of every text, and hash of every token."""
    sizes, hashes = [], [np.zeros(0, np.uint64)]
    for part in text_slices(texts):
        split = [tokens(text) for text in part]
        sizes += map(len, split)
        hashes.append(np.array([xxhash.xxh3_64_intdigest(word) for words in split for word in words], np.uint64))
    return np.array(sizes, np.int64), np.concatenate(hashes)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and the place of each value among them; only distinct ones are sorted."""
    codes, found = pd.factorize(values)
    order = np.argsort(found)
    return found[order], places(order)[codes]


def places(order: np.ndarray) -> np.ndarray:
    """The place that each element has in ``order``."""
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place


def pack(values: np.ndarray, name: str) -> bytes:
    """An array as compressed bytes, the first bytes of all values before the second ones."""
    kind = KINDS[name]
    return zstandard.compress(np.ascontiguousarray(values, kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes())


def unpack(column: pa.ChunkedArray | pa.Array, name: str) -> np.ndarray:
    """The arrays of all rows, one after another."""
    return np.concatenate([np.zeros(0, KINDS[name]), *unpack_each(column, name)])


def unpack_each(column: pa.ChunkedArray | pa.Array, name: str) -> list[np.ndarray]:
    """The array of every row that has one."""
    kind, parts = KINDS[name], []
    for packed in column.drop_null().to_pylist():
        planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(kind.itemsize, -1)
        parts.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
    return parts


def _packed(names: tuple[str, ...], *values: np.ndarray) -> dict[str, bytes]:
    return {name: pack(x, name) for name, x in zip(names, values, strict=True)}


def _schema(longs: str, packed: tuple[str, ...], doubles: tuple[str, ...] = ()) -> tuple[pa.Schema, str]:
    """Columns of a step's rows, for Arrow and for Spark."""
    kinds = [(longs.split(), pa.int64(), "long"), (packed, pa.binary(), "binary"), (doubles, pa.float64(), "double")]
    fields = [(name, arrow, spark) for names, arrow, spark in kinds for name in names]
    return pa.schema([field[:2] for field in fields]), ", ".join(f"{name} {spark}" for name, _, spark in fields)


BLOCKS = _schema("block bucket", ("docs", "tokens", "hashes", "counts"))
NUMBERS = _schema("block bucket", ("numbers",))
ASKED = _schema("block bucket pairs", PAIRS)
COUNTED = _schema("bucket", PAIRS, SUMS)
SEATED = _schema("bucket part", ("seats", "names", "tables"))
PARENT = _schema("bucket part", PARENTS, PARENT_SUMS)
ANSWERED = _schema("block bucket", ANSWERS)


def by_bucket(numbers: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of words by bucket and number, the buckets found, and where each begins, with the end of the last."""
    order = np.lexsort((numbers, numbers % buckets))
    return order, *bucket_edges(numbers[order] % buckets)


def bucket_edges(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words in their order, and where each begins, with the end of the last."""
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    return bucket[first], np.append(first, len(bucket))


def steps(followers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The rising followers of each context as differences, which are small."""
    first, differences = np.cumsum(sizes) - sizes, np.diff(followers, prepend=0)
    differences[first] = followers[first]
    return differences


def from_steps(differences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    first, total = np.cumsum(sizes) - sizes, np.cumsum(differences)
    return total - np.repeat(total[first] - differences[first], sizes)


def _write_blocks(buckets: int):
    """Blocks of a task's documents: a row with the tokens, and one for each bucket with the block's words there.

    Tokens are numbered like words, but by their counts in the block.
    """

    def rows_of(block: int, docs: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes, hashes = hashed_tokens(docs["text"].to_pylist())
        docs = docs.drop_columns("text").append_column("n_tokens", pa.array(sizes))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(docs.combine_chunks())
        words, word = distinct(hashes)
        bucket = ((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((-np.bincount(word, minlength=len(words)), bucket))
        found, edges = bucket_edges(bucket[order])
        rank = places(order) - edges[np.searchsorted(found, bucket)]
        learnt = np.repeat(~docs["held_out"].to_numpy(), sizes)
        counts = np.bincount(word[learnt], minlength=len(words))
        numbered = pack((rank * buckets + bucket)[word], "tokens")
        rows = [{"block": block, "docs": sink.getvalue().to_pybytes(), "tokens": numbered}]
        for i, at in enumerate(found):
            part = order[edges[i] : edges[i + 1]]
            rows.append({"block": block, "bucket": int(at), **_packed(("hashes", "counts"), words[part], counts[part])})
        yield pa.RecordBatch.from_pylist(rows, schema=BLOCKS[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("text").to_pylist()):
                waiting.append(batch.slice(at, len(part)))
                at += len(part)
                size += sum(map(len, part))
                if size >= BLOCK_CHARS:
                    yield from rows_of(block, pa.Table.from_batches(waiting))
                    block, waiting, size = block + 1, [], 0
        if waiting:
            yield from rows_of(block, pa.Table.from_batches(waiting))

    return run


def _number_words(buckets: int):
    """Number the words of a bucket, the most frequent ones first, and tell every block those of its words."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        hashes = unpack_each(rows["hashes"], "hashes")
        words, at = distinct(np.concatenate(hashes))
        counts = np.bincount(at, unpack(rows["counts"], "counts"), len(words))
        numbers = places(np.argsort(-counts, kind="stable")) * buckets + key[0].as_py()
        told = np.split(numbers[at], np.cumsum([len(x) for x in hashes])[:-1])
        packed = pa.array([pack(x, "numbers") for x in told], pa.binary())
        return pa.table([rows["block"], rows["bucket"], packed], schema=NUMBERS[0])

    return run


def token_pairs(tokens: np.ndarray, numbers: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """Word and pair of every token, and the distinct pairs in order.

    ``numbers`` has the words of the block by bucket and number in the block.  A
    pair is the place of the context there times the number of words plus the
    place of the word by ``numbers``.  The context of the first token is the end
    of a text like any other.
    """
    found, word = distinct(tokens)
    word = places(by_bucket(found, buckets)[0])[word]
    pairs, pair = distinct(np.roll(word, 1) * len(numbers) + places(np.argsort(numbers))[word])
    return word, pair, pairs


def _count_pairs(buckets: int):
    """The pairs of a block and their training counts, in a row for each bucket of contexts."""

    def run(key: tuple, block: pa.Table, told: pa.Table) -> pa.Table:
        docs = pa.ipc.open_stream(block["docs"][0].as_py()).read_all()
        numbers = unpack(told.sort_by("bucket")["numbers"], "numbers")
        _, pair, pairs = token_pairs(unpack(block["tokens"], "tokens"), numbers, buckets)
        learnt = np.repeat(~docs["held_out"].to_numpy(), docs["n_tokens"].to_numpy())
        counts = np.bincount(pair[learnt], minlength=len(pairs))
        context, follower = np.divmod(pairs, len(numbers))
        sizes, followers = np.bincount(context, minlength=len(numbers)), np.sort(numbers)[follower]
        found, edges = bucket_edges(numbers % buckets)
        cuts, rows = np.searchsorted(context, edges), []
        for i, bucket in enumerate(found):
            words, part = slice(edges[i], edges[i + 1]), slice(cuts[i], cuts[i + 1])
            packed = _packed(PAIRS, numbers[words], sizes[words], steps(followers[part], sizes[words]), counts[part])
            rows.append({"block": key[0].as_py(), "bucket": int(bucket), "pairs": int(cuts[i + 1] - cuts[i]), **packed})
        return pa.Table.from_pylist(rows, schema=ASKED[0])

    return run


def _merge_pairs(key: tuple, rows: pa.Table) -> pa.Table:
    """Add up the counts of a bucket's pairs; pairs that are not in training go."""
    contexts, sizes, followers, counts = (unpack(rows[name], name) for name in PAIRS)
    contexts, row = distinct(contexts)
    learnt = np.flatnonzero(counts)
    names, name = distinct(from_steps(followers, sizes)[learnt])
    n = max(1, len(names))
    pairs, at = distinct(np.repeat(row, sizes)[learnt] * n + name)
    counts = np.bincount(at, counts[learnt], len(pairs)).astype(np.int64)
    row, name = np.divmod(pairs, n)
    sizes = np.bincount(row, minlength=len(contexts))
    known, sizes = contexts[sizes > 0], sizes[sizes > 0]
    merged = {"bucket": key[0].as_py(), **_packed(PAIRS, known, sizes, steps(names[name], sizes), counts)}
    sums = counts, counts == 1, counts == 2
    merged |= {name: float(x.sum()) for name, x in zip(SUMS, sums, strict=True)}
    return pa.Table.from_pylist([merged], schema=COUNTED[0])


@dataclass
class Totals:
    """Sums over the whole model."""

    tokens: int
    discount: float
    parent_customers: float
    parent_tables: float
    parent_discount: float
    words: int

    def parent_new(self) -> float:
        """Weight of a new table in the parent restaurant."""
        return STRENGTH + self.parent_discount * self.parent_tables

    def new_word(self) -> float:
        """Weight of a new table in the parent restaurant that eats a given word of the training texts."""
        return self.parent_new() * (1 - UNSEEN_SHARE) / max(1, self.words)

    def unseen(self) -> float:
        """Parent probability of a word that is not in training."""
        return UNSEEN_SHARE * self.parent_new() / (STRENGTH + self.parent_customers)


def reseat(rng: np.random.Generator, customers: np.ndarray, new_weight: np.ndarray, discount: float) -> np.ndarray:
    """Tables after all customers of a word have taken seats one after another.

    ``new_weight`` is the weight of a new table against one for each seated
    customer.  Large groups sit down a sixteenth at a time.
    """
    tables, seated = np.ones(len(customers)), np.ones(len(customers))
    active = np.flatnonzero(customers > 1)
    while len(active):
        n, t, weight = seated[active], tables[active], new_weight[active]
        group = np.minimum(np.maximum(1, n // 16), customers[active] - n)
        tables[active] += rng.binomial(group.astype(np.int64), weight / (weight + n - discount * t))
        seated[active] += group
        active = active[seated[active] < customers[active]]
    return tables


@dataclass
class Bucket:
    """Contexts in order of their numbers, and the training count of each of their followers."""

    contexts: np.ndarray
    row: np.ndarray
    followers: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table) -> Bucket:
        contexts, sizes, followers, counts = (unpack(rows[name], name) for name in PAIRS)
        return cls(contexts, np.repeat(np.arange(len(contexts)), sizes), from_steps(followers, sizes), counts)


def sample_seating(bucket: Bucket, totals: Totals, parents: np.ndarray) -> np.ndarray:
    """Mean tables of every pair over the kept sweeps, given the parent probability of its word."""
    rng = np.random.default_rng(int(bucket.contexts[0]) if len(bucket.contexts) else 0)
    seats, mean = np.ones(len(bucket.row)), np.zeros(len(bucket.row))
    for sweep in range(BURN_IN + SAMPLES):
        new_weight = STRENGTH + totals.discount * np.bincount(bucket.row, seats, len(bucket.contexts))
        seats = reseat(rng, bucket.counts, new_weight[bucket.row] * parents, totals.discount)
        if sweep >= BURN_IN:
            mean += seats / SAMPLES
    return mean


def parent_probability(customers: np.ndarray, tables: np.ndarray, totals: Totals) -> np.ndarray:
    """Parent probability of words with these customers and tables there."""
    return (customers - totals.parent_discount * tables + totals.new_word()) / (STRENGTH + totals.parent_customers)


def _seat_bucket(buckets: int, totals: Totals | None, counted: pa.Table, parents: pa.Table | None) -> pa.Table:
    """A row with the seats of a bucket's pairs, and one for each bucket with the tables that eat its words.

    Without ``totals``, there is one table per pair.
    """
    bucket, own = Bucket.read(counted), counted["bucket"][0].as_py()
    names, name = distinct(bucket.followers)
    order, found, edges = by_bucket(names, buckets)
    seats = np.ones(len(name))
    if totals:
        parents = parents.sort_by("part")
        known = parent_probability(*(unpack(parents[x], x) for x in PARENTS[1:]), totals)
        seats = sample_seating(bucket, totals, known[places(order)[name]])
    tables = np.bincount(name, seats, len(names))
    rows = [{"bucket": own, "seats": pack(seats, "seats")}]
    for i, part in enumerate(found):
        at = order[edges[i] : edges[i + 1]]
        rows.append({"bucket": own, "part": int(part), **_packed(("names", "tables"), names[at], tables[at])})
    return pa.Table.from_pylist(rows, schema=SEATED[0])


def _seat_first(buckets: int):
    def run(key: tuple, counted: pa.Table) -> pa.Table:
        return _seat_bucket(buckets, None, counted, None)

    return run


def _seat_again(buckets: int, totals: Totals):
    def run(key: tuple, counted: pa.Table, parents: pa.Table) -> pa.Table:
        return _seat_bucket(buckets, totals, counted, parents)

    return run


def _seat_parents(totals: Totals | None):
    """Seat the parent's customers of a bucket of words.

    Gives a row with all of these words, and one to answer each bucket that told of
    their tables.  Without ``totals``, there is one table per word.
    """

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        part, told = key[0].as_py(), unpack_each(rows["names"], "names")
        names, at = distinct(np.concatenate(told))
        customers, tables = np.bincount(at, unpack(rows["tables"], "tables"), len(names)), np.ones(len(names))
        if totals:
            rng, new_weight = np.random.default_rng(part), np.full(len(names), totals.new_word())
            drawn = [reseat(rng, customers, new_weight, totals.parent_discount) for _ in range(SAMPLES)]
            tables = np.mean(drawn, axis=0)
        sums = customers, tables, customers == 1, customers == 2
        seated = [{"part": part, **_packed(PARENTS, names, customers, tables)}]
        seated[0] |= {name: float(x.sum()) for name, x in zip(PARENT_SUMS, sums, strict=True)}
        for bucket, x in zip(rows["bucket"].to_pylist(), np.split(at, np.cumsum([len(x) for x in told])[:-1]), strict=True):
            seated.append({"bucket": bucket, "part": part, **_packed(PARENTS[1:], customers[x], tables[x])})
        return pa.Table.from_pylist(seated, schema=PARENT[0])

    return run


def _sums(rows: DataFrame, names: tuple[str, ...]) -> tuple[float, ...]:
    return tuple(rows.agg(*[F.coalesce(F.sum(name), F.lit(0.0)) for name in names]).first())


def _discount(once: float, twice: float) -> float:
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _answer_blocks(totals: Totals):
    """What blocks need to score the tokens after a bucket's words, and these words themselves."""

    def run(key: tuple, model: pa.Table, asked: pa.Table) -> pa.Table:
        bucket, seats = Bucket.read(model), unpack(model["seats"], "seats")
        names, customers, tables = (unpack(model[name], name) for name in PARENTS)
        n = len(bucket.contexts)
        # A word is as often in training as it is the context of a token there.
        counts = np.append(np.bincount(bucket.row, bucket.counts, n), 0)
        guest_tables = np.append(np.bincount(bucket.row, seats, n), 0)
        parents = np.append(parent_probability(customers, tables, totals), totals.unseen())
        seated = np.append(bucket.counts - totals.discount * seats, 0)
        width = 1 + bucket.followers.max(initial=0)
        pairs, answers = bucket.row * width + bucket.followers, []
        for i in range(asked.num_rows):
            contexts, sizes, followers = (unpack(asked[name].slice(i, 1), name) for name in PAIRS[:3])
            at, followers = np.repeat(find(bucket.contexts, contexts), sizes), from_steps(followers, sizes)
            place = find(pairs, np.where(followers < width, at * width + followers, -1))
            at, own = find(bucket.contexts, contexts), find(names, contexts)
            packed = _packed(ANSWERS, contexts, counts[at], parents[own], guest_tables[at], seated[place])
            answers.append({"block": asked["block"][i].as_py(), "bucket": key[0].as_py(), **packed})
        return pa.Table.from_pylist(answers, schema=ANSWERED[0])

    return run


def find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` are in sorted ``values``; those that are missing get the place after the last."""
    at = np.searchsorted(values, wanted)
    inside = at < len(values)
    at[inside] = np.where(values[at[inside]] == wanted[inside], at[inside], len(values))
    return at


def _score_block(buckets: int, totals: Totals):
    smoothing = totals.tokens + totals.words + 1

    def run(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        docs = pa.ipc.open_stream(block["docs"][0].as_py()).read_all()
        answers = answers.sort_by("bucket")
        numbers, counts, parents, guest_tables, seated = (unpack(answers[name], name) for name in ANSWERS)
        word, pair, _ = token_pairs(unpack(block["tokens"], "tokens"), numbers, buckets)
        context, owner = np.roll(word, 1), np.repeat(np.arange(docs.num_rows), docs["n_tokens"].to_numpy())
        own = seated[pair] / (STRENGTH + counts[context])
        # Probability that a restaurant asks its parent for the next word.
        back_off = (STRENGTH + totals.discount * guest_tables) / (STRENGTH + counts)

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values, docs.num_rows)

        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_tokens": docs["n_tokens"],
                "n_known": summed(counts[word] > 0).astype(np.int64),
                "train_tokens": np.full(docs.num_rows, totals.tokens),
                "base_score": summed(np.log10((counts + 1) / smoothing)[word]),
                "score": summed(np.log10(own + back_off[context] * parents[word])),
            }
        )

    return run


def score_documents(docs: DataFrame, held_out: Column, text_column: str = "text") -> DataFrame:
    """Learn a model from the documents that are not ``held_out``, and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the text's end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by word counts plus one) and ``score`` (log10 probability
    by the model); perplexity is ``10 ** (-score / n_tokens)``.  Both give all
    unseen words together one probability.  Null and empty texts are an end
    alone.  Repeated rows are learnt and scored each.  A null ``held_out`` counts
    as false.  If nothing is left to learn from, every token is unseen.

    Blocks of documents, their pairs, the counts and the seats of each round are
    written once to the checkpoint folder.  Shuffle files go as soon as the step
    that needs them is written.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/language-model-{uuid.uuid4().hex}"
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    rows.mapInArrow(_write_blocks(buckets), BLOCKS[1]).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    texts = blocks.where("docs is not null").select("block", "docs", "tokens").groupBy("block")

    def written(step: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            step.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
        return spark.read.parquet(f"{folder}/{name}")

    words = blocks.where("bucket is not null").select("block", "bucket", "hashes", "counts")
    numbers = words.groupBy("bucket").applyInArrow(_number_words(buckets), NUMBERS[1])
    asked = written(texts.cogroup(numbers.groupBy("block")).applyInArrow(_count_pairs(buckets), ASKED[1]), "pairs")

    # The followers of frequent words are in all blocks, so their buckets are merged and answered in parts.
    parts = asked.groupBy("bucket").agg((1 + F.floor(F.sum("pairs") / MERGED_PAIRS)).alias("parts")).where("parts > 1")
    parts = written(parts, "parts")
    part = F.coalesce(F.pmod(F.xxhash64("block"), "parts"), F.lit(0)).alias("part")
    asked = asked.join(F.broadcast(parts), "bucket", "left").select("block", "bucket", part, *PAIRS)
    merged = asked
    if not parts.isEmpty():
        merged = asked.groupBy("bucket", "part").applyInArrow(_merge_pairs, COUNTED[1])
    merged = merged.select("bucket", *PAIRS).groupBy("bucket").applyInArrow(_merge_pairs, COUNTED[1])
    counts = written(merged, "counts")
    tokens, once, twice = _sums(counts, SUMS)
    counts = counts.select("bucket", *PAIRS)

    def seat_parents(seating: DataFrame, totals: Totals | None, number: int) -> tuple[DataFrame, tuple[float, ...]]:
        told = seating.where("part is not null").select("bucket", "part", "names", "tables")
        parents = written(told.groupBy("part").applyInArrow(_seat_parents(totals), PARENT[1]), f"parents-{number}")
        return parents, _sums(parents.where("bucket is null"), PARENT_SUMS)

    seating = counts.groupBy("bucket").applyInArrow(_seat_first(buckets), SEATED[1])
    parents, (customers, tables, parent_once, parent_twice) = seat_parents(seating, None, 0)
    totals = Totals(
        int(tokens), _discount(once, twice), customers, tables, _discount(parent_once, parent_twice), int(tables)
    )
    for number in range(1, 1 + ROUNDS):
        told = parents.where("bucket is not null").select("bucket", "part", *PARENTS[1:]).groupBy("bucket")
        seating = counts.groupBy("bucket").cogroup(told).applyInArrow(_seat_again(buckets, totals), SEATED[1])
        seating = written(seating, f"seating-{number}")
        parents, (customers, tables, *_) = seat_parents(seating, totals, number)
        totals = replace(totals, parent_customers=customers, parent_tables=tables)

    seats = seating.where("part is null").select("bucket", "seats")
    own = parents.where("bucket is null").select(F.col("part").alias("bucket"), *PARENTS)
    model = counts.unionByName(seats, True).unionByName(own, True).join(F.broadcast(parts), "bucket", "left")
    everywhere = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1).cast("array<long>")).alias("part")
    model = model.select("bucket", everywhere, *PAIRS, "seats", *PARENTS).groupBy("bucket", "part")
    wanted = asked.drop("counts").withColumn("part", F.col("part").cast("long")).groupBy("bucket", "part")
    answers = model.cogroup(wanted).applyInArrow(_answer_blocks(totals), ANSWERED[1])
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return texts.cogroup(answers.groupBy("block")).applyInArrow(_score_block(buckets, totals), schema)
