"""Removing passages that already occur earlier, in the same or another document.

A byte is removed if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or further up in the same document.

Comparing all suffixes of a corpus in one order would need one huge sort, so
the suffixes are first dealt to groups that can be settled apart:

1. Each string of ``length`` bytes is represented by its *anchor*, the 32-byte
   sequence with the smallest hash inside it.  Equal strings have equal anchors
   at the same place.  An anchor's *context* is everything that strings with
   this anchor can reach.
2. Occurrences of an anchor with the same context are copies of each other: all
   but the earliest are removed whole.
3. Where an anchor has several contexts, these are laid out as one text, whose
   suffixes are sorted by prefix doubling.  In suffix order, with equal
   beginnings in order of position, the previous smaller position gives the
   longest previous factor; strings for which it reaches ``length`` are removed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.session import ensure_checkpoint_dir

LENGTH, ANCHOR = 100, 32
REACH = LENGTH - ANCHOR
SLICE_BYTES, BLOCK_ANCHORS, CHUNK_CONTEXTS = 1 << 19, 1 << 19, 4_096
FIELDS = ("key", "side", "doc", "place")
SCHEMA = "key long, side long, doc long, place long"
#: Key of rows that hold a removed span; other rows hold an anchor's context.
REMOVED = 0

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(1, 1 << 63, (2, 256), np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def pack_place(start: np.ndarray, length: np.ndarray, version: np.ndarray) -> np.ndarray:
    """Start, length (up to 255) and text version in one sortable number."""
    return start << 24 | length << 16 | version


def text_version(text: bytes) -> int:
    """Tells apart different texts under one id."""
    return zlib.crc32(text) & 0xFFFF


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` over every run of ``width`` values, by doubling."""
    n, reached = len(x) - width + 1, 1
    while 2 * reached <= width:
        x = best(x[: len(x) - reached], x[reached:])
        reached *= 2
    return best(x[:n], x[width - reached : width - reached + n])


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchors of some texts: hash, hash of the context, text index, context start and length."""
    sizes = np.array([len(text) for text in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data)
    if not len(texts) or sizes.max() < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    ends = np.cumsum(sizes)
    powers, inverses = (np.full(n + 1, f, np.uint64) for f in (FACTOR, INVERSE))
    powers[0] = inverses[0] = 1
    powers, inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:-1])]) for values in BYTE_VALUES]

    hashes = _mix((sums[0][ANCHOR:] - sums[0][:-ANCHOR]) * inverses[: n - ANCHOR + 1]) | np.uint64(1)
    smallest = _sliding(np.minimum, hashes, REACH + 1)
    for end in ends[:-1]:  # strings that would cross into the next text
        smallest[max(0, end - LENGTH + 1) : end] = 0
    edge = np.zeros(REACH, np.uint64)
    chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, smallest, edge]), REACH + 1) == hashes)

    owner = np.searchsorted(ends, chosen, side="right")
    first = ends[owner] - sizes[owner]
    start, end = np.maximum(first, chosen - REACH), np.minimum(ends[owner], chosen + LENGTH)
    context = _mix((sums[1][end] - sums[1][start]) * inverses[start] + (end - chosen).astype(np.uint64))
    return hashes[chosen], context, owner, start - first, end - start


def context_starts(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each of the sorted rows is the first with its anchor and context."""
    key, side = rows["key"], rows["side"]
    return np.concatenate([[True], (key[1:] != key[:-1]) | (side[1:] != side[:-1])])


def settle(rows: dict[str, np.ndarray], opened: bool = False, last: bool = True) -> tuple[np.ndarray, np.ndarray, bool]:
    """Of rows sorted by all fields: which repeat an earlier context, and which anchors have several contexts.

    ``opened`` tells that the first row's anchor had another context before.
    Unless this is the ``last`` part, the last context stays undecided; whether
    it already has a partner is the third result.
    """
    key, firsts = rows["key"], np.flatnonzero(context_starts(rows))
    first = np.repeat(firsts, np.diff(np.append(firsts, len(key))))
    # A row at the place of the first is the same document once more.
    later = (rows["doc"] != rows["doc"][first]) | (rows["place"] != rows["place"][first])
    partner = key[firsts][1:] == key[firsts][:-1]
    several = np.concatenate([[opened], partner]) | np.concatenate([partner, [False]])
    undecided = bool(several[-1])
    if not last:
        firsts, several = firsts[:-1], several[:-1]
    return np.flatnonzero(later), firsts[several], undecided


def _batch(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(rows[name].astype(np.int64, copy=False)) for name in FIELDS], list(FIELDS))


def _removed(rows: dict[str, np.ndarray], at: np.ndarray) -> pa.RecordBatch:
    """Rows of removed spans; the document takes the place of a side, to spread them."""
    doc, place = rows["doc"][at], rows["place"][at]
    return _batch({"key": np.full(len(at), REMOVED), "side": place, "doc": doc, "place": place})


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of all documents of a task; contexts repeated within a block of them are settled at once."""
    waiting: list[dict[str, np.ndarray]] = []

    def block() -> Iterator[pa.RecordBatch]:
        rows = {name: np.concatenate([part[name] for part in waiting]) for name in FIELDS}
        order = np.lexsort([rows[name] for name in reversed(FIELDS)])
        rows = {name: values[order] for name, values in rows.items()}
        repeated, _, _ = settle(rows)
        yield _removed(rows, repeated)
        first = context_starts(rows)
        yield _batch({name: values[first] for name, values in rows.items()})
        waiting.clear()

    for batch in batches:
        ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        at = 0
        while at < len(ids):
            part, size = [], 0
            while at + len(part) < len(ids) and (not part or size < SLICE_BYTES):
                part.append(texts[at + len(part)].as_py())
                size += len(part[-1])
            key, side, owner, start, length = find_anchors(part)
            version = np.array([text_version(text) for text in part], np.int64)[owner]
            place = pack_place(start, length, version)
            waiting.append({"key": key.view(np.int64), "side": side.view(np.int64), "doc": ids[at + owner], "place": place})
            at += len(part)
            if sum(len(rows["key"]) for rows in waiting) >= BLOCK_ANCHORS:
                yield from block()
    if sum(len(rows["key"]) for rows in waiting):
        yield from block()


def _settle_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed spans, and the contexts of anchors that have several, from rows sorted by all fields."""
    held, opened = {name: np.zeros(0, np.int64) for name in FIELDS}, False
    for batch in batches:
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in FIELDS}
        passed = new["key"] == REMOVED
        if passed.any():
            yield _batch({name: values[passed] for name, values in new.items()})
            new = {name: values[~passed] for name, values in new.items()}
        rows = {name: np.concatenate([held[name], new[name]]) for name in FIELDS}
        if not len(rows["key"]):
            continue
        repeated, several, opened = settle(rows, opened, last=False)
        yield _removed(rows, repeated)
        yield _batch({name: values[several] for name, values in rows.items()})
        at = np.flatnonzero(context_starts(rows))[-1]
        held = {name: values[at : at + 1] for name, values in rows.items()}
    if opened:
        yield _batch(held)


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of every string of ``LENGTH`` bytes among all of them, by prefix doubling."""
    ranks, reached = data.astype(np.uint64), 1
    while reached < LENGTH:
        step = min(reached, LENGTH - reached)
        bits = np.uint64(8 * reached if reached <= 4 else 32)
        ranks = ranks[: len(ranks) - step] << bits | ranks[step:]
        reached += step
        if reached >= 8:
            ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
    return ranks


def earlier_factors(doc: np.ndarray, start: np.ndarray, version: np.ndarray, contexts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Strings in some contexts that start earlier in another: context, and offset in it."""
    sizes = np.array([len(context) for context in contexts], np.int64)
    ends = np.cumsum(sizes)
    ranks = suffix_ranks(np.frombuffer(b"".join(contexts), np.uint8))
    owner = np.repeat(np.arange(len(contexts)), sizes)[: len(ranks)]
    offset = np.arange(len(ranks)) - (ends - sizes)[owner]
    whole = np.flatnonzero(offset + LENGTH <= sizes[owner])
    ranks, owner, offset = ranks[whole], owner[whole], offset[whole]
    position = start[owner] + offset
    order = np.lexsort((version[owner], position, doc[owner], ranks))
    ranks, owner, offset, position = (x[order] for x in (ranks, owner, offset, position))
    runs = np.concatenate([[True], ranks[1:] != ranks[:-1]])
    earliest = np.flatnonzero(runs)[np.cumsum(runs) - 1]
    later = (doc[owner] != doc[owner][earliest]) | (position != position[earliest])
    return owner[later], offset[later]


def _compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed spans from contexts sorted by anchor; whole anchors are compared at a time."""
    keys: list[int] = []
    rows: list[tuple[int, int, bytes]] = []

    def compare(n: int) -> pa.RecordBatch:
        doc, place = (np.array([row[i] for row in rows[:n]], np.int64) for i in (0, 1))
        owner, offset = earlier_factors(doc, place >> 24, place & 0xFFFF, [row[2] for row in rows[:n]])
        del rows[:n], keys[:n]
        order = np.lexsort((offset, owner))
        owner, offset = owner[order], offset[order]
        starts = np.flatnonzero(np.diff(owner, prepend=-1) | (np.diff(offset, prepend=-1) != 1))
        length = LENGTH - 1 + np.diff(np.append(starts, len(owner)))
        owner, offset = owner[starts], offset[starts]
        spans = pack_place((place[owner] >> 24) + offset, length, place[owner] & 0xFFFF)
        found = np.unique(np.stack([doc[owner], spans]), axis=1)
        return _removed({"doc": found[0], "place": found[1]}, np.arange(found.shape[1]))

    for batch in batches:
        keys += batch.column(0).to_pylist()
        rows += zip(*[batch.column(i).to_pylist() for i in (1, 2, 3)], strict=True)
        while len(keys) > CHUNK_CONTEXTS:
            n = keys.index(keys[-1])
            if n == 0:
                break
            cut = keys.index(keys[CHUNK_CONTEXTS]) or next(i for i, key in enumerate(keys) if key != keys[0])
            yield compare(min(cut, n))
    if keys:
        yield compare(len(keys))


def _cut_texts(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    """What is left of each text without the removed places, with counts and a digest."""

    def one(packed: bytes, places: np.ndarray | None) -> tuple:
        text = zstandard.decompress(packed)
        if places is None or not len(places):
            return text.decode(), len(text), 0, 0, hashlib.sha256(text).hexdigest()
        change = np.zeros(len(text) + 1, np.int64)
        np.add.at(change, places >> 24, 1)
        np.add.at(change, (places >> 24) + (places >> 16 & 0xFF), -1)
        gone = np.cumsum(change[:-1]) > 0
        left = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return left.decode(errors="ignore"), len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()

    names = ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return pd.DataFrame([one(*row) for row in zip(texts, places, strict=True)], columns=names)


def _compress(texts: pd.Series) -> pd.Series:
    return texts.map(zstandard.compress)


def remove_repeats(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Cut every passage of 100 bytes or more that occurs earlier in the table.

    Returns all columns of ``docs`` with the text shortened, and ``n_bytes``
    (before), ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` (of the bytes left).  What a cut leaves of a
    character's bytes is dropped from the text, while the digest is of the
    exact bytes.  Null texts count as empty.  A null ``doc_id`` comes before all
    others.  Rows with the same id and text count as one document, so neither
    removes the other.

    A task never holds more than a block of anchors, or the distinct contexts
    of one anchor.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    source = docs.select(doc.alias("doc"), text.alias("content"))

    anchors = source.where(F.length("content") >= LENGTH).mapInArrow(_anchor_rows, SCHEMA)
    spread = F.when(F.col("key") == REMOVED, F.xxhash64("doc", "place")).otherwise(F.col("key"))
    settled = anchors.repartition(spread).sortWithinPartitions(*FIELDS).mapInArrow(_settle_sorted, SCHEMA).checkpoint()

    version = F.crc32("content").bitwiseAND(F.lit(0xFFFF))
    several = settled.where(F.col("key") != REMOVED)
    contexts = (
        several.join(source, "doc")
        .where(_version(F.col("place")) == version)
        .select("key", "doc", "place", F.substring("content", _start(F.col("place")) + 1, _length(F.col("place"))).alias("context"))
    )
    compared = contexts.repartition("key").sortWithinPartitions("key", "doc", "place").mapInArrow(_compare_contexts, SCHEMA)

    removed = settled.where(F.col("key") == REMOVED).unionByName(compared).select("doc", "place")
    places = removed.groupBy("doc", _version(F.col("place")).alias("version")).agg(F.collect_list("place").alias("places"))
    others = [name for name in docs.columns if name not in ("n_bytes", "n_removed", "n_spans", "kept_sha256")]
    whole = docs.select(F.struct(*[F.col(f"`{n}`") for n in others if n != text_column]).alias("row"), doc.alias("doc"), text.alias("content"))
    cut_texts = F.pandas_udf(_cut_texts, "text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    # Spark repeats a deterministic function for each filter and column that uses its result.
    cut_texts = cut_texts.asNondeterministic()
    # Texts meet their spans compressed, which halves what is shuffled.
    compressed = F.pandas_udf(_compress, "binary")("content").alias("content")
    cut = whole.select("row", "doc", version.alias("version"), compressed).join(places, ["doc", "version"], "left").select("row", cut_texts("content", "places").alias("cut"))
    columns = [F.col("cut.text").alias(n) if n == text_column else F.col(f"row.`{n}`") for n in others]
    return cut.select(*columns, "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")


def _start(place: Column) -> Column:
    return F.shiftright(place, 24).cast("int")


def _length(place: Column) -> Column:
    return F.shiftright(place, 16).bitwiseAND(F.lit(0xFF)).cast("int")


def _version(place: Column) -> Column:
    return place.bitwiseAND(F.lit(0xFFFF))
