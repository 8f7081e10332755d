"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it.  Documents link when their fingerprints differ in at
most two bits.

To find such pairs without comparing all, a fingerprint is cut into segments
of 23, 23 and 18 bits.  Two differing bits leave, in one of the three cyclic
pairs of segments, the first segment equal and at most one differing bit in
the second.  The second segment is decoded with the perfect binary Golay code:
its key is the index of the nearest codeword, and a word at distance three
from it also gets the five codewords at distance four, which makes sure that
words one bit apart share a key.  Fingerprints that meet under a key are
verified exactly: two fingerprints are within two bits if and only if they have
a common neighbour at a distance of at most one bit, so grouping the 65 such
neighbours of every candidate gives all links without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.llm.components import connected_components
from tablequality.session import ensure_checkpoint_dir

SEED = 42
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 divides x^23 - 1
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of a text; zero if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - words_per_shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(b" ".join(words[i : i + words_per_shingle]), SEED) for i in range(last)]
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(">i8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int, text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text has fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [fingerprint(text.as_py(), words_per_shingle) for text in texts]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, fingerprint long")


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator of the Golay code."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, its error pattern of weight three or less, and those of weight four (or -1)."""
    nearest, next_nearest = np.zeros(2048, np.int64), np.full((2048, 5), -1, np.int64)
    for weight in (1, 2, 3, 4):
        patterns = np.array([sum(1 << bit for bit in bits) for bits in combinations(range(23), weight)])
        found = syndromes(patterns)
        if weight < 4:
            nearest[found] = patterns
        else:
            order = np.argsort(found, kind="stable")
            next_nearest[np.unique(found)] = patterns[order].reshape(-1, 5)
    return nearest, next_nearest


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints: positions in the input, and a key for each."""
    nearest, next_nearest = error_patterns()
    unsigned = fingerprints.view(np.uint64)
    parts = [((unsigned >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    owners, keys = [], []
    for band, exact in enumerate(parts):
        word = parts[(band + 1) % 3]
        found = syndromes(word)
        for pattern in (nearest[found], *next_nearest[found].T):
            known = np.flatnonzero(pattern >= 0)
            codeword = (word[known] ^ pattern[known]) >> 11
            owners.append(known)
            keys.append(((exact[known] << 12 | codeword) << 2) | band)
    return np.concatenate(owners), np.concatenate(keys)


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within two bits of each other.

    ``fingerprints`` holds distinct values in column ``fingerprint``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            owners, keys = golay_keys(values)
            yield pa.record_batch([pa.array(keys), pa.array(values[owners])], ["key", "fingerprint"])

    keys = fingerprints.select("fingerprint").mapInArrow(run, "key long, fingerprint long").checkpoint()
    shared = keys.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    candidates = keys.join(shared.where("low != high"), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)])
    neighbours = candidates.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour")
    )
    # A value has 65 neighbours at most, so these lists are short.
    met = neighbours.groupBy("neighbour").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
    hub = F.array_min("members").alias("b")
    return met.select(F.explode("members").alias("a"), hub).where("a != b").distinct()


def near_duplicate_components(docs: DataFrame, words_per_shingle: int = 3, text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``,
    the smallest ``doc_id`` of the group, one row per input row.  Null and
    wordless texts have fingerprint zero and link like any other.  A null
    ``doc_id`` keeps its row but never names a group that has another member.
    Exact copies collapse to one fingerprint before any comparison.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs, words_per_shingle, text_column).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    members = connected_components(fingerprint_links(distinct))
    rooted = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fingerprint", "component_id").checkpoint()
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
