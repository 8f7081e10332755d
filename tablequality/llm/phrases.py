"""Phrases whose words occur together more often than their parts suggest.

Counts come from suffix trees cut off at four words.  A suffix is what follows
a word, up to the end of its piece of text.  The trees are divided by the first
words of their suffixes: a prefix whose suffixes would fill more than the
memory budget of a task is extended by one more word, again and again, and the
prefixes are then dealt into groups.  Each group's subtrees are built in one
task without the others.  The count of a phrase is the total of the leaves
under its node; nodes above a divided prefix add up the totals of several
groups.

Scores and filters work on the frequent phrases alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.session import ensure_checkpoint_dir

MOST_WORDS = 4
#: Suffixes that a task may hold (about 300 bytes each), and bytes of text that are sorted at once before they travel.
GROUP_SUFFIXES, SLICE_BYTES = 500_000, 12_000_000
UNKNOWN_LANG = "und"

#: Letters in lower case, tabs as spaces, and every sign that ends a piece as a comma, which is no part of any word.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz ,,,,,,,,,")


def number_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a text that is split at spaces, and the number of each word in it; ``,`` is number 0."""
    # Closed by a comma, since a space at the end would add an empty word.
    split = pc.ascii_split_whitespace(pa.array([f", {text.decode()} ,"], pa.large_string())).values
    coded = split.slice(0, len(split) - 1).dictionary_encode()
    return coded.dictionary.cast(pa.string()), coded.indices.to_numpy()[1:]


class Suffixes:
    """A tree of suffixes of one language, as its sorted leaves: four word numbers each, 0 past the end, and a count."""

    def __init__(self, lang: str, words: pa.Array, rows: np.ndarray, counts: np.ndarray):
        """``rows`` may be in any order and repeat; the counts of equal rows are added up."""
        first, second = (rows[:, place].astype(np.int64) << 32 | rows[:, place + 1] for place in (0, 2))
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        starts = np.flatnonzero(np.append(len(order) > 0, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
        self.lang, self.words, self.rows = lang, words, rows[order[starts]]
        self.counts = np.add.reduceat(counts[order], starts) if len(starts) else counts
        self.word_hashes = np.array([zlib.crc32(word.encode()) for word in words.to_pylist()], np.uint64)

    def prefixes(self, length: int) -> np.ndarray:
        """A 64-bit hash of the language and the first words of every leaf."""
        mixed = np.full(len(self.rows), zlib.crc32(self.lang.encode()), np.uint64)
        for place in range(length):
            mixed = (mixed ^ self.word_hashes[self.rows[:, place]]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed.view(np.int64)

    def nodes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes of some depth: the first leaf under each, and the total of the leaves there."""
        kept = np.flatnonzero(self.rows[:, length - 1]) if length else np.arange(len(self.rows))
        heads = self.rows[kept, :length]
        starts = np.flatnonzero(np.append(len(kept) > 0, (heads[1:] != heads[:-1]).any(axis=1)))
        return kept[starts], np.add.reduceat(self.counts[kept], starts) if len(starts) else starts

    def spell(self, leaves: np.ndarray, length: int) -> list[str]:
        """The first words of some leaves, joined by spaces."""
        words = self.words.take(pa.array(self.rows[leaves, :length].ravel())).to_pylist()
        return [" ".join(words[at * length : (at + 1) * length]) for at in range(len(leaves))]


def text_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
    """The suffixes of texts (``lang``, ``text``), slice by slice."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def cut(lang: str) -> Suffixes:
        words, numbers = number_words(b" , ".join(waiting.pop(lang)))
        del sizes[lang]
        padded = np.append(numbers, np.zeros(MOST_WORDS - 1, numbers.dtype))
        rows = np.stack([padded[place : place + len(numbers)] for place in range(MOST_WORDS)], axis=1)
        for place in range(1, MOST_WORDS):
            rows[rows[:, place - 1] == 0, place] = 0
        rows = rows[rows[:, 0] != 0]
        return Suffixes(lang, words, rows, np.ones(len(rows), np.int64))

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            plain = text.encode().translate(PLAIN).replace(b",", b" , ")
            waiting.setdefault(lang, []).append(plain)
            sizes[lang] = sizes.get(lang, 0) + len(plain)
            if sum(sizes.values()) > SLICE_BYTES:
                yield cut(max(sizes, key=sizes.get))
    for lang in list(waiting):
        yield cut(lang)


def divide_prefixes(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the prefixes that have more suffixes than a task may hold, and how many groups to deal.

    Prefixes of one word are counted first; then, as long as some are too
    large, those that are one word longer.  At most one prefix of each length
    for every :data:`GROUP_SUFFIXES` suffixes is too large, so the hashes that
    every task is sent take 8 bytes for that many.
    """
    extended, groups = np.zeros(0, np.int64), 1
    for length in range(1, MOST_WORDS + 1):

        def count(batches: Iterator[pa.RecordBatch], length: int = length, larger: np.ndarray = extended) -> Iterator[pa.RecordBatch]:
            for part in text_suffixes(batches):
                hashes = part.prefixes(length)
                if length > 1:
                    hashes = hashes[np.isin(part.prefixes(length - 1), larger)]
                found, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch([pa.array(found), pa.array(counts)], ["prefix", "n"])

        counted = texts.mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
        sizes = F.sum("n"), F.collect_list(F.when(F.col("n") > GROUP_SUFFIXES, F.col("prefix")))
        total, new = counted.agg(*sizes).first()
        if length == 1:
            groups = 1 + 2 * (total or 0) // GROUP_SUFFIXES
        if not new:
            break
        extended = np.append(extended, np.array(new, np.int64))
    return extended, groups


def count_phrases(docs: DataFrame, least: int = 30, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """All phrases of one to four words that occur at least ``least`` times in a language.

    Returns ``lang``, ``phrase`` (words joined by spaces) and ``n``.  The row
    with an empty phrase has the number of words of its language.
    """
    lang, text = F.coalesce(lang_column, F.lit(UNKNOWN_LANG)), F.coalesce(text_column, F.lit(""))
    texts = docs.select(lang.alias("lang"), text.alias("text"))
    extended, groups = divide_prefixes(texts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, pack = TaskContext.get().partitionId(), zstandard.ZstdCompressor().compress
        for part in text_suffixes(batches):
            home = part.prefixes(1)
            for length in range(1, MOST_WORDS + 1):
                # A whole suffix that is too large by itself is counted in many groups.
                longer = part.prefixes(length + 1) if length < MOST_WORDS else part.prefixes(length) + task
                home = np.where(np.isin(part.prefixes(length), extended), longer, home)
            home = (home.view(np.uint64) % np.uint64(groups)).astype(np.int64)
            spaced = pc.binary_join_element_wise(part.words, "", " ")
            order = np.argsort(home, kind="stable")
            sent = []
            for leaves in np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(order) else []:
                words = spaced.take(pa.array(part.rows[leaves].ravel()))
                text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0].as_buffer()
                sent.append((home[leaves[0]], part.lang, pack(text), pack(part.counts[leaves])))
            if sent:
                yield pa.record_batch([pa.array(column) for column in zip(*sent, strict=True)], ["group", "lang", "suffixes", "counts"])

    def build(parts: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        found = []
        for lang in pc.unique(parts["lang"]).to_pylist():
            own = parts.filter(pc.equal(parts["lang"], lang))
            words, numbers = number_words(b"".join(map(unpack, own["suffixes"].to_pylist())))
            counts = np.frombuffer(b"".join(map(unpack, own["counts"].to_pylist())), np.int64)
            tree = Suffixes(lang, words, numbers.reshape(-1, MOST_WORDS), counts)
            for length in range(MOST_WORDS + 1):
                leaves, totals = tree.nodes(length)
                # Other groups may hold further suffixes under the root and under prefixes that were extended.
                kept = (totals >= least) | (length == 0) | np.isin(tree.prefixes(length)[leaves], extended)
                phrases = pa.array(tree.spell(leaves[kept], length), pa.string())
                found.append(pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": phrases, "n": totals[kept]}))
        return pa.concat_tables(found)

    dealt = texts.mapInArrow(deal, "group long, lang string, suffixes binary, counts binary")
    nodes = dealt.groupBy("group").applyInArrow(build, "lang string, phrase string, n long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def find_collocations(
    docs: DataFrame, least: int = 30, most: int = 2000, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The phrases of two to four words whose words attract each other most, for every language.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line
    ends; phrases do not cross pieces.  A phrase that occurs ``a`` times and is
    cut in two parts that occur ``l`` and ``r`` times scores
    floor(2,000,000 a / (l + r)); its weakest cut counts, the first of equals.
    Phrases inside a longer frequent phrase that occurs at least 0.8 times as
    often are left out.

    Returns ``lang``, ``rank`` (from 1, up to ``most``), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``.  Equal scores
    go to the more frequent phrase, then to the first in byte order.  A null
    text is empty, a null language is ``und``, and repeated rows count each.
    Languages without such a phrase have no row; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = count_phrases(docs, least, text_column, lang_column).checkpoint()
    totals = counted.where("phrase = ''").select("lang", F.col("n").alias("total"))
    frequent = counted.where("phrase != ''")
    phrases = frequent.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, size).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals hold the product exactly; ``div`` rounds down to a long.
    scored = cuts.withColumn("score", F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div cast(l + r as decimal(19, 0))"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m ->"
        " transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    )
    longest = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "n")
    longest = longest.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    alone = weakest.join(longest, ["lang", "phrase"], "left").where("around is null or 5 * around < 4 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score"
    )
