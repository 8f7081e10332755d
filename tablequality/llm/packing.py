"""Packing tokenized documents into training sequences of balanced cost.

The cost of a piece of a document is estimated as a linear part (all layers)
plus a quadratic part (attention within the piece).  Pieces are taken in
descending order and go to the sequence with the lowest cost so far that still
has room; a piece that fits nowhere is cut to fill the emptiest sequence.

Each task packs its own documents in blocks of a few hundred sequences, so no
shuffle is needed and a block bounds the memory.  All sequences of a block are
filled completely.  What is left at the end of a task fills sequences whose
lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablequality.llm.segments import SegmentMemory, release_memory, text_slices

SEQUENCE_TOKENS = 4096
BLOCK_SEQUENCES = 256
#: Cost of a token, and of a pair of tokens that attend to each other (a model about 2,000 wide).
TOKEN_COST, PAIR_COST = 1.0, 1 / 12_000


#: Latin words with figures and signs, and what stands between the letters of a word by the vocabulary's pattern.
LATIN = r"^[!-~\x{A1}-\x{24F}]+$"
BETWEEN_LETTERS = r"'s|'t|'re|'ve|'m|'ll|'d|\pN|[^\pL\pN]+"
WORD_END, JOINED_PARTS = "</w>", 200
#: Characters whose words are looked up together.
SLICE_CHARS = 3_000_000


def picked(ids: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` (of ``sizes``, one after another) that ``picks`` names, in its order, and their sizes."""
    begins, chosen = np.cumsum(sizes) - sizes, sizes[picks]
    shifts = begins[picks] - (np.cumsum(chosen) - chosen)
    return ids[np.repeat(shifts, chosen) + np.arange(chosen.sum())], chosen


class WordTokenizer:
    """Token ids by way of distinct words and their distinct parts, which the vocabulary never joins."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.memory = SegmentMemory(self.encode_parts)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in found]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Many Latin parts are encoded as one text, which is cut where a part's last token is."""
        latin = is_latin(pa.array(parts, pa.string())).to_pylist()
        joined = [" ".join(some) for some in batched(compress(parts, latin), JOINED_PARTS)]
        ids = b"".join(self.encode_whole(joined))
        ends = 4 * (np.flatnonzero(self.ends_part[np.frombuffer(ids, "<u4")]) + 1)
        together = (ids[start:end] for start, end in pairwise([0, *ends.tolist()]))
        alone = iter(self.encode_whole([part for part, joins in zip(parts, latin, strict=True) if not joins]))
        return [next(together if joins else alone) for joins in latin]

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each has."""
        spaced = pc.replace_substring_regex(words, BETWEEN_LETTERS, r" \0 ")
        cut = pc.ascii_split_whitespace(pc.if_else(is_latin(words), spaced, words))
        parts = cut.flatten().dictionary_encode()
        found = self.memory.encode_each(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, sizes = picked(np.frombuffer(b"".join(found), "<u4"), sizes, parts.indices.to_numpy())
        return ids, np.diff(np.append(0, np.cumsum(sizes))[cut.offsets.to_numpy()])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        written = pa.array(texts, pa.string())
        # The vocabulary has no capitals, but special tokens like <|endoftext|> are matched as they are written.
        lowered = pc.if_else(pc.match_substring(written, "<|"), written, pc.ascii_lower(written))
        cut = pc.ascii_split_whitespace(lowered)
        words = cut.flatten().dictionary_encode()
        ids, sizes = picked(*self.encode_words(words.dictionary), words.indices.to_numpy())
        ends = np.append(0, np.cumsum(sizes))[cut.offsets.to_numpy()]
        return [ids[start:end] for start, end in pairwise(ends.tolist())]


def is_latin(words: pa.StringArray) -> pa.BooleanArray:
    """Whether words are Latin, without capitals and without what may be a special token."""
    latin = pc.and_not(pc.match_substring_regex(words, LATIN), pc.match_substring(words, "<|"))
    return pc.and_(latin, pc.equal(pc.utf8_lower(words), words))


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which knows common words from earlier tasks."""
    return WordTokenizer(tokenizer_file)


def assign(lengths: list[int], capacities: list[int]) -> list[tuple[int, int, int, int]]:
    """Place documents in sequences: (document, start, length, sequence) of every piece.

    ``capacities`` must add up to at least the documents' lengths.
    """
    room, cost = np.array(capacities, np.int64), np.zeros(len(capacities))
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[doc]:
            left = lengths[doc] - start
            fitting = np.flatnonzero(room >= left)
            to = int(fitting[cost[fitting].argmin()] if len(fitting) else room.argmax())
            n = min(left, int(room[to]))
            pieces.append((doc, start, n, to))
            room[to] -= n
            cost[to] += TOKEN_COST * n + PAIR_COST * n * n
            start += n
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize every document, end it with ``end_id``, and pack all into sequences.

    ``sequence_tokens`` is a power of two.  Returns one row per piece:
    ``doc_id``, ``start`` and ``length`` (tokens of the document), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps).
    Every token lies in exactly one piece.  Null and empty texts are packed as
    the end id alone; repeated rows are packed each; other columns are dropped.
    An empty table gives an empty result.  ``tokenizer_file`` must be readable
    on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        next_sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids
        size, full = 0, BLOCK_SEQUENCES * sequence_tokens

        def packed(block: list, capacities: list[int]) -> pa.RecordBatch:
            nonlocal next_sequence
            offsets = [0] * len(capacities)
            rows = []
            for i, at, n, to in sorted(assign([len(x[3]) for x in block], capacities), key=lambda p: (p[3], p[0], p[1])):
                doc_id, start, doc_tokens, ids = block[i]
                rows.append((doc_id, start + at, n, ids[at : at + n].tobytes(), doc_tokens, next_sequence + to, offsets[to]))
                offsets[to] += n
            next_sequence += len(capacities)
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.record_batch(
                [pa.array(x, pa.binary() if name == "ids" else pa.int64()) for name, x in zip(names, zip(*rows), strict=True)],
                names,
            )

        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in text_slices(batch.column(1).to_pylist(), SLICE_CHARS):
                for tokens in tokenizer.encode(texts):
                    ids = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    doc_id, start = next(doc_ids), 0
                    while size + len(ids) - start >= full:
                        to = start + full - size
                        yield packed([*waiting, (doc_id, start, len(ids), ids[start:to])], [sequence_tokens] * BLOCK_SEQUENCES)
                        waiting, size, start = [], 0, to
                    if start < len(ids):
                        waiting.append((doc_id, start, len(ids), ids[start:]))
                        size += len(ids) - start
        if size:
            rest = size % sequence_tokens
            powers = [1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1]
            yield packed(waiting, [sequence_tokens] * (size // sequence_tokens) + powers)
        tokenizer.memory.shrink()
        release_memory()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), F.col(text_column).alias("text")).mapInArrow(run, schema)
