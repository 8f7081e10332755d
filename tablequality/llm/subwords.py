"""SentencePiece encoding for merge-type (BPE) vocabularies.

The text is cut before every run of space symbols, and before every line end
if the vocabulary joins line ends to nothing; no piece of such a vocabulary
crosses these cuts, which is checked when a model is loaded.  Each distinct
segment is encoded with an agenda of adjacent symbol pairs: the pair whose
joined piece has the best score merges first, the leftmost of equal ones, until
no pair forms a piece.  Every new segment of an
Arrow batch is compared with the sentencepiece library, so a model with a
feature this encoder lacks is noticed at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.llm.segments import SegmentMemory, text_slices

SPACE = "▁"
#: Characters up to which segments are merged together, and the place of a pair that forms no piece.
SHORT, NO_PIECE = 48, 1 << 40


class PieceEncoder:
    """Encodes segments with the pieces and scores of a sentencepiece model."""

    def __init__(self, model_file: str):
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.pieces = {library.id_to_piece(i): (-library.get_score(i), i) for i in ids if i not in special}
        if crossing := next((p for p in self.pieces if SPACE in p.lstrip(SPACE)), None):
            raise ValueError(f"piece {crossing!r} crosses a word boundary")
        self._index_pairs()
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        joined = "".join(piece for piece in self.pieces if len(piece) > 1)
        alone = "".join(char for char in "\n\r\t" if char not in joined)
        self.segment = re.compile(f"{SPACE}+[^{SPACE}{alone}]*" + (f"|[{alone}][^{SPACE}{alone}]*" if alone else ""))
        self.memory = SegmentMemory(self.encode_segments)

    def _index_pairs(self) -> None:
        """Arrays of the pieces of single characters, and of all pairs of pieces that join to a piece."""
        self.symbols = np.full(0x110000, -1, np.int64)
        pairs = []
        costs = sorted({cost for cost, _ in self.pieces.values()})
        rank = {cost: place for place, cost in enumerate(costs)}
        for piece, (cost, i) in self.pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = self.pieces.get(piece[:cut]), self.pieces.get(piece[cut:])
                if left and right:
                    pairs.append((left[1] << 32 | right[1], rank[cost], i))
        # The last row matches nothing, and keeps the arrays from being empty.
        table = np.array([*sorted(pairs), (np.iinfo(np.int64).max, NO_PIECE, 0)], np.int64)
        self.pairs, self.pair_rank, self.pair_piece = np.ascontiguousarray(table.T)

    def merge(self, segments: list[str]) -> list[list[int]]:
        """Ids of segments by score-ordered merges; characters without a piece become bytes."""
        short = [segment for segment in segments if len(segment) <= SHORT]
        merged = iter(self.merge_short(short))
        return [next(merged) if len(segment) <= SHORT else self.merge_long(segment) for segment in segments]

    def merge_short(self, segments: list[str]) -> list[list[int]]:
        """All segments at once: every round takes the first pair from the agenda of each segment."""
        if not segments:
            return []
        codes = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbols[codes]
        # A character without a piece forms no pair, and stands below zero for its bytes.
        symbols = np.where(symbols < 0, -1 - codes.astype(np.int64), symbols)
        owner = np.repeat(np.arange(len(segments)), [len(segment) for segment in segments])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        agenda = self.pair_order(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(agenda, starts), sizes)
            if (over := best == NO_PIECE).any():
                done.append((owner[over], symbols[over]))
                symbols, owner, agenda, best = (x[~over] for x in (symbols, owner, agenda, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(agenda == best)
            at = at[np.diff(owner[at], prepend=-1) > 0]  # the leftmost of equal pairs
            symbols[at] = self.pair_piece[np.searchsorted(self.pairs, symbols[at] << 32 | symbols[at + 1])]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            at -= np.arange(len(at))  # one symbol has gone before each later place
            symbols, owner, agenda = symbols[left], owner[left], agenda[left]
            for changed in (at, at[at > 0] - 1):
                agenda[changed] = self.pair_order(symbols, owner, changed)
        owner, symbols = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(segments)))
        flat = symbols[order].tolist()
        merged = [flat[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        for i in np.unique(owner[symbols < 0]).tolist():
            merged[i] = [x for symbol in merged[i] for x in ([symbol] if symbol >= 0 else self.bytes_of(chr(-1 - symbol)))]
        return merged

    def pair_order(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Place in the order of scores of the pairs that begin ``at`` some symbols (all, if not given)."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        joins = (self.pairs[found] == pair) & (owner[at] == owner[after]) & (after > at)
        return np.where(joins & (symbols[at] >= 0) & (symbols[after] >= 0), self.pair_rank[found], NO_PIECE)

    def bytes_of(self, char: str) -> list[int]:
        return [self.byte_ids[byte] for byte in char.encode()]

    def merge_long(self, segment: str) -> list[int]:
        """One segment with its agenda in a heap, so that time does not grow with the square of the length."""
        pieces = self.pieces
        symbols: list[str | None] = list(segment)
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = []
        for i in range(end - 1):
            if found := pieces.get(joined := segment[i : i + 2]):
                agenda.append((found[0], i, joined))
        heapify(agenda)
        while agenda:
            _, left, joined = heappop(agenda)
            symbol = symbols[left]
            if symbol is None or (right := after[left]) == end or len(symbol) + len(symbols[right]) != len(joined):
                continue  # one of the two has merged with another symbol meanwhile
            symbols[left], symbols[right] = joined, None
            after[left] = follower = after[right]
            if follower < end:
                before[follower] = left
                if found := pieces.get(wider := joined + symbols[follower]):
                    heappush(agenda, (found[0], left, wider))
            if (leader := before[left]) >= 0 and (found := pieces.get(wider := symbols[leader] + joined)):
                heappush(agenda, (found[0], leader, wider))
        ids: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                found = pieces.get(symbol)
                ids.extend([found[1]] if found else self.bytes_of(symbol))
        return ids

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """Decimal ids of segments, each followed by a space, checked against the library."""
        # The library puts a space symbol before every text, and has no id for an empty one.
        expected = self.library.encode([segment.removeprefix(SPACE) for segment in segments], num_threads=1)
        space = self.merge_long(SPACE)
        written = []
        for segment, ids, own in zip(segments, expected, self.merge(segments), strict=True):
            if segment != SPACE and ids != (own if segment[0] == SPACE else space + own):
                raise ValueError(f"the sentencepiece library encodes {segment!r} differently")
            written.append(b"%d " * len(own) % tuple(own))
        return written

    def encode(self, texts: list[str]) -> list[bytes]:
        """Decimal ids of every text and the end id, joined by spaces."""
        cut = [self.segment.findall((SPACE + text).replace(" ", SPACE)) if text else [] for text in texts]
        end = b"%d" % self.library.eos_id()
        return [ids + end for ids in self.memory.encode_all(cut)]


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of this Python worker."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every text with an end id and decode it again.

    Returns ``doc_id``, ``ids`` (array; only if ``with_ids``), ``n_tokens``,
    ``decoded`` (only if ``with_ids``), and the SHA-256 of the decimal ids
    joined by a space (``ids_sha256``) and of the decoded text
    (``decoded_sha256``).  Null texts count as empty: the end id alone.
    Repeated rows are encoded each; other columns are dropped.  ``model_file``
    must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1).to_pylist()):
                written = encoder.encode(texts)
                ids = [list(map(int, line.split())) for line in written]
                decoded = encoder.library.decode(ids, num_threads=1)
                columns = {
                    "doc_id": batch.column(0).slice(at, len(texts)),
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(line).hexdigest() for line in written]),
                    "decoded_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded]),
                }
                if with_ids:
                    columns |= {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(decoded)}
                yield pa.record_batch(columns)
                at += len(texts)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if with_ids else ""
    return docs.select(F.col("doc_id").cast("long"), F.col(text_column).alias("text")).mapInArrow(run, schema)
