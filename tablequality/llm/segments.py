"""Encoding texts by way of their distinct segments, and cutting batches into slices."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa

#: Segments remembered by one Python worker (about 230 bytes each), and how many of them from task to task.
REMEMBERED, KEPT = 500_000, 100_000
SLICE_CHARS = 1_000_000


class SegmentMemory[Segment: (str, bytes)]:
    """Remembers the encoded form of segments, so that each is encoded about once per worker."""

    def __init__(self, encode: Callable[[list[Segment]], Iterable[bytes]], most: int = REMEMBERED):
        self.encode, self.most = encode, most
        self.known: dict[Segment, bytes] = {}

    def encode_each(self, segments: list[Segment]) -> list[bytes]:
        """The encoding of every segment."""
        parts = list(map(self.known.get, segments))
        if None in parts:
            if len(self.known) > self.most:
                self.known.clear()
            new = list({segment for segment, part in zip(segments, parts, strict=True) if part is None})
            learned = dict(zip(new, self.encode(new), strict=True))
            self.known |= learned
            parts = [learned[segment] if part is None else part for segment, part in zip(segments, parts, strict=True)]
        return parts

    def encode_all(self, texts: list[list[Segment]]) -> list[bytes]:
        """The joined encodings of each text's segments."""
        parts = self.encode_each(list(chain.from_iterable(texts)))
        joined, at = [], 0
        for segments in texts:
            joined.append(b"".join(parts[at : at + len(segments)]))
            at += len(segments)
        return joined

    def shrink(self, most: int = KEPT) -> None:
        """Forget all but the segments that were learnt first, which are mostly the commonest."""
        if len(self.known) > most:
            self.known = dict(islice(self.known.items(), most))


def release_memory() -> None:
    """Give memory that a finished task has freed back to the machine, for whatever runs there next."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(texts: list[str | None], most_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Cut a list of texts into runs with a bounded number of characters, or one longer text.

    Null texts become empty.
    """
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > most_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
