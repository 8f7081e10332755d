"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is the
product of its letters' vectors, each rotated by its place in the sequence; a
text is the sum of the vectors of its sequences, and a language prototype the
sum over its training texts.  A text gets the language whose prototype has the
largest cosine with its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.llm.segments import release_memory

DIMENSIONS = 1024
UNDETERMINED = "und"
#: Characters counted at once, sequences expanded to vectors at once, and cells of a count matrix.
SLICE_CHARS, SLICE_SEQUENCES, SLICE_CELLS = 500_000, 4_096, 2_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=8192)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def sequence_vectors(codes: np.ndarray) -> np.ndarray:
    """Vectors of three-letter sequences, packed with 21 bits a letter; zero stands for a word's edge."""
    bound = np.ones((len(codes), DIMENSIONS), np.int8)
    for place in range(3):
        letters, at = np.unique(codes >> (21 * place) & 0x1FFFFF, return_inverse=True)
        bound *= np.stack([np.roll(_letter_vector(int(code)), place) for code in letters])[at]
    return bound.astype(np.float32)


def letter_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The three-letter sequences of the words of some texts: index of the text, and packed letters."""
    lowered = [text.lower() + " " for text in texts]
    codes = np.frombuffer(" ".join(["", *lowered]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(-1, len(texts)), [0, *[len(text) + 1 for text in lowered]])
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.where(_letters()[codes], codes, 0)
    middle = np.flatnonzero(codes[1:-1]) + 1
    return owner[middle], codes[middle - 1] << 42 | codes[middle] << 21 | codes[middle + 1]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One vector per text, each sequence weighted by its share of the text; zero if it has no letter."""
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    owner, codes = letter_sequences(texts)
    if not len(codes):
        return vectors
    ids, distinct = pd.factorize(codes)
    totals = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    rows = max(1, SLICE_CELLS // len(distinct))
    bounds = np.searchsorted(owner, np.arange(0, len(texts) + rows, rows))
    for first, (low, high) in zip(range(0, len(texts), rows), zip(bounds, bounds[1:], strict=False), strict=False):
        n = min(rows, len(texts) - first)
        cells = (owner[low:high] - first) * len(distinct) + ids[low:high]
        counts = np.bincount(cells, minlength=n * len(distinct)).reshape(n, -1).astype(np.float32)
        for at in range(0, len(distinct), SLICE_SEQUENCES):
            part = slice(at, at + SLICE_SEQUENCES)
            vectors[first : first + n] += counts[:, part] @ sequence_vectors(distinct[part])
    return vectors / totals[:, None].astype(np.float32)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts with a bounded number of characters, or one longer text, and where each run starts."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > SLICE_CHARS and i > start:
            yield start, [t or "" for t in texts[start:i]]
            start, size = i, len(text or "")
    if start < len(texts):
        yield start, [t or "" for t in texts[start:]]


def train_prototypes(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, np.ndarray]:
    """Sum the text vectors of every language over all rows with a text and a language.

    Each task adds up its own texts; only one vector per language reaches the
    driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for start, texts in _slices(batch.column(0).to_pylist()):
                vectors = text_vectors(texts)
                own = langs[start : start + len(texts)]
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0, dtype=np.float64)
        release_memory()
        for lang, vector in sums.items():
            columns = [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)]
            yield pa.record_batch(columns, ["lang", "place", "value"])

    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    sums = labelled.mapInArrow(run, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value"))
    prototypes: dict[str, np.ndarray] = {}
    for lang, place, value in sums.collect():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return prototypes


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine, 0 to 1) to every row.

    Null texts, texts without a letter, and all texts if there is no prototype
    get ``und`` and score 0.  Ties go to the first language in alphabetical
    order.  Existing columns of these names are replaced.
    """
    names = sorted(prototypes)
    table = np.stack([prototypes[n] / (np.linalg.norm(prototypes[n]) or 1) for n in names]) if names else None
    kept = [name for name in docs.columns if name not in ("lang_pred", "score")]

    def predict(texts: list[str]) -> tuple[list[str], np.ndarray]:
        vectors = text_vectors(texts)
        lengths = np.linalg.norm(vectors, axis=1)
        if table is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = vectors @ table.T / np.maximum(lengths, 1e-12)[:, None]
        best = cosines.argmax(axis=1)
        score = np.where(lengths > 0, np.clip(cosines[np.arange(len(texts)), best], 0, 1), 0)
        return [names[i] if length > 0 else UNDETERMINED for i, length in zip(best, lengths, strict=True)], score

    @F.pandas_udf("lang_pred string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [predict(part) for _, part in _slices(texts.tolist())]
            yield pd.DataFrame(
                {
                    "lang_pred": [lang for langs, _ in parts for lang in langs],
                    "score": np.concatenate([score for _, score in parts]) if parts else np.zeros(0),
                }
            )
        release_memory()

    # Spark repeats a deterministic function for each filter and column that uses its result.
    guess = guess.asNondeterministic()
    guessed = docs.select(*[F.col(f"`{n}`") for n in kept], guess(F.col(text_column)).alias("_guess"))
    return guessed.select(*[F.col(f"`{n}`") for n in kept], "_guess.lang_pred", "_guess.score")
