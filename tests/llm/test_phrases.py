"""Phrase collocations against a brute-force version, on small made-up texts."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from tablequality.llm import phrases

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "text string, lang string, phrase string, n int"


def brute_force(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        usual = {phrase: a for phrase, a in seen.items() if len(phrase) > 1 and a >= least}
        inner = {
            y[i:j] for y, n in usual.items() for i in range(len(y)) for j in range(i + 2, len(y) + 1)
            if j - i < len(y) and 100 * n >= 80 * seen[y[i:j]]
        }
        ranked = []
        for phrase, a in usual.items():
            if phrase not in inner:
                score, cut = min((2_000_000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:cut]], seen[phrase[cut:]]))
        words = sum(n for phrase, n in seen.items() if len(phrase) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, words, -score))
    return sorted(found)


@pytest.mark.parametrize(("group_suffixes", "slice_bytes"), [(500_000, 12_000_000), (150, 3_000)])
def test_collocations_equal_brute_force(spark, monkeypatch, group_suffixes, slice_bytes):
    """The second case extends frequent prefixes, up to whole suffixes, and adds counts up across groups."""
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group_suffixes)
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    rng = random.Random(1)
    words = ["The", "of", "New", "York", "é ß", "\x01", "漢字", "x\x1cy", "a-b", "state"]
    weights = [9, 6, 3, 3, 2, 1, 1, 1, 1, 1]
    signs = [" ", "  ", "\t", " ", " ", ", ", "\n", ".", " "]

    def text(n: int) -> str:
        return "".join(word + rng.choice(signs) for word in rng.choices(words, weights, k=n))

    rows = [(text(rng.randrange(40)), rng.choice(["en", "fr", None]), None, 1) for _ in range(300)]
    rows += [("so it goes on and on", "en", "x", 2)] * 150 + [(None, "en", None, None), ("", None, None, None), (" ,\n", "de", None, None)]
    rows += [(text(5000), "en", None, None)]
    found = phrases.find_collocations(spark.createDataFrame(rows, DOCS), least=12, most=50)
    assert sorted(tuple(row) for row in found.collect()) == brute_force(rows, 12, 50)


def test_no_texts_have_no_collocations(spark):
    assert phrases.find_collocations(spark.createDataFrame([], DOCS)).count() == 0
