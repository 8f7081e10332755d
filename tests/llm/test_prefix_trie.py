"""The prefix trie of conversations against a brute-force version, on small made-up rows."""

import hashlib
import random
import re

import pytest

from tablequality.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node with its members, children, leaves below, saved words and digest of the ids that end there."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [leaf for leaf in below if not any(len(o) == len(leaf) + 1 and o[: len(leaf)] == leaf for o in members)]
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(other) == len(node) + 1 for other in below)
        found.add((min(ids), len(node), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("joined_ids", [512, 3])
def test_trie_equals_brute_force(spark, monkeypatch, joined_ids):
    monkeypatch.setattr(prefix_trie, "JOINED_IDS", joined_ids)
    rng = random.Random(joined_ids)
    made = {i: [(rng.choice("ua"), "say " * rng.randrange(3)) for _ in range(rng.randrange(1, 12))] for i in range(60)}
    made |= {i: made[i % 3] for i in range(60, 90)}  # copies
    made |= {i: made[i % 7][: i % 9 + 1] + made[i % 5] for i in range(90, 120)}
    made |= {200 + i: [("u", "x y")] * (i + 1) + [("a", str(i))] for i in range(20)}  # each branches off the one before
    rows = [(i, turn, role, text or None, "x") for i, turns in made.items() for turn, (role, text) in enumerate(turns)]
    rows += [(300, None, None, None, None), (None, 0, "u", "a", None)]
    made |= {300: [("", "")], 301: []}
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(i,) for i in made], "conv_id long")
    found = prefix_trie.build_prefix_trie(spark.createDataFrame(rows, TURNS), everyone)
    assert {tuple(row) for row in found.collect()} == brute_force(made)


def test_trie_of_nothing_is_empty(spark):
    assert prefix_trie.build_prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
