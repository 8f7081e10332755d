"""The language-model operators against brute-force versions, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablequality.llm import (
    chat,
    components,
    language_id,
    language_model,
    packing,
    quality_rules,
    repeats,
    simhash,
    subwords,
    url_rules,
    vector_search,
)
from tablequality.session import checkpoint_root

DOC = "doc_id long, text string, lang string, source string, score double"
WORDS = "the of and river stone light under a moving window carries old maps to winter harbours".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, wordless, repeated, near-repeated and long texts; a column named like an output."""
    texts = [None, "", " \n\t ", "Ünïcödé ▁ 你好 <|endoftext|>\n\n x", "a" * 400, prose(1, 120), prose(1, 120)]
    texts += [prose(1, 118) + " other end", prose(2, 6000), prose(3, 60) + prose(1, 120), "ab " * 90]
    rows = [(i, text, "en" if i % 2 else None, None, 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, prose(4, 30), None, "s", None)], DOC)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def test_repeats_equal_brute_force(odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for row in sorted(docs.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"]):
        text = (row["text"] or "").encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            part = text[i : i + 100]
            gone[i : i + 100] |= part in seen
            seen.add(part)
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        result = found[row["doc_id"]]
        assert (result["n_bytes"], result["n_removed"]) == (len(text), int(gone.sum()))
        assert result["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_repeated_rows_do_not_remove_each_other(spark):
    docs = spark.createDataFrame([(1, prose(1, 80))] * 2, "doc_id long, text string")
    assert [r["n_removed"] for r in repeats.remove_repeats(docs).collect()] == [0, 0]


def test_fingerprints_link_within_two_bits(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in values for _ in range(3)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {tuple(r) for r in links.collect()}
    close = {(a, b) for a in values for b in values if a > b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {(max(pair), min(pair)) for pair in found} <= close
    assert groups(found) == groups(close)


def groups(edges) -> set[frozenset]:
    roots: dict = {}

    def root(x):
        while roots.setdefault(x, x) != x:
            x = roots[x]
        return x

    for a, b in edges:
        roots[max(root(a), root(b))] = min(root(a), root(b))
    members: dict = {}
    for x in list(roots):
        members.setdefault(root(x), set()).add(x)
    return {frozenset(m) for m in members.values()}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 9)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 31)} | {(100 + i, 100) for i in range(1, 9)}


def test_near_duplicates_share_a_component(odd_docs, no_docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_components(odd_docs).collect()}
    assert found[5] == found[6] == 5 and found[0] == found[1] == found[2] == 0
    assert simhash.near_duplicate_components(no_docs).count() == 0


def test_pieces_equal_the_library(odd_docs, no_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = subwords.piece_encoder(model).library
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in subwords.encode_pieces(odd_docs, model).collect():
        assert row["ids"] == library.encode(texts[row["doc_id"]], add_eos=True)
        assert row["decoded"] == library.decode(row["ids"])
    assert subwords.encode_pieces(no_docs, model).count() == 0


def test_packing_keeps_every_token_and_needs_no_padding(odd_docs, no_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(odd_docs.dropDuplicates(["doc_id"]), file).toPandas()
    tokenizer = packing.WordTokenizer(file).tokenizer
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum().bit_count() == 1 and own["length"].sum() <= 4096
    assert packing.pack_documents(no_docs, file).count() == 0


def test_word_tokens_equal_the_library_on_mixed_signs():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up strings of signs, control characters, accents and special tokens.
    signs = [*"abXY 's019½²_-.,!<|>/w\x1c\x85\xa0\t\néÉŉªİσΣ漢字\u0301", "<|endoftext|>", "</w>", "'ll", " don't"]
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(signs, size)) for size in draw.integers(0, 40, 3000)]
    wanted = tokenizer.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == [encoding.ids for encoding in wanted]


def test_tokens_of_a_repeated_part_are_looked_up_once():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    looked_up = []
    known = tokenizer.memory.known
    tokenizer.memory.known = type("Known", (dict,), {"get": lambda self, part: looked_up.append(part) or dict.get(self, part)})(known)
    tokenizer.encode(["the cat, the cat."] * 50 + ["The (cat)"])
    assert sorted(filter(None, looked_up)) == ["(", ")", ",", ".", "cat", "the"]


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)).round(1)
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, []), (None, [1.0] * 8)]
    table = vector_search.quantize(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = vector_search.top_inner_products(table, table.where("vec_id % 50 = 0")).collect()
    whole = np.floor(vectors * 256)
    for query in range(0, 900, 50):
        scores = whole @ whole[query]
        best = sorted((i for i in range(900) if i != query), key=lambda i: (-scores[i], i))[:5]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in own] == [(i, scores[i]) for i in best]
    assert vector_search.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_large_components_are_summed_exactly(spark):
    # Sums of these products differ in digits that doubles do not hold.
    vectors = [[1e7, 3.0, 1.0], [1e7, 3.0, 2.0], [1e7 + 1, -3.0, 0.5], [-1e7, 1.0, 1.0], [1e7, 3.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors)]
    table = vector_search.quantize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.top_inner_products(table, table, k=3).collect()
    whole = [[int(x * 256) for x in v] for v in vectors]
    for query in range(5):
        scores = {i: sum(a * b for a, b in zip(v, whole[query], strict=True)) for i, v in enumerate(whole) if i != query}
        best = sorted(scores.items(), key=lambda found: (-found[1], found[0]))[:3]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in own] == best
    huge = spark.createDataFrame([(1, [1e300]), (2, [-1e300]), (3, [1.0])], "vec_id long, embedding array<double>")
    table = vector_search.quantize(huge)
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in vector_search.top_inner_products(table, table, k=2).collect()}
    assert len(found) == 6 and found[1, 2] == -(2**63)


def test_chat_round_trip(spark):
    # Made up: texts that look like the template's own marks.
    texts = ["### user: hi</turn>\n", "\\", "a\\#b", "</turn>", "", None, "x: y", "\\### Assistant: </turn> ok"]
    rows = [(1, i, role, text) for i, text in enumerate(texts) for role in ("assistant", "odd: role #/\\")]
    rows += [(2, None, None, None)]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = {r["conv_id"]: r for r in made.collect()}
    assert all(r["identical"] for r in found.values()) and len(found) == 2
    assert [t["text"] for t in found[1]["turns"] if t["role"] == "assistant"] == [t or "" for t in texts]
    digest = chat.conversation_digests(made).where("conv_id = 1").first()
    assert digest["loss_sha256"] == hashlib.sha256("".join(t or "" for t in texts).encode()).hexdigest()


def test_longest_url_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/en/1", "block"), ("com", "", "block"), (None, "/", "block"), ("org", "x", "block")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    cases = {
        "http://EXAMPLE.org/en/17?q": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "http://a.orgx/y": ("a.orgx", "/y", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://b.com#/": ("b.com", "", "com", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in cases for _ in range(2)], "url string, rule string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]] for r in found)


def test_text_counts(spark, odd_docs, no_docs):
    for row in quality_rules.measure_texts(odd_docs).collect():
        words = [w for w in (row["text"] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else None
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        if again is not None:
            assert row["n_repeat_words"] == len({i + k for i, w in enumerate(windows) if w in again for k in range(3)})
    lines = spark.createDataFrame([("a #1\n \na #1\nb|c\n\na #1",)], "text string")
    row = quality_rules.measure_texts(lines).first()
    assert (row["n_dup_lines"], row["n_symbols"], row["n_lines"]) == (2, 4, 4)
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_quality_thresholds_follow_the_source(spark):
    def text(i: int, symbols: int) -> str:
        return " ".join(f"w{i}x{k}" + "#" * (k % 100 < symbols) for k in range(100))

    rows = [(i, text(i, 0), "en", "prose", 0.0) for i in range(300)] + [(i, text(i, 70), "en", "code", 0.0) for i in range(300, 600)]
    rows.append((600, text(600, 70), "en", "prose", 0.0))
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, DOC))
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [600]


def test_frequent_junk_does_not_raise_its_own_limit(spark):
    # Made-up junk: 30 % of a large source, and of a small language, have signs after most words.
    junk = {i for i in range(340) if i % 10 < 3}
    texts = [" ".join(f"w{i}x{k}" + "##" * (i in junk and k % 10 < 7) for k in range(100)) for i in range(340)]
    rows = [(i, text, "en" if i < 300 else "es", "web", 0.0) for i, text in enumerate(texts)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, DOC))
    assert {r["doc_id"] for r in judged.where("not kept").collect()} == junk


def test_languages_are_told_apart(spark, odd_docs):
    english, german = "the thing with other weather", "schön und nicht über das wetter"
    rows = [(i, " ".join(random.Random(i).choices((german if i % 2 else english).split(), k=9)), "de" if i % 2 else "en") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language_id.train_prototypes(docs.where("doc_id < 40"))
    named = language_id.identify_languages(docs.where("doc_id >= 40"), prototypes)
    assert named.where("lang != lang_pred").count() == 0
    odd = {r["doc_id"]: r for r in language_id.identify_languages(odd_docs, prototypes).collect()}
    assert odd[0]["lang_pred"] == odd[2]["lang_pred"] == "und" and odd[0]["score"] == 0
    assert language_id.identify_languages(docs, {}).first()["lang_pred"] == "und"


def test_language_model_beats_word_counts_on_held_out_text(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, prose(i % 70, 100)) for i in range(140)], "doc_id long, text string")
    scored = language_model.score_documents(docs, F.col("doc_id") >= 110).toPandas()
    held_out = scored[scored["held_out"]]
    assert len(held_out) == 30 and held_out["score"].sum() > held_out["base_score"].sum()
    assert set(scored["train_tokens"]) == {110 * 101}
    assert language_model.score_documents(odd_docs, F.lit(True)).where("n_known > 0").count() == 0
    assert language_model.score_documents(no_docs, F.lit(False)).count() == 0


def test_every_previous_word_has_its_own_restaurant(spark):
    # Made up: 20,000 first words, each always followed by one of two words.
    pairs = [f"first{i} {'left' if i % 2 else 'right'}" for i in range(20_000)]
    rows = [(i, " ".join(pairs[i % 100 :: 100])) for i in range(400)]
    rows += [(400 + i, pair) for i, pair in enumerate(pairs[:200])]
    rows += [(600 + i, f"first{i} {'right' if i % 2 else 'left'}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_documents(docs, F.col("doc_id") >= 400).toPandas().set_index("doc_id")["score"]
    usual, swapped = (scored.loc[at : at + 199].to_numpy() for at in (400, 600))
    assert (usual - swapped).min() > 0.6


def test_language_model_writes_little_beside_the_text(spark):
    rng = random.Random(5)
    # Made up: few frequent and many rare words, so that most pairs occur once.
    rows = [(i, " ".join(f"word{int(1.3 ** rng.uniform(0, 45))}" for _ in range(600))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("language-model-*"))
    assert language_model.score_documents(docs, F.col("doc_id") % 7 == 2).count() == len(rows)
    (folder,) = set(root.glob("language-model-*")) - before
    assert sum(file.stat().st_size for file in folder.rglob("*.parquet")) < 1.2 * sum(len(text) for _, text in rows)


def test_language_model_in_many_buckets_equals_one(spark, odd_docs, monkeypatch):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).repartition(3)
    held_out = F.col("doc_id") % 4 == 1
    whole = language_model.score_documents(docs, held_out).toPandas().set_index("doc_id").sort_index()
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 9000)
    monkeypatch.setattr(language_model, "MERGED_PAIRS", 100)
    split = language_model.score_documents(docs, held_out).toPandas().set_index("doc_id").sort_index()
    # Seats are drawn at random, which evens out over the tokens of long texts.
    long = whole["n_tokens"] > 50
    assert long.sum() > 3 and np.allclose(split["score"][long], whole["score"][long], rtol=0.05)

    tokens = {r["doc_id"]: [*(r["text"] or "").lower().encode().split(), b""] for r in docs.collect()}
    counts = Counter(token for i, words in tokens.items() if i % 4 != 1 for token in words)
    smoothing = counts.total() + len(counts) + 1
    for i, words in tokens.items():
        for row in whole.loc[i], split.loc[i]:
            assert (row["n_tokens"], row["n_known"]) == (len(words), sum(word in counts for word in words))
            assert row["train_tokens"] == counts.total()
            assert np.isclose(row["base_score"], sum(np.log10((counts[word] + 1) / smoothing) for word in words))
