"""What each stage of the corpus pipeline does to small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
ENGLISH = "the weather with other things that were under this thick cloth".split()
GERMAN = "schön und nicht über das wetter zwischen zwei grünen häusern".split()


def prose(seed: int, words: list[str], n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "er", "ing", "s", "e"]) * rng.randrange(3) for _ in range(n))


def docs(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, text, lang, "web", len(text or ""), 0.5) for i, text, lang in texts], SCHEMA)


@pytest.fixture(scope="module")
def clean_texts():
    return [(i, prose(i, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(40)]


def kept(frame) -> list[int]:
    assert frame.columns == corpus_pipeline.COLUMNS
    return sorted(row["doc_id"] for row in frame.select("doc_id").collect())


def test_languages_come_from_the_text(spark, clean_texts):
    odd = [(100, prose(100, GERMAN), "en"), (101, prose(101, ENGLISH), None), (102, "12 + 34", "en"), (103, None, "de")]
    found = corpus_pipeline.identify_language(spark, docs(spark, clean_texts + odd), "")
    assert kept(found) == [*range(40), 100, 101]
    assert {r["doc_id"]: r["lang"] for r in found.where("doc_id >= 100").collect()} == {100: "de", 101: "en"}
    unlabelled = docs(spark, [(i, text, None) for i, text, _ in clean_texts])
    assert kept(corpus_pipeline.identify_language(spark, unlabelled, "")) == [*range(40)]


@pytest.mark.parametrize(
    ("stage", "function"), [("identify_language", "guess("), ("remove_repeated_passages", "_cut_texts(")]
)
def test_filters_do_not_repeat_python_work(spark, clean_texts, stage, function):
    found = getattr(corpus_pipeline, stage)(spark, docs(spark, clean_texts), "")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(f"ArrowEvalPython [{function}") == 1


def test_short_and_repetitive_texts_go(spark, clean_texts):
    bad = [(100, "too short", "en"), (101, "again and again " * 40, "en"), (102, None, "en")]
    assert kept(corpus_pipeline.apply_quality_rules(spark, docs(spark, clean_texts + bad), "")) == [*range(40)]


def test_one_document_of_a_group_stays(spark, clean_texts):
    copies = [(100 + i, clean_texts[3][1], "de") for i in range(5)]
    rows = docs(spark, clean_texts + copies + [clean_texts[7]] * 2)  # the last is one row given three times
    assert kept(corpus_pipeline.drop_near_duplicates(spark, rows, "")) == [*range(40)]


def test_shared_passages_stay_once(spark, clean_texts):
    shared = prose(99, ENGLISH, 60)
    texts = [*clean_texts, (100, f"first {shared} end", "en"), (101, f"other start {shared} and end", "en"), (102, f"t {shared}"[2:], "en")]
    found = corpus_pipeline.remove_repeated_passages(spark, docs(spark, texts), "")
    assert kept(found) == [*range(40), 100, 101]
    left = {r["doc_id"]: r for r in found.where("doc_id >= 100").collect()}
    assert shared in left[100]["text"] and shared not in left[101]["text"]
    assert left[101]["n_chars"] == len(left[101]["text"])


def test_all_stages_run_on_repeated_rows_and_on_none(spark, clean_texts, tmp_dir):
    docs(spark, clean_texts + clean_texts[:9] * 2).write.parquet(f"{tmp_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, tmp_dir)
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("doc_tokens"))
    assert pieces.count() == 40 and pieces.where("n != doc_tokens").count() == 0
    docs(spark, clean_texts).limit(0).write.parquet(f"{tmp_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_dir}/none").count() == 0
