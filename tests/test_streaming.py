"""Streaming jobs on files written here, including a stop and restart."""

import os

from pyspark.sql import functions as F

from tablequality.plans import pipeline
from tablequality.sinks.tables import Target, new_database
from tablequality.streaming import jobs

SCHEMA = "id bigint, s string, x double, t timestamp_ntz"
# Made-up rows: copies, a padded copy, an all-null row, NaN.
ROWS = [
    (1, "a", 1.0, "2024-01-01 10:00:00"),
    (1, "a", 1.0, "2024-01-01 10:00:00"),
    (2, " b ", float("nan"), "2024-01-02 11:00:00"),
    (2, "b", None, "2024-01-02 11:00:00"),
    (None, None, None, None),
    (3, " ", 3.0, "2024-01-01 12:00:00"),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, s string, x double, t string").select(
        "id", "s", "x", F.col("t").cast("timestamp_ntz").alias("t")
    )


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_clean_stream_survives_restart(spark, tmp_dir):
    src, sink, ckpt = (os.path.join(tmp_dir, n) for n in ("src", "sink", "ckpt"))
    _frame(spark, ROWS[:3]).coalesce(1).write.parquet(os.path.join(src, "part=1"))
    jobs.clean_stream(_stream(spark, src + "/*"), sink, ckpt).awaitTermination()
    # A later file repeats an early row; the restarted query still drops it.
    _frame(spark, ROWS[3:] + ROWS[:1]).coalesce(1).write.parquet(os.path.join(src, "part=2"))
    jobs.clean_stream(_stream(spark, src + "/*"), sink, ckpt).awaitTermination()
    got = jobs.read_cleaned(spark, sink)
    batch = pipeline.structural_clean_plan(_frame(spark, ROWS), normalize_names=False)
    # As text, since NaN does not equal itself.
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(str(tuple(r)) for r in batch.collect())


def test_daily_counts_and_scores_stream(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    _frame(spark, ROWS).repartition(3).write.parquet(src)
    jobs.daily_counts_stream(_stream(spark, src), "t", tmp_dir + "/days", tmp_dir + "/c1").awaitTermination()
    days = {r["day"].isoformat(): r["record_count"] for r in jobs.read_daily_counts(spark, tmp_dir + "/days").collect()}
    assert days == {"2024-01-01": 3, "2024-01-02": 2}
    for q in jobs.quality_scores_stream(_stream(spark, src), tmp_dir + "/scores", tmp_dir + "/c2"):
        q.awaitTermination()
    row = jobs.read_quality_scores(spark, tmp_dir + "/scores", 4).collect()[0]
    static = _frame(spark, ROWS)
    from tablequality.operators import quality

    assert row["completeness_score"] == quality.completeness_score(static).collect()[0][0]
    assert row["uniqueness_score"] == quality.uniqueness_score(static).collect()[0][0]


def test_append_stream_is_idempotent(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    _frame(spark, ROWS[:2]).coalesce(1).write.parquet(os.path.join(src, "part=1"))
    target = Target("stream_target", new_database(spark, os.path.join(tmp_dir, "db")))
    static = _frame(spark, ROWS)
    jobs.append_stream(_stream(spark, src + "/*"), target, tmp_dir + "/ckpt", sizing=static).awaitTermination()
    _frame(spark, ROWS[2:]).coalesce(1).write.parquet(os.path.join(src, "part=2"))
    jobs.append_stream(_stream(spark, src + "/*"), target, tmp_dir + "/ckpt", sizing=static).awaitTermination()
    got = jobs.read_appended(spark, target, static.columns)
    assert got.count() == len(ROWS)
