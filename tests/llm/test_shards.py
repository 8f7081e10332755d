"""Rendezvous sharding: stable, balanced by weight, and numbered without gaps."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablequality.llm import shards


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    weights = [1.0, 1.0, 2.0, 4.0]
    placed = {r["doc_id"]: (r["shard"], r["grown_shard"]) for r in shards.assign_shards(rows, weights, added_weight=2.0).collect()}
    grown = {r["doc_id"]: r["shard"] for r in shards.assign_shards(rows, [*weights, 2.0]).collect()}
    assert {i: new for i, (_, new) in placed.items()} == grown
    assert all(new in (old, 4) for old, new in placed.values())
    counts = Counter(old for old, _ in placed.values())
    assert all(abs(counts[shard] / 20_000 - weight / 8) < 0.02 for shard, weight in enumerate(weights))
    assert abs(sum(new == 4 for _, new in placed.values()) / 20_000 - 0.2) < 0.02


def test_slots_have_no_gaps_however_often_a_key_repeats(spark):
    ids = F.when(F.col("id") % 3 > 0, F.col("id") % 40)
    rows = spark.range(0, 3_000, 1, 7).select(ids.alias("doc_id"), F.lit("old").alias("slot"), F.lit(9).alias("shard"))
    found = shards.number_slots(shards.assign_shards(rows, [1.0] * 5)).toPandas()
    assert len(found) == 3_000 and found.groupby("doc_id", dropna=False)["shard"].nunique().max() == 1
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert shards.number_slots(shards.assign_shards(rows.limit(0), [1.0])).count() == 0


def test_shards_are_written_as_folders(spark, tmp_dir):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(None, None)], "doc_id int, text string")
    shards.write_shards(rows, f"{tmp_dir}/out", [1.0, 1.0])
    wanted = shards.assign_shards(rows.withColumn("doc_id", F.col("doc_id").cast("long")), [1.0, 1.0]).drop("grown_shard")
    key = lambda row: (row["doc_id"] or -1, row["text"] or "", row["shard"])
    assert sorted(map(key, spark.read.parquet(f"{tmp_dir}/out").collect())) == sorted(map(key, wanted.collect()))


def test_shards_need_weight(spark):
    with pytest.raises(ValueError, match="positive"):
        shards.assign_shards(spark.range(1), [1.0, 0.0], "id")
