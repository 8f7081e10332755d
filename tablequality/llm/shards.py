"""Rendezvous sharding: each record goes to the shard that its key scores highest.

Every shard draws a score for every key from a hash of both; a heavier shard
draws higher scores.  The highest score wins, so a record's shard depends on
its key and the shards alone.  A new shard can only win records for itself:
no record moves between two old shards.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.session import ensure_checkpoint_dir


def shard_score(key: Column, shard: Column, weight: Column) -> Column:
    """``-weight / ln(u)``, where u in (0, 1) comes from the top 53 bits of a hash of key and shard."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
    return -weight / F.log(uniform)


def assign_shards(
    rows: DataFrame, weights: Sequence[float], key_column: str = "doc_id", added_weight: float = 1.0
) -> DataFrame:
    """Add ``shard`` (0 to ``len(weights) - 1``) and ``grown_shard`` to every row, without a shuffle.

    A shard gets rows in proportion to its weight, which must be positive.
    ``grown_shard`` is the row's shard once there is one more, of
    ``added_weight``.  Keys are hashed as text, so a key column may change
    from ``int`` to ``long``.  Rows with one key share a shard, and so do all
    rows with a null key.  Existing columns of the new names are replaced, and
    an empty table stays empty.
    """
    if not weights or min(*weights, added_weight) <= 0:
        raise ValueError("every shard needs a positive weight")
    key, count = F.col(f"`{key_column}`").cast("string"), len(weights)
    numbered = F.transform(
        F.array(*[F.lit(float(weight)) for weight in weights]),
        lambda weight, shard: F.struct(shard_score(key, shard, weight).alias("score"), (-shard).alias("shard")),
    )
    added = shard_score(key, F.lit(count), F.lit(float(added_weight)))
    best = rows.withColumn("_best", F.array_max(numbered))
    shard = -F.col("_best.shard")
    grown = F.when(added > F.col("_best.score"), F.lit(count)).otherwise(shard)
    return best.withColumns({"shard": shard, "grown_shard": grown}).drop("_best")


def number_slots(rows: DataFrame, order_column: str = "doc_id") -> DataFrame:
    """Add ``slot``, which counts the rows of each ``shard`` from 0 without gaps.

    Slots follow the partitions of ``rows``, and ``order_column`` within them.
    Each task numbers one shard's rows of one partition, starting where the
    partitions before it end; so no task holds a whole shard, however many
    rows share a key.  Rows are written to the checkpoint folder once: pass
    only the columns that the result needs.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(f"`{order_column}`"))
    return (
        dealt.join(starts, ["shard", "_part"])
        .withColumn("slot", F.col("_start") + place - 1)
        .select(*[F.col(f"`{name}`") for name in rows.columns if name != "slot"], "slot")
    )


def write_shards(rows: DataFrame, folder: str, weights: Sequence[float], key_column: str = "doc_id") -> None:
    """Write every shard as its own Parquet folder ``shard=<n>``; a row's slot in later runs does not matter."""
    assign_shards(rows, weights, key_column).drop("grown_shard").write.partitionBy("shard").parquet(folder)
