"""Restartable loads: append a table to a database target once per load unit.

A load unit is, for example, the source file rows came from.  A ledger
table records the life of every unit:

1. *claimed* - the unit was assigned to a load id (one id per run);
2. its rows are written into the target's partition ``load_id`` with
   dynamic partition overwrite, so writing the same load id again replaces
   that partition instead of adding rows twice;
3. *committed* - the rows are in, with the unit's quality scores.

A run first replays claims that never committed (a crash between steps 1
and 3) into their original load id, then claims every unit not in the
ledger under a new load id.  A run stopped at any point and run again
therefore loads every unit exactly once, and the target has one partition
per run rather than one per unit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import quote
from ..sinks.tables import Target, _SPARK_TYPE, _conform, infer_sql_types, insert_replacing_partitions
from .grouped import group_quality

LOAD_ID = "load_id"


def _ensure_tables(spark: SparkSession, target: Target, ledger: Target, df: DataFrame, unit: str) -> None:
    types = [(r["column_name"], r["sql_type"]) for r in infer_sql_types(df).collect()]
    cols = ", ".join(f"{quote(n)} {_SPARK_TYPE[t]}" for n, t in types)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target.qualified()} ({cols}, {LOAD_ID} string) "
        f"USING parquet PARTITIONED BY ({LOAD_ID})"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {ledger.qualified()} (unit string, {LOAD_ID} string, status string, "
        "num_rows bigint, completeness_score double, uniqueness_score double, recorded_at timestamp) USING parquet"
    )


def _write(df: DataFrame, unit: str, units: DataFrame, load_id: str, target: Target) -> None:
    spark = df.sparkSession
    rows = df.join(units.select(F.col("unit").alias(unit)), unit, "left_semi").withColumn(LOAD_ID, F.lit(load_id))
    schema = spark.table(target.qualified()).schema
    insert_replacing_partitions(
        _conform(rows, {f.name: f.dataType for f in schema.fields}, [f.name for f in schema.fields]),
        target.qualified(),
    )


def _commit(df: DataFrame, unit: str, units: DataFrame, load_id: str, ledger: Target) -> None:
    mine = df.join(units.select(F.col("unit").alias(unit)), unit, "left_semi")
    scores = group_quality(mine, [unit]).select(
        F.col(unit).cast("string").alias("unit"),
        F.lit(load_id).alias(LOAD_ID),
        F.lit("committed").alias("status"),
        "num_rows",
        "completeness_score",
        "uniqueness_score",
        F.current_timestamp().alias("recorded_at"),
    )
    scores.write.insertInto(ledger.qualified())


def load_by_unit(df: DataFrame, unit: str, target: Target, ledger: Target) -> DataFrame:
    """Load ``df`` into ``target`` once per distinct ``unit`` value (see the
    module notes); returns the ledger's committed rows."""
    spark = df.sparkSession
    _ensure_tables(spark, target, ledger, df, unit)
    log = spark.table(ledger.qualified())
    status = log.groupBy("unit", LOAD_ID).agg(F.max(F.col("status") == "committed").alias("done"))
    # Claims that never committed: rewrite their load id, then commit them.
    unfinished = [r[LOAD_ID] for r in status.where(~F.col("done")).select(LOAD_ID).distinct().collect()]
    for load_id in unfinished:
        claimed = status.where(F.col(LOAD_ID) == load_id)
        # Writing replaces the whole partition, so units that did commit are written again too.
        _write(df, unit, claimed.select("unit"), load_id, target)
        _commit(df, unit, claimed.where(~F.col("done")).select("unit"), load_id, ledger)
    # New units: claim under a new load id, write, commit.
    known = spark.table(ledger.qualified()).select(F.col("unit").alias(unit)).distinct()
    fresh = df.select(F.col(unit).cast("string").alias("unit")).distinct().join(
        known.select(F.col(unit).cast("string").alias("unit")), "unit", "left_anti"
    )
    load_id = uuid.uuid4().hex
    claims = fresh.select(
        "unit",
        F.lit(load_id).alias(LOAD_ID),
        F.lit("claimed").alias("status"),
        F.lit(None).cast("long").alias("num_rows"),
        F.lit(None).cast("double").alias("completeness_score"),
        F.lit(None).cast("double").alias("uniqueness_score"),
        F.current_timestamp().alias("recorded_at"),
    )
    claims.write.insertInto(ledger.qualified())
    claimed = spark.table(ledger.qualified()).where(F.col(LOAD_ID) == load_id).select("unit")
    _write(df, unit, claimed, load_id, target)
    _commit(df, unit, claimed, load_id, ledger)
    return spark.table(ledger.qualified()).where(F.col("status") == "committed")
