"""Jobs over device telemetry (``sensor_readings``).

One row per received message; re-sent messages repeat a whole row, one
device sends a large share of all messages, temperatures carry NaN and
stuck values, some messages arrive days late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import percentage, r2
from ..operators import explore, quality
from ..operators.long import name_of, numeric_long
from ..operators.quantiles import approx_quantiles
from ..plans import pipeline
from ..sinks.tables import Target, load_table, new_database, read_back_as, read_target, verify_load
from ..session import new_run_dir
from ..sources.tables import read_table

TABLE = "sensor_readings"
MEASURES = ["temperature_c", "humidity_pct", "battery_v"]


def sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, deviation, extremes and quartiles of temperatures."""
    return explore.distribution_summary(sensors(spark, data_dir), "temperature_c")


def measure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of temperature, humidity and battery voltage."""
    return explore.box_stats(sensors(spark, data_dir), MEASURES).drop("n")


def device_temperature_box_stats_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device temperature box statistics from estimated quartiles."""
    out = explore.box_stats(sensors(spark, data_dir), ["temperature_c"], by=["device_id"], approximate=True)
    return out.drop("column_name")


def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outliers of every numeric column (keys included)."""
    return quality.iqr_outliers(sensors(spark, data_dir))


def sensor_outliers_estimated(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """IQR outliers from estimated quartiles; counts exact for those quartiles."""
    df = sensors(spark, data_dir)
    cols = [f.name for f in df.schema.fields if quality.is_numeric(f.dataType)]
    long = numeric_long(df, cols)
    q = approx_quantiles(long, ["col_idx"], [0.25, 0.75], accuracy=accuracy).select(
        "col_idx", F.col("n").alias("checked_values"), F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", (F.col("q1") - 1.5 * iqr).alias("lf"), (F.col("q3") + 1.5 * iqr).alias("uf"))
    v = F.col("value")
    counts = long.join(F.broadcast(fences), "col_idx").groupBy("col_idx", "checked_values", "q1", "q3").agg(
        F.count_if((v < F.col("lf")) | (v > F.col("uf"))).alias("outlier_count")
    )
    return counts.select(
        "col_idx",
        name_of(cols, F.col("col_idx")).alias("column_name"),
        "checked_values",
        "q1",
        "q3",
        F.col("outlier_count").cast("long").alias("outlier_count"),
    ).orderBy("col_idx").drop("col_idx")


def device_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature outliers per device with exact per-device quartiles.

    Quartiles come from the bracketed exact method, so the device sending
    most messages is never collected into one task.
    """
    df = sensors(spark, data_dir)
    long, fences = quality.outlier_fences(df, ["temperature_c"], keep=["device_id"])
    v = F.col("value")
    out = long.join(fences.select("device_id", "col_idx", "lower_fence", "upper_fence"), ["device_id", "col_idx"]) \
        .groupBy("device_id").agg(
            F.count(F.lit(1)).alias("checked_values"),
            F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outlier_count"),
        )
    pct = percentage(F.col("outlier_count"), F.col("checked_values"), empty=100.0)
    return out.select(
        "device_id", "checked_values", "outlier_count", pct.alias("outlier_percentage"),
        r2(F.lit(100.0) - pct).alias("valid_percentage"),
    ).orderBy("device_id")


def sensors_clean_replace_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings and replace a table with them; verify and summarize."""
    cleaned = pipeline.structural_clean(sensors(spark, data_dir))
    run = new_run_dir(spark, "load-replace")
    target = Target(table="sensor_clean", database=new_database(spark, run + "/db"))
    load_table(cleaned, target, "replace")
    return verify_load(spark, target)


def replace_survey_with_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load survey rows into a table, then replace it with the readings; the
    target's rows read back with the readings' column types."""
    run = new_run_dir(spark, "replace-table")
    target = Target(table="misc_target", database=new_database(spark, run + "/db"))
    load_table(read_table(spark, data_dir, "survey_responses"), target, "append")
    df = sensors(spark, data_dir)
    load_table(df, target, "replace")
    return read_back_as(df.schema, read_target(spark, target))
