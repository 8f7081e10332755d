"""Structured Streaming versions of cleaning, counting, scoring and loading.

Every function takes a streaming DataFrame (any file, Kafka or table
source), starts the queries with a checkpoint folder and returns them; a
restart with the same checkpoint resumes after the last committed batch, so
rows are neither lost nor counted twice.  Results land in folders (or a
catalog table) that batch readers query with the ``read_*`` functions.

* :func:`clean_stream`: whole-stream deduplication (state keeps every
  distinct row, so a copy arriving months later is still dropped), empty
  rows dropped, text trimmed; appended to a Parquet folder exactly once.
* :func:`daily_counts_stream`: rows per calendar day, late rows included;
  the state holds one count per day.
* :func:`quality_scores_stream`: running completeness and uniqueness.
* :func:`sensor_quality_stream`: per device and day messages, distinct
  readings, missing temperatures and impossible humidities; late and
  duplicate messages are told apart by the ids of all readings so far.
* :func:`append_stream`: load into a database table; each micro-batch
  lands in its own partition and rewriting a batch replaces it.

Large deduplication state belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which
:func:`use_disk_state_store` sets when the session has no choice yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import col, is_integral, is_string, missing, normalized_row
from ..functions.numbers import percentage
from ..functions.text import is_blank
from ..operators.cleaning import drop_duplicate_rows, drop_empty_rows, trim_text
from ..sinks.tables import Target, _SPARK_TYPE, _conform, infer_sql_types, insert_replacing_partitions, read_target
from ..functions.columns import quote

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    checkpoint folder) unless the session already chose a provider."""
    current = spark.conf.get(STATE_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_KEY, ROCKSDB)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _overwrite(path: str):
    """foreachBatch writer replacing ``path`` with the batch (complete-mode results)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def clean_stream(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Structural cleaning of a stream; the cleaned rows are appended to ``sink``."""
    cleaned = trim_text(drop_empty_rows(drop_duplicate_rows(stream)))
    writer = cleaned.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, once)


def read_cleaned(spark: SparkSession, sink: str) -> DataFrame:
    """The committed output of :func:`clean_stream` (the sink's log names its files)."""
    return spark.read.parquet(sink)


def daily_counts_stream(stream: DataFrame, column: str, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Rows per calendar day of ``column`` (nulls ignored), kept up to date in ``sink``."""
    counts = (
        stream.where(col(column).isNotNull())
        .groupBy(F.to_date(col(column)).alias("day"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _start(writer, checkpoint, once)


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).orderBy("day")


def quality_scores_stream(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Running completeness and uniqueness of everything seen.

    Two queries share the source: cell totals, and the count of distinct
    rows (whole-stream deduplication, then a count).
    """
    miss = F.lit(0).cast("long")
    blank = F.lit(0).cast("long")
    for f in stream.schema.fields:
        miss = miss + missing(col(f.name), f.dataType).cast("long")
        if is_string(f.dataType):
            blank = blank + is_blank(col(f.name)).cast("long")
    totals = stream.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(miss).cast("long").alias("missing_cells"),
        F.sum(blank).cast("long").alias("blank_cells"),
    )
    distinct = normalized_row(stream).dropDuplicates().agg(F.count(F.lit(1)).alias("distinct_rows"))
    q1 = _start(totals.writeStream.outputMode("complete").foreachBatch(_overwrite(sink + "/totals")),
                checkpoint + "/totals", once)
    q2 = _start(distinct.writeStream.outputMode("complete").foreachBatch(_overwrite(sink + "/distinct")),
                checkpoint + "/distinct", once)
    return [q1, q2]


def read_quality_scores(spark: SparkSession, sink: str, num_columns: int) -> DataFrame:
    """``rows, completeness_score, uniqueness_score`` from :func:`quality_scores_stream`."""
    from ..operators.rows import merge_rows

    both = merge_rows(spark.read.parquet(sink + "/totals"), spark.read.parquet(sink + "/distinct"))
    cells = F.col("rows") * F.lit(num_columns)
    return both.select(
        "rows",
        percentage(cells - F.col("missing_cells") - F.col("blank_cells"), cells).alias("completeness_score"),
        percentage(F.col("distinct_rows"), F.col("rows")).alias("uniqueness_score"),
    )


def sensor_quality_stream(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    once: bool = True,
) -> list[StreamingQuery]:
    """Per ``device_id`` and reading day: messages, distinct readings,
    missing temperatures, humidities outside 0..100.

    However late a message arrives, it counts to its reading day; so the ids of
    all readings stay in the state store.
    """
    day = F.to_date("reading_ts").alias("day")
    t = stream.schema["temperature_c"].dataType
    hum = F.col("humidity_pct")
    counts = stream.groupBy("device_id", day).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(missing(F.col("temperature_c"), t)).alias("missing_temperature"),
        F.count_if(hum.isNotNull() & ~F.isnan(hum) & ((hum < 0) | (hum > 100))).alias("humidity_out_of_range"),
    )
    readings = (
        stream.where(F.col("reading_id").isNotNull())
        .select("device_id", day, "reading_id")
        .dropDuplicates()
        .groupBy("device_id", "day")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    q1 = _start(counts.writeStream.outputMode("complete").foreachBatch(_overwrite(sink + "/counts")),
                checkpoint + "/counts", once)
    q2 = _start(readings.writeStream.outputMode("complete").foreachBatch(_overwrite(sink + "/readings")),
                checkpoint + "/readings", once)
    return [q1, q2]


def read_sensor_quality(spark: SparkSession, sink: str) -> DataFrame:
    counts = spark.read.parquet(sink + "/counts")
    readings = spark.read.parquet(sink + "/readings")
    return counts.join(readings, ["device_id", "day"], "left").select(
        "device_id", "day", "messages", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "missing_temperature", "humidity_out_of_range",
    ).orderBy("device_id", "day")


BATCH_COLUMN = "load_batch"


def _widest_type(dtype: T.DataType) -> str:
    return "bigint" if is_integral(dtype) else "double" if isinstance(dtype, (T.FloatType, T.DoubleType)) else dtype.simpleString()


def _create_target(spark: SparkSession, target: Target, sizing: DataFrame | None, schema: T.StructType) -> None:
    """Create the target with types sized to ``sizing``, or wide enough for any later batch without it."""
    if sizing is not None:
        types = [(r["column_name"], _SPARK_TYPE[r["sql_type"]]) for r in infer_sql_types(sizing).collect()]
    else:
        types = [(f.name, _widest_type(f.dataType)) for f in schema.fields]
    cols = ", ".join(f"{quote(n)} {t}" for n, t in types)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target.qualified()} ({cols}, {BATCH_COLUMN} string) "
        f"USING parquet PARTITIONED BY ({BATCH_COLUMN})"
    )


def append_stream(
    stream: DataFrame,
    target: Target,
    checkpoint: str,
    sizing: DataFrame | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Append a stream to a catalog table created with sized column types.

    The table is created before the first batch from ``sizing`` (a batch
    DataFrame with the same columns, for example what is already known of
    the source), or else with the widest type of each kind.  Each micro-batch
    is written into a partition named by the stream's checkpoint and the batch
    id with dynamic partition overwrite, so a batch replayed after a crash
    replaces itself, and streams with different checkpoints add to each other.
    """
    spark = stream.sparkSession
    _create_target(spark, target, sizing, stream.schema)
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        schema = spark.table(target.qualified()).schema
        types = {f.name: f.dataType for f in schema.fields}
        rows = _conform(batch.withColumn(BATCH_COLUMN, F.lit(f"{stream_id}-{batch_id}")), types,
                        [f.name for f in schema.fields])
        insert_replacing_partitions(rows, target.qualified())

    writer = stream.writeStream.foreachBatch(write)
    return _start(writer, checkpoint, once)


def read_appended(spark: SparkSession, target: Target, columns: Sequence[str]) -> DataFrame:
    """The rows loaded by :func:`append_stream`, without the batch column."""
    return read_target(spark, target).select(*[col(c) for c in columns])
