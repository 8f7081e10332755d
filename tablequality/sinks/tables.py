"""Loading a cleaned table into a database table, sized from its values.

Column types are chosen from each column's Spark type and values
(:func:`infer_sql_types`): integers ``INT`` or ``BIGINT`` by magnitude,
floating values ``FLOAT`` (4-byte), booleans ``BOOLEAN``, timestamps
``DATETIME`` and text ``VARCHAR(255)`` or ``TEXT`` by length.  The target
is either a table of the Spark catalog (the default) or, given a JDBC URL,
a table of an external database, which Spark writes with one connection
and transaction per partition.

* ``append``: create the table with the sized types if it is absent, then
  insert by column name.
* ``replace``: drop the table, recreate it with the new schema, insert.  Not
  atomic: a failure after the drop leaves the target absent or partial.
* :func:`verify_load` reads the target back and fails when it is empty.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col, is_datetime, is_float, is_integral, is_numeric, quote, value_or_null

_NAME = re.compile(r"^[A-Za-z0-9_]{1,64}$")
INT_MAX = 2147483647

# SQL column type -> Spark type used when the target is a catalog table.
_SPARK_TYPE = {
    "INT": "int",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "BOOLEAN": "boolean",
    "DATETIME": "timestamp_ntz",
    "VARCHAR(255)": "varchar(255)",
    "TEXT": "string",
}


def check_name(name: str) -> str:
    """Table and database names: 1 to 64 letters, digits or underscores."""
    if not _NAME.match(name or ""):
        raise ValueError(f"invalid table name: {name!r}")
    return name


def infer_sql_types(df: DataFrame) -> DataFrame:
    """``column_name, sql_type`` for every column, from one aggregate.

    Integers are ``BIGINT`` when the largest magnitude exceeds
    2,147,483,647 or every value is null, else ``INT`` (also with no rows);
    floating ``FLOAT``; boolean ``BOOLEAN``; datetime ``DATETIME``; anything
    else ``TEXT`` when a value is longer than 255 characters, else
    ``VARCHAR(255)``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = col(f.name)
        if is_integral(f.dataType):
            big = (c > F.lit(INT_MAX)) | (c < F.lit(-INT_MAX))
            aggs += [F.count_if(big).alias(f"big{i}"), F.count(c).alias(f"n{i}")]
        elif not (is_float(f.dataType) or is_numeric(f.dataType) or isinstance(f.dataType, T.BooleanType)
                  or is_datetime(f.dataType)):
            text = c if isinstance(f.dataType, T.StringType) else c.cast("string")
            aggs.append(F.count_if(F.char_length(text) > 255).alias(f"long{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        t = f.dataType
        if is_integral(t):
            sql = F.when(
                (F.col(f"big{i}") > 0) | ((F.col(f"n{i}") == 0) & (F.col("__rows") > 0)), F.lit("BIGINT")
            ).otherwise(F.lit("INT"))
        elif is_float(t) or is_numeric(t):
            sql = F.lit("FLOAT")
        elif isinstance(t, T.BooleanType):
            sql = F.lit("BOOLEAN")
        elif is_datetime(t):
            sql = F.lit("DATETIME")
        else:
            sql = F.when(F.col(f"long{i}") > 0, F.lit("TEXT")).otherwise(F.lit("VARCHAR(255)"))
        entries.append(F.struct(F.lit(f.name).alias("column_name"), sql.alias("sql_type")))
    return row.select(F.inline(F.array(*entries)))


@dataclass(frozen=True)
class Target:
    """Where a load goes: a catalog table ``database.table`` or, with ``url``,
    a JDBC table (``properties`` hold user, password, driver ...)."""

    table: str
    database: str | None = None
    url: str | None = None
    properties: dict | None = None

    def qualified(self) -> str:
        check_name(self.table)
        if self.database:
            return f"{quote(check_name(self.database))}.{quote(self.table)}"
        return quote(self.table)


def _exists(spark: SparkSession, target: Target) -> bool:
    return spark.catalog.tableExists(target.qualified())


def _create(spark: SparkSession, target: Target, types: list[tuple[str, str]]) -> None:
    cols = ", ".join(f"{quote(name)} {_SPARK_TYPE[sql]}" for name, sql in types)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target.qualified()} ({cols}) USING parquet")


def _conform(df: DataFrame, spark_types: dict[str, T.DataType], order: list[str]) -> DataFrame:
    """The rows in the target's column order and types; NaN stored as null."""
    src = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in order:
        if name in src:
            v = value_or_null(col(name), src[name])
            target_type = spark_types[name]
            if isinstance(target_type, (T.VarcharType, T.CharType)):
                target_type = T.StringType()
            out.append(v.cast(target_type).alias(name))
        else:
            out.append(F.lit(None).cast(spark_types[name]).alias(name))
    return df.select(*out)


def load_table(df: DataFrame, target: Target, mode: str = "append") -> None:
    """Append to or replace ``target`` with ``df`` (see the module notes)."""
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    check_name(target.table)
    spark = df.sparkSession
    types = [(r["column_name"], r["sql_type"]) for r in infer_sql_types(df).collect()]
    if target.url:
        _load_jdbc(df, target, mode, types)
        return
    if mode == "replace":
        spark.sql(f"DROP TABLE IF EXISTS {target.qualified()}")
    if not _exists(spark, target):
        _create(spark, target, types)
    table_schema = spark.table(target.qualified()).schema
    order = [f.name for f in table_schema.fields]
    spark_types = {f.name: f.dataType for f in table_schema.fields}
    unknown = [c for c in df.columns if c not in spark_types]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    _conform(df, spark_types, order).write.insertInto(target.qualified())


def _load_jdbc(df: DataFrame, target: Target, mode: str, types: list[tuple[str, str]]) -> None:
    """JDBC load: Spark creates the table with the sized types (``TEXT``
    and ``DATETIME`` columns, which Spark cannot name, are left to the dialect) and inserts by name, per partition."""
    props = dict(target.properties or {})
    col_types = ", ".join(f"{quote(n)} {t}" for n, t in types if t not in ("TEXT", "DATETIME"))
    writer = df.select(*[value_or_null(col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]).write
    if col_types:
        writer = writer.option("createTableColumnTypes", col_types)
    table = f"{target.database}.{target.table}" if target.database else target.table
    writer.jdbc(target.url, table, mode="append" if mode == "append" else "overwrite", properties=props)


def insert_replacing_partitions(rows: DataFrame, table: str) -> None:
    """Insert ``rows`` into a partitioned catalog table, replacing only the
    partitions the rows fall in (dynamic partition overwrite).  Writing the
    same partition again replaces it, which makes the write idempotent."""
    session = rows.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = session.conf.get(key)
    session.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        session.conf.set(key, previous)


def read_target(spark: SparkSession, target: Target) -> DataFrame:
    if target.url:
        table = f"{target.database}.{target.table}" if target.database else target.table
        return spark.read.jdbc(target.url, table, properties=dict(target.properties or {}))
    return spark.table(target.qualified())


class EmptyLoadError(RuntimeError):
    """Raised when a loaded target holds no rows."""


def verify_load(spark: SparkSession, target: Target) -> DataFrame:
    """One row: ``table_name, rows_loaded, columns_loaded, status``.

    ``rows_loaded`` is the whole target's row count, not the rows just
    added.  An empty target is an error, not a row.
    """
    table = read_target(spark, target)
    rows = table.count()
    if rows == 0:
        raise EmptyLoadError(f"target {target.table} holds no rows")
    schema = "table_name string, rows_loaded bigint, columns_loaded int, status string"
    return spark.createDataFrame([(target.table, rows, len(table.columns), "Success")], schema)


def read_back_as(df_schema: T.StructType, table: DataFrame) -> DataFrame:
    """A loaded table with its columns cast back to the source's types
    (so 4-byte floats read back as doubles rounded to single precision)."""
    stored = {f.name for f in table.schema.fields}
    return table.select(
        *[
            (col(f.name).cast(f.dataType) if f.name in stored else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in df_schema.fields
        ]
    )


def new_database(spark: SparkSession, location: str, prefix: str = "tq") -> str:
    """Create a new, empty catalog database stored under ``location``."""
    import uuid

    name = check_name(f"{prefix}_{uuid.uuid4().hex[:16]}")
    spark.sql(f"CREATE DATABASE {quote(name)} LOCATION '{location}'")
    return name
