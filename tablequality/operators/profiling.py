"""Descriptive reports: size, column profiles, missing values, duplicates, previews.

Per-column reports come from one wide aggregate whose single row is turned
into one row per column with ``inline``; they never scan once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    comparable,
    is_numeric,
    is_string,
    missing,
    normalized_row,
    pos,
    positional,
    type_name,
)
from ..functions.numbers import percentage
from .long import name_of, numeric_long, values_long
from .quantiles import exact_quantiles

_FIXED_WIDTH = {
    T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4, T.DoubleType: 8,
    T.BooleanType: 1, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}


def cell_bytes(c, dtype: T.DataType):
    """Logical size of a cell: UTF-8 bytes for text and binary, the type's width otherwise."""
    if is_string(dtype) or isinstance(dtype, T.BinaryType):
        return F.coalesce(F.octet_length(c), F.lit(0))
    width = _FIXED_WIDTH.get(type(dtype))
    if width is not None:
        return F.when(c.isNotNull(), F.lit(width)).otherwise(F.lit(0))
    return F.coalesce(F.octet_length(F.to_json(F.array(c))), F.lit(0))


def overview(df: DataFrame) -> DataFrame:
    """``num_rows, num_columns, memory_usage``; the size is the data's logical
    size in MiB (2 places): text bytes plus fixed widths of other values."""
    p, names, types = positional(df)
    size = F.lit(0).cast("long")
    for i, t in enumerate(types):
        size = size + cell_bytes(pos(i), t)
    return p.agg(F.count(F.lit(1)).alias("num_rows"), F.sum(size).alias("__bytes")).select(
        "num_rows",
        F.lit(len(names)).cast("int").alias("num_columns"),
        (F.rint(F.coalesce(F.col("__bytes"), F.lit(0)) / F.lit(1024.0 * 1024.0) * 100) / 100).alias("memory_usage"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``m{i}`` = null or NaN cells of column ``i``."""
    p, names, types = positional(df)
    return p.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(missing(pos(i), t)).alias(f"m{i}") for i, t in enumerate(types)],
    )


def distinct_value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``col_idx, distinct_values``: distinct non-missing values per column.

    The table is unpivoted to (column, value as exact text) and grouped
    twice; map-side combining keeps the shuffle to distinct values.  Columns
    without values are absent.
    """
    cols = list(columns if columns is not None else df.columns)
    long = values_long(df, cols)
    return long.select("col_idx", "value").distinct().groupBy("col_idx").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )


def column_profile(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: ``column_name, data_type, num_unique_values, missing_values,
    missing_percentage``.

    Distinct values skip null and NaN and compare exactly.  With
    ``approximate`` the distinct count is a HyperLogLog++ estimate made in
    the same single pass (column ``approx_unique_values``).
    """
    names = list(df.columns)
    types = [f.dataType for f in df.schema.fields]
    if approximate:
        p, _, _ = positional(df)
        row = p.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(missing(pos(i), t)).alias(f"m{i}") for i, t in enumerate(types)],
            *[F.approx_count_distinct(comparable(pos(i), t), rsd).alias(f"d{i}") for i, t in enumerate(types)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.lit(type_name(t)).alias("data_type"),
                    F.col(f"m{i}").alias("missing_values"),
                    percentage(F.col(f"m{i}"), F.col("rows")).alias("missing_percentage"),
                    F.col(f"d{i}").cast("double").alias("approx_unique_values"),
                )
                for i, (n, t) in enumerate(zip(names, types))
            ]
        )
        return row.select(F.inline(entries))
    counts = missing_counts(df)
    base = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("col_idx"),
                        F.lit(n).alias("column_name"),
                        F.lit(type_name(t)).alias("data_type"),
                        F.col(f"m{i}").alias("missing_values"),
                        percentage(F.col(f"m{i}"), F.col("rows")).alias("missing_percentage"),
                    )
                    for i, (n, t) in enumerate(zip(names, types))
                ]
            )
        )
    )
    distinct = distinct_value_counts(df)
    return (
        base.join(F.broadcast(distinct), "col_idx", "left")
        .select(
            "column_name",
            "data_type",
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("num_unique_values"),
            "missing_values",
            "missing_percentage",
            "col_idx",
        )
        .orderBy("col_idx")
        .drop("col_idx")
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with null or NaN cells: ``column_name, missing_count,
    missing_percentage``, most missing first (ties by name)."""
    counts = missing_counts(df)
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                F.col(f"m{i}").alias("missing_count"),
                percentage(F.col(f"m{i}"), F.col("rows")).alias("missing_percentage"),
            )
            for i, n in enumerate(df.columns)
        ]
    )
    return (
        counts.select(F.inline(entries))
        .where(F.col("missing_count") > 0)
        .orderBy(F.desc("missing_count"), "column_name")
    )


def type_distribution(df: DataFrame) -> DataFrame:
    """``data_type, count`` of the table's columns, most frequent first (ties by name)."""
    spark: SparkSession = df.sparkSession
    rows = [(type_name(f.dataType),) for f in df.schema.fields]
    schema = T.StructType([T.StructField("data_type", T.StringType())])
    return (
        spark.createDataFrame(rows, schema)
        .groupBy("data_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "data_type")
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False,
                    accuracy: int = 1000) -> DataFrame:
    """Per numeric column over values neither null nor NaN: ``column_name,
    mean, median, std, min, max`` (sample deviation, unrounded).

    The median is exact (see :mod:`.quantiles`) unless ``approximate``, in
    which case it is a sketch estimate and the column is ``approx_median``.
    Columns without values give nulls.
    """
    cols = list(columns if columns is not None else numeric_columns(df))
    spark = df.sparkSession
    long = numeric_long(df, cols)
    moments = long.groupBy("col_idx").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    if approximate:
        med = long.groupBy("col_idx").agg(F.percentile_approx("value", 0.5, accuracy).cast("double").alias("median"))
    else:
        med = exact_quantiles(long, ["col_idx"], [0.5], few_groups=True).select(
            "col_idx", F.col("q")[0].alias("median")
        )
    all_cols = spark.range(len(cols)).select(F.col("id").cast("int").alias("col_idx"))
    out = (
        all_cols.join(F.broadcast(moments), "col_idx", "left")
        .join(F.broadcast(med), "col_idx", "left")
        .orderBy("col_idx")
    )
    median_name = "approx_median" if approximate else "median"
    fields = ["mean", "median", "std", "min", "max"] if not approximate else ["mean", "std", "min", "max", "median"]
    return out.select(
        name_of(cols, F.col("col_idx")).alias("column_name"),
        *[F.col(f).alias(median_name if f == "median" else f) for f in fields],
    )


def row_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``distinct_rows`` (null equals null, NaN as null).

    A single grouping on every column with map-side combining: copies of a
    row collapse inside each task, so a row repeated very often does not
    overload one reducer.
    """
    norm, _, _ = positional(normalized_row(df))
    if not norm.columns:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            "rows", F.when(F.col("rows") > 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("distinct_rows")
        )
    grouped = norm.groupBy(*norm.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return grouped.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def duplicate_stats(df: DataFrame) -> DataFrame:
    """``duplicate_count, duplicate_percentage``: copies beyond the first."""
    return row_counts(df).select(
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_count"),
        percentage(F.col("rows") - F.col("distinct_rows"), F.col("rows")).alias("duplicate_percentage"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows (1 to 50) with ``rank`` 1..n.

    Spark tables have no inherent order, so rows are ordered by
    ``order_by`` (nulls last) and then by every other column, which makes
    the choice repeatable; rows still tied are identical copies.  The plan
    is a distributed top-k (each task keeps its best ``n``).
    """
    if not 1 <= n <= 50:
        raise ValueError("n must be between 1 and 50")
    first = list(order_by or [])
    rest = [c for c in df.columns if c not in first]
    p, names, _ = positional(df)
    idx = {name: i for i, name in enumerate(names)}
    keys = [pos(idx[c]).asc_nulls_last() for c in first + rest]
    top = p.orderBy(*keys).limit(n)
    from pyspark.sql import Window

    ranked = top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"), *p.columns)
    return ranked.toDF("rank", *names)


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``min(n, rows)`` rows without replacement.

    Each row gets a seeded 64-bit hash of its content; the ``n`` smallest
    hashes win.  The choice depends only on the data and the seed, not on
    partitioning, and the plan is a distributed top-k.
    """
    p, names, _ = positional(df)
    h = F.xxhash64(F.lit(seed), *[F.to_json(F.struct(*[pos(i) for i in range(len(names))]))])
    keys = [h] + [pos(i).asc_nulls_last() for i in range(len(names))]
    return p.orderBy(*keys).limit(n).toDF(*names)
