"""Column profiles of a table that grows by whole source files.

Every source file is profiled once.  Its counts, extremes and sketches are one
row of a stored table, and rows of any number of files merge into the profile of
all of them, so a run reads the rows of new files only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import comparable, is_numeric, missing, pos, positional, type_name, value_or_null

#: Sizes of the sketches: distinct counts are mostly within 1 % and ranks within 0.5 %.
DISTINCT_LOG_SIZE, QUANTILE_SIZE = 14, 800


def file_profiles(df: DataFrame, file_column: str) -> DataFrame:
    """One row per source file: ``file``, ``rows`` and, for column ``i``, its count of
    values ``n{i}`` and a sketch of distinct values ``d{i}``; for numbers also
    ``low{i}, high{i}, sum{i}`` and a quantile sketch ``q{i}``."""
    table, names, types = positional(df)
    figures = [F.count(F.lit(1)).alias("rows")]
    for i, kind in enumerate(types):
        present = ~missing(pos(i), kind)
        figures += [
            F.count_if(present).alias(f"n{i}"),
            F.hll_sketch_agg(F.when(present, F.xxhash64(comparable(pos(i), kind))), DISTINCT_LOG_SIZE).alias(f"d{i}"),
        ]
        if is_numeric(kind):
            value = value_or_null(pos(i), kind).cast("double")
            figures += [F.min(value).alias(f"low{i}"), F.max(value).alias(f"high{i}"), F.sum(value).alias(f"sum{i}")]
            figures.append(F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias(f"q{i}"))
    return table.groupBy(pos(names.index(file_column)).alias("file")).agg(*figures)


def add_new_files(df: DataFrame, file_column: str, store: str) -> None:
    """Profile the files of ``df`` that ``store`` does not hold yet, and add them.

    ``store`` is a folder on shared storage.  Rows without a file name count as
    one more file.  A stopped run leaves whole rows or none, so the next one goes
    on with the files that are missing.
    """
    spark = df.sparkSession
    spark.createDataFrame([], file_profiles(df, file_column).schema).write.mode("ignore").parquet(store)
    known = spark.read.parquet(store).select(F.col("file").alias("__known"))
    new = df.join(known, df[f"`{file_column}`"].eqNullSafe(F.col("__known")), "left_anti")
    file_profiles(new, file_column).write.mode("append").parquet(store)


def merged_profile(df: DataFrame, store: str) -> DataFrame:
    """The profile of all stored files, one row for each column of ``df``, of which only the schema is read.

    Returns ``column_name, data_type, num_values, missing_values,
    approx_unique_values`` and, for numeric columns with values, ``min_value,
    max_value, mean`` and ``approx_median``.
    """
    # Two runs at the same time may both have added a file.
    files = df.sparkSession.read.parquet(store).dropDuplicates(["file"])
    merged, columns = [F.sum("rows").alias("rows")], []
    for i, field in enumerate(df.schema.fields):
        merged += [F.sum(f"n{i}").alias(f"n{i}"), F.hll_union_agg(f"d{i}").alias(f"d{i}")]
        count, numeric = F.coalesce(f"n{i}", F.lit(0)), is_numeric(field.dataType)
        if numeric:
            merged += [F.min(f"low{i}").alias(f"low{i}"), F.max(f"high{i}").alias(f"high{i}"), F.sum(f"sum{i}").alias(f"sum{i}")]
            merged.append(F.kll_merge_agg_double(f"q{i}", QUANTILE_SIZE).alias(f"q{i}"))

        def number(value: Column, known: Column = count, numeric: bool = numeric) -> Column:
            return F.when(known > 0, value) if numeric else F.lit(None).cast("double")

        columns.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(type_name(field.dataType)).alias("data_type"),
                count.alias("num_values"),
                (F.coalesce("rows", F.lit(0)) - count).alias("missing_values"),
                F.when(count > 0, F.hll_sketch_estimate(f"d{i}").cast("double")).otherwise(0.0).alias("approx_unique_values"),
                number(F.col(f"low{i}")).alias("min_value"),
                number(F.col(f"high{i}")).alias("max_value"),
                number(F.col(f"sum{i}") / count).alias("mean"),
                number(F.kll_sketch_get_quantile_double(f"q{i}", F.lit(0.5))).alias("approx_median"),
            )
        )
    return files.agg(*merged).select(F.inline(F.array(*columns)))


def grown_profile(df: DataFrame, file_column: str, store: str) -> DataFrame:
    """Add the new files of ``df`` to ``store`` and return the profile of all files so far.

    Merging quantile sketches is random within their error, so each profile is
    written once and a run without new files returns the same numbers.
    """
    spark, files = df.sparkSession, f"{store}/files"
    add_new_files(df, file_column, files)
    merged = merged_profile(df, files)
    profile = f"{store}/profile-{spark.read.parquet(files).select('file').distinct().count()}"
    spark.createDataFrame([], merged.schema).write.mode("ignore").parquet(profile)
    if spark.read.parquet(profile).isEmpty():
        merged.write.mode("append").parquet(profile)
    return spark.read.parquet(profile)
