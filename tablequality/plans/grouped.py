"""Quality measured per group: per store, per source file, per load day.

Each is one grouped aggregate with map-side combining, so a group holding
a large share of the rows (one store sending a tenth of all orders) is
pre-aggregated inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col, is_string, missing, normalized_row
from ..functions.text import is_blank
from ..functions.numbers import percentage
from ..operators.long import name_of


def _row_flags(df: DataFrame) -> tuple:
    miss = F.lit(0).cast("long")
    blank = F.lit(0).cast("long")
    for f in df.schema.fields:
        c = col(f.name)
        miss = miss + missing(c, f.dataType).cast("long")
        if is_string(f.dataType):
            blank = blank + is_blank(c).cast("long")
    return miss, blank


def group_quality(df: DataFrame, keys: Sequence[str], with_duplicates: bool = True) -> DataFrame:
    """Per group of ``keys``: ``num_rows, missing_cells`` (null or NaN),
    ``blank_cells``, ``completeness_score`` and, with duplicates,
    ``duplicate_rows`` and ``uniqueness_score``.  Cells count every column."""
    k = len(df.columns)
    miss, blank = _row_flags(df)
    base = df.groupBy(*[col(c) for c in keys]).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.sum(miss).cast("long").alias("missing_cells"),
        F.sum(blank).cast("long").alias("blank_cells"),
    )
    cells = F.col("num_rows") * F.lit(k)
    base = base.select(
        "*",
        percentage(cells - F.col("missing_cells") - F.col("blank_cells"), cells).alias("completeness_score"),
    )
    if not with_duplicates:
        return base
    norm = normalized_row(df)
    distinct = (
        norm.distinct()
        .groupBy(*[col(c) for c in keys])
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    joined = base.join(distinct, list(keys), "left")
    return joined.select(
        "*",
        (F.col("num_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        percentage(F.col("distinct_rows"), F.col("num_rows")).alias("uniqueness_score"),
    )


def missing_by_day(df: DataFrame, time_column: str) -> DataFrame:
    """Per calendar day of ``time_column`` and per column: ``day,
    column_name, rows, missing_count`` (null, NaN or blank),
    ``missing_percentage``; rows without a time are left out."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        cond = missing(col(f.name), f.dataType)
        if is_string(f.dataType):
            cond = cond | is_blank(col(f.name))
        aggs.append(F.count_if(cond).alias(f"m{i}"))
    per_day = df.where(col(time_column).isNotNull()).groupBy(F.to_date(col(time_column)).alias("day")).agg(*aggs)
    cells = F.array(
        *[F.struct(F.lit(i).alias("col_idx"), F.col(f"m{i}").alias("missing_count")) for i in range(len(names))]
    )
    return (
        per_day.select("day", "rows", F.inline(cells))
        .select(
            "day",
            "col_idx",
            name_of(names, F.col("col_idx")).alias("column_name"),
            "rows",
            "missing_count",
            percentage(F.col("missing_count"), F.col("rows")).alias("missing_percentage"),
        )
        .orderBy("day", "col_idx")
        .drop("col_idx")
    )
