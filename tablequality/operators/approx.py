"""One-pass estimates: distinct rows, frequent values.

These trade exactness for a single scan with bounded memory per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import comparable, pos, positional
from .long import values_long


def approx_distinct_rows(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``rows`` (exact) and ``approx_distinct_rows`` (HyperLogLog++).

    Rows compare on every column with null equal to null and NaN as null.
    Each cell is hashed together with a null flag, so rows differing only
    in which column is null stay apart.
    """
    p, _, types = positional(df)
    parts = []
    for i, t in enumerate(types):
        v = comparable(pos(i), t)
        parts += [v.isNull(), v]
    key = F.struct(*parts) if parts else F.lit(1)
    return p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_distinct_rows"),
    )


def approx_uniqueness(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``rows, approx_distinct_rows, approx_uniqueness_score`` (0 with no rows)."""
    est = approx_distinct_rows(df, rsd)
    return est.select(
        "rows",
        "approx_distinct_rows",
        F.coalesce(F.try_divide(F.col("approx_distinct_rows"), F.col("rows").cast("double")) * 100, F.lit(0.0)).alias(
            "approx_uniqueness_score"
        ),
    )


def _frequent_in_partition(counters: int):
    """Misra-Gries summary of one partition: at most ``counters`` values, each
    count under-estimated by at most (partition rows) / (counters + 1)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["value"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                ordered = summary.sort_values(ascending=False)
                cut = int(ordered.iloc[counters])
                summary = ordered.iloc[:counters] - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({"value": summary.index.astype(object), "count": summary.values.astype("int64")})

    return run


def approx_top_values(df: DataFrame, column: str, k: int = 20, counters: int = 2000) -> DataFrame:
    """Estimated ``k`` most frequent non-null values of a column in one pass:
    ``value, estimated_count``.

    Each task keeps a Misra-Gries summary of at most ``counters`` values;
    summaries are summed, so every estimate is at most ``n / (counters + 1)`` below the true count and no
    task ever holds more than ``counters`` values of its own.
    """
    values = values_long(df, [column]).select("value")
    partial = values.mapInPandas(_frequent_in_partition(counters), "value string, count long")
    summed = partial.groupBy("value").agg(F.sum("count").alias("count"))
    return summed.orderBy(F.desc("count"), "value").limit(k).select(
        "value", F.col("count").cast("double").alias("estimated_count")
    )
