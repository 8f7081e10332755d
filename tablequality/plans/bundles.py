"""Flattening report bundles into one long table.

A bundle holds reports of different shapes; for storage or display they
become one table ``report, item, metric, value`` with values as text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_report(name: str, df: DataFrame, key: str | None) -> DataFrame:
    metrics = [c for c in df.columns if c != key]
    item = F.col(f"`{key}`").cast("string") if key else F.lit(None).cast("string")
    cells = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("string").alias("value")) for m in metrics]
    )
    return df.select(F.lit(name).alias("report"), item.alias("item"), F.inline(cells))


def flatten_reports(reports: Mapping[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Union of every report in long form: ``report, item, metric, value``."""
    parts = [flatten_report(name, df, key) for name, (df, key) in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
