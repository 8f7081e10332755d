"""Long (unpivoted) views of a table, one row per cell.

Reports that treat every column alike - quantiles, distinct counts,
histograms, top values - work on a long table keyed by the column's
position, so one aggregation covers every column at once and the number of
scans does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import pos, positional, positions, value_or_null


def name_of(names: Sequence[str], idx: Column) -> Column:
    """The column name for a 0-based column position."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), idx + 1)


def numeric_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep + [col_idx, value]`` for every non-missing numeric cell as a double."""
    p, names, types = positional(df)
    at = positions(names, columns)
    kept = positions(names, keep)
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("col_idx"),
                value_or_null(pos(j), types[j]).cast("double").alias("value"),
            )
            for i, j in enumerate(at)
        ]
    )
    return p.select(*[pos(j).alias(k) for j, k in zip(kept, keep)], F.inline(cells)).where(
        F.col("value").isNotNull()
    )


def text_of(c: Column, dtype: T.DataType) -> Column:
    """A cell as exact text: NaN counts as missing, booleans as true/false, and -0.0 equals 0.0."""
    value = value_or_null(c, dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0.0).cast(dtype)
    return value.cast("string")


def values_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep + [col_idx, value]`` for every non-missing cell, as exact text."""
    p, names, types = positional(df)
    at = positions(names, columns)
    kept = positions(names, keep)
    cells = F.array(
        *[F.struct(F.lit(i).alias("col_idx"), text_of(pos(j), types[j]).alias("value")) for i, j in enumerate(at)]
    )
    return p.select(*[pos(j).alias(k) for j, k in zip(kept, keep)], F.inline(cells)).where(
        F.col("value").isNotNull()
    )
