"""Quality checks and scores.

Scores run from 0 to 100 and are rounded half to even at two places at
every level: each check, then validity, then the overall score.

* completeness: share of cells neither null, NaN nor blank
* uniqueness: distinct rows as a share of rows
* validity: mean of the ``valid_percentage`` of every date, range and
  outlier report row (100 when there are none)
* quality: mean of the three
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_numeric, is_string, missing, pos, positional, positions, value_or_null
from ..functions.dates import with_parsed_dates
from ..functions.numbers import number_from_text, percentage, r2
from ..functions.text import is_blank
from .long import name_of, numeric_long
from .profiling import numeric_columns, row_counts
from .quantiles import exact_quantiles
from .rows import merge_rows

Ranges = Mapping[str, tuple[float, float]]


def cell_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows, cells, missing_cells`` (null or NaN), ``blank_cells``."""
    p, names, types = positional(df)
    miss = F.lit(0).cast("long")
    blank = F.lit(0).cast("long")
    for i, t in enumerate(types):
        miss = miss + missing(pos(i), t).cast("long")
        if is_string(t):
            blank = blank + is_blank(pos(i)).cast("long")
    k = len(names)
    return p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(miss), F.lit(0)).cast("long").alias("missing_cells"),
        F.coalesce(F.sum(blank), F.lit(0)).cast("long").alias("blank_cells"),
    ).select("rows", (F.col("rows") * F.lit(k)).alias("cells"), "missing_cells", "blank_cells")


def completeness_expr(cells: Column, missing_cells: Column, blank_cells: Column) -> Column:
    return percentage(cells - missing_cells - blank_cells, cells)


def blank_strings(df: DataFrame) -> DataFrame:
    """Text columns holding blanks: ``column_name, empty_string_count,
    empty_string_percentage`` (of all rows)."""
    p, names, types = positional(df)
    text = [i for i, t in enumerate(types) if is_string(t)]
    schema = "column_name string, empty_string_count bigint, empty_string_percentage double"
    if not text:
        return df.sparkSession.createDataFrame([], schema)
    row = p.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(is_blank(pos(i))).alias(f"b{i}") for i in text])
    entries = F.array(
        *[
            F.struct(
                F.lit(names[i]).alias("column_name"),
                F.col(f"b{i}").alias("empty_string_count"),
                percentage(F.col(f"b{i}"), F.col("rows")).alias("empty_string_percentage"),
            )
            for i in text
        ]
    )
    return row.select(F.inline(entries)).where(F.col("empty_string_count") > 0)


def completeness_score(df: DataFrame) -> DataFrame:
    """``completeness_score``: cells neither null, NaN nor blank; 0 with no cells."""
    return cell_counts(df).select(
        completeness_expr(F.col("cells"), F.col("missing_cells"), F.col("blank_cells")).alias("completeness_score")
    )


def uniqueness_score(df: DataFrame) -> DataFrame:
    """``uniqueness_score``: distinct rows over rows; 0 with no rows."""
    return row_counts(df).select(percentage(F.col("distinct_rows"), F.col("rows")).alias("uniqueness_score"))


_DATE_REPORT = "column_name string, checked_values bigint, invalid_dates bigint, valid_percentage double"


def check_dates(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Per present date column: ``column_name, checked_values, invalid_dates,
    valid_percentage`` over non-null cells (blank text is checked and invalid)."""
    present = [c for c in dict.fromkeys(date_columns) if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], _DATE_REPORT)
    p, names, _ = positional(df)
    at = positions(names, present)
    picked = p.select(*[pos(j).alias(f"v{i}") for i, j in enumerate(at)])
    parsed = with_parsed_dates(picked, {f"__d{i}": f"v{i}" for i in range(len(at))})
    return date_report_from(parsed, [(c, F.col(f"v{i}"), F.col(f"__d{i}")) for i, c in enumerate(present)])


def date_counts(checks: Sequence[tuple[str, Column, Column]]) -> list[Column]:
    """Aggregates per ``(name, raw, parsed)``: ``n{i}`` raw cells that are not null, ``x{i}`` of them without a parse."""
    return [F.count(raw).alias(f"n{i}") for i, (_, raw, _) in enumerate(checks)] + [
        F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"x{i}") for i, (_, raw, parsed) in enumerate(checks)
    ]


def date_report_of(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """The date report from the one row that :func:`date_counts` gives."""
    if not names:
        return counts.sparkSession.createDataFrame([], _DATE_REPORT)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("checked_values"),
                F.col(f"x{i}").alias("invalid_dates"),
                percentage(F.col(f"n{i}") - F.col(f"x{i}"), F.col(f"n{i}"), empty=100.0).alias("valid_percentage"),
            )
            for i, c in enumerate(names)
        ]
    )
    return counts.select(F.inline(entries))


def date_report_from(df: DataFrame, checks: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """The date report from raw and parsed columns side by side: per
    ``(name, raw, parsed)``, checked = non-null raw cells, invalid = those
    whose parse is null.  Without checks the report is empty."""
    counts = df.agg(*date_counts(checks)) if checks else df
    return date_report_of(counts, [name for name, _, _ in checks])


def as_number(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(present, number) for a range check: numeric types are always numbers
    (NaN counts as missing); text must be a plain decimal number."""
    if is_string(dtype):
        return c.isNotNull(), number_from_text(c)
    if isinstance(dtype, T.BooleanType):
        return c.isNotNull(), c.cast("double")
    if is_numeric(dtype):
        v = value_or_null(c, dtype)
        return v.isNotNull(), v.cast("double")
    return c.isNotNull(), F.lit(None).cast("double")


def outside_bounds(num: Column, lo: float | None, hi: float | None) -> Column:
    """True for a number below ``lo`` or above ``hi`` (inclusive bounds used
    as given, even inverted); a missing bound leaves that side open."""
    out = F.lit(False)
    if lo is not None:
        out = out | (num < F.lit(float(lo)))
    if hi is not None:
        out = out | (num > F.lit(float(hi)))
    return out


def check_ranges(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Per present ruled column: ``column_name, checked_values,
    invalid_numeric_values, out_of_range_values, valid_percentage``.

    Bounds are inclusive and used as given, even if inverted; a missing
    bound leaves that side open.
    """
    p, names, types_list = positional(df)
    present = [(c, lo, hi) for c, (lo, hi) in ranges.items() if c in names]
    schema = ("column_name string, checked_values bigint, invalid_numeric_values bigint, "
              "out_of_range_values bigint, valid_percentage double")
    if not present:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, (c, lo, hi) in enumerate(present):
        j = positions(names, [c])[0]
        here, num = as_number(pos(j), types_list[j])
        aggs += [
            F.count_if(here).alias(f"n{i}"),
            F.count_if(here & num.isNull()).alias(f"x{i}"),
            F.count_if(num.isNotNull() & outside_bounds(num, lo, hi)).alias(f"o{i}"),
        ]
    row = p.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("checked_values"),
                F.col(f"x{i}").alias("invalid_numeric_values"),
                F.col(f"o{i}").alias("out_of_range_values"),
                percentage(F.col(f"n{i}") - F.col(f"x{i}") - F.col(f"o{i}"), F.col(f"n{i}"), empty=100.0).alias(
                    "valid_percentage"
                ),
            )
            for i, (c, _, _) in enumerate(present)
        ]
    )
    return row.select(F.inline(entries))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding one value throughout, null and NaN counting as one
    (missing) value: ``column_name, unique_values, constant_value``."""
    p, names, types = positional(df)
    comparable_idx = [i for i, t in enumerate(types) if not isinstance(t, (T.MapType,))]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i in comparable_idx:
        v = value_or_null(pos(i), types[i])
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = p.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(names[i]).alias("column_name"),
                (
                    (F.col("rows") > 0)
                    & (
                        (F.col(f"n{i}") == 0)
                        | ((F.col(f"n{i}") == F.col("rows")) & (F.col(f"lo{i}") == F.col(f"hi{i}")))
                    )
                ).alias("is_constant"),
                F.col(f"lo{i}").cast("string").alias("constant_value"),
            )
            for i in comparable_idx
        ]
    )
    return (
        row.select(F.inline(entries))
        .where(F.col("is_constant"))
        .select("column_name", F.lit(1).cast("long").alias("unique_values"), "constant_value")
    )


def outlier_fences(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(long values, per-group quartiles and fences) for IQR outlier checks."""
    long = numeric_long(df, columns, keep=keep)
    groups = list(keep) + ["col_idx"]
    q = exact_quantiles(long, groups, [0.25, 0.75], few_groups=not keep)
    fences = q.select(
        *groups,
        F.col("n").alias("checked_values"),
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q3"),
    ).select(
        "*",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    return long, fences


def iqr_outliers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column with values: ``column_name, checked_values,
    outlier_count, outlier_percentage, valid_percentage``.

    Quartiles are exact and linearly interpolated; a value on a fence is
    not an outlier; with an IQR of 0 every value other than the quartile is.
    """
    cols = list(columns if columns is not None else numeric_columns(df))
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, checked_values bigint, outlier_count bigint, "
                "outlier_percentage double, valid_percentage double")
    long, fences = outlier_fences(df, cols)
    # One pass over the values against the broadcast fences gives both
    # counts, so the quartile plan runs once.
    v = F.col("value")
    out = long.join(F.broadcast(fences.select("col_idx", "lower_fence", "upper_fence")), "col_idx").groupBy(
        "col_idx"
    ).agg(
        F.count(F.lit(1)).alias("checked_values"),
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outlier_count"),
    ).select("col_idx", name_of(cols, F.col("col_idx")).alias("column_name"), "checked_values", "outlier_count")
    pct = percentage(F.col("outlier_count"), F.col("checked_values"), empty=100.0)
    return out.select(
        "col_idx",
        "column_name",
        "checked_values",
        "outlier_count",
        pct.alias("outlier_percentage"),
        r2(F.lit(100.0) - pct).alias("valid_percentage"),
    ).orderBy("col_idx").drop("col_idx")


def validity_score(*reports: DataFrame) -> DataFrame:
    """``validity_score``: mean of every report row's ``valid_percentage``.

    Percentages are summed as integer hundredths so the result does not
    depend on summation order; 100 when there are no report rows.
    """
    parts = [r.select(F.col("valid_percentage").cast("double").alias("v")) for r in reports if r is not None]
    if not parts:
        raise ValueError("validity_score needs at least one report")
    allv = parts[0]
    for part in parts[1:]:
        allv = allv.unionByName(part)
    hundredths = F.sum(F.rint(F.col("v") * 100).cast("long"))
    return allv.agg(
        F.coalesce(F.rint(hundredths / F.count("v")) / 100, F.lit(100.0)).alias("validity_score")
    )


def quality_score(completeness: DataFrame, uniqueness: DataFrame, validity: DataFrame) -> DataFrame:
    """One row: the three scores and ``quality_score``, their mean rounded.

    Each input is a one-row DataFrame holding its score column.
    """
    joined = merge_rows(completeness, uniqueness, validity)
    c, u, v = F.col("completeness_score"), F.col("uniqueness_score"), F.col("validity_score")
    total = F.rint(c * 100) + F.rint(u * 100) + F.rint(v * 100)
    return joined.select(c, u, v, (F.rint(total / 3) / 100).alias("quality_score"))


def status_label(score: Column) -> Column:
    """``Excellent`` from 90, ``Good`` from 70, else ``Needs Attention``."""
    return F.when(score >= 90, "Excellent").when(score >= 70, "Good").otherwise("Needs Attention")

