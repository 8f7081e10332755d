"""Pipelines: structural cleaning, scoring and report bundles.

* :func:`structural_clean` - the default cleaning of an upload, in a fixed
  order: drop duplicate rows, drop empty rows, (optionally) drop sparse
  columns, trim text, normalize column names.  Trimming comes after
  deduplication on purpose, so rows that differed only by padding survive
  as equal rows and lower the uniqueness score.
* :func:`assess` - every quality check and the four scores of a table.
* :func:`finalize` - check dates before parsing them, parse, then assess:
  an unparseable date counts against validity and, now null, against
  completeness.
* :func:`profile` and :func:`explore` - report bundles for a dashboard.

Bundles are dataclasses of lazy DataFrames.  Reports re-read their input,
which is cheap for stored tables; a derived input that several reports
read is written once by the caller (see :func:`materialized`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.columns import is_datetime, is_numeric, positional, positions
from ..functions.dates import with_parsed_dates
from ..operators import cleaning, explore as ex, profiling, quality
from ..operators.quality import status_label
from ..operators.rows import merge_rows
from ..operators.summary import CARD, SCORES, table_summary


class EmptyResultError(ValueError):
    """Raised when cleaning leaves no rows or no columns."""


def structural_clean_plan(
    df: DataFrame,
    drop_duplicates: bool = True,
    drop_empty: bool = True,
    drop_sparse: bool = False,
    sparse_threshold: float = 0.9,
    trim: bool = True,
    normalize_names: bool = True,
) -> DataFrame:
    """The cleaning steps as one lazy plan (no emptiness check)."""
    out = df
    if drop_duplicates:
        out = cleaning.drop_duplicate_rows(out)
    if drop_empty:
        out = cleaning.drop_empty_rows(out)
    if drop_sparse:
        out = cleaning.drop_sparse_columns(out, sparse_threshold)
    if trim:
        out = cleaning.trim_text(out)
    if normalize_names:
        out = cleaning.normalize_column_names(out)
    return out


def structural_clean(df: DataFrame, **steps) -> DataFrame:
    """Clean with the default steps and fail when no rows or columns remain."""
    out = structural_clean_plan(df, **steps)
    if not out.columns:
        raise EmptyResultError("cleaning removed every column")
    if out.isEmpty():
        raise EmptyResultError("cleaning removed every row")
    return out


@dataclass
class Assessment:
    """The named results of a quality assessment.  Each is planned when it is first asked for."""

    table: DataFrame
    date_columns: Sequence[str]
    ranges: Mapping[str, tuple[float, float]]
    outlier_columns: Sequence[str] | None
    date_report: DataFrame | None

    #: Reports about columns; the scores are columns of ``summary``.
    REPORTS = ("blank_strings", "check_dates", "check_ranges", "constant_columns", "iqr_outliers")

    @cached_property
    def blank_strings(self) -> DataFrame:
        return quality.blank_strings(self.table)

    @cached_property
    def check_dates(self) -> DataFrame:
        return self.date_report if self.date_report is not None else quality.check_dates(self.table, self.date_columns)

    @cached_property
    def check_ranges(self) -> DataFrame:
        return quality.check_ranges(self.table, self.ranges)

    @cached_property
    def constant_columns(self) -> DataFrame:
        return quality.constant_columns(self.table)

    @cached_property
    def iqr_outliers(self) -> DataFrame:
        return quality.iqr_outliers(self.table, self.outlier_columns)

    @cached_property
    def completeness_score(self) -> DataFrame:
        return quality.completeness_score(self.table)

    @cached_property
    def uniqueness_score(self) -> DataFrame:
        return quality.uniqueness_score(self.table)

    @cached_property
    def validity_score(self) -> DataFrame:
        return quality.validity_score(self.check_dates, self.check_ranges, self.iqr_outliers)

    @cached_property
    def summary(self) -> DataFrame:
        """One row with the table's size and all scores.

        It takes four scans: one for every count, two for exact quartiles and
        one for outliers.
        """
        if self.date_report is None:
            return table_summary(self.table, self.date_columns, self.ranges, [self.iqr_outliers])
        return table_summary(self.table, (), self.ranges, [self.date_report, self.iqr_outliers])

    @property
    def quality_score(self) -> DataFrame:
        """One row: completeness, uniqueness, validity and quality scores."""
        return self.summary.select(*SCORES)


def assess(
    df: DataFrame,
    date_columns: Sequence[str] = (),
    ranges: Mapping[str, tuple[float, float]] | None = None,
    date_report: DataFrame | None = None,
    outlier_columns: Sequence[str] | None = None,
) -> Assessment:
    """Every check and score of ``df``.

    ``date_report`` replaces the date check, for dates checked before they
    were parsed.  Constant columns are reported but affect no score.
    """
    return Assessment(df, date_columns, dict(ranges or {}), outlier_columns, date_report)


@dataclass
class Finalized:
    """A date-parsed table, the date report made before parsing, and its assessment."""

    table: DataFrame
    date_report: DataFrame
    assessment: Assessment


def finalize(
    df: DataFrame,
    date_columns: Sequence[str] = (),
    ranges: Mapping[str, tuple[float, float]] | None = None,
    outlier_columns: Sequence[str] | None = None,
    parsed_path: str | None = None,
) -> Finalized:
    """Check dates on the unparsed table, parse them, then assess the parsed table.

    Dates are parsed once: raw and parsed columns are kept side by side, the
    date report counts raw cells whose parse failed, and the parsed table
    replaces each raw column by its parse.  With ``parsed_path`` the side by
    side table is written there (Parquet) and everything after reads it
    back, which also cuts the lineage.  The dates are then counted while the
    table is written.  The writing tasks do the counting, and Spark counts each
    of them once, however often machines are lost.
    """
    present = [c for c in dict.fromkeys(date_columns) if c in df.columns]
    p, names, types = positional(df)
    at = positions(names, present)
    staged = with_parsed_dates(p, {f"__parsed{j}": f"c{j}" for j in at})
    checks = [(names[j], F.col(f"c{j}"), F.col(f"__parsed{j}")) for j in at]
    if parsed_path is None:
        date_report = quality.date_report_from(staged, checks)
    else:
        seen = Observation()
        counted = staged.observe(seen, *quality.date_counts(checks)) if checks else staged
        counted.write.mode("errorifexists").parquet(parsed_path)
        staged = df.sparkSession.read.parquet(parsed_path)
        one_row = df.sparkSession.range(1).select(*[F.lit(n).alias(name) for name, n in (seen.get if checks else {}).items()])
        date_report = quality.date_report_of(one_row, [name for name, _, _ in checks])
    parsed = staged.select(
        *[F.col(f"__parsed{i}") if i in at else F.col(f"c{i}") for i in range(len(names))]
    ).toDF(*names)
    return Finalized(parsed, date_report, assess(parsed, (), ranges, date_report, outlier_columns))


@dataclass
class Profile:
    """The seven profiling reports of a table."""

    overview: DataFrame
    column_profile: DataFrame
    missing_values: DataFrame
    type_distribution: DataFrame
    numeric_summary: DataFrame
    duplicate_stats: DataFrame
    preview: DataFrame


def profile(df: DataFrame, preview_rows: int = 5, order_by: Sequence[str] | None = None) -> Profile:
    """The seven profiling reports as one bundle."""
    return Profile(
        overview=profiling.overview(df),
        column_profile=profiling.column_profile(df),
        missing_values=profiling.missing_values(df),
        type_distribution=profiling.type_distribution(df),
        numeric_summary=profiling.numeric_summary(df),
        duplicate_stats=profiling.duplicate_stats(df),
        preview=profiling.preview(df, preview_rows, order_by),
    )


def scorecard(df: DataFrame, assessment: Assessment | None = None) -> DataFrame:
    """One row: ``num_rows, num_columns, memory_usage, missing_cells,
    duplicate_rows, quality_score, status`` (score and status null without an
    assessment of ``df``, whose scans the card shares)."""
    if assessment is not None:
        return assessment.summary.select(*CARD, "quality_score", status_label(F.col("quality_score")).alias("status"))
    over = profiling.overview(df)
    cells = quality.cell_counts(df).select("missing_cells")
    dups = profiling.duplicate_stats(df).select(F.col("duplicate_count").alias("duplicate_rows"))
    card = merge_rows(over, cells, dups)
    return card.select("*", F.lit(None).cast("double").alias("quality_score"), F.lit(None).cast("string").alias("status"))


@dataclass
class Dashboard:
    """Every dashboard aggregate of one table; a report is None when the
    table has no column of the family it needs."""

    scorecard: DataFrame
    preview: DataFrame
    missing_values: DataFrame
    histograms: DataFrame | None
    distribution_summaries: DataFrame | None
    correlations: DataFrame | None
    box_stats: DataFrame | None
    top_categories: DataFrame | None
    daily_counts: DataFrame | None


def explore(
    df: DataFrame,
    assessment: Assessment | None = None,
    preview_rows: int = 10,
    bins: int = 20,
    order_by: Sequence[str] | None = None,
) -> Dashboard:
    """Compute the whole dashboard for one table."""
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in df.columns if is_numeric(types[c])]
    dated = [c for c in df.columns if is_datetime(types[c])]
    categorical = [c for c in df.columns if c not in numeric and c not in dated and ex.is_categorical(types[c])]
    return Dashboard(
        scorecard=scorecard(df, assessment),
        preview=profiling.preview(df, preview_rows, order_by),
        missing_values=profiling.missing_values(df),
        histograms=ex.histograms(df, numeric, bins) if numeric else None,
        distribution_summaries=ex.distribution_summaries(df, numeric) if numeric else None,
        correlations=ex.correlation_matrix(df, numeric) if len(numeric) >= 2 else None,
        box_stats=ex.box_stats(df, numeric) if numeric else None,
        top_categories=ex.top_categories_all(df, categorical) if categorical else None,
        daily_counts=ex.daily_counts_all(df, dated) if dated else None,
    )


def materialized(df: DataFrame, path: str) -> DataFrame:
    """Write a derived table that several reports read, and read it back.

    Unlike caching this holds no executor memory after the job, survives
    lost executors, and cuts the lineage.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
