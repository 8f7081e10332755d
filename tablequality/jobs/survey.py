"""Jobs over the questionnaire answers (``survey_responses``).

One row per submission; double submits repeat a whole row, answers carry
NaN and impossible values, countries come in case and padding variants and
answer dates are typed by respondents, mostly day first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, explore, profiling, quality
from ..operators.summary import SCORES
from ..plans import pipeline
from ..plans.rules import rules_for
from ..session import new_run_dir
from ..sinks.csv import write_csv
from ..sinks.tables import Target, load_table, new_database, read_back_as, read_target, verify_load
from ..sources.tables import read_table

TABLE = "survey_responses"

# Requested casts of the survey's type check: column -> type name.
SURVEY_CASTS = {"household_size": "int", "age": "int", "country": "double", "answered_on": "bigint", "missing_col": "int"}


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _rules(spark: SparkSession, data_dir: str):
    return rules_for(read_table(spark, data_dir, "column_rules"), TABLE)


def cast_survey_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested casts, all or nothing per column."""
    return cleaning.cast_columns(survey(spark, data_dir), SURVEY_CASTS)


def survey_income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of income."""
    return explore.histogram(survey(spark, data_dir), "income", 20)


def survey_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histograms of every numeric column."""
    return explore.histograms(survey(spark, data_dir), None, 20)


def survey_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of every ordered pair of numeric columns."""
    return explore.correlation_matrix(survey(spark, data_dir))


def survey_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with null or NaN cells."""
    return profiling.missing_values(survey(spark, data_dir))


def survey_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns counted by type."""
    return profiling.type_distribution(survey(spark, data_dir))


def survey_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, deviation and extremes per numeric column."""
    return profiling.numeric_summary(survey(spark, data_dir))


def survey_numeric_summary_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact moments and extremes with an estimated median, in one pass."""
    return profiling.numeric_summary(survey(spark, data_dir), approximate=True)


def survey_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows drawn reproducibly (seed 42) without replacement."""
    return profiling.sample_rows(survey(spark, data_dir), 5, 42)


def survey_check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer dates that do not parse (absent date columns are skipped)."""
    return quality.check_dates(survey(spark, data_dir), ["answered_on", "answer_date"])


def survey_check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured range rules of the survey."""
    return quality.check_ranges(survey(spark, data_dir), _rules(spark, data_dir).ranges)


def survey_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding a single value throughout."""
    return quality.constant_columns(survey(spark, data_dir))


def _assessment(spark: SparkSession, data_dir: str) -> pipeline.Assessment:
    df = survey(spark, data_dir)
    rules = _rules(spark, data_dir)
    return pipeline.assess(df, rules.date_columns, rules.ranges)


def survey_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity from the date, range and outlier checks."""
    return _assessment(spark, data_dir).validity_score


def survey_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, uniqueness, validity and overall quality."""
    return _assessment(spark, data_dir).quality_score


def survey_reassess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check and score as one bundle; returns the four scores.

    The reports and the row of scores are written to a run folder, one table
    each, so the whole bundle is kept.
    """
    bundle = _assessment(spark, data_dir)
    run = new_run_dir(spark, "reassess-quality")
    for name in (*bundle.REPORTS, "summary"):
        getattr(bundle, name).write.parquet(f"{run}/{name}")
    return spark.read.parquet(f"{run}/summary").select(*SCORES)


def survey_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent values of every categorical column."""
    return explore.top_categories_all(survey(spark, data_dir), None, 20)


def survey_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey written as a CSV folder, read back as text."""
    return write_csv(survey(spark, data_dir), new_run_dir(spark, "survey-csv") + "/csv")


def _fresh_target(spark: SparkSession, table: str, label: str) -> Target:
    run = new_run_dir(spark, label)
    return Target(table=table, database=new_database(spark, run + "/db"))


def survey_append_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the survey twice to a new table created with sized types; the
    target's rows read back with the survey's column types."""
    df = survey(spark, data_dir)
    target = _fresh_target(spark, "survey_target", "append-table")
    load_table(df, target, "append")
    load_table(df, target, "append")
    return read_back_as(df.schema, read_target(spark, target))


def survey_clean_append_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the survey, append it to a new table, verify and summarize."""
    cleaned = pipeline.structural_clean(survey(spark, data_dir))
    target = _fresh_target(spark, "survey_clean", "load-append")
    load_table(cleaned, target, "append")
    return verify_load(spark, target)


def survey_verify_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append, append again, then replace; the load summary after each step."""
    df = survey(spark, data_dir)
    target = _fresh_target(spark, "verify_target", "verify-load")
    reports = []
    for step, mode in ((1, "append"), (2, "append"), (3, "replace")):
        load_table(df, target, mode)
        reports.append(verify_load(spark, target).select(F.lit(step).cast("int").alias("step"), "*"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
