"""Checks, scores and dashboard aggregates on small tables built here."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tablequality.operators import profiling, quality
from tablequality.operators.long import numeric_long
from tablequality.operators.quantiles import exact_quantiles
from tablequality.plans import pipeline


def test_missing_percentage_one_in_32(spark):
    df = spark.createDataFrame([(None if i == 0 else i,) for i in range(32)], "x int")
    assert profiling.missing_values(df).collect()[0]["missing_percentage"] == 3.12


def test_check_ranges(spark):
    df = spark.createDataFrame([("0",), ("100",), ("101",), ("x",), (None,)], "v string")
    r = quality.check_ranges(df, {"v": (0, 100), "absent": (0, 1)}).collect()
    assert [tuple(x) for x in r] == [("v", 4, 1, 1, 50.0)]


def test_inverted_range_fails_every_number(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "v double")
    assert quality.check_ranges(df, {"v": (5, 1)}).collect()[0]["valid_percentage"] == 0.0


RULES = "rule_id bigint, dataset string, column_name string, rule_kind string, min_value double, max_value double, type_name string"


def test_constant_columns(spark):
    df = spark.createDataFrame([(1, 1, None), (1, None, None)], "a int, b int, c int")
    assert {r["column_name"]: r["constant_value"] for r in quality.constant_columns(df).collect()} == {"a": "1", "c": None}


def test_outliers_on_the_fence_are_not_counted(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 7]], "x int")
    assert quality.iqr_outliers(df).collect()[0]["outlier_count"] == 0
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 8]], "x int")
    assert quality.iqr_outliers(df).collect()[0]["outlier_count"] == 1


def test_zero_iqr_makes_every_other_value_an_outlier(spark):
    df = spark.createDataFrame([(v,) for v in [0] * 9 + [1, 1]], "x int")
    row = quality.iqr_outliers(df).collect()[0]
    assert (row["outlier_count"], row["valid_percentage"]) == (2, 81.82)


def test_empty_table_scores_33_33(spark):
    df = spark.createDataFrame([], "a string, b double")
    scores = pipeline.assess(df).quality_score.collect()[0]
    assert tuple(scores) == (0.0, 0.0, 100.0, 33.33)


def test_status_labels(spark):
    df = spark.createDataFrame([(90.0,), (89.99,), (70.0,), (69.99,)], "s double")
    got = [r[0] for r in df.select(quality.status_label(F.col("s"))).collect()]
    assert got == ["Excellent", "Good", "Good", "Needs Attention"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.integers(-5, 5), min_size=1, max_size=40), min_size=1, max_size=4))
def test_exact_quantiles_match_numpy(spark, groups):
    rows = [(g, float(v)) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], probs).collect()}
    for g, vals in enumerate(groups):
        assert np.allclose(got[g], np.quantile(np.array(vals, dtype=float), probs), rtol=0, atol=1e-12)


def test_numeric_long_skips_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2)], "a double, b int")
    assert sorted(tuple(r) for r in numeric_long(df, ["a", "b"]).collect()) == [(0, 1.0), (1, 2.0)]


def test_scores_stay_within_bounds(spark):
    df = spark.createDataFrame([(" ", None), (" ", None)], "s string, x double")
    s = pipeline.assess(df).quality_score.collect()[0]
    assert all(0 <= v <= 100 for v in s)
