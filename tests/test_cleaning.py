"""Cleaning steps on small tables built here, including odd rows."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablequality.operators import cleaning


def test_trim_text_strips_python_whitespace_and_empties_to_null(spark):
    df = spark.createDataFrame([("\ta ",), ("a b",), (" ",), (None,), ("　x ",)], "s string")
    assert [r[0] for r in cleaning.trim_text(df).collect()] == ["a", "a b", None, None, "x"]


def test_trim_text_keeps_other_columns_and_nan(spark):
    df = spark.createDataFrame([(" a ", float("nan"), 1)], "s string, x double, n int")
    row = cleaning.trim_text(df).collect()[0]
    assert row["s"] == "a" and math.isnan(row["x"]) and row["n"] == 1


def test_drop_duplicates_treats_nan_as_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert cleaning.drop_duplicate_rows(df).count() == 1


def test_drop_duplicates_keeps_padding_differences(spark):
    df = spark.createDataFrame([("a", 1), ("a ", 1), ("a", 1)], "s string, n int")
    assert cleaning.drop_duplicate_rows(df).count() == 2


def test_drop_empty_rows(spark):
    df = spark.createDataFrame([(" ", None), (None, None), (None, float("nan"))], "s string, x double")
    assert cleaning.drop_empty_rows(df).count() == 1
    assert cleaning.drop_empty_rows(df, ["s"]).count() == 0
    assert cleaning.drop_empty_rows(df, ["s", "x"]).count() == 3


def test_drop_sparse_columns_uses_greater_or_equal(spark):
    rows = [(None if i < 9 else "v", None if i < 8 else " " if i == 8 else "w") for i in range(10)]
    df = spark.createDataFrame(rows, "a string, b string")
    # a: 9 of 10 missing (dropped at 0.9); b: 8 null + 1 blank = 9 missing too.
    assert cleaning.drop_sparse_columns(df, 0.9).columns == []
    df2 = spark.createDataFrame([(None if i < 9 else "v", None if i < 8 else "w") for i in range(10)], "a string, b string")
    assert cleaning.drop_sparse_columns(df2, 0.9).columns == ["b"]


def test_drop_sparse_columns_keeps_everything_without_rows(spark):
    df = spark.createDataFrame([], "a string")
    assert cleaning.drop_sparse_columns(df).columns == ["a"]


def test_normalized_names():
    assert cleaning.normalized_names(["a", "A", "a_1", "x - y", "Prénom", "%"]) == [
        "a", "a_1", "a_1_1", "x__y", "prnom", "column_5"
    ]
    assert cleaning.normalized_names(["Score (%)", " Name ", "a", "a", "a_1"]) == ["score_", "name", "a", "a_1", "a_1_1"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aA _-%é\t1", max_size=5), min_size=1, max_size=6))
def test_names_in_data_match_names_of_tables(spark, headers):
    df = spark.createDataFrame([(headers,)], "h array<string>")
    got = df.select(cleaning.normalized_names_expr(F.col("h"))).collect()[0][0]
    assert got == cleaning.normalized_names(headers)
    assert len(set(got)) == len(got)


def test_cast_columns_all_or_nothing(spark):
    df = spark.createDataFrame([("1", "1", 1.9, 3000000000), ("2", "x", -1.9, 1)], "a string, b string, c double, d bigint")
    out = cleaning.cast_columns(df, {"a": "int", "b": "int", "c": "int", "d": "int", "zz": "int", "a2": "nonsense"})
    types = dict(out.dtypes)
    assert types == {"a": "int", "b": "string", "c": "int", "d": "bigint"}
    assert [r["c"] for r in out.collect()] == [1, -1]


def test_cast_columns_nan_blocks_integer(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert dict(cleaning.cast_columns(df, {"x": "int"}).dtypes) == {"x": "double"}


def test_parse_date_columns_in_place(spark):
    df = spark.createDataFrame([("2024-01-05", 1), ("13/02/2024", 2), ("nope", 3)], "d string, n int")
    out = cleaning.parse_date_columns(df, ["d", "absent"])
    assert out.columns == ["d", "n"] and dict(out.dtypes)["d"] == "timestamp_ntz"
    assert [r["d"].isoformat() if r["d"] else None for r in out.orderBy("n").collect()] == [
        "2024-01-05T00:00:00", "2024-02-13T00:00:00", None
    ]


def test_cleaning_report_counts_blanks_as_missing(spark):
    df = spark.createDataFrame([(" ", 1.0), ("a", float("nan")), (None, 2.0)], "s string, x double")
    rows = {r["column_name"]: r for r in cleaning.cleaning_report(df).collect()}
    assert (rows["s"]["missing_count"], rows["s"]["non_null_count"], rows["s"]["missing_percentage"]) == (2, 1, 66.67)
    assert rows["x"]["missing_count"] == 1


def test_case_colliding_headers_work(spark):
    df = spark.createDataFrame([(" a", 1, 2), (" a", 1, 2)], "`A` string, `Age` int, `age` int")
    out = cleaning.trim_text(cleaning.drop_duplicate_rows(df))
    assert out.columns == ["A", "Age", "age"] and out.count() == 1
