"""Whitespace, rounding, number recognition and date parsing."""

import datetime

from pyspark.sql import functions as F

from tablequality.functions.dates import with_parsed_dates
from tablequality.functions.numbers import is_number_text, percentage, r2
from tablequality.functions.text import WHITESPACE, is_blank


def test_whitespace_is_pythons_strip_set():
    assert sorted(WHITESPACE) == sorted(c for c in map(chr, range(0x110000)) if c.isspace())


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(3.125,), (0.285,)], "x double")
    assert [r[0] for r in df.select(r2(F.col("x"))).collect()] == [3.12, 0.28]


def test_percentages_round_like_python(spark):
    pairs = spark.range(1, 201).select(F.col("id").alias("b")).select(
        "b", F.explode(F.sequence(F.lit(0), F.col("b"))).alias("a")
    )
    got = pairs.select("a", "b", percentage(F.col("a"), F.col("b")).alias("p")).collect()
    bad = [(r["a"], r["b"]) for r in got if r["p"] != round(r["a"] / r["b"] * 100, 2)]
    assert bad == []


def test_percentage_of_one_in_32(spark):
    df = spark.range(1).select(percentage(F.lit(1), F.lit(32)).alias("p"), percentage(F.lit(1), F.lit(0)).alias("z"))
    assert tuple(df.collect()[0]) == (3.12, 0.0)


def test_number_text(spark):
    values = ["12", " -3 ", "1.5", "1e3", ".5", "5.", "many", "", "NaN", "1d", "inf", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(is_number_text(F.col("s"))).collect()]
    assert got == [True, True, True, True, True, True, False, False, False, False, False, False]


def test_blank(spark):
    df = spark.createDataFrame([("",), ("  ",), ("a",), (None,)], "s string")
    assert [r[0] for r in df.select(is_blank(F.col("s"))).collect()] == [True, True, False, False]


CASES = {
    "2024-01-05": datetime.datetime(2024, 1, 5),
    "2024-01-05 10:11:12": datetime.datetime(2024, 1, 5, 10, 11, 12),
    "1/5/2024": datetime.datetime(2024, 1, 5),
    "13/1/2024": datetime.datetime(2024, 1, 13),
    "5.01.2024": datetime.datetime(2024, 5, 1),
    "20240105": datetime.datetime(2024, 1, 5),
    "2024/1/5": datetime.datetime(2024, 1, 5),
    "Jan 5, 2024": datetime.datetime(2024, 1, 5),
    "5 January 2024": datetime.datetime(2024, 1, 5),
    "05-jan-2024": datetime.datetime(2024, 1, 5),
    "2023-09-12T17:07:42+02:00": datetime.datetime(2023, 9, 12, 15, 7, 42),
    "2024-09-07T07:09:57Z": datetime.datetime(2024, 9, 7, 7, 9, 57),
    "1/5/2024 10:11 AM": datetime.datetime(2024, 1, 5, 10, 11),
    "12/1/2024 12:05 AM": datetime.datetime(2024, 12, 1, 0, 5),
    "9/10/2024 2:49 PM": datetime.datetime(2024, 9, 10, 14, 49),
    "2024-05": datetime.datetime(2024, 5, 1),
    "2024": datetime.datetime(2024, 1, 1),
    " 2024-01-05 ": datetime.datetime(2024, 1, 5),
    "2024-01-05 10:11:12.1234567": datetime.datetime(2024, 1, 5, 10, 11, 12, 123456),
    "2023-02-30": None,
    "2024-13-01": None,
    "2/30/2024": None,
    "not a date": None,
    "99999999": None,
    "": None,
    "  ": None,
    "13:00 PM": None,
}


def test_mixed_date_formats(spark):
    items = list(CASES.items())
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(items)], "i int, s string")
    got = {r["i"]: r["t"] for r in with_parsed_dates(df, {"t": "s"}).collect()}
    assert [got[i] for i in range(len(items))] == [v for _, v in items]


def test_timestamps_pass_through(spark):
    ts = datetime.datetime(2024, 1, 5, 1, 2, 3)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    assert with_parsed_dates(df, {"p": "t"}).collect()[0]["p"] == ts


def test_filter_on_parsed_dates_stays_above_the_parse(spark):
    df = spark.createDataFrame([("2024-01-05",), ("nope",), (None,)], "s string")
    out = with_parsed_dates(df, {"p": "s"}).where(F.col("s").isNotNull() & F.col("p").isNull())
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and plan.count("rlike") <= len(CASES)
    assert [r["s"] for r in out.collect()] == ["nope"]
