"""The one-row summary of a table against its separate reports, and what it costs."""

import math
import re

import pytest

from tablequality.operators import quality
from tablequality.plans import pipeline

SCHEMA = "day string, age double, name string, tags map<string,int>, note string"
RANGES = {"age": (0, 100), "name": (1, 5), "absent": (0, 1)}


@pytest.fixture(scope="module")
def people(spark):
    rows = [("2024-01-05", 30.0 + i % 7, f" {i % 5}", {"a": i % 2}, None) for i in range(40)]
    rows += [("2024-01-05", 30.0, "1", {"a": 1}, "\t")] * 25
    rows += [("not a date", 999.0, "x", None, ""), (None, math.nan, None, None, None), (None, None, None, None, None), (" ", -0.0, "7", {}, "é")]
    return spark.createDataFrame(rows, SCHEMA)


def test_summary_equals_the_separate_reports(people):
    found = pipeline.assess(people, ["day", "absent"], RANGES)
    row = found.summary.first()
    scores = [found.completeness_score, found.uniqueness_score, found.validity_score]
    assert [row[frame.columns[0]] for frame in scores] == [frame.first()[0] for frame in scores]
    assert tuple(found.quality_score.first()) == tuple(quality.quality_score(*scores).first())
    card, plain = pipeline.scorecard(people, found).first(), pipeline.scorecard(people).first()
    assert card[:5] == plain[:5] and plain["quality_score"] is None
    assert (card["num_rows"], card["num_columns"], card["duplicate_rows"]) == (69, 5, 25)
    assert card["status"] == ("Good" if card["quality_score"] >= 70 else "Needs Attention")


def test_summary_of_no_rows(people):
    row = pipeline.assess(people.limit(0), ["day"], RANGES).summary.first()
    assert (row["num_rows"], row["duplicate_rows"], row["completeness_score"], row["uniqueness_score"]) == (0, 0, 0.0, 0.0)


def test_dates_are_counted_while_the_table_is_written(people, tmp_dir):
    lazy = pipeline.finalize(people, ["day"], RANGES)
    written = pipeline.finalize(people, ["day"], RANGES, parsed_path=f"{tmp_dir}/parsed")
    assert written.date_report.collect() == lazy.date_report.collect()
    assert tuple(written.date_report.first())[:3] == ("day", 67, 2)
    assert written.assessment.summary.collect() == lazy.assessment.summary.collect()


def test_scores_take_four_scans(spark, people, tmp_dir):
    people.drop("tags").write.parquet(f"{tmp_dir}/people")
    scores = pipeline.assess(spark.read.parquet(f"{tmp_dir}/people"), ["day"], RANGES).quality_score
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall("FileScan", plan)) <= 4
