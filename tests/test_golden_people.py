"""A seven-row upload worked out by hand: reading, cleaning, date parsing and scoring."""

import os

from pyspark.sql import functions as F

from tablequality.operators import profiling, quality
from tablequality.plans import pipeline
from tablequality.sources.csv_text import read_csv

# A small upload made up for the test: padded, repeated and blank names,
# headers that collide once normalized, a header of symbols only.
PEOPLE = """" Name ",Age,age,Join Date,Score (%),Notes,???
Ann,30,1,2024-01-05,10,,x
Ann,30,1,2024-01-05,10,,x
" Ann ",30,1,2024-01-05,10,,x
Bob,NA,2,01/02/2024,20,,x
"  ",40,3,not a date,30,,x
,,,,,,
Cy,150,4,13/02/2024,1000," ",x
"""


def _people(spark, tmp_dir):
    path = os.path.join(tmp_dir, "people.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(PEOPLE)
    return read_csv(spark, path)


def test_raw_reading_and_scores(spark, tmp_dir):
    raw = _people(spark, tmp_dir)
    assert raw.columns == [" Name ", "Age", "age", "Join Date", "Score (%)", "Notes", "???"]
    assert raw.count() == 7
    cells = quality.cell_counts(raw).collect()[0]
    assert (cells["missing_cells"], cells["blank_cells"]) == (13, 2)
    assert profiling.duplicate_stats(raw).collect()[0]["duplicate_count"] == 1
    assert quality.completeness_score(raw).collect()[0][0] == 69.39
    assert quality.uniqueness_score(raw).collect()[0][0] == 85.71


def test_clean_parse_and_score(spark, tmp_dir):
    cleaned = pipeline.structural_clean(_people(spark, tmp_dir))
    assert [f.simpleString() for f in cleaned.schema.fields] == [
        "name:string", "age:bigint", "age_1:bigint", "join_date:string", "score_:bigint", "notes:string",
        "column_6:string",
    ]
    assert cleaned.count() == 5
    assert cleaned.where(F.col("name") == "Ann").count() == 2

    done = pipeline.finalize(cleaned, ["join_date"], {"age": (0, 100)})
    dates = sorted(
        (r["join_date"].date().isoformat() if r["join_date"] else "") for r in done.table.select("join_date").collect()
    )
    assert dates == ["", "2024-01-02", "2024-01-05", "2024-01-05", "2024-02-13"]
    d = done.date_report.collect()[0]
    assert (d["checked_values"], d["invalid_dates"], d["valid_percentage"]) == (5, 1, 80.0)
    r = done.assessment.check_ranges.collect()[0]
    assert (r["checked_values"], r["out_of_range_values"], r["valid_percentage"]) == (4, 1, 75.0)
    constant = {row["column_name"]: row["constant_value"] for row in done.assessment.constant_columns.collect()}
    assert constant == {"notes": None, "column_6": "x"}
    outliers = {row["column_name"]: row["valid_percentage"] for row in done.assessment.iqr_outliers.collect()}
    assert outliers == {"age": 75.0, "age_1": 100.0, "score_": 80.0}
    scores = done.assessment.quality_score.collect()[0]
    assert (scores["completeness_score"], scores["uniqueness_score"], scores["validity_score"]) == (77.14, 80.0, 82.0)
    assert scores["quality_score"] == 79.71
