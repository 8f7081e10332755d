"""Cases that once gave wrong results or lost rows."""

import math
import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablequality.functions.dates import with_parsed_dates
from tablequality.operators import approx, cleaning, profiling
from tablequality.operators.quantiles import exact_quantiles
from tablequality.plans import loading, pipeline
from tablequality.sinks.tables import Target, new_database
from tablequality.sources import workbook
from tablequality.sources.csv_text import lines_of_files, parse_records, read_csv, typed_table
from tablequality.streaming.jobs import append_stream, read_appended


def test_building_a_date_parse_starts_no_job(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-01-05",)], "d string").distinct()
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    with_parsed_dates(df, {"p": "d"})
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_duplicate_removal_keeps_nan(spark):
    df = spark.createDataFrame([(1, math.nan), (1, math.nan), (2, 3.0)], "a int, b double")
    rows = dict(tuple(r) for r in cleaning.drop_duplicate_rows(df).collect())
    assert math.isnan(rows[1]) and rows[2] == 3.0 and len(rows) == 2


def test_signed_zeros_are_one_value(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.0,)], "v double")
    assert profiling.column_profile(df).first()["num_unique_values"] == 2


def test_finalize_without_date_columns(spark):
    done = pipeline.finalize(spark.createDataFrame([(1, 2.0), (2, 3.0)], "a int, b double"))
    assert done.date_report.count() == 0
    assert done.assessment.quality_score.count() == 1


def test_longer_csv_record_is_refused(spark, tmp_dir):
    path = os.path.join(tmp_dir, "long.csv")
    with open(path, "w") as file:
        file.write("a,b\n1,2\n3,4,5\n")
    with pytest.raises(ValueError, match="line 3"):
        read_csv(spark, path)


def test_frequent_values_keep_their_counts(spark):
    df = spark.range(100).select(F.when(F.col("id") < 60, "x").otherwise("y").alias("v")).coalesce(1)
    assert [tuple(r) for r in approx.approx_top_values(df, "v", k=2).collect()] == [("x", 60.0), ("y", 40.0)]


@pytest.mark.parametrize("lost", ["one commit", "all commits"])
def test_stopped_load_is_completed(spark, tmp_dir, lost):
    database = new_database(spark, os.path.join(tmp_dir, uuid.uuid4().hex))
    target, ledger = Target(table="rows", database=database), Target(table="ledger", database=database)
    df = spark.createDataFrame([("f1", 1), ("f1", 2), ("f2", 3), ("f2", 4), ("f2", 5)], "file string, v int")
    loading.load_by_unit(df, "file", target, ledger)
    # As if the run had stopped while it recorded what was loaded.
    log = spark.table(ledger.qualified())
    kept = (F.col("status") == "claimed") | ((F.col("unit") == "f1") & F.lit(lost == "one commit"))
    left = spark.createDataFrame(log.where(kept).collect(), log.schema)
    left.write.insertInto(ledger.qualified(), overwrite=True)
    done = loading.load_by_unit(df, "file", target, ledger)
    assert sorted(r["v"] for r in spark.table(target.qualified()).collect()) == [1, 2, 3, 4, 5]
    assert {r["unit"] for r in done.collect()} == {"f1", "f2"}


def test_two_streams_add_to_one_table(spark, tmp_dir):
    target = Target(table="both", database=new_database(spark, os.path.join(tmp_dir, uuid.uuid4().hex)))
    for name, values in (("one", [1, 2]), ("two", [3])):
        folder = os.path.join(tmp_dir, name)
        spark.createDataFrame([(v,) for v in values], "v int").write.parquet(folder)
        stream = spark.readStream.schema("v int").parquet(folder)
        append_stream(stream, target, os.path.join(tmp_dir, "state", name)).awaitTermination()
    assert sorted(r["v"] for r in read_appended(spark, target, ["v"]).collect()) == [1, 2, 3]


def test_quotes_inside_plain_text_are_text(spark, tmp_path):
    # Made-up uploads with stray quotes, read like pandas reads them.
    for n, text in enumerate((
        'size,part\n5" pipe,1\nbolt,2\nnut,3\n',
        'a,b\n"x"y,1\n"p ""q""\nr",2\nz"",3\n',
        'a,b\n1,"open\n5"" wide, ""\nend"\n2,5"\n"3",4"\n',
    )):
        path = tmp_path / f"{n}.csv"
        path.write_text(text)
        expected = pd.read_csv(path)
        found = read_csv(spark, str(path)).toPandas()
        assert found.astype(str).values.tolist() == expected.astype(str).values.tolist()


def test_large_file_is_read_in_blocks(spark, tmp_path):
    path = tmp_path / "long.csv"
    path.write_text("n,t\n" + "".join(f'{i},"a\n{i}"\n' for i in range(2000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        lines = lines_of_files(spark, str(path))
        assert [r[0] for r in lines.select("line_no").orderBy("line_no").collect()] == list(range(1, 4002))
        assert [tuple(r) for r in read_csv(spark, str(path)).collect()] == [(i, f"a\n{i}") for i in range(2000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_first_sheet_becomes_a_typed_table(spark):
    # Made-up cells: an empty row, a missing header and an error cell.
    cells = [(1, 1, "text", "n"), (1, 2, "text", "flag"), (2, 1, "number", "1"), (2, 2, "bool", "TRUE"),
             (4, 1, "number", "3"), (4, 2, "error", "#DIV/0!"), (4, 3, "text", " x ")]
    df = spark.createDataFrame(
        [(7, "b.xlsx", 0, "s", r, c, kind, value, None) for r, c, kind, value in cells], workbook.CELLS_SCHEMA
    )
    table = typed_table(parse_records(workbook.first_sheet_records(df)))
    assert table.dtypes == [("n", "bigint"), ("flag", "boolean"), ("Unnamed: 2", "string")]
    assert [tuple(r) for r in table.collect()] == [(1, True, None), (None, None, None), (3, None, " x ")]
    assert pipeline.structural_clean(table).count() == 2


def test_quantiles_of_a_large_group_are_counted_in_several_tasks(spark):
    values = [("big", float(i * i % 997)) for i in range(3000)] + [("small", 1.0), ("small", 4.0)]
    long = spark.createDataFrame(values, "g string, value double")
    found = exact_quantiles(long, ["g"], [0.25, 0.5])
    rows = {r["g"]: r["q"] for r in found.collect()}
    assert rows["big"] == np.quantile([v for g, v in values if g == "big"], [0.25, 0.5]).tolist()
    assert rows["small"] == [1.75, 2.5]


def test_dashboard_counts_days_of_every_date_column(spark):
    df = spark.sql("select date'2024-01-01' a, timestamp_ntz'2024-01-02 10:00:00' b, id n from range(3)")
    board = pipeline.explore(df)
    assert sorted((r[0], str(r[1]), r[2]) for r in board.daily_counts.collect()) == [("a", "2024-01-01", 3), ("b", "2024-01-02", 3)]
    assert board.distribution_summaries.select("q25", "median", "q75").first()[:] == (0.5, 1.0, 1.5)
