"""Typed workbooks, newest versions, correlations with gaps, and profiles of growing tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablequality.operators.cleaning import latest_versions
from tablequality.plans.growing import grown_profile
from tablequality.plans.uploads import clean_workbooks, write_typed_tables

CELLS = (
    "book_id long, book_name string, sheet_index int, sheet_name string, row_idx int, col_idx int, "
    "cell_kind string, cell_value string, cached_value string"
)


def _book(book_id, rows, sheet=0):
    """Cells of a made-up workbook; each value is (kind, text) or (kind, text, cached)."""
    for r, row in enumerate(rows, start=1):
        for c, cell in enumerate(row, start=1):
            if cell:
                kind, value, cached = (*cell, None)[:3]
                yield book_id, f"b{book_id}.xlsx", sheet, f"s{sheet}", r, c, kind, value, cached


def test_workbooks_become_clean_typed_tables(spark, tmp_dir):
    day = ("date", "2024-01-05T00:00:00")
    rows = [
        [("text", "Units"), ("text", "Units"), ("text", "Day"), None, ("text", "Mixed")],
        [("number", "1"), ("text", " a "), day, ("formula", "=A1", "2.5"), day],
        [("number", "1"), ("text", " a "), day, ("formula", "=A1", "2.5"), day],
        [("text", "7"), ("text", "  "), None, ("error", "#REF!"), ("text", "05.01.2024")],
        [("text", "NA"), None, None, ("formula", "=A1")],
    ]
    header_only = [[("text", "x")]]
    cells = [*_book(1, rows), *_book(1, rows, sheet=1), *_book(2, header_only), *_book(3, [[("text", "x")], [("text", "null")]])]
    result = clean_workbooks(spark.createDataFrame(cells, CELLS))
    found = sorted(tuple(r) for r in result.columns.collect())
    assert found == [
        (1, 0, "units", "bigint", 2, 2),
        (1, 1, "units1", "string", 1, 2),
        (1, 2, "day", "timestamp_ntz", 1, 2),
        (1, 3, "unnamed_3", "double", 1, 2),
        (1, 4, "mixed", "string", 2, 2),
    ]
    assert {r["book_id"] for r in result.emptied.collect()} == {2, 3}
    (path,) = [r["path"] for r in write_typed_tables(result.rows, tmp_dir + "/out", "book_id", True).collect()]
    table = spark.read.parquet(path)
    assert dict(table.dtypes)["day"] == "timestamp_ntz" and table.agg(F.sum("units")).first()[0] == 8


def test_newest_version_wins_whole(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", 2, "tie"), ("a", None, "undated"), (None, 1, "x"), (None, 2, "y"), ("b", None, "z")]
    found = latest_versions(spark.createDataFrame(rows, "ref string, at int, note string"), "ref", "at").collect()
    assert {tuple(r) for r in found} == {rows[1], rows[2], rows[4], rows[5], rows[6]} and len(found) == 5


def test_profile_grows_by_new_files_only(spark, tmp_dir):
    rows = [(f"f{i % 40}" if i % 41 else None, i % 1500, float(i) if i % 3 else float("nan"), "" if i % 2 else None) for i in range(6000)]
    table = spark.createDataFrame(rows, "file string, id long, x double, blank string").withColumn("none", F.lit(None).cast("double"))
    store, some = tmp_dir + "/store", F.col("file").isin("f1", "f2", "f3") | F.col("file").isNull()
    early = grown_profile(table.where(some), "file", store).collect()
    assert early[0]["num_values"] + early[0]["missing_values"] == table.where(some).count()
    once = grown_profile(table, "file", store).collect()
    assert grown_profile(table, "file", store).collect() == once
    found = {r["column_name"]: r for r in once}
    x = np.array([r[2] for r in rows if r[2] == r[2]])
    assert (found["x"]["num_values"], found["x"]["missing_values"]) == (len(x), 6000 - len(x))
    assert (found["x"]["min_value"], found["x"]["max_value"]) == (1.0, 5999.0)
    assert found["x"]["mean"] == pytest.approx(x.mean())
    assert abs((x <= found["x"]["approx_median"]).sum() - len(x) / 2) <= 1 + 0.01 * len(x)
    assert found["id"]["approx_unique_values"] == pytest.approx(1500, rel=0.05)
    assert found["blank"]["approx_unique_values"] == 1 and found["blank"]["mean"] is None
    assert found["none"]["num_values"] == 0 and found["none"]["approx_median"] is None
    assert list(found) == table.columns


def test_each_folder_is_written_as_one_file(spark, tmp_dir):
    value = F.array(F.col("id").cast("string"))
    rows = spark.range(4000).repartition(16).select(
        (F.col("id") % 5).alias("book_id"), value.alias("fields"),
        F.array(F.lit("n")).alias("column_names"), F.array(F.lit("bigint")).alias("types"))
    spark.conf.set("spark.sql.files.openCostInBytes", 64 << 20)
    try:
        (path,) = [r["path"] for r in write_typed_tables(rows, tmp_dir + "/out", "book_id", True).collect()]
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    table = spark.read.parquet(path)
    assert table.count() == 4000 and len(table.inputFiles()) == 5
