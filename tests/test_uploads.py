"""Uploaded CSV files held as lines, checked against pandas' reader."""

import io

import pandas as pd
from pyspark.sql import functions as F

from tablequality.jobs import uploads as jobs
from tablequality.plans import uploads
from tablequality.sources.csv_text import parse_uploads

# Made-up uploads: a quoted field over two lines, doubled quotes, carriage
# returns, blank lines, repeated and empty headers, missing-value tokens.
FILES = {
    1: 'id,Name,Name,,note\r\n1,"Ann ""A""",x,,NA\r\n2,"two\nlines",y,,\r\n\r\n3,Bob,y,,null\r\n3,Bob,y,,null\r\n',
    2: "a,b,c\n1,2.5,True\n2,3,FALSE\n,,\n",
    3: "only,header\n",
    4: "",
    5: 'x\n" 7 "\n8\n',
}


def _lines(spark):
    rows = []
    for fid, text in FILES.items():
        for n, line in enumerate(text.split("\n"), start=1):
            rows.append((fid, f"f{fid}.csv", n, line))
    return spark.createDataFrame(rows, "file_id bigint, file_name string, line_no bigint, line string")


def test_headers_types_and_counts_match_pandas(spark):
    parsed = parse_uploads(_lines(spark))
    cols = parsed.columns.toPandas()
    for fid, text in FILES.items():
        mine = cols[cols.file_id == fid].sort_values("position")
        if not text:
            assert mine.empty
            continue
        ref = pd.read_csv(io.StringIO(text))
        assert list(mine.header) == list(ref.columns)
        assert list(mine.non_null) == [int(ref[c].notna().sum()) for c in ref.columns]
    types = {(r["file_id"], r["header"]): r["inferred_type"] for r in parsed.columns.collect()}
    assert types[(2, "a")] == "bigint" and types[(2, "b")] == "double" and types[(2, "c")] == "boolean"
    assert types[(1, "Name")] == "string" and types[(3, "only")] == "double" and types[(5, "x")] == "bigint"


def test_overview_rejects_empty_and_header_only_files(spark):
    lines = _lines(spark)
    report = uploads.upload_overview(parse_uploads(lines), lines)
    over = {r["file_id"]: r for r in report.overview.collect()}
    assert set(over) == {1, 2, 5}
    assert (over[1]["num_rows"], over[1]["duplicate_rows"], over[1]["num_columns"]) == (4, 1, 5)
    assert over[2]["missing_cells"] == 3
    assert {r["file_id"]: r["reason"] for r in report.rejected.collect()} == {
        3: "header only, no records", 4: "empty file"
    }
    assert report.preview.where(F.col("file_id") == 1).count() == 4


def test_files_with_longer_records_are_rejected_with_the_line(spark, tmp_dir):
    # Made-up upload: the third line has a field more than the header.
    rows = [(6, "f6.csv", n, line) for n, line in enumerate(["a,b", "1,2", "3,4,5", "6,7,8"], start=1)]
    schema = "file_id bigint, file_name string, line_no bigint, line string"
    lines = _lines(spark).unionByName(spark.createDataFrame(rows, schema))
    lines.write.parquet(f"{tmp_dir}/csv_lines.parquet")
    parsed = parse_uploads(lines)
    rejected = {r["file_id"]: (r["reason"], r["line_no"]) for r in uploads.rejected_files(parsed, lines).collect()}
    assert rejected == {
        3: ("header only, no records", None), 4: ("empty file", None), 6: ("more fields than the header", 3)
    }
    for job in (jobs.upload_schemas, jobs.upload_overviews, jobs.upload_quality, jobs.clean_each_upload):
        found = {r["file_id"] for r in job(spark, tmp_dir).select("file_id").collect()}
        assert found == {1, 2, 5}, job


def test_header_names(spark):
    got = {(r["file_id"], r["position"]): r["column_name"] for r in uploads.header_names(_lines(spark)).collect()}
    assert [got[(1, i)] for i in range(5)] == ["id", "name", "name1", "unnamed_3", "note"]


def test_clean_each_upload(spark):
    summary = {r["file_id"]: r for r in uploads.clean_uploads(parse_uploads(_lines(spark))).summary.collect()}
    assert (summary[1]["rows_before"], summary[1]["rows_after"], summary[1]["failed"]) == (4, 3, False)
    assert (summary[2]["rows_before"], summary[2]["rows_after"]) == (3, 2)


def test_record_boundaries_do_not_depend_on_chunking(spark):
    from tablequality.sources.csv_text import records_of

    # Made-up file: quoted fields spanning two and three lines, across chunk edges.
    text = 'a,b\n1,"x\ny"\n2,"p\n\nq"\n3,z\n\n4,"""w"""\n'
    rows = [(9, "g.csv", n, line) for n, line in enumerate(text.split("\n"), start=1)]
    lines = spark.createDataFrame(rows, "file_id bigint, file_name string, line_no bigint, line string")
    whole = sorted(tuple(r) for r in records_of(lines).collect())
    for size in (1, 2, 3):
        assert sorted(tuple(r) for r in records_of(lines, chunk=size).collect()) == whole
    assert [r[3] for r in whole] == ["a,b", '1,"x\ny"', '2,"p\n\nq"', "3,z", '4,"""w"""']


def _file(spark, *texts: str):
    rows = [(i, f"f{i}.csv", n, line) for i, text in enumerate(texts) for n, line in enumerate(text.split("\n"), start=1)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, line_no bigint, line string")


def test_returns_and_separators_inside_fields_are_kept(spark):
    # Made-up files: Windows line ends inside quotes, and lines that hold only an unusual separator.
    texts = ['a,b\r\n"x\r\n\r\ny",1\r\n\u2028\r\n \t\r\nz\r\u2028,2\r\n', 'a\n\u2028\n\x85\n"p\r"\r\n']
    found = {(r["file_id"], r["record_no"]): r["fields"] for r in parse_uploads(_file(spark, *texts)).records.collect()}
    assert found == {
        (0, 2): ["x\r\n\r\ny", "1"], (0, 5): ["\u2028", None], (0, 7): ["z\r\u2028", "2"],
        (1, 2): ["\u2028"], (1, 3): ["\x85"], (1, 4): ["p\r"],
    }


def test_typed_cells(spark):
    cells = uploads.typed_cells(parse_uploads(_lines(spark)))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in cells.where("file_id in (2, 5)").collect()}
    assert found[(2, 1, 1)] == ("b", "double", None, 2.5, None, None)
    assert found[(2, 2, 2)] == ("c", "boolean", None, None, False, None)
    assert found[(2, 3, 0)] == ("a", "bigint", None, None, None, None)
    assert found[(5, 1, 0)] == ("x", "bigint", 7, None, None, None)
    assert len(found) == 11 and cells.where("file_id in (3, 4)").count() == 0
    assert cells.where("file_id = 1 and record = 2 and position = 1").first()["string_value"] == "two\nlines"


def test_files_with_one_header_become_one_typed_table(spark, tmp_dir):
    # Made-up uploads: the second file has text where the first has whole numbers.
    lines = _file(spark, "Id,file name\n01,1\n2,2.5\n", "ID,File Name\nx,\n", "id,file_name\n", "n\nTrue\n")
    combined = uploads.combine_uploads(parse_uploads(lines))
    assert sorted(tuple(r) for r in combined.columns.collect()) == [
        ("id,file_name", 0, "id", "string", 2, 3, 3),
        ("id,file_name", 1, "file_name", "double", 2, 3, 2),
        ("n", 0, "n", "boolean", 1, 1, 1),
    ]
    tables = {tuple(r["column_names"]): spark.read.parquet(r["path"]) for r in uploads.write_typed_tables(combined.rows, tmp_dir, "file_name").collect()}
    assert sorted(map(tuple, tables["id", "file_name"].collect())) == [("f0.csv", "01", 1.0), ("f0.csv", "2", 2.5), ("f1.csv", "x", None)]
    assert tables["id", "file_name"].columns == ["file_name_", "id", "file_name"]
    assert dict(tables["n",].dtypes) == {"file_name": "string", "n": "boolean"}


def test_cleaned_uploads_are_written_with_their_types(spark, tmp_dir):
    cleaned = uploads.clean_uploads(parse_uploads(_lines(spark))).cleaned
    paths = uploads.write_typed_tables(cleaned, tmp_dir, "file_id", one_folder_each=True).collect()
    path = next(r["path"] for r in paths if r["column_names"] == ["a", "b", "c"])
    table = spark.read.parquet(f"{path}/file_id=2")
    assert table.dtypes == [("a", "bigint"), ("b", "double"), ("c", "boolean")]
    assert sorted(map(tuple, table.collect())) == [(1, 2.5, True), (2, 3.0, False)]


def test_types_are_inferred_without_joining_the_records(spark):
    parsed = parse_uploads(_lines(spark))
    plan = parsed.evidence._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "LeftSemi" in plan
    found = {(r["file_id"], r["position"]): tuple(r)[2:] for r in parsed.evidence.collect()}
    assert found[2, 0] == (2, 0, 0, 2) and found[2, 1] == (2, 1, 0, 2) and found[2, 2] == (2, 2, 2, 0) and found[3, 0] == (0, 0, 0, 0)
