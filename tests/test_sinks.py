"""CSV folders and database tables: round trips and sized types."""

import datetime
import math
import os

import pytest


from tablequality.sinks.csv import EmptyTableError, write_csv
from tablequality.sinks.tables import Target, infer_sql_types, load_table, new_database, read_target, verify_load


def test_csv_round_trip(spark, tmp_dir):
    # Made-up rows: text needing quotes, an empty string, NaN, a fraction of a second.
    rows = [
        (1, 'pad, "q"\nline ', 1.0, True, datetime.datetime(2024, 1, 5, 10, 11, 12)),
        (2, "", float("nan"), False, datetime.datetime(2024, 1, 5, 10, 11, 12, 500000)),
        (3, None, 1e16, None, None),
        (4, " lead", 12345678.9, None, None),
    ]
    df = spark.createDataFrame(rows, "id long, s string, d double, b boolean, t timestamp_ntz").repartition(3)
    back = {r["id"]: r for r in write_csv(df, os.path.join(tmp_dir, "csv")).collect()}
    assert back["1"]["s"] == 'pad, "q"\nline ' and back["1"]["b"] == "True" and back["1"]["d"] == "1.0"
    assert back["1"]["t"] == "2024-01-05 10:11:12" and back["2"]["t"] == "2024-01-05 10:11:12.500000"
    assert back["2"]["s"] == "" and back["3"]["s"] is None and back["2"]["d"] is None
    assert back["3"]["d"] == "1e+16" and back["4"]["d"] == "12345678.9" and back["4"]["s"] == " lead"


def test_csv_refuses_empty_table(spark, tmp_dir):
    with pytest.raises(EmptyTableError):
        write_csv(spark.createDataFrame([], "a int"), os.path.join(tmp_dir, "csv"))
    assert not os.path.exists(os.path.join(tmp_dir, "csv"))


def test_sql_types(spark):
    df = spark.createDataFrame(
        [(2147483647, 2147483648, -2147483648, None, "x" * 255, "y" * 256, 1.5, True, datetime.datetime(2024, 1, 1))],
        "a bigint, b bigint, c bigint, d bigint, s string, t string, f double, g boolean, ts timestamp_ntz",
    )
    got = {r[0]: r[1] for r in infer_sql_types(df).collect()}
    assert got == {"a": "INT", "b": "BIGINT", "c": "BIGINT", "d": "BIGINT", "s": "VARCHAR(255)", "t": "TEXT",
                   "f": "FLOAT", "g": "BOOLEAN", "ts": "DATETIME"}
    assert infer_sql_types(spark.createDataFrame([], "a bigint")).collect()[0][1] == "INT"


def test_append_append_replace(spark, tmp_dir):
    df = spark.createDataFrame([(1, 0.1, float("nan")), (2, 2.5, 1.0)], "id bigint, x double, y double")
    target = Target("t_load", new_database(spark, os.path.join(tmp_dir, "db")))
    counts = []
    for mode in ("append", "append", "replace"):
        load_table(df, target, mode)
        counts.append(verify_load(spark, target).collect()[0]["rows_loaded"])
    assert counts == [2, 4, 2]
    stored = sorted(read_target(spark, target).collect())
    assert stored[0]["y"] is None and math.isclose(stored[0]["x"], 0.1, rel_tol=1e-7)
    with pytest.raises(ValueError):
        load_table(df, target, "upsert")
    with pytest.raises(ValueError):
        load_table(df, Target("bad-name", target.database), "append")


def test_verify_fails_on_empty_target(spark, tmp_dir):
    target = Target("t_empty", new_database(spark, os.path.join(tmp_dir, "db")))
    spark.sql(f"CREATE TABLE {target.qualified()} (a int) USING parquet")
    with pytest.raises(RuntimeError):
        verify_load(spark, target)

