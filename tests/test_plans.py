"""Plan shape: work stays in the JVM and scans do not grow with columns."""

from pyspark.sql import functions as F

from tablequality.operators import cleaning, profiling, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _wide(spark, k):
    cols = [F.when(F.col("id") % (i + 2) == 0, F.lit(None)).otherwise(F.col("id") * i).alias(f"c{i}") for i in range(k)]
    return spark.range(100).select(*cols, F.lit(" x ").alias("s"))


def test_core_reports_run_without_python(spark):
    df = _wide(spark, 5)
    for out in (
        quality.completeness_score(df),
        quality.uniqueness_score(df),
        quality.iqr_outliers(df),
        profiling.column_profile(df),
        profiling.numeric_summary(df),
        cleaning.cleaning_report(df),
        cleaning.trim_text(df),
    ):
        plan = _plan(out)
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_scans_do_not_grow_with_columns(spark):
    for report in (quality.completeness_score, cleaning.cleaning_report, profiling.missing_values,
                   quality.iqr_outliers, profiling.column_profile):
        counts = [_plan(report(_wide(spark, k))).count("Range (") for k in (5, 50)]
        assert counts[0] == counts[1], (report.__name__, counts)


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/order_export.parquet")
    plan = _plan(quality.completeness_score(df.select("store_code", "unit_price").where(F.col("store_code") == "ST-0007")))
    assert "PushedFilters: [IsNotNull(store_code), EqualTo(store_code,ST-0007)]" in plan
    assert "ReadSchema: struct<store_code:string,unit_price:double>" in plan
