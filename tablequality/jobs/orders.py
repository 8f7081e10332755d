"""Jobs over the store order export (``order_export``).

The order export is a raw upload appended from many files: repeated rows,
padded and blank text, missing-value tokens, dates typed in a dozen formats,
NaN and outliers in prices.  Each function is one job: it reads the tables
under ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col, is_string, missing
from ..functions.dates import with_parsed_dates
from ..functions.numbers import is_number_text, number_from_text, percentage

from ..operators import approx, cleaning, explore, profiling, quality

from ..operators.quantiles import exact_quantiles
from ..operators.long import numeric_long
from ..plans import pipeline
from ..plans.rules import rules_for
from ..plans.grouped import group_quality, missing_by_day
from ..session import ensure_checkpoint_dir, new_run_dir
from ..sinks.csv import write_csv
from ..sinks.tables import infer_sql_types
from ..sources.tables import read_table

TABLE = "order_export"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def trim_order_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text cell stripped of edge whitespace; empty results null."""
    return cleaning.trim_text(orders(spark, data_dir))


def drop_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each whole-row duplicate."""
    return cleaning.drop_duplicate_rows(orders(spark, data_dir))


def drop_empty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding a value in at least one column."""
    return cleaning.drop_empty_rows(orders(spark, data_dir))


def drop_sparse_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export without columns that are 90% or more null, NaN or blank."""
    return cleaning.drop_sparse_columns(orders(spark, data_dir), 0.9)


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``order_date`` parsed cell by cell into ``timestamp_ntz``."""
    return cleaning.parse_date_columns(orders(spark, data_dir), ["order_date"])


def order_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column non-missing and missing counts, blanks counted as missing."""
    return cleaning.cleaning_report(orders(spark, data_dir))


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type, exact distinct values, missing count and share."""
    return profiling.column_profile(orders(spark, data_dir))


def order_column_profile_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile with HyperLogLog distinct counts in a single pass."""
    return profiling.column_profile(orders(spark, data_dir), approximate=True)


def order_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and logical size in MiB."""
    return profiling.overview(orders(spark, data_dir))


def order_duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier identical row, and their share."""
    return profiling.duplicate_stats(orders(spark, data_dir))


def order_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows in load order (``loaded_at``, then ``order_ref``)."""
    return profiling.preview(orders(spark, data_dir), 10, ["loaded_at", "order_ref"])


def order_blank_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank strings per text column."""
    return quality.blank_strings(orders(spark, data_dir))


def order_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cells neither null, NaN nor blank."""
    return quality.completeness_score(orders(spark, data_dir))


def order_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows as a share of rows."""
    return quality.uniqueness_score(orders(spark, data_dir))


def order_uniqueness_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness from a HyperLogLog estimate of distinct rows."""
    return approx.approx_uniqueness(orders(spark, data_dir))


def order_top_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent priority values, compared exactly."""
    return explore.top_categories(orders(spark, data_dir), "priority", 20)


def order_top_stores_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated twenty most frequent store codes, one pass, bounded memory."""
    return approx.approx_top_values(orders(spark, data_dir), "store_code", 20)


def order_daily_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar day of ``ship_ts``."""
    return explore.daily_counts(orders(spark, data_dir), "ship_ts")


def order_sql_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL column types sized from the export's values."""
    return infer_sql_types(orders(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default structural cleaning, written to a run folder and read back.

    Fails when no rows or columns remain.
    """
    cleaned = pipeline.structural_clean_plan(orders(spark, data_dir))
    path = new_run_dir(spark, "structural-clean") + "/cleaned"
    cleaned.write.parquet(path)
    out = spark.read.parquet(path)
    if not out.columns or out.isEmpty():
        raise pipeline.EmptyResultError("structural cleaning left no rows or columns")
    return out


def clean_orders_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat structural cleaning until a pass returns exactly its input.

    One pass can leave new duplicates (rows that differed only by padding)
    and all-null rows (rows that were all blank).  Each pass is checkpointed
    to the shared checkpoint folder, so lineage stays short; a pass changed
    nothing when no row was removed and no text was trimmed.
    """
    ensure_checkpoint_dir(spark)
    current = orders(spark, data_dir)
    passes = 0
    while True:
        passes += 1
        trimmed = F.lit(0).cast("long")
        for f in current.schema.fields:
            if is_string(f.dataType):
                c = col(f.name)
                trimmed = trimmed + (c.isNotNull() & ~F.equal_null(cleaning.trim_to_null(c), c)).cast("long")
        stats = current.agg(F.count(F.lit(1)).alias("rows"), F.sum(trimmed).alias("trims")).collect()[0]
        nxt = pipeline.structural_clean_plan(current, normalize_names=False).checkpoint(eager=True)
        remaining = nxt.count()
        if remaining == stats["rows"] and not stats["trims"]:
            current = nxt
            break
        current = nxt
    return current.select("*", F.lit(passes).cast("int").alias("passes"))


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every order line of the fully cleaned export."""
    stable = clean_orders_until_stable(spark, data_dir).drop("passes")
    return cleaning.latest_versions(stable, key="order_ref", time="loaded_at")


def order_duplicates_after_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicates before and after trimming text: the copies cleaning leaves behind."""
    df = orders(spark, data_dir)
    before = profiling.row_counts(df)
    after = profiling.row_counts(cleaning.trim_text(df)).select(F.col("distinct_rows").alias("distinct_after"))
    from ..operators.rows import merge_rows

    both = merge_rows(before, after)
    return both.select(
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicates_before"),
        (F.col("rows") - F.col("distinct_after")).alias("duplicates_after_trim"),
        (F.col("distinct_rows") - F.col("distinct_after")).alias("hidden_duplicates"),
    )


def order_clean_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null, NaN or blank) cells per column before and after cleaning."""
    raw = orders(spark, data_dir)
    cleaned = pipeline.structural_clean_plan(raw, normalize_names=False)
    names = raw.columns

    def long(df: DataFrame, tag: str) -> DataFrame:
        counts = cleaning.missing_or_blank_counts(df)
        return counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(i).alias("col_idx"),
                            F.col("rows").alias(f"rows_{tag}"),
                            F.col(f"m{i}").alias(f"missing_{tag}"),
                        )
                        for i in range(len(names))
                    ]
                )
            )
        )

    joined = long(raw, "before").join(long(cleaned, "after"), "col_idx")
    from ..operators.long import name_of

    return joined.select(
        "col_idx",
        name_of(names, F.col("col_idx")).alias("column_name"),
        "rows_before",
        "rows_after",
        "missing_before",
        "missing_after",
        percentage(F.col("missing_before"), F.col("rows_before")).alias("missing_pct_before"),
        percentage(F.col("missing_after"), F.col("rows_after")).alias("missing_pct_after"),
    ).orderBy("col_idx").drop("col_idx")


def order_completeness_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness per store code as stored (variants are their own groups)."""
    df = orders(spark, data_dir).where(F.col("store_code").isNotNull())
    return group_quality(df, ["store_code"], with_duplicates=False).select(
        "store_code", "num_rows", "missing_cells", "blank_cells", "completeness_score"
    )


def order_quality_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and uniqueness per source file."""
    df = orders(spark, data_dir).where(F.col("source_file").isNotNull())
    return group_quality(df, ["source_file"], with_duplicates=True).select(
        "source_file",
        "num_rows",
        "missing_cells",
        "blank_cells",
        "duplicate_rows",
        "completeness_score",
        "uniqueness_score",
    )


def order_daily_missing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per load day and column."""
    df = orders(spark, data_dir)
    return missing_by_day(df, "loaded_at")


def _order_flags(df: DataFrame, rules) -> tuple[DataFrame, list[str]]:
    """Add one boolean flag per configured check to the export."""
    types = {f.name: f.dataType for f in df.schema.fields}
    flags = {}
    work = df
    date_cols = [c for c in rules.date_columns if c in types]
    if date_cols:
        work = with_parsed_dates(work, {f"__parsed_{c}": c for c in date_cols})
        for c in date_cols:
            flags[f"{'date' if c == 'order_date' else c}_invalid"] = col(c).isNotNull() & F.col(f"__parsed_{c}").isNull()
    names = {"unit_price": "price", "discount_pct": "discount", "qty_text": "qty"}
    for c, (lo, hi) in rules.ranges.items():
        if c not in types:
            continue
        label = names.get(c, c)
        if is_string(types[c]):
            num = number_from_text(col(c))
            flags[f"{label}_non_numeric"] = col(c).isNotNull() & ~is_number_text(col(c))
        else:
            num = F.when(~missing(col(c), types[c]), col(c).cast("double"))
        flags[f"{label}_out_of_range"] = F.coalesce(num.isNotNull() & quality.outside_bounds(num, lo, hi), F.lit(False))
    return work, list(flags.items())


def flag_invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with one boolean per failed check, never null.

    Checks: an ``order_date`` that does not parse, ``unit_price`` outside
    its range, ``discount_pct`` outside its range, ``qty_text`` not a
    number or outside its range, and ``unit_price`` beyond 1.5 IQR of its
    exact quartiles.  The quartile fences are two numbers, computed first
    and used as constants in the row-level pass.
    """
    df = orders(spark, data_dir)
    rules = rules_for(read_table(spark, data_dir, "column_rules"), TABLE)
    work, flags = _order_flags(df, rules)
    q = exact_quantiles(numeric_long(df, ["unit_price"]), ["col_idx"], [0.25, 0.75], few_groups=True).collect()
    flag_map = dict(flags)
    if q:
        q1, q3 = q[0]["q"]
        lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        price = F.when(~missing(col("unit_price"), df.schema["unit_price"].dataType), col("unit_price"))
        flag_map["price_outlier"] = F.coalesce((price < lf) | (price > uf), F.lit(False))
    else:
        flag_map["price_outlier"] = F.lit(False)
    order = ["date_invalid", "price_out_of_range", "discount_out_of_range", "qty_non_numeric", "qty_out_of_range",
             "price_outlier"]
    out = [F.coalesce(flag_map.get(n, F.lit(False)), F.lit(False)).alias(n) for n in order]
    return work.select(*[col(c) for c in df.columns], *out)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into passing rows and a quarantine with reasons.

    Both parts are written as tables in a run folder; the quarantine (rows
    failing a date or range rule, with the names of the failed checks) is
    returned.  Together the parts hold every input row exactly once.
    """
    df = orders(spark, data_dir)
    rules = rules_for(read_table(spark, data_dir, "column_rules"), TABLE)
    work, flags = _order_flags(df, rules)
    order = ["date_invalid", "price_out_of_range", "discount_out_of_range", "qty_non_numeric", "qty_out_of_range"]
    flag_map = dict(flags)
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(flag_map.get(n, F.lit(False)), F.lit(False)), F.lit(n)) for n in order]),
        lambda x: x.isNotNull(),
    )
    tagged = work.select(*[col(c) for c in df.columns], reasons.alias("reasons"))
    run = new_run_dir(spark, "quarantine")
    tagged.write.partitionBy().parquet(run + "/tagged")
    split = spark.read.parquet(run + "/tagged")
    split.where(F.size("reasons") == 0).drop("reasons").write.parquet(run + "/passing")
    split.where(F.size("reasons") > 0).write.parquet(run + "/quarantine")
    return spark.read.parquet(run + "/quarantine")


def _rules_and_table(spark: SparkSession, data_dir: str):
    return orders(spark, data_dir), rules_for(read_table(spark, data_dir, "column_rules"), TABLE)


def order_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One card: size, missing cells, duplicate rows, quality score, status."""
    df, rules = _rules_and_table(spark, data_dir)
    return pipeline.scorecard(df, pipeline.assess(df, rules.date_columns, rules.ranges))


def finalize_and_score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, check dates before parsing, parse, then score the parsed table.

    The cleaned table is parsed once, with raw and parsed dates side by
    side, and written to a run folder; the date report made from the raw
    dates feeds validity, and the scores read the written table.
    """
    df, rules = _rules_and_table(spark, data_dir)
    cleaned = pipeline.structural_clean_plan(df)
    run = new_run_dir(spark, "finalize")
    done = pipeline.finalize(cleaned, rules.date_columns, rules.ranges, parsed_path=run + "/parsed")
    if not done.table.columns or done.table.isEmpty():
        raise pipeline.EmptyResultError("structural cleaning left no rows or columns")
    return done.assessment.quality_score


def order_profile_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven profiling reports of the cleaned export, flattened to one
    long table ``report, item, metric, value`` (values as text)."""
    cleaned = pipeline.materialized(
        pipeline.structural_clean_plan(orders(spark, data_dir)), new_run_dir(spark, "profile") + "/cleaned"
    )
    bundle = pipeline.profile(cleaned, preview_rows=10, order_by=["loaded_at", "order_ref"])
    from ..plans.bundles import flatten_reports

    return flatten_reports(
        {
            "overview": (bundle.overview, None),
            "column_profile": (bundle.column_profile, "column_name"),
            "missing_values": (bundle.missing_values, "column_name"),
            "type_distribution": (bundle.type_distribution, "data_type"),
            "numeric_summary": (bundle.numeric_summary, "column_name"),
            "duplicate_stats": (bundle.duplicate_stats, None),
            "preview": (bundle.preview, "rank"),
        }
    )


def export_clean_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, parse ``order_date``, write a CSV folder, report what was written."""
    df, rules = _rules_and_table(spark, data_dir)
    cleaned = pipeline.structural_clean_plan(df)
    parsed = cleaning.parse_date_columns(cleaned, rules.date_columns)
    run = new_run_dir(spark, "export-csv")
    staged = run + "/parsed"
    parsed.write.parquet(staged)
    table = spark.read.parquet(staged)
    written = write_csv(table, run + "/csv")
    return written.agg(F.count(F.lit(1)).alias("rows_written")).select(
        "rows_written", F.lit(len(written.columns)).cast("int").alias("columns_written")
    )





def load_orders_by_source_file(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Raw export to a database table, one source file at a time.

    Rows without a source file are the empty rows and are dropped; cleaning
    and date parsing run within each file (whole-row duplicates never span
    files, since the file is a column).  Each file is appended once, also
    across restarts; per-file quality scores go to a ledger table.  Returns
    the target's summary, failing when it holds no rows.
    """
    from ..plans.loading import LOAD_ID, load_by_unit
    from ..sinks.tables import Target, new_database

    df, rules = _rules_and_table(spark, data_dir)
    files = df.where(F.col("source_file").isNotNull())
    cleaned = pipeline.structural_clean_plan(files)
    parsed = cleaning.parse_date_columns(cleaned, rules.date_columns)
    if database is None:
        database = new_database(spark, new_run_dir(spark, "upload-to-database") + "/db")
    target = Target(table="order_clean", database=database)
    ledger = Target(table="order_clean_loaded_files", database=database)
    load_by_unit(parsed, "source_file", target, ledger)
    table = spark.table(target.qualified()).drop(LOAD_ID)
    summary = table.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct("source_file").alias("files_loaded"),
    ).collect()[0]
    if summary["rows_loaded"] == 0:
        raise pipeline.EmptyResultError("the target holds no rows")
    return spark.createDataFrame(
        [(summary["rows_loaded"], summary["files_loaded"], len(table.columns), "Success")],
        "rows_loaded bigint, files_loaded bigint, columns_loaded int, status string",
    )


def order_unparseable_dates(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The most frequent ``order_date`` texts that no accepted layout parses:
    ``value, count``, by count then value.  Blank texts are included, since
    they fail to parse too; null cells are not."""
    df = orders(spark, data_dir).select("order_date")
    parsed = with_parsed_dates(df, {"__parsed": "order_date"}).select(
        "order_date", (F.col("order_date").isNotNull() & F.col("__parsed").isNull()).alias("__failed")
    )
    # Counting inside the aggregate keeps the parse below it as one
    # projection; a filter on the parsed value would be pushed down and
    # copy the whole parse expression into the scan's filter.
    return (
        parsed.groupBy(F.col("order_date").alias("value"))
        .agg(F.count_if("__failed").alias("count"))
        .where(F.col("count") > 0)
        .orderBy(F.desc("count"), "value")
        .limit(limit)
    )
