"""Per-upload analyses over a folder of CSV files read with :mod:`..sources.csv_text`.

Every file is its own small table with its own header and types, so the
reports are grouped by ``file_id``: one aggregation covers all files at
once, and no file is ever collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import percentage
from ..functions.text import WHITESPACE
from ..operators.cleaning import normalized_names_expr
from ..operators.explore import top_k_per_group
from ..session import ensure_checkpoint_dir
from ..sources.csv_text import ParsedUploads, first_lines, inferred_type, reader_names, running_total, typed_text
from ..sources.workbook import parse_first_sheets


def _cell_counts(parsed: ParsedUploads) -> DataFrame:
    """Per file: records, header width, null cells and blank string cells."""
    typed = parsed.typed
    nulls = F.size(F.filter("fields", lambda x: x.isNull()))
    blanks = F.size(
        F.filter(
            F.zip_with("fields", "types", lambda v, t: (t == "string") & (F.btrim(v, F.lit(WHITESPACE)) == "")),
            lambda b: F.coalesce(b, F.lit(False)),
        )
    )
    per_record = typed.select("file_id", nulls.alias("n"), blanks.alias("b"))
    return per_record.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n").cast("long").alias("missing_cells"),
        F.sum("b").cast("long").alias("blank_cells"),
    )


def _distinct_records(parsed: ParsedUploads) -> DataFrame:
    """Per file: distinct records, comparing typed values with null equal to null."""
    return parsed.typed.select("file_id", "fields").distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("distinct_records")
    )


def rejected_files(parsed: ParsedUploads, all_files: DataFrame) -> DataFrame:
    """``file_id, reason, line_no`` of files that are empty, have a header only, or
    have a record with more fields than the header, which starts at ``line_no``."""
    longer = parsed.rejected.select("file_id", F.col("record_no").alias("line_no"))
    with_header = parsed.headers.select("file_id", F.lit(True).alias("has_header"))
    with_rows = parsed.records.select("file_id", F.lit(True).alias("has_rows")).distinct()
    reason = (
        F.when(F.col("line_no").isNotNull(), F.lit("more fields than the header"))
        .when(F.col("has_header").isNull(), F.lit("empty file"))
        .otherwise(F.lit("header only, no records"))
    )
    return (
        all_files.select("file_id").distinct()
        .join(longer, "file_id", "left")
        .join(with_header, "file_id", "left")
        .join(with_rows, "file_id", "left")
        .where(F.col("has_rows").isNull())
        .select("file_id", reason.alias("reason"), "line_no")
    )


@dataclass
class UploadOverview:
    """Accepted files' overview, rejected files with reasons, and a preview
    of the first ten records of each accepted file."""

    overview: DataFrame
    rejected: DataFrame
    preview: DataFrame


def upload_overview(parsed: ParsedUploads, all_files: DataFrame, preview_records: int = 10) -> UploadOverview:
    """``file_id, num_rows, num_columns, missing_cells, duplicate_rows,
    duplicate_percentage`` for every file with a header and at least one
    record.  All other files are rejected with a reason (:func:`rejected_files`)."""
    counts = _cell_counts(parsed).join(_distinct_records(parsed), "file_id")
    width = parsed.headers.select("file_id", "num_columns")
    overview = counts.join(width, "file_id").select(
        "file_id",
        F.col("records").alias("num_rows"),
        F.col("num_columns").cast("int").alias("num_columns"),
        "missing_cells",
        (F.col("records") - F.col("distinct_records")).alias("duplicate_rows"),
        percentage(F.col("records") - F.col("distinct_records"), F.col("records")).alias("duplicate_percentage"),
    )
    # First records of each file: a per-file top-k on the record number.
    ordered = parsed.records.select("file_id", F.col("record_no").alias("value"), (-F.col("record_no")).alias("count"))
    first = top_k_per_group(ordered, ["file_id"], preview_records)
    preview = first.join(parsed.records.withColumnRenamed("record_no", "value"), ["file_id", "value"]).select(
        "file_id", F.col("rank").alias("record"), "fields"
    )
    return UploadOverview(overview=overview, rejected=rejected_files(parsed, all_files), preview=preview)


def upload_quality(parsed: ParsedUploads) -> DataFrame:
    """``file_id, records, completeness_score, uniqueness_score,
    quality_score`` per file with records; validity is 100 (no rules)."""
    counts = _cell_counts(parsed).join(_distinct_records(parsed), "file_id")
    width = parsed.headers.select("file_id", "num_columns")
    j = counts.join(width, "file_id")
    cells = F.col("records") * F.col("num_columns")
    comp = percentage(cells - F.col("missing_cells") - F.col("blank_cells"), cells)
    uniq = percentage(F.col("distinct_records"), F.col("records"))
    scored = j.select("file_id", "records", comp.alias("completeness_score"), uniq.alias("uniqueness_score"))
    total = F.rint(F.col("completeness_score") * 100) + F.rint(F.col("uniqueness_score") * 100) + F.lit(10000.0)
    return scored.select("*", (F.rint(total / 3) / 100).alias("quality_score"))


def header_names(lines: DataFrame) -> DataFrame:
    """``file_id, position, header, column_name``: line 1 of each file split
    as CSV, read the way the reader names columns, then normalized."""
    heads = first_lines(lines).select(
        "file_id",
        "header_fields",
        normalized_names_expr(reader_names(F.col("header_fields"))).alias("names"),
    )
    return heads.select(
        "file_id",
        F.posexplode(F.arrays_zip("header_fields", "names")).alias("position", "pair"),
    ).select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        F.col("pair.header_fields").alias("header"),
        F.col("pair.names").alias("column_name"),
    )


@dataclass
class CleanedUploads:
    """Per-file cleaning summary, and the cleaned records of files that kept rows:
    ``file_id, fields, column_names, types``."""

    summary: DataFrame
    cleaned: DataFrame


def clean_uploads(parsed: ParsedUploads) -> CleanedUploads:
    """Default cleaning of every file at once: one copy per duplicate record
    (typed values, null equal to null), drop records whose fields are all
    null, trim string fields (empty results null), normalize header names.

    Records equal only after trimming both stay, as trimming comes last.
    """
    distinct = parsed.typed.select("file_id", "types", "fields").distinct()
    non_empty = distinct.where(F.exists("fields", lambda x: x.isNotNull()))
    trimmed = non_empty.select(
        "file_id",
        F.zip_with(
            "fields",
            "types",
            lambda v, t: F.when(t == "string", F.nullif(F.btrim(v, F.lit(WHITESPACE)), F.lit(""))).otherwise(v),
        ).alias("fields"),
    )
    names = parsed.headers.select(
        "file_id", "num_columns", normalized_names_expr(F.col("names")).alias("column_names")
    )
    before = parsed.typed.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_before"))
    after = trimmed.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_after"))
    summary = (
        names.join(before, "file_id", "left")
        .join(after, "file_id", "left")
        .where(F.col("rows_before").isNotNull())
        .select(
            "file_id",
            F.col("rows_before").cast("long"),
            F.coalesce(F.col("rows_after"), F.lit(0)).cast("long").alias("rows_after"),
            F.col("num_columns").cast("int").alias("columns"),
            (F.coalesce(F.col("rows_after"), F.lit(0)) == 0).alias("failed"),
        )
    )
    types = parsed.columns.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("position", "inferred_type"))).alias("typed"))
    layout = names.join(types, "file_id").select("file_id", "column_names", F.col("typed.inferred_type").alias("types"))
    cleaned = trimmed.join(layout, "file_id")
    return CleanedUploads(summary=summary, cleaned=cleaned)


@dataclass
class CleanedWorkbooks:
    """``columns`` describes each cleaned table, ``rows`` holds its records like
    :class:`CleanedUploads`, ``emptied`` names the workbooks with no rows left."""

    columns: DataFrame
    rows: DataFrame
    emptied: DataFrame


def clean_workbooks(cells: DataFrame) -> CleanedWorkbooks:
    """Default cleaning of the first sheet of every workbook, as :func:`clean_uploads` does it.

    ``columns`` has ``book_id, position, column_name, data_type, non_null`` and
    ``table_rows``, both counted after cleaning.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    # The report, the emptied workbooks and the written tables all read the cleaned rows.
    rows = clean_uploads(parse_first_sheets(cells)).cleaned.withColumnRenamed("file_id", "book_id").checkpoint()
    fields = rows.select("book_id", "column_names", "types", F.posexplode("fields").alias("position", "value"))
    columns = (
        fields.groupBy(
            "book_id",
            F.col("position").cast("int").alias("position"),
            F.get("column_names", F.col("position")).alias("column_name"),
            F.get("types", F.col("position")).alias("data_type"),
        )
        .agg(F.count("value").alias("non_null"), F.count(F.lit(1)).alias("table_rows"))
    )
    emptied = cells.select("book_id", "book_name").distinct().join(rows.select("book_id"), "book_id", "left_anti")
    return CleanedWorkbooks(columns, rows, emptied)


def typed_cells(parsed: ParsedUploads) -> DataFrame:
    """Every field of every record: ``file_id, record`` (from 1), ``position,
    column_name, data_type`` and the value in the column of its type, the other
    three being null."""
    numbered = running_total(parsed.typed.withColumn("one", F.lit(1)), ["file_id"], "record_no", "one", "before")
    cells = numbered.select(
        "file_id", (F.col("before") + 1).cast("long").alias("record"), F.posexplode("fields").alias("position", "value")
    )
    columns = parsed.columns.select("file_id", "position", F.col("header").alias("column_name"), F.col("inferred_type").alias("data_type"))
    values = [
        F.when(F.col("data_type") == kind, F.col("value")).cast(kind).alias(f"{kind}_value")
        for kind in ("bigint", "double", "boolean", "string")
    ]
    return cells.join(columns, ["file_id", "position"]).select(
        "file_id", "record", "position", "column_name", "data_type", *values
    )


@dataclass
class CombinedUploads:
    """``columns`` describes each combined table, ``rows`` holds its records:
    ``file_name, fields, column_names, types``."""

    columns: DataFrame
    rows: DataFrame


def combine_uploads(parsed: ParsedUploads) -> CombinedUploads:
    """Put all files with the same normalized column names into one typed table.

    What each file says against a type is added up over a table's files before
    the type is chosen, so the order of files does not matter and no value is
    read again.  Files without records take no part.

    ``columns`` has ``table_header`` (names joined by commas), ``position,
    column_name, data_type, num_files, num_rows`` and ``non_null``.
    """
    counts = parsed.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    names = normalized_names_expr(F.col("names"))
    files = parsed.headers.join(counts, "file_id").select("file_id", "file_name", "records", names.alias("column_names"))
    sizes = files.groupBy("column_names").agg(F.count(F.lit(1)).alias("num_files"), F.sum("records").alias("num_rows"))
    against = ["non_null", "not_bigint", "not_number", "not_bool"]
    evidence = parsed.evidence.join(files.select("file_id", "column_names"), "file_id").groupBy("column_names", "position")
    evidence = evidence.agg(*[F.sum(name).alias(name) for name in against])
    columns = evidence.join(sizes, "column_names").select(
        "column_names",
        F.array_join("column_names", ",").alias("table_header"),
        F.col("position").cast("int").alias("position"),
        F.get("column_names", F.col("position")).alias("column_name"),
        inferred_type().alias("data_type"),
        "num_files",
        "num_rows",
        "non_null",
    ).checkpoint(eager=True)
    types = columns.groupBy("column_names").agg(F.array_sort(F.collect_list(F.struct("position", "data_type"))).alias("typed"))
    layout = files.join(types, "column_names").select("file_id", "file_name", "column_names", F.col("typed.data_type").alias("types"))
    rows = parsed.records.join(layout, "file_id").select(
        "file_name", F.zip_with("fields", "types", typed_text).alias("fields"), "column_names", "types"
    )
    return CombinedUploads(columns.drop("column_names"), rows)


def write_typed_tables(rows: DataFrame, folder: str, label: str, one_folder_each: bool = False) -> DataFrame:
    """Write records of many layouts as real tables: one for each distinct list of names and types.

    ``rows`` has ``fields`` (text), ``column_names``, ``types`` and a column
    ``label`` that says where a record comes from.  It stays a column of every
    table - with underscores behind its name, if the table has that name already
    - or becomes its partition column with ``one_folder_each``.  The rows are
    written once by layout, and each table then reads its own part.

    Returns ``path, column_names, types`` of every table.
    """
    spark, staged = rows.sparkSession, f"{folder}/by_layout"
    keyed = rows.withColumn("layout", F.hex(F.xxhash64("column_names", "types")))
    keyed.select("layout", label, "fields", "column_names", "types").write.partitionBy("layout").parquet(staged)
    # One row per layout, so few: files of one kind share it.
    kinds = spark.read.schema("column_names array<string>, types array<string>, layout string").parquet(staged)
    layouts = kinds.select("layout", "column_names", "types").distinct().collect()
    written = []
    for layout, names, types in layouts:
        kept = label
        while kept in names:
            kept += "_"
        fields = [F.get("fields", F.lit(i)).cast(kind).alias(name) for i, (name, kind) in enumerate(zip(names, types, strict=True))]
        table = spark.read.parquet(f"{staged}/layout={layout}").select(F.col(label).alias(kept), *fields)
        path = f"{folder}/tables/{layout}"
        # The rows of one folder are brought together first, or every task would write a file into every folder.
        (table.hint("rebalance", kept).write.partitionBy(kept) if one_folder_each else table.write).parquet(path)
        written.append((path, names, types))
    return spark.createDataFrame(written, "path string, column_names array<string>, types array<string>")
