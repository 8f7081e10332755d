"""Jobs over uploaded files: CSV files held as lines (``csv_lines``) and
spreadsheet workbooks held as cells (``workbook_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import uploads
from ..session import ensure_checkpoint_dir, new_run_dir
from ..sources.csv_text import ParsedUploads, parse_uploads
from ..sources.tables import read_table
from ..sources.workbook import first_sheet_overview, first_sheet_values


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def _parsed(spark: SparkSession, data_dir: str, run: str) -> ParsedUploads:
    """All uploads parsed; rejected files are written to ``run`` with their reasons."""
    lines = _lines(spark, data_dir)
    parsed = parse_uploads(lines)
    uploads.rejected_files(parsed, lines).write.parquet(run + "/rejected")
    return parsed


def upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted file's column names and inferred types; rejections are
    written to a run folder next to it."""
    parsed = _parsed(spark, data_dir, new_run_dir(spark, "upload-schemas"))
    return parsed.columns.join(parsed.records.select("file_id"), "file_id", "left_semi")


def typed_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted file's typed values as one long table; rejections are
    written to a run folder next to it."""
    return uploads.typed_cells(_parsed(spark, data_dir, new_run_dir(spark, "upload-cells")))


def combine_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the tables that files with one header make together; the
    tables, with each row's file name, are written to a run folder."""
    run = new_run_dir(spark, "combine-uploads")
    combined = uploads.combine_uploads(_parsed(spark, data_dir, run))
    uploads.write_typed_tables(combined.rows, run, "file_name")
    return combined.columns


def upload_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header turned into lower-case ASCII unique column names."""
    return uploads.header_names(_lines(spark, data_dir))


def upload_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw overview per accepted file; rejections and previews are written
    to a run folder next to it."""
    lines = _lines(spark, data_dir)
    parsed = parse_uploads(lines)
    report = uploads.upload_overview(parsed, lines)
    run = new_run_dir(spark, "upload-overview")
    report.rejected.write.parquet(run + "/rejected")
    report.preview.write.parquet(run + "/preview")
    return report.overview


def clean_each_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default cleaning of every file; each kept file is written as its own
    typed table, failed and rejected files are only reported.

    Files with the same names and types lie next to each other, as ``file_id``
    partitions of one folder, so they can also be read together.
    """
    run = new_run_dir(spark, "clean-uploads")
    parsed = _parsed(spark, data_dir, run)
    result = uploads.clean_uploads(parsed)
    summary = result.summary
    kept = result.cleaned.join(summary.where(~F.col("failed")).select("file_id"), "file_id", "left_semi")
    uploads.write_typed_tables(kept, run, "file_id", one_folder_each=True)
    return summary


def upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, uniqueness and quality of every accepted file as read;
    rejections are written to a run folder next to it."""
    return uploads.upload_quality(_parsed(spark, data_dir, new_run_dir(spark, "upload-quality")))


def workbook_first_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sheet of every workbook as a long typed table."""
    return first_sheet_values(read_table(spark, data_dir, "workbook_cells"))


def workbook_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and empty cells of every workbook's first sheet."""
    return first_sheet_overview(read_table(spark, data_dir, "workbook_cells"))


def clean_workbooks(cells: DataFrame) -> DataFrame:
    """Default cleaning of every workbook's first sheet, given the decoded cells.

    Each cleaned workbook is written as its own typed table in a run folder,
    where those with no rows left are listed; the result describes the columns.
    """
    run = new_run_dir(cells.sparkSession, "clean-workbooks")
    ensure_checkpoint_dir(cells.sparkSession)
    # Decoded once; sheets, dates and names are all read from the cells.
    result = uploads.clean_workbooks(cells.checkpoint())
    result.emptied.write.parquet(run + "/emptied")
    uploads.write_typed_tables(result.rows, run, "book_id", one_folder_each=True)
    return result.columns
