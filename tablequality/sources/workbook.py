"""Spreadsheet workbooks: decoding ``.xlsx`` files and reading first sheets.

Workbooks are decoded on the executors (``binaryFile`` source plus
``mapInPandas``; the standard library's ``zipfile`` and XML parser, no
spreadsheet library) into one long table of cells:

``book_id, book_name, sheet_index, sheet_name, row_idx, col_idx,
cell_kind, cell_value, cached_value``

with ``cell_kind`` one of ``text``, ``number``, ``bool``, ``date``,
``formula``, ``error``.  Everything after decoding - headers, typed values,
per-sheet sizes - is Spark expressions over that table, so a folder of
many workbooks is read in parallel, one task per file.
"""

from __future__ import annotations

import datetime as _dt
import re
import zipfile
from collections.abc import Iterator
from dataclasses import replace
from io import BytesIO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .csv_text import ParsedUploads, is_null_token, parse_records, typed_table

CELLS_SCHEMA = (
    "book_id bigint, book_name string, sheet_index int, sheet_name string, row_idx int, col_idx int, "
    "cell_kind string, cell_value string, cached_value string"
)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)


def _column_number(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _serial_to_iso(value: float, base_1904: bool) -> str:
    epoch = _dt.datetime(1904, 1, 1) if base_1904 else _dt.datetime(1899, 12, 30)
    moment = epoch + _dt.timedelta(days=value)
    return moment.replace(microsecond=round(moment.microsecond / 1000) * 1000 % 1000000).strftime("%Y-%m-%dT%H:%M:%S")


def decode_workbook(book_id: int, name: str, content: bytes) -> list[tuple]:
    """The non-empty cells of every sheet of one ``.xlsx`` file."""
    out: list[tuple] = []
    with zipfile.ZipFile(BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        date_styles: set[int] = set()
        if "xl/styles.xml" in names:
            styles = ElementTree.fromstring(z.read("xl/styles.xml"))
            custom = {
                int(f.get("numFmtId")): f.get("formatCode", "")
                for f in styles.findall("m:numFmts/m:numFmt", _NS)
            }
            for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or (fid in custom and _DATE_CODE.search(custom[fid].split(";")[0])):
                    date_styles.add(i)
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", _NS)
        base_1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for index, sheet in enumerate(wb.findall("m:sheets/m:sheet", _NS)):
            target = targets[sheet.get(_REL)].lstrip("/")
            path = target if target.startswith("xl/") else "xl/" + target
            root = ElementTree.fromstring(z.read(path))
            for row in root.findall("m:sheetData/m:row", _NS):
                for c in row.findall("m:c", _NS):
                    ref = c.get("r", "")
                    r_idx = int(re.sub(r"[^0-9]", "", ref) or row.get("r"))
                    c_idx = _column_number(ref)
                    t = c.get("t", "n")
                    f = c.find("m:f", _NS)
                    v = c.find("m:v", _NS)
                    text = v.text if v is not None else None
                    if t == "inlineStr":
                        text = "".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t"))
                    if f is not None:
                        kind, value, cached = "formula", "=" + (f.text or ""), text
                    elif text is None:
                        continue
                    elif t == "s":
                        kind, value, cached = "text", shared[int(text)], None
                    elif t in ("str", "inlineStr"):
                        kind, value, cached = "text", text, None
                    elif t == "b":
                        kind, value, cached = "bool", "TRUE" if text == "1" else "FALSE", None
                    elif t == "e":
                        kind, value, cached = "error", text, None
                    elif int(c.get("s", "0")) in date_styles:
                        kind, value, cached = "date", _serial_to_iso(float(text), base_1904), None
                    else:
                        kind, value, cached = "number", text.strip(), None
                    out.append((book_id, name, index, sheet.get("name"), r_idx, c_idx, kind, value, cached))
    return out


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [c.split(" ")[0] for c in CELLS_SCHEMA.split(", ")]
    for batch in batches:
        rows: list[tuple] = []
        for book_id, path, content in zip(batch["book_id"], batch["path"], batch["content"]):
            rows.extend(decode_workbook(int(book_id), path.rsplit("/", 1)[-1], bytes(content)))
        yield pd.DataFrame(rows, columns=cols)


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every ``.xlsx`` file under ``folder`` into the cells table.

    ``book_id`` is a 64-bit hash of the file's path, so files are numbered
    without moving their content.  Each file is decoded by one task; the
    decoded cells are ordinary rows from there on.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    numbered = files.select(F.xxhash64("path").alias("book_id"), "path", "content")
    return numbered.mapInPandas(_decode_files, CELLS_SCHEMA)


def _cell_text(kind, value, cached):
    """A cell's value as text: formulas give their cached value; errors and
    formulas without one give null."""
    return F.when(kind == "error", F.lit(None).cast("string")).when(kind == "formula", cached).otherwise(value)


def first_sheet_values(cells: DataFrame) -> DataFrame:
    """The first sheet of every workbook as a long typed table:
    ``book_id, row_number, column_name, value, kind``.

    Row 1 holds the header: a missing header at column ``c`` becomes
    ``Unnamed: c-1`` and a repeated one gets ``.1``, ``.2`` by occurrence.
    One row per present cell below the header.  A formula's kind is
    ``number`` when its cached value is numeric.
    """
    sheet = cells.where(F.col("sheet_index") == 0)
    text = _cell_text(F.col("cell_kind"), F.col("cell_value"), F.col("cached_value"))
    width = sheet.groupBy("book_id").agg(F.max("col_idx").alias("width"))
    header_cells = sheet.where(F.col("row_idx") == 1).select("book_id", "col_idx", text.alias("name"))
    grid = width.select("book_id", F.explode(F.sequence(F.lit(1), F.col("width"))).alias("col_idx"))
    named = grid.join(header_cells, ["book_id", "col_idx"], "left").select(
        "book_id",
        "col_idx",
        F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.concat(F.lit("Unnamed: "), (F.col("col_idx") - 1).cast("string")))
        .otherwise(F.col("name"))
        .alias("base"),
    )
    repeat = F.row_number().over(Window.partitionBy("book_id", "base").orderBy("col_idx")) - 1
    headers = named.select(
        "book_id",
        "col_idx",
        F.when(repeat == 0, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("."), repeat.cast("string")))
        .alias("column_name"),
    )
    numeric = F.col("cached_value").rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    body = sheet.where(F.col("row_idx") >= 2).select(
        "book_id",
        "col_idx",
        (F.col("row_idx") - 1).cast("int").alias("row_number"),
        text.alias("value"),
        F.when((F.col("cell_kind") == "formula") & numeric, F.lit("number")).otherwise(F.col("cell_kind")).alias("kind"),
    )
    return body.join(headers, ["book_id", "col_idx"]).select("book_id", "row_number", "column_name", "value", "kind")


def first_sheet_records(cells: DataFrame) -> DataFrame:
    """The first sheet of every workbook as records for ``parse_records``, empty rows included."""
    sheet = cells.where(F.col("sheet_index") == 0)
    text = _cell_text(F.col("cell_kind"), F.col("cell_value"), F.col("cached_value"))
    size = sheet.groupBy("book_id", "book_name").agg(F.max("row_idx").alias("rows"), F.max("col_idx").alias("width"))
    filled = sheet.groupBy("book_id", "row_idx").agg(F.map_from_entries(F.collect_list(F.struct("col_idx", text))).alias("cells"))
    grid = size.select("*", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row_idx"))
    return grid.join(filled, ["book_id", "row_idx"], "left").select(
        F.col("book_id").alias("file_id"),
        F.col("book_name").alias("file_name"),
        F.col("row_idx").cast("long").alias("record_no"),
        F.transform(F.sequence(F.lit(1), F.col("width")), lambda i: F.col("cells")[i]).alias("fields"),
    )


def parse_first_sheets(cells: DataFrame) -> ParsedUploads:
    """Names, types and values of the first sheet of every workbook, with ``book_id`` as ``file_id``.

    Text cells are typed like CSV fields.  A column whose values are all date
    cells is ``timestamp_ntz``, its values staying ISO text.  Headers are named
    as in :func:`first_sheet_values`.
    """
    parsed = parse_records(first_sheet_records(cells))
    text = _cell_text(F.col("cell_kind"), F.col("cell_value"), F.col("cached_value"))
    filled = cells.where((F.col("sheet_index") == 0) & (F.col("row_idx") > 1) & ~is_null_token(text))
    dates = filled.groupBy(F.col("book_id").alias("file_id"), (F.col("col_idx") - 1).alias("position")).agg(
        F.every(F.col("cell_kind") == "date").alias("only_dates")
    )
    kind = F.when(F.col("only_dates"), F.lit("timestamp_ntz")).otherwise(F.col("inferred_type"))
    columns = parsed.columns.join(dates, ["file_id", "position"], "left").withColumn("inferred_type", kind)
    names = F.transform(
        "header_fields", lambda name, i: F.when(F.coalesce(name, F.lit("")) == "", F.concat(F.lit("Unnamed: "), i)).otherwise(name)
    )

    def numbered(name: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice("names", F.lit(1), i), lambda other: other == name))
        return F.when(earlier > 0, F.concat(name, F.lit("."), earlier)).otherwise(name)

    headers = parsed.headers.withColumn("names", names).withColumn("names", F.transform("names", numbered))
    return replace(parsed, headers=headers, columns=columns.drop("only_dates"))


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The first sheet of one ``.xlsx`` file as a table, with names and types as ``read_csv`` gives them.

    Dates are ISO text; error cells and formulas without a cached value are null.
    Raises :class:`~tablequality.sources.csv_text.EmptyFileError` for an empty sheet.
    """
    return typed_table(parse_records(first_sheet_records(read_workbook_cells(spark, path))))


def first_sheet_overview(cells: DataFrame) -> DataFrame:
    """Per workbook's first sheet: ``book_id, num_rows`` (below the header),
    ``num_columns`` and ``null_cells`` (grid cells holding no value; error
    cells and formulas without a cached value hold none)."""
    sheet = cells.where(F.col("sheet_index") == 0)
    holds = (F.col("row_idx") >= 2) & _cell_text(F.col("cell_kind"), F.col("cell_value"), F.col("cached_value")).isNotNull()
    per_book = sheet.groupBy("book_id").agg(
        F.max("row_idx").alias("r"), F.max("col_idx").alias("k"), F.count_if(holds).alias("filled")
    )
    return per_book.select(
        "book_id",
        (F.col("r") - 1).cast("long").alias("num_rows"),
        F.col("k").cast("long").alias("num_columns"),
        ((F.col("r") - 1) * F.col("k") - F.col("filled")).cast("long").alias("null_cells"),
    )
