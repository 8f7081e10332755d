"""Reading uploaded CSV files held as lines: ``(file_id, line_no, line)``.

Each file is read the way a spreadsheet-style CSV reader reads it: comma
separated, ``"`` quotes with doubled quotes inside, quoted fields may span
lines, blank lines skipped, a trailing carriage return is not part of the
line.  The first record is the header; an empty header name becomes
``Unnamed: i`` and a repeated one gets ``.1``, ``.2`` by occurrence.  Cells
equal to a missing-value token are null, and each column's type is inferred
per file: ``bigint`` when every value is an integer, else ``double`` when
every value is a number, else ``boolean`` for True/False spellings, else
``string``; a column of nulls only is ``double``.

Everything is Spark expressions over the lines table; files are never
collected.  A quote opens a field only where the field starts, so whether a
line begins inside quotes depends on the lines before it.  That is worked out in
two levels (within chunks of lines, then across chunks), so even one enormous
file is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from ..session import ensure_checkpoint_dir

# Cell texts read as missing: the empty field and these tokens.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
# Spellings read as booleans.
TRUE_SPELLINGS = ("True", "TRUE", "true")
FALSE_SPELLINGS = ("False", "FALSE", "false")
# Whitespace a number may carry around it.
NUMBER_PADDING = " \t\n\u000b\u000c\r"

# A quoted part at a field's start (doubled quotes inside), which plain text may follow.
QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
# One field after a comma.
FIELD_PATTERN = f",((?:{QUOTED_PATTERN})?+[^,]*+)"
# Text from a field's start whose last field is quoted and not closed.
OPEN_PATTERN = rf'^(?:(?:{QUOTED_PATTERN}[^,]*+|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+\z'

LINE_CHUNK = 65536


def running_total(df: DataFrame, keys: list[str], order: str, value: str, out: str, how: str = "sum",
                  chunk: int = LINE_CHUNK) -> DataFrame:
    """Add ``out`` = sum (or max) of ``value`` over the rows of the same
    ``keys`` strictly before this row in ``order`` (an integer column).

    Two levels: totals per chunk of ``order`` values and their running
    totals per key, then a running total inside each chunk.  A key holding
    a huge share of the rows is spread over its chunks.
    """
    agg = F.sum if how == "sum" else F.max
    ck = F.floor(F.col(order) / F.lit(chunk))
    with_chunk = df.withColumn("__chunk", ck)
    per_chunk = with_chunk.groupBy(*keys, "__chunk").agg(agg(value).alias("__chunk_total"))
    before_chunk = per_chunk.select(
        *keys,
        "__chunk",
        agg("__chunk_total")
        .over(Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__chunk_before"),
    )
    inside = agg(value).over(
        Window.partitionBy(*keys, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = with_chunk.withColumn("__inside", inside).join(before_chunk, [*keys, "__chunk"])
    if how == "sum":
        total = F.coalesce(F.col("__chunk_before"), F.lit(0)) + F.coalesce(F.col("__inside"), F.lit(0))
    else:
        total = F.greatest(F.col("__chunk_before"), F.col("__inside"))
    return joined.withColumn(out, total).drop("__chunk", "__inside", "__chunk_before")


def _unquote(f: Column) -> Column:
    quoted = F.regexp_extract(f, f"^{QUOTED_PATTERN}", 0)
    inner = F.replace(F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit('""'), F.lit('"'))
    return F.when(f.startswith('"') & (quoted != ""), F.concat(inner, F.substring(f, F.length(quoted) + 1, F.length(f)))).otherwise(f)


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def reader_names(fields: Column) -> Column:
    """Header names as read: ``Unnamed: i`` for empty ones, ``.k`` on the
    k-th repeat of a name."""
    named = F.transform(
        fields, lambda x, i: F.when(F.coalesce(x, F.lit("")) == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(x)
    )
    return F.transform(
        named,
        lambda x, i: F.when(
            F.size(F.filter(F.slice(named, 1, i), lambda y: y == x)) == 0, x
        ).otherwise(F.concat(x, F.lit("."), F.size(F.filter(F.slice(named, 1, i), lambda y: y == x)).cast("string"))),
    )


@dataclass
class ParsedUploads:
    """An uploaded CSV folder read into Spark.

    ``headers``: ``file_id, file_name, header_fields`` (raw text),
    ``names`` (as read), ``num_columns``.
    ``records``: ``file_id, record_no, fields`` - data records only, with
    raw field text padded to the header's width.
    ``evidence``: ``file_id, position`` and how many values are not null, and how
    many of those rule a type out: counts that add up over any set of files.
    ``columns``: ``file_id, position, header, inferred_type, non_null``.
    ``cells``: ``file_id, record_no, fields`` with typed canonical text:
    null for missing, numbers normalized, booleans ``true``/``false``.
    ``rejected``: ``file_id, record_no`` - the first record of each file that
    has more fields than the header, and so cannot be read without loss.
    These files are in none of the other tables.
    """

    headers: DataFrame
    records: DataFrame
    evidence: DataFrame
    columns: DataFrame
    typed: DataFrame
    rejected: DataFrame


def _opened(text: Column, inside: int) -> Column:
    """1 if a line that begins ``inside`` quotes (or not) leaves a quoted field open, else 0."""
    begun = F.concat(F.lit('"'), text) if inside else text
    return F.when(text.contains('"'), begun.rlike(OPEN_PATTERN).cast("int")).otherwise(F.lit(inside))


def _without_return(text: Column) -> Column:
    """Text without a carriage return at its very end; ``$`` would also match before other line separators."""
    return F.regexp_replace(text, r"\r\z", "")


def _begin_states(rows: DataFrame, w: WindowSpec) -> DataFrame:
    """Add what decides how each row begins: ``__settled``, the state that the last
    row with equal ``__end0`` and ``__end1`` left (null if there is none), and
    ``__flips``, how often it has changed since."""
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.coalesce(F.sum(F.when(F.col("__end0") > F.col("__end1"), 1).otherwise(0)).over(before), F.lit(0))
    settles = F.when(F.col("__end0") == F.col("__end1"), F.struct(F.col("__end0").alias("state"), F.col("__all_flips").alias("flips")))
    counted = rows.withColumn("__all_flips", flips)
    last = counted.withColumn("__last", F.last(settles, ignorenulls=True).over(before))
    return last.withColumn("__settled", F.col("__last.state")).withColumn(
        "__flips", F.col("__all_flips") - F.coalesce("__last.flips", F.lit(0))
    ).drop("__last", "__all_flips")


def _end_state(start: int) -> Column:
    """How a line ends if its chunk begins in the state ``start``."""
    begins = (F.coalesce("__settled", F.lit(start)) + F.col("__flips")) % 2
    return F.when(begins == 0, F.col("__end0")).otherwise(F.col("__end1"))


def records_of(lines: DataFrame, chunk: int = LINE_CHUNK) -> DataFrame:
    """``file_id, file_name, record_no, text``: the logical records of every
    file (multi-line quoted fields joined), blank lines skipped.  The
    header is the record with the smallest ``record_no`` of its file;
    ``record_no`` is the line number where the record starts.

    A line continues a record when it begins inside quotes.  Each line either
    settles how the next one begins, keeps it or flips it; so the state before a
    line is what the last settling line left, flipped by the lines since.
    Lines are cut into chunks of ``chunk`` line numbers; one window pass per
    chunk computes, for both possible states at the chunk's start, where records
    start and the last start so far.  A small per-chunk table then fixes each
    chunk's true state and the last start of earlier chunks, so no task ever
    needs a whole file.  Single-line records, the usual case, are not shuffled
    again.
    """
    base = lines.select(
        "file_id",
        "file_name",
        "line_no",
        F.col("line").alias("text"),
        F.floor(F.col("line_no") / F.lit(chunk)).alias("__chunk"),
    ).select(
        "*",
        _opened(_without_return(F.col("text")), 0).alias("__end0"),
        _opened(_without_return(F.col("text")), 1).alias("__end1"),
        F.col("text").rlike(r"^[ \t]*\r?\z").alias("__blank"),
    )
    w = Window.partitionBy("file_id", "__chunk").orderBy("line_no")
    staged = _begin_states(base, w)
    for v in (0, 1):
        cont = (F.coalesce("__settled", F.lit(v)) + F.col("__flips")) % 2 == 1
        staged = staged.withColumn(f"__cont{v}", cont).withColumn(
            f"__start{v}", F.when(~cont & ~F.col("__blank"), F.col("line_no"))
        )
    for v in (0, 1):
        staged = staged.withColumn(
            f"__last{v}", F.max(f"__start{v}").over(w.rowsBetween(Window.unboundedPreceding, 0))
        ).withColumn(f"__next_cont{v}", F.lead(f"__cont{v}").over(w))
    # The window pass feeds the chunk table and the line placement; it is
    # checkpointed to the shared checkpoint folder so it runs once.
    ensure_checkpoint_dir(lines.sparkSession)
    staged = staged.checkpoint(eager=True)
    per_chunk = staged.groupBy("file_id", "__chunk").agg(
        F.max_by(_end_state(0), "line_no").alias("__end0"),
        F.max_by(_end_state(1), "line_no").alias("__end1"),
        F.max("__start0").alias("__ls0"),
        F.max("__start1").alias("__ls1"),
    )
    wc = Window.partitionBy("file_id").orderBy("__chunk")
    chunks = _begin_states(per_chunk, wc).withColumn(
        "__inside", (F.coalesce("__settled", F.lit(0)) + F.col("__flips")) % 2
    ).withColumn(
        "__ls", F.when(F.col("__inside") == 0, F.col("__ls0")).otherwise(F.col("__ls1"))
    ).withColumn(
        "__prev_ls", F.max("__ls").over(wc.rowsBetween(Window.unboundedPreceding, -1))
    ).select("file_id", "__chunk", "__inside", "__prev_ls")
    # The first chunk of a file begins outside quotes, so only lines further down need the chunk table.
    top = staged.where(F.col("__chunk") == 0).select("*", F.lit(0).alias("__inside"), F.lit(None).cast("long").alias("__prev_ls"))
    joined = top.unionByName(staged.where(F.col("__chunk") != 0).join(chunks, ["file_id", "__chunk"]))
    outside = F.col("__inside") == 0
    cont = F.when(outside, F.col("__cont0")).otherwise(F.col("__cont1"))
    start = F.when(outside, F.col("__start0")).otherwise(F.col("__start1"))
    last = F.when(outside, F.col("__last0")).otherwise(F.col("__last1"))
    next_cont = F.when(outside, F.col("__next_cont0")).otherwise(F.col("__next_cont1"))
    placed = joined.select(
        "file_id",
        "file_name",
        "line_no",
        "text",
        F.when(cont, F.coalesce(last, F.col("__prev_ls"))).otherwise(start).alias("record_no"),
        F.coalesce(start.isNotNull() & (next_cont == F.lit(False)), F.lit(False)).alias("__single"),
    ).where(F.col("record_no").isNotNull())
    singles = placed.where(F.col("__single")).select("file_id", "file_name", "record_no", "text")
    multi = placed.where(~F.col("__single")).groupBy("file_id", "file_name", "record_no").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]),
            "\n",
        ).alias("text")
    )
    # Before the end of a record, a carriage return is part of a quoted field.
    return singles.unionByName(multi).withColumn("text", _without_return(F.col("text")))


def inferred_type() -> Column:
    """The type that fits all values of a column, from its added-up evidence."""
    return (
        F.when(F.coalesce("non_null", F.lit(0)) == 0, F.lit("double"))
        .when(F.col("not_bigint") == 0, F.lit("bigint"))
        .when(F.col("not_number") == 0, F.lit("double"))
        .when(F.col("not_bool") == 0, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def is_null_token(c: Column) -> Column:
    """Whether a cell's text is read as missing."""
    return c.isNull() | c.isin(*NULL_TOKENS)


def parse_uploads(lines: DataFrame) -> ParsedUploads:
    """Parse every file of a lines table (see the module notes)."""
    return parse_records(
        records_of(lines).select("file_id", "file_name", "record_no", csv_fields(F.col("text")).alias("fields"))
    )


def _evidence(recs: DataFrame) -> DataFrame:
    """The evidence of every file held as records (see :class:`ParsedUploads`).

    The header is counted like any record and then taken off again, so the records
    need not be joined with the place of their header.
    """
    cells = recs.select("file_id", "record_no", F.posexplode("fields").alias("position", "value"))
    present, stripped = ~is_null_token(F.col("value")), F.btrim(F.col("value"), F.lit(NUMBER_PADDING))
    against = {
        "non_null": F.lit(True),
        "not_bigint": ~(stripped.rlike(INTEGER_PATTERN) & stripped.try_cast("bigint").isNotNull()),
        "not_number": ~stripped.rlike(NUMBER_PATTERN),
        "not_bool": ~F.col("value").isin(*TRUE_SPELLINGS, *FALSE_SPELLINGS),
    }
    marked = cells.select("file_id", "record_no", "position", *[(present & c).cast("int").alias(n) for n, c in against.items()])
    return marked.groupBy("file_id", "position").agg(*[(F.sum(n) - F.min_by(n, "record_no")).alias(n) for n in against])


def parse_records(recs: DataFrame) -> ParsedUploads:
    """Headers, types and values of files held as records: ``file_id, file_name,
    record_no, fields``; the first record of a file is its header.

    A file with a record longer than its header is only in ``rejected``.
    """
    # Headers, data records and type statistics all read the records:
    # checkpoint them once to the shared checkpoint folder.
    ensure_checkpoint_dir(recs.sparkSession)
    recs = recs.checkpoint(eager=True)
    # One row per file, also read by all of them.
    first = recs.groupBy("file_id").agg(
        F.min("record_no").alias("__header_no"),
        F.min_by(F.struct("file_name", "fields"), "record_no").alias("__header"),
        F.max(F.size("fields")).alias("__widest"),
    ).withColumn("__width", F.size("__header.fields")).checkpoint(eager=True)
    too_wide = F.col("__widest") > F.col("__width")
    accepted = first.where(~too_wide)
    headers = accepted.select(
        "file_id",
        F.col("__header.file_name").alias("file_name"),
        F.col("__header.fields").alias("header_fields"),
        reader_names(F.col("__header.fields")).alias("names"),
        F.col("__width").alias("num_columns"),
    )
    data = recs.join(accepted.select("file_id", "__header_no", "__width"), "file_id").where(
        F.col("record_no") > F.col("__header_no")
    ).select(
        "file_id",
        "record_no",
        F.transform(
            F.sequence(F.lit(0), F.col("__width") - 1),
            lambda i: F.when(
                ~is_null_token(F.get(F.col("fields"), i)), F.get(F.col("fields"), i)
            ),
        ).alias("fields"),
    )
    stats = _evidence(recs).join(accepted.select("file_id"), "file_id", "left_semi")
    positions = headers.select("file_id", F.posexplode("names").alias("position", "header"))
    columns = positions.join(stats, ["file_id", "position"], "left").select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "header",
        inferred_type().alias("inferred_type"),
        F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
    )
    types = columns.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "inferred_type"))), lambda x: x["inferred_type"])
        .alias("types")
    )
    typed = data.join(types, "file_id").select(
        "file_id",
        "record_no",
        "types",
        F.zip_with("fields", "types", typed_text).alias("fields"),
    )
    longer = recs.join(first.where(too_wide).select("file_id", "__width"), "file_id").where(F.size("fields") > F.col("__width"))
    rejected = longer.groupBy("file_id").agg(F.min("record_no").alias("record_no"))
    return ParsedUploads(headers=headers, records=data, evidence=stats, columns=columns, typed=typed, rejected=rejected)


def typed_text(value: Column, kind: Column) -> Column:
    """A cell's value in canonical text for its inferred type."""
    s = F.btrim(value, F.lit(NUMBER_PADDING))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind == "bigint", s.try_cast("bigint").cast("string"))
        .when(kind == "double", s.try_cast("double").cast("string"))
        .when(kind == "boolean", F.when(value.isin(*TRUE_SPELLINGS), F.lit("true")).otherwise(F.lit("false")))
        .otherwise(value)
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """``file_id, header_fields``: line 1 of every file whose line 1 is not
    empty, split as a CSV record."""
    return lines.where(F.col("line_no") == 1).select("file_id", _without_return(F.col("line")).alias("text")).where(
        F.col("text") != ""
    ).select("file_id", csv_fields(F.col("text")).alias("header_fields"))



def lines_of_files(spark, path: str) -> DataFrame:
    """``file_id, file_name, line_no, line`` for every file under ``path``.

    A large file is read in blocks by many tasks.  Lines are numbered within
    their block first, and a small table of lines per block gives the rest.
    ``file_id`` is a hash of the path.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    return lines.join(blocks, ["path", "block"]).select(
        F.xxhash64("path").alias("file_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"),
        "line",
    )


class EmptyFileError(ValueError):
    """Raised for a CSV file with no header."""


def typed_table(parsed: ParsedUploads) -> DataFrame:
    """The data records of a single parsed file as a typed DataFrame with
    the header's names (as read) and each column's inferred type."""
    cols = parsed.columns.orderBy("position").collect()
    if not cols:
        raise EmptyFileError("the file has no header")
    exprs = []
    for c in cols:
        v = F.get(F.col("fields"), F.lit(c["position"]))
        s = F.btrim(v, F.lit(NUMBER_PADDING))
        kind = c["inferred_type"]
        if kind == "bigint":
            e = s.try_cast("bigint")
        elif kind == "double":
            e = s.try_cast("double")
        elif kind == "boolean":
            e = F.when(v.isin(*TRUE_SPELLINGS), F.lit(True)).when(v.isin(*FALSE_SPELLINGS), F.lit(False))
        else:
            e = v
        exprs.append(e.alias(c["header"]))
    return parsed.records.orderBy("record_no").select(*exprs)


def read_csv(spark, path: str) -> DataFrame:
    """Read one CSV file with its header and inferred column types.

    Missing-value tokens become null; dates stay text.  Raises
    :class:`EmptyFileError` for an empty file; a header-only file gives a
    table with no rows.  Raises :class:`ValueError` for a record with more
    fields than the header.
    """
    parsed = parse_uploads(lines_of_files(spark, path))
    if longer := parsed.rejected.first():
        raise ValueError(f"line {longer['record_no']} of {path} has more fields than the header")
    return typed_table(parsed)
