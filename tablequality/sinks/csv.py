"""Writing a cleaned table as a folder of UTF-8 CSV part files.

Every column is rendered to text first, the way a spreadsheet user expects
to see it: booleans ``True``/``False``, doubles in shortest round-trip
form with ``.0`` on whole numbers, timestamps ``yyyy-MM-dd HH:mm:ss`` with a
fraction only when non-zero, NaN and null as an empty field.  Text is
written unchanged; fields holding a comma, quote, line break or edge
whitespace are quoted with doubled quotes, and an empty string is written
as ``""`` so that it reads back differently from null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col, is_float, is_integral, is_string
from ..functions.text import WHITESPACE_CLASS


class EmptyTableError(ValueError):
    """Raised instead of writing a table with no rows."""


_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _double_parts(c: Column) -> dict[str, Column]:
    """Sign, leading digit, fraction digits and exponent of Spark's text of a double."""
    s = c.cast("string")
    return {
        "s": s,
        "sign": F.regexp_extract(s, _SCI, 1),
        "lead": F.regexp_extract(s, _SCI, 2),
        "frac": F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", ""),
        "exp": F.regexp_extract(s, _SCI, 4).try_cast("int"),
        "nan": F.isnan(c),
    }


def _double_from_parts(p: dict[str, Column]) -> Column:
    s, sign, lead, frac, exp = p["s"], p["sign"], p["lead"], p["frac"], p["exp"]
    digits = F.concat(lead, frac)
    nd = F.length(digits)
    # Plain form: move the decimal point exp places.
    plain_big = F.when(
        exp + 1 >= nd,
        F.concat(digits, F.repeat(F.lit("0"), exp + 1 - nd), F.lit(".0")),
    ).otherwise(F.concat(F.substring(digits, 1, exp + 1), F.lit("."), F.substring(digits, exp + 2, 400)))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, plain_big).otherwise(plain_small))
    sci_mant = F.when(F.length(frac) == 0, lead).otherwise(F.concat(lead, F.lit("."), frac))
    mag = F.abs(exp).cast("string")
    sci = F.concat(
        sign,
        sci_mant,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), mag)).otherwise(mag),
    )
    rendered = F.when(exp.isNull(), s).when((exp >= -4) & (exp < 16), plain).otherwise(sci)
    rendered = F.when(s == "Infinity", F.lit("inf")).when(s == "-Infinity", F.lit("-inf")).otherwise(rendered)
    return F.when(~p["nan"], rendered)


def double_text(c: Column) -> Column:
    """A double as its shortest round-trip decimal text, Python style.

    Spark renders doubles like Java (``1.0E7``, ``1.0E-4``); this rewrites
    the scientific forms to plain decimals for exponents -5 < e < 16 and to
    ``1e+16`` style beyond.  NaN gives null.  For many columns at once use
    :func:`render_text`, which stages the work so generated code stays small.
    """
    return _double_from_parts(_double_parts(c))


def timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` only when the fraction is non-zero."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def render_text(df: DataFrame) -> DataFrame:
    """Every column rendered to its CSV text (null stays null).

    Floating columns are split into parts in one projection and assembled
    in the next, so each regular expression runs once per cell.
    """
    fields = df.schema.fields
    floats = [i for i, f in enumerate(fields) if is_float(f.dataType)]
    staged = df.select(
        *[col(f.name).alias(f"c{i}") for i, f in enumerate(fields)],
        *[
            v.alias(f"__p{i}_{k}")
            for i in floats
            for k, v in _double_parts(col(fields[i].name).cast("double")).items()
        ],
    )
    exprs = []
    for i, f in enumerate(fields):
        c, t = F.col(f"c{i}"), f.dataType
        if is_string(t):
            e = c
        elif isinstance(t, T.BooleanType):
            e = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif is_integral(t):
            e = c.cast("string")
        elif is_float(t):
            parts = {k: F.col(f"__p{i}_{k}") for k in ("s", "sign", "lead", "frac", "exp", "nan")}
            e = _double_from_parts(parts)
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            e = timestamp_text(c)
        elif isinstance(t, T.DateType):
            e = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            e = F.to_json(c)
        else:
            e = c.cast("string")
        exprs.append(e.alias(f.name))
    return staged.select(*exprs)


def _quoted_when_needed(c: Column) -> Column:
    """Text quoted (quotes doubled) when it holds a comma, quote, line break,
    edge whitespace, or is empty."""
    needs = (
        c.rlike(r'[,"\r\n]')
        | c.rlike(f"^[{WHITESPACE_CLASS}]|[{WHITESPACE_CLASS}]$")
        | (c == "")
    )
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))).otherwise(c)


def csv_lines_of(df: DataFrame) -> DataFrame:
    """Each row as one CSV record (``value``), fields already quoted."""
    rendered = render_text(df)
    fields = [F.coalesce(_quoted_when_needed(col(c)), F.lit("")) for c in rendered.columns]
    return rendered.select(F.concat_ws(",", *fields).alias("value"))


def header_line(columns: list[str]) -> str:
    out = []
    for name in columns:
        if any(ch in name for ch in ',"\r\n') or name != name.strip() or name == "":
            out.append('"' + name.replace('"', '""') + '"')
        else:
            out.append(name)
    return ",".join(out)


def write_csv(df: DataFrame, path: str, read_back: bool = True) -> DataFrame | None:
    """Write ``df`` as UTF-8 CSV part files with one header each; refuse an
    empty table (nothing is written).

    Records are rendered with Spark expressions and written with the text
    writer, one part file per partition, each starting with the header.
    Returns the folder read back with every column as text.
    """
    if df.isEmpty():
        raise EmptyTableError("refusing to write a table with no rows")
    header = header_line(df.columns)
    records = csv_lines_of(df)
    with_header = records.mapInPandas(_prepend_header(header), "value string")
    with_header.write.text(path)
    if not read_back:
        return None
    return read_csv_folder(df.sparkSession, path, df.columns)


def _prepend_header(header: str):
    def run(batches):
        import pandas as pd

        first = True
        for batch in batches:
            if first:
                yield pd.DataFrame({"value": [header]})
                first = False
            yield batch
    return run


def read_csv_folder(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv`, every column as text.

    An empty unquoted field reads as null, a quoted empty field as ``""``.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
    )
    out = reader.csv(path)
    if columns is not None:
        out = out.toDF(*columns)
    return out
