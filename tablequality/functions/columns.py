"""Column families, missing-value tests and positional naming.

Every operator accepts an arbitrary DataFrame.  Column names coming from
uploads can hold dots, backticks or differ only by case, so operators work
under positional names (``c0``, ``c1`` ...) and restore the originals at the
end.  The type families below decide which checks apply to which columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_TYPES = INTEGRAL_TYPES + FLOAT_TYPES + (T.DecimalType,)
STRING_TYPES = (T.StringType, T.VarcharType, T.CharType)
DATETIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def is_numeric(dtype: T.DataType) -> bool:
    """Integer, floating and decimal columns; booleans are not numeric."""
    return isinstance(dtype, NUMERIC_TYPES)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL_TYPES)


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, STRING_TYPES)


def is_datetime(dtype: T.DataType) -> bool:
    return isinstance(dtype, DATETIME_TYPES)


def is_categorical(dtype: T.DataType) -> bool:
    """String and boolean columns are the categorical family."""
    return is_string(dtype) or isinstance(dtype, T.BooleanType)


def quote(name: str) -> str:
    """Backtick-quote a column name for use in ``F.col``/SQL text."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def value_or_null(c: Column, dtype: T.DataType) -> Column:
    """The cell with NaN read as null, since missing means null or NaN."""
    if is_float(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def missing(c: Column, dtype: T.DataType) -> Column:
    """True for a missing cell: null, or NaN in a floating column."""
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def positional(df: DataFrame) -> tuple[DataFrame, list[str], list[T.DataType]]:
    """Rename columns to ``c0 .. cN`` and return the original names and types."""
    names = list(df.columns)
    types = [f.dataType for f in df.schema.fields]
    return df.toDF(*[f"c{i}" for i in range(len(names))]), names, types


def pos(i: int) -> Column:
    return F.col(f"c{i}")


def type_name(dtype: T.DataType) -> str:
    """Spark's short SQL name for a type (``bigint``, ``timestamp_ntz`` ...)."""
    return dtype.simpleString()


def comparable(c: Column, dtype: T.DataType) -> Column:
    """A cell in a form Spark can group on: NaN as null, maps as sorted entries."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return value_or_null(c, dtype)


def normalized_row(df: DataFrame) -> DataFrame:
    """The table with NaN replaced by null in floating columns.

    Whole-row comparisons (distinct, duplicates) treat NaN as missing and
    therefore equal to null; Spark alone would treat NaN as its own value.
    Map columns, which Spark cannot group on, become sorted entry arrays.
    Works by position, so names differing only by case are no problem.
    """
    p, names, types = positional(df)
    exprs = [comparable(pos(i), t).alias(f"c{i}") for i, t in enumerate(types)]
    return p.select(*exprs).toDF(*names)


def positions(names: list[str], wanted) -> list[int]:
    """Positions of ``wanted`` column names (exact, case-sensitive match)."""
    index = {}
    for i, n in enumerate(names):
        index.setdefault(n, i)
    return [index[w] for w in wanted]
