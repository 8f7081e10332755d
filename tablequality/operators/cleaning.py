"""Table-to-table cleaning steps.

Each step takes a DataFrame and returns a cleaned DataFrame; none mutates
its input.  Steps that depend on the data's content (sparse columns, casts)
run one aggregate first and collect only that single row of counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    col,
    comparable,
    is_float,
    is_integral,
    is_numeric,
    is_string,
    missing,
    positional,
    positions,
    pos,
)
from ..functions.dates import with_parsed_dates
from ..functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN, percentage
from ..functions.text import WHITESPACE_CLASS, is_blank, strip, trim_to_null


def trim_text(df: DataFrame) -> DataFrame:
    """Strip whitespace from both ends of every string cell; empty results become null.

    Other columns, including NaN in floating columns, are unchanged.
    """
    p, names, types = positional(df)
    exprs = [trim_to_null(pos(i)).alias(f"c{i}") if is_string(t) else pos(i) for i, t in enumerate(types)]
    return p.select(*exprs).toDF(*names)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row.

    Null equals null and NaN counts as null (copies that differ only in NaN
    versus null are one row); the kept copy's values stay as they are.  Text compares
    exactly.  The plan is a grouping on every column with map-side
    combining, so a row repeated millions of times collapses inside each
    task before the shuffle.
    """
    p, names, types = positional(df)
    # Maps and floating values are compared in another form than they are kept in.
    changed = [i for i, t in enumerate(types) if isinstance(t, (T.MapType, T.FloatType, T.DoubleType))]
    keyed = p.select("*", *[comparable(pos(i), types[i]).alias(f"__k{i}") for i in changed])
    keys = [f"__k{i}" if i in changed else f"c{i}" for i in range(len(types))]
    return keyed.dropDuplicates(keys).drop(*[f"__k{i}" for i in changed]).toDF(*names)


def latest_versions(df: DataFrame, key: str, time: str) -> DataFrame:
    """Of the rows with the same ``key``, those with the greatest ``time``.

    A null time is older than any other; rows that tie for newest all stay, and
    so do all rows without a key, which never travel to the others.
    """
    names = df.columns
    newest = F.max(col(time)).over(Window.partitionBy(col(key)))
    keyed = df.where(col(key).isNotNull()).withColumn("__newest", newest)
    latest = keyed.where(F.equal_null(col(time), F.col("__newest"))).select(*[col(n) for n in names])
    return latest.unionByName(df.where(col(key).isNull()))


def drop_empty_rows(df: DataFrame, ignore_columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with no value in any checked column (null and NaN are no value).

    Blank strings and text such as ``NA`` are values.  With every column
    ignored nothing is dropped.
    """
    ignored = set(ignore_columns or ())
    p, names, types = positional(df)
    checked = [i for i, n in enumerate(names) if n not in ignored]
    if not checked:
        return df
    has_value = F.lit(False)
    for i in checked:
        has_value = has_value | ~missing(pos(i), types[i])
    return p.where(has_value).toDF(*names)


def missing_or_blank_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and, per column position ``i``, ``m{i}`` = cells that
    are null, NaN or blank strings."""
    p, names, types = positional(df)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, t in enumerate(types):
        cond = missing(pos(i), t)
        if is_string(t):
            cond = cond | is_blank(pos(i))
        aggs.append(F.count_if(cond).alias(f"m{i}"))
    return p.agg(*aggs)


def drop_sparse_columns(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Drop columns whose share of null, NaN or blank cells is at least ``threshold``.

    With no rows nothing is dropped.  One aggregate decides which columns
    survive; the surviving columns keep their order.
    """
    counts = missing_or_blank_counts(df).collect()[0]
    rows = counts["rows"]
    if rows == 0:
        return df
    keep = [i for i in range(len(df.columns)) if counts[f"m{i}"] / rows < threshold]
    p, names, _ = positional(df)
    return p.select(*[pos(i) for i in keep]).toDF(*[names[i] for i in keep])


# ---------------------------------------------------------------- names
def normalize_name(name: str) -> str:
    """Strip, lower-case, whitespace runs to ``_``, keep only ASCII letters,
    digits and ``_``.  May return an empty string."""
    name = str(name).strip().lower()
    name = re.sub(r"\s+", "_", name)
    return re.sub(r"[^a-zA-Z0-9_]", "", name)


def normalized_names(names: Sequence[str]) -> list[str]:
    """Unique lower-case ASCII names for a header.

    An empty result becomes ``column_<position>``; left to right, a name
    already taken gets the next free suffix ``_1``, ``_2`` ...
    """
    base = [normalize_name(n) or f"column_{i}" for i, n in enumerate(names)]
    taken: set[str] = set()
    out = []
    for name in base:
        candidate, k = name, 0
        while candidate in taken:
            k += 1
            candidate = f"{name}_{k}"
        taken.add(candidate)
        out.append(candidate)
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized, unique name."""
    return df.toDF(*normalized_names(df.columns))


def normalized_names_expr(headers: Column) -> Column:
    """The same renaming as :func:`normalized_names`, for an array of header
    names held in the data (one header per uploaded file)."""
    base = F.transform(
        headers,
        lambda h, i: F.coalesce(
            F.nullif(
                F.regexp_replace(
                    F.regexp_replace(F.lower(strip(F.coalesce(h, F.lit("")))), f"[{WHITESPACE_CLASS}]+", "_"),
                    "[^a-zA-Z0-9_]",
                    "",
                ),
                F.lit(""),
            ),
            F.concat(F.lit("column_"), i.cast("string")),
        ),
    )
    n = F.size(base)

    def step(acc: Column, name: Column) -> Column:
        free = F.filter(
            F.sequence(F.lit(1), n + 1),
            lambda k: ~F.array_contains(acc, F.concat(name, F.lit("_"), k.cast("string"))),
        )
        chosen = F.when(~F.array_contains(acc, name), name).otherwise(
            F.concat(name, F.lit("_"), F.array_min(free).cast("string"))
        )
        return F.array_append(acc, chosen)

    return F.aggregate(base, F.array().cast("array<string>"), step)


# ---------------------------------------------------------------- dates and casts
def parse_date_columns(df: DataFrame, date_columns: Iterable[str]) -> DataFrame:
    """Parse the named columns into ``timestamp_ntz`` in place, each cell in its own format.

    Columns absent from the table (compared case-sensitively) are skipped.
    """
    p, names, _ = positional(df)
    present = positions(names, [c for c in dict.fromkeys(date_columns) if c in names])
    return with_parsed_dates(p, {f"c{i}": f"c{i}" for i in present}).toDF(*names)


_TYPE_ALIASES = {
    "int": "int", "int32": "int", "integer": "int", "int64": "bigint", "bigint": "bigint", "long": "bigint",
    "int16": "smallint", "smallint": "smallint", "short": "smallint", "int8": "tinyint", "tinyint": "tinyint",
    "float": "double", "float64": "double", "double": "double", "float32": "float",
    "str": "string", "string": "string", "object": "string",
    "bool": "boolean", "boolean": "boolean",
    "datetime64[ns]": "timestamp_ntz", "datetime": "timestamp_ntz", "timestamp": "timestamp_ntz",
    "timestamp_ntz": "timestamp_ntz", "date": "date",
}


def _target_type(name: str) -> T.DataType | None:
    key = _TYPE_ALIASES.get(str(name).strip().lower())
    if key is None:
        try:
            return T._parse_datatype_string(str(name))
        except Exception:
            return None
    return T._parse_datatype_string(key)


def _converted(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """The converted cell, or null when this non-null cell cannot convert."""
    if isinstance(target, T.StringType):
        return c.cast("string")
    if is_integral(target):
        if is_float(source):
            return F.when(~F.isnan(c), c.try_cast(target))
        if is_string(source):
            s = strip(c)
            return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(target))
        if isinstance(source, T.BooleanType):
            return c.cast("int").try_cast(target)
        return c.try_cast(target)
    if is_numeric(target):
        if is_string(source):
            s = strip(c)
            return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(target))
        return c.try_cast(target)
    return c.try_cast(target)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to requested types, all or nothing per column.

    A column is cast only when every non-null value converts (integers must
    fit, floating values truncate toward zero and NaN fails, text must be a
    plain number); otherwise it keeps its type and values.  Unknown type
    names and absent columns are skipped.  One aggregate counts failures.
    """
    p, names, types = positional(df)
    plans: dict[int, T.DataType] = {}
    for name, tname in column_types.items():
        if name not in names:
            continue
        target = _target_type(tname)
        if target is None:
            continue
        plans[positions(names, [name])[0]] = target
    if not plans:
        return df
    checks = [
        F.count_if(pos(i).isNotNull() & _converted(pos(i), types[i], t).isNull()).alias(f"f{i}")
        for i, t in plans.items()
    ]
    failures = p.agg(*checks).collect()[0]
    ok = {i for i in plans if failures[f"f{i}"] == 0}
    return p.select(
        *[_converted(pos(i), types[i], plans[i]).alias(f"c{i}") if i in ok else pos(i) for i in range(len(names))]
    ).toDF(*names)


def cleaning_report(df: DataFrame) -> DataFrame:
    """Per column: non-missing and missing counts, blanks counted as missing.

    ``column_name, non_null_count, missing_count, missing_percentage``,
    highest percentage first (ties by name).
    """
    counts = missing_or_blank_counts(df)
    rows = F.col("rows")
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                (rows - F.col(f"m{i}")).alias("non_null_count"),
                F.col(f"m{i}").alias("missing_count"),
                percentage(F.col(f"m{i}"), rows).alias("missing_percentage"),
            )
            for i, name in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(entries)).orderBy(F.desc("missing_percentage"), "column_name")
