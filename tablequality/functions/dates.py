"""Mixed-format date parsing as one Spark expression.

Uploaded date columns mix many spellings within a single column, so each
cell is parsed in its own format.  Each accepted layout is a regular
expression that splits the text into year, month, day and an optional
time; the first layout that matches wins and ``try_make_timestamp_ntz``
validates the calendar (so 2023-02-30 or month 13 give null).  Everything
stays inside generated JVM code: no Python runs per row.

Accepted layouts, each with an optional time (24-hour or ``h:mm AM/PM``,
optional seconds and fraction) and an optional UTC offset:

* ISO 8601 ``yyyy-M-d`` with ``T`` or space before the time
* ``yyyy/M/d`` and ``yyyyMMdd``
* ``M/d/yyyy``, also with ``-`` or ``.``; month first, day first only when
  the first number cannot be a month
* ``MMM d, yyyy``, ``d MMM yyyy`` and ``d-MMM-yyyy`` with English month
  names, abbreviated or full, any case
* ``yyyy-MM`` and ``yyyy`` (first day of the month or year)

A value with an offset is converted to UTC and the offset dropped.
Callers may add layouts with :func:`DateLayout`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import col, is_datetime, is_integral, is_string
from .text import strip

_TIME = (
    r"(?:(?:[ T]|\s+)([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]{1,9}))?)?"
    r"\s*([AaPp][Mm])?)?"
)
_OFFSET = r"\s*(Z|z|UTC|GMT|[+-][0-9]{2}(?::?[0-9]{2})?)?"
_MONTH = (
    r"((?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t(?:ember)?|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?))"
)
# English month abbreviations in calendar order.
_MONTH_ABBREVIATIONS = "janfebmaraprmayjunjulaugsepoctnovdec"


@dataclass(frozen=True)
class DateLayout:
    """One accepted date layout.

    ``pattern`` is a full-match regex; ``year``, ``month`` and ``day`` name
    its groups (0 means absent, giving 1).  ``month_name`` marks a month
    group holding a name; ``swap_ambiguous`` reads the first number as the
    day when it exceeds 12.  ``time`` is the group number of the first time
    group, followed by minute, second, fraction, AM/PM and offset groups.
    """

    pattern: str
    year: int
    month: int = 0
    day: int = 0
    time: int = 0
    month_name: bool = False
    swap_ambiguous: bool = False
    # Cheap pre-checks that spare the regular expression on most cells:
    # a character the text must contain, whether it starts with a digit,
    # and bounds on its length.
    contains: str | None = None
    starts_with_digit: bool | None = None
    min_length: int = 0
    max_length: int = 1 << 20


def _full(body: str, with_time: bool = True) -> str:
    return "^" + body + (_TIME + _OFFSET if with_time else "") + "$"


DEFAULT_LAYOUTS: tuple[DateLayout, ...] = (
    DateLayout(_full(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"), 1, 2, 3, 4, contains="-", starts_with_digit=True,
               min_length=8),
    DateLayout(_full(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})"), 1, 2, 3, 4, contains="/", starts_with_digit=True,
               min_length=8),
    DateLayout(_full(r"([0-9]{4})([0-9]{2})([0-9]{2})"), 1, 2, 3, 4, starts_with_digit=True, min_length=8),
    DateLayout(_full(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"), 3, 1, 2, 4, swap_ambiguous=True, contains="/",
               starts_with_digit=True, min_length=8),
    DateLayout(_full(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"), 3, 1, 2, 4, swap_ambiguous=True, contains="-",
               starts_with_digit=True, min_length=8),
    DateLayout(_full(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})"), 3, 1, 2, 4, swap_ambiguous=True, contains=".",
               starts_with_digit=True, min_length=8),
    DateLayout(
        _full(_MONTH + r"\.?\s+([0-9]{1,2})(?:st|nd|rd|th)?,?\s+([0-9]{4})"), 3, 1, 2, 4,
        month_name=True, starts_with_digit=False, min_length=10,
    ),
    DateLayout(_full(r"([0-9]{1,2})\s+" + _MONTH + r"\.?,?\s+([0-9]{4})"), 3, 2, 1, 4, month_name=True,
               starts_with_digit=True, min_length=10),
    DateLayout(_full(r"([0-9]{1,2})-" + _MONTH + r"-([0-9]{4})"), 3, 2, 1, 4, month_name=True, contains="-",
               starts_with_digit=True, min_length=10),
    DateLayout(_full(r"([0-9]{4})-([0-9]{1,2})", with_time=False), 1, 2, contains="-", starts_with_digit=True,
               min_length=6, max_length=7),
    DateLayout(_full(r"([0-9]{4})", with_time=False), 1, starts_with_digit=True, min_length=4, max_length=4),
)


def _guard(s: Column, layout: DateLayout, digit_first: Column, length: Column) -> Column:
    cond = (length >= layout.min_length) & (length <= layout.max_length)
    if layout.contains:
        cond = cond & (F.instr(s, layout.contains) > 0)
    if layout.starts_with_digit is True:
        cond = cond & digit_first
    elif layout.starts_with_digit is False:
        cond = cond & ~digit_first
    return cond


def _matched_layout(s: Column, layouts: tuple[DateLayout, ...]) -> Column:
    """Number (1-based) of the first layout the text matches; 0 for none.

    Each regular expression runs only when the layout's cheap pre-checks
    (length, a required character, a leading digit) pass.
    """
    digit_first = F.substring(s, 1, 1).between("0", "9")
    length = F.length(s)
    out = None
    for i, layout in enumerate(layouts, start=1):
        hit = _guard(s, layout, digit_first, length) & s.rlike(layout.pattern)
        out = F.when(hit, F.lit(i)) if out is None else out.when(hit, F.lit(i))
    return out.otherwise(F.lit(0))


_PARTS = ("year", "month", "day", "hour", "minute", "second", "fraction", "ampm", "offset")
_SEP = "\u0001"


def _template(layout: DateLayout) -> str:
    """Replacement text listing the layout's groups in ``_PARTS`` order."""
    pickers = _pickers()
    refs = []
    for part in _PARTS:
        g = pickers[part](layout)
        refs.append(f"${g}" if g else "")
    return _SEP.join(refs)


def _split_parts(s: Column, layout_no: Column, layouts: tuple[DateLayout, ...]) -> Column:
    """All components of the matched layout from one regular-expression run:
    the text is rewritten to its groups separated by a control character."""
    out = None
    for i, layout in enumerate(layouts, start=1):
        value = F.split(F.regexp_replace(s, layout.pattern, _template(layout)), _SEP)
        out = F.when(layout_no == i, value) if out is None else out.when(layout_no == i, value)
    return out


def _pickers():
    return {
        "year": lambda lay: lay.year,
        "month": lambda lay: lay.month,
        "day": lambda lay: lay.day,
        "hour": lambda lay: lay.time,
        "minute": lambda lay: lay.time and lay.time + 1,
        "second": lambda lay: lay.time and lay.time + 2,
        "fraction": lambda lay: lay.time and lay.time + 3,
        "ampm": lambda lay: lay.time and lay.time + 4,
        "offset": lambda lay: lay.time and lay.time + 5,
    }


def _assemble(p: dict[str, Column], k: Column, layouts: tuple[DateLayout, ...]) -> Column:
    """Build and validate the timestamp from extracted text components."""
    names = [i for i, lay in enumerate(layouts, start=1) if lay.month_name]
    swaps = [i for i, lay in enumerate(layouts, start=1) if lay.swap_ambiguous]
    month_number = F.coalesce(p["month"].try_cast("int"), F.lit(1))
    if names:
        by_name = (
            (F.instr(F.lit(_MONTH_ABBREVIATIONS), F.lower(F.substring(p["month"], 1, 3))) + F.lit(2)) / F.lit(3)
        ).cast("int")
        month_number = F.when(k.isin(names), by_name).otherwise(month_number)
    day_number = F.coalesce(p["day"].try_cast("int"), F.lit(1))
    if swaps:
        swap = k.isin(swaps) & (month_number > 12)
        month = F.when(swap, day_number).otherwise(month_number)
        day = F.when(swap, month_number).otherwise(day_number)
    else:
        month, day = month_number, day_number
    hour = p["hour"].try_cast("int")
    ampm = F.lower(p["ampm"])
    hour24 = (
        F.when(hour.isNull(), F.lit(0))
        .when(ampm.isNull(), hour)
        .when((hour < 1) | (hour > 12), F.lit(None).cast("int"))
        .when(ampm == "am", F.when(hour == 12, F.lit(0)).otherwise(hour))
        .otherwise(F.when(hour == 12, F.lit(12)).otherwise(hour + 12))
    )
    minute = F.when(hour.isNull(), F.lit(0)).otherwise(p["minute"].try_cast("int"))
    second = F.coalesce(p["second"].try_cast("int"), F.lit(0))
    fraction = F.coalesce(F.rpad(F.substring(p["fraction"], 1, 6), 6, "0"), F.lit("000000"))
    secs = F.when(second < 60, F.concat(second.cast("string"), F.lit("."), fraction).cast("decimal(16,6)"))
    offset = p["offset"]
    offset_secs = F.when(offset.isNull() | F.upper(offset).isin("Z", "UTC", "GMT"), F.lit(0)).otherwise(
        F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (
            F.substring(offset, 2, 2).cast("int") * 3600
            + F.coalesce(F.substring(F.regexp_replace(offset, ":", ""), 4, 2).try_cast("int"), F.lit(0)) * 60
        )
    )
    local = F.try_make_timestamp_ntz(p["year"].try_cast("int"), month, day, hour24, minute, secs)
    parsed = F.when(offset_secs == 0, local).otherwise(
        local - F.make_dt_interval(secs=offset_secs.cast("decimal(18,6)"))
    )
    return F.when(k > 0, parsed).otherwise(F.lit(None).cast(T.TimestampNTZType()))


def with_parsed_dates(
    df: DataFrame,
    columns: dict[str, str],
    layouts: tuple[DateLayout, ...] = DEFAULT_LAYOUTS,
) -> DataFrame:
    """Add parsed ``timestamp_ntz`` columns to ``df``.

    ``columns`` maps each output column name to the existing column it
    parses; an output named like an existing column replaces it in place.
    Text is parsed cell by cell (blank or unparseable gives null),
    timestamps and dates pass through, integers are nanoseconds since 1970.

    The work is split over three projections - strip, find the layout,
    extract components - and a final assembly.  Each stage feeds several
    expressions of the next, so the optimizer keeps them apart and every
    regular expression runs once per cell instead of once per use.
    """
    if not columns:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    base = list(df.columns)
    text_cols = {out: src for out, src in columns.items() if is_string(types[src])}

    staged = df
    tags = {out: f"__date{i}" for i, out in enumerate(text_cols)}
    if text_cols:
        staged = staged.select("*", *[strip(col(src)).alias(f"{tags[out]}_s") for out, src in text_cols.items()])
        staged = staged.select(
            "*", *[_matched_layout(F.col(f"{tags[out]}_s"), layouts).alias(f"{tags[out]}_k") for out in text_cols]
        )
        staged = staged.select(
            "*",
            *[
                _split_parts(F.col(f"{tags[out]}_s"), F.col(f"{tags[out]}_k"), layouts).alias(f"{tags[out]}_parts")
                for out in text_cols
            ],
        )
        comps = []
        for out in text_cols:
            parts = F.col(f"{tags[out]}_parts")
            for j, part in enumerate(_PARTS):
                comps.append(F.nullif(F.get(parts, j), F.lit("")).alias(f"{tags[out]}_{part}"))
        staged = staged.select("*", *comps)
    finals = {}
    for out, src in columns.items():
        if out in text_cols:
            t = tags[out]
            parts = {part: F.col(f"{t}_{part}") for part in _PARTS}
            finals[out] = _assemble(parts, F.col(f"{t}_k"), layouts).alias(out)
        else:
            finals[out] = parse_date(col(src), types[src]).alias(out)
    # The parsed values leave through a one-element generator: a later
    # filter on them stays above it instead of being pushed down and
    # copying the whole parse expression into the filter.
    names = list(finals)
    carried = [c for c in base if c not in finals]
    tmp = {out: f"__out{i}" for i, out in enumerate(names)}
    packed = F.inline(F.array(F.struct(*[finals[out].alias(tmp[out]) for out in names])))
    done = staged.select(*[col(c) for c in carried], packed)
    order = [F.col(tmp[c]).alias(c) if c in finals else col(c) for c in base]
    order += [F.col(tmp[out]).alias(out) for out in names if out not in base]
    return done.select(*order)


def parse_date(c: Column, dtype: T.DataType) -> Column:
    """Parse a non-text column into ``timestamp_ntz``.

    Timestamps and dates pass through; integers are nanoseconds since
    1970-01-01; other non-text types give null.  Text columns go through
    :func:`with_parsed_dates`.
    """
    if is_datetime(dtype):
        return c.cast(T.TimestampNTZType())
    if is_integral(dtype):
        epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
        return F.timestamp_add("MICROSECOND", F.floor(c / F.lit(1000)), epoch)
    return F.lit(None).cast(T.TimestampNTZType())
