"""Rounding and number recognition.

Scores and percentages round half to even at two places.  Spark's
``round`` rounds half up and ``bround`` works on the decimal expansion, so
``rint(x * 100) / 100`` is used: it is what NumPy's ``round`` computes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# Text that counts as a number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def r2(x: Column) -> Column:
    """Round to two places, ties to even."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def percentage(part: Column, whole: Column, empty: float | None = 0.0) -> Column:
    """``part / whole * 100`` rounded to two places; ``empty`` when whole is 0."""
    pct = r2(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0))
    if empty is None:
        return pct
    return F.coalesce(pct, F.lit(float(empty)))


def is_number_text(c: Column) -> Column:
    """True when a string, after stripping whitespace, is a plain decimal number."""
    return F.coalesce(strip(c).rlike(NUMBER_PATTERN), F.lit(False))


def number_from_text(c: Column) -> Column:
    """The number a string holds, or null when it is not a plain decimal number.

    The regex guard matters: ``try_cast`` alone accepts ``1d``, ``1f``,
    ``nan`` and ``Infinity``.
    """
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
