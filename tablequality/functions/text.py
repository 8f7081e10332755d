"""Whitespace, blanks and trimming.

Blank cells are strings that are empty or made of whitespace only.  The
whitespace set is the one of Python's ``str.strip``: 29 code points, wider
than Spark's ``trim`` (space only) or regex ``\\s``.  ``btrim`` with an
explicit character set covers all of them inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace code points stripped from text: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regex character class body.
WHITESPACE_CLASS = (
    "\\x{0009}-\\x{000D}\\x{001C}-\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def strip(c: Column) -> Column:
    """Remove whitespace from both ends of a string."""
    return F.btrim(c, F.lit(WHITESPACE))


def trim_to_null(c: Column) -> Column:
    """Strip whitespace; a string left empty becomes null."""
    return F.nullif(strip(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for a non-null string that is empty or whitespace only."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(False))


def missing_or_blank(c: Column) -> Column:
    """Null or blank (for string columns)."""
    return c.isNull() | (strip(c) == F.lit(""))
