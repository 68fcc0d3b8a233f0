"""Key coercion: turn the login text of an upload cell into an account number.

Spreadsheets deliver numbers as text such as ``20001234``, ``20001234.0`` or
`` 20001234 ``.  A cell is accepted when, trimmed of spaces and tabs, it is
ASCII digits, optionally followed by ``.`` and one or more zeros, and the
value fits a signed 64-bit integer.  Everything else (blank, ``NA``,
``1.5e7``, ``12.5``, full-width digits) is rejected row by row instead of
failing the whole file.

All expressions are built-in Spark SQL, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of an accepted unsigned key: digits, optionally '.' and zeros.  '$' would allow a final line break.
UNSIGNED_KEY_PATTERN = r"^([0-9]+)(\.0+)?\z"
# Pattern of an accepted signed key: an optional '-' and digits.
SIGNED_KEY_PATTERN = r"^(-?[0-9]+)\z"


def trim_blanks(c: Column) -> Column:
    """Trim spaces and tabs (only those) from both ends."""
    return F.trim(c, F.lit(" \t"))


def _coerce(c: Column, pattern: str) -> Column:
    text = trim_blanks(c)
    digits = F.regexp_extract(text, pattern, 1)
    # regexp_extract returns '' when the pattern does not match; try_cast of
    # '' and of out-of-range values is null, so overflow is rejected too.
    return F.when(text.rlike(pattern), digits.try_cast("bigint"))


def coerce_login(c: Column) -> Column:
    """Account number of an upload login cell, or null when the cell is not a valid key."""
    return _coerce(c, UNSIGNED_KEY_PATTERN)


def coerce_signed_login(c: Column) -> Column:
    """Account number of a lookup parameter: optional '-' then digits, 64-bit."""
    return _coerce(c, SIGNED_KEY_PATTERN)


def login_is_blank(c: Column) -> Column:
    """True when the cell is null or empty after trimming spaces and tabs."""
    return c.isNull() | (trim_blanks(c) == F.lit(""))


def login_is_padded(c: Column) -> Column:
    """True when the cell had leading or trailing spaces or tabs."""
    return c.isNotNull() & (trim_blanks(c) != c)
