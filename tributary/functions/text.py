"""Text cleaning and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number with optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


# White space removed by :func:`strip`: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(WHITESPACE))


def utf8(col: Column) -> Column:
    """Decode bytes as UTF-8; invalid sequences become U+FFFD and null stays null."""
    return F.call_function("make_valid_utf8", col.cast("string"))


def as_double(text: Column) -> Column:
    """Trimmed decimal text as a double; anything else (n/a, blanks, words) is null."""
    t = strip(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def as_decimal(text: Column, precision: int, scale: int) -> Column:
    """Trimmed decimal text as a decimal, rounding halves away from zero."""
    t = strip(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def upper_first(col: Column) -> Column:
    """Upper-case only the first character (``userInfo`` -> ``UserInfo``)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substr(col, F.lit(2)))
