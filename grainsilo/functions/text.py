"""Text cleaning and number parsing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Thousands separators, words and codes such as
# "(D)" or "n/a" do not match.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number, used for the id fields of delivered lines.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(_col(c))


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_decimal_number(c: Column | str) -> Column:
    """True when the text, without surrounding white space, reads as a decimal number."""
    return strip_white(c).rlike(DECIMAL_NUMBER)


def parse_decimal(c: Column | str) -> Column:
    """The text as a double, or null when it is null or not a decimal number.

    Never raises, whatever the session's ANSI setting: only texts that match the
    number pattern reach the cast, and the cast itself is a ``try_cast``.
    """
    stripped = strip_white(c)
    return F.when(stripped.rlike(DECIMAL_NUMBER), stripped.try_cast("double"))


def parse_whole(c: Column | str, type_name: str) -> Column:
    """The text as ``int``/``bigint`` when it is a whole number that fits, else null."""
    col = _col(c)
    return F.when(col.rlike(WHOLE_NUMBER), col.try_cast(type_name))
