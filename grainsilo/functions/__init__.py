"""Column expressions shared by the operators; all are built-in Spark functions."""

from grainsilo.functions.calendar import cyclical, month_from_name, month_start_utc, MONTH_NAMES
from grainsilo.functions.ordering import earliest_first, latest_first
from grainsilo.functions.text import (
    DECIMAL_NUMBER,
    is_decimal_number,
    parse_decimal,
    strip_white,
    trim_spaces,
)

__all__ = [
    "DECIMAL_NUMBER",
    "MONTH_NAMES",
    "cyclical",
    "earliest_first",
    "is_decimal_number",
    "latest_first",
    "month_from_name",
    "month_start_utc",
    "parse_decimal",
    "strip_white",
    "trim_spaces",
]
