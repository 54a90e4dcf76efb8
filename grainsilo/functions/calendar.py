"""Month names, cyclical month encodings and UTC calendar helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names as monthly periods are labelled, January first.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_from_name(c: Column | str) -> Column:
    """Month number 1-12 of an exact-case three-letter month name, else null."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), col).cast("int")
    return F.when(pos > 0, pos)


def cyclical(c: Column | str, fn: str, period: int = 12, digits: int = 2) -> Column:
    """Rounded sine or cosine of ``2*pi*c/period``; a rounded zero is +0.0, never -0.0."""
    col = F.col(c) if isinstance(c, str) else c
    angle = F.lit(2 * math.pi / period) * col.cast("double")
    wave = F.sin(angle) if fn == "sin" else F.cos(angle)
    return F.round(wave, digits) + F.lit(0.0)


def month_start_utc(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")
