"""Time arithmetic on epoch integers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000}
SECOND_US = 1_000_000


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division, exact for any 64-bit value and positive divisor."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_to_ts(col: str | Column, unit: str = "s") -> Column:
    """Epoch seconds or milliseconds to a TIMESTAMP."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(c) if unit == "s" else F.timestamp_millis(c)


def ts_micros(col: str | Column) -> Column:
    """A TIMESTAMP as epoch microseconds (BIGINT)."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def micros_to_ts(col: Column) -> Column:
    return F.timestamp_micros(col)


def local_day(ts: str | Column, offset_hours: int = 0) -> Column:
    """Calendar date of an instant at a fixed UTC offset, e.g. +8 for UTC+8."""
    us = ts_micros(ts) + F.lit(offset_hours * 3_600 * SECOND_US)
    return F.date_from_unix_date(floor_div(us, 86_400 * SECOND_US).cast("int"))


def duration_us(text: str) -> int:
    """'5 seconds', '1 hour', '10 minutes', '1 day', '1 millisecond' -> microseconds."""
    amount, unit = text.split()
    unit = unit.rstrip("s")
    scale = {"millisecond": 1_000, "second": SECOND_US, "minute": 60 * SECOND_US,
             "hour": 3_600 * SECOND_US, "day": 86_400 * SECOND_US}[unit]
    return int(amount) * scale
