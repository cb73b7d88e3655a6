"""Strict field parsing for raw comma- and space-separated lines.

Spark's casts trim spaces and accept some non-decimal forms, so every integer
field is first matched against a plain decimal pattern and only then cast;
an out-of-range value makes ``try_cast`` return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits only; unlike $, \z allows no line end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_S = -62_135_596_800
MAX_EPOCH_S = 253_402_300_799
# The access log's time layout: two-digit day and month, four-digit year.
ACCESS_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strict_integer(field: Column, dtype: str = "bigint") -> Column:
    """Decimal integer text to ``dtype``; null when malformed or out of range."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(dtype))


def strict_epoch_seconds(field: Column) -> Column:
    """Epoch seconds text to TIMESTAMP; null unless a time in years 1 to 9999."""
    secs = strict_integer(field, "bigint")
    return F.when(secs.between(MIN_EPOCH_S, MAX_EPOCH_S), F.timestamp_seconds(secs))


def access_time(field: Column, zone: str = "UTC") -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` as local time of ``zone``; null for any other layout or
    an impossible date. The session's zone must be UTC."""
    parsed = F.try_to_timestamp(field, F.lit(ACCESS_TIME_FORMAT))
    if zone != "UTC":
        parsed = F.to_utc_timestamp(parsed, zone)
    return F.when(field.rlike(ACCESS_TIME_PATTERN), parsed)
