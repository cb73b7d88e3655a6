"""Row filters on exact text values (case and spaces matter)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_events(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; nulls are dropped."""
    return df.filter(F.col(col) == F.lit(value))


def drop_events(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` is not exactly ``value``; nulls are kept."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(value)))
