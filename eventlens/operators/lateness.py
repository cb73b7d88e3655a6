"""Arrival-order watermarks for tables that record when each row arrived.

A stream's watermark when row r arrives is the highest event time among the
rows that arrived before it (smaller ``seq``), minus an allowed delay. On a
stored table this is a running maximum in ``seq`` order, computed without a
single global sort: ``seq`` is cut into ranges, each range's maximum goes into
a small table whose running maximum gives what earlier ranges contribute, and
only rows of the same range are ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_div, ts_micros
from eventlens.operators.ordering import ARRIVAL_RANGE, BUCKET


def with_arrival_watermark(df: DataFrame, seq: str, ts: str, delay_us: int, out: str,
                           width: int = ARRIVAL_RANGE) -> DataFrame:
    """Adds ``out``: epoch microseconds of the watermark seen by each row, or
    null for rows with no earlier arrival.

    ``df`` is read twice, first for its times alone, so pass stored rows."""
    rows = df.withColumn("_t", ts_micros(ts)).withColumn(BUCKET, floor_div(F.col(seq), width))
    per_range = rows.groupBy(BUCKET).agg(F.max("_t").alias("_m"))
    # One row per range, a millionth of the input.
    earlier = per_range.select(
        F.col(BUCKET).alias("_b"),
        F.max("_m").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    joined = rows.join(earlier, rows[BUCKET] == earlier["_b"], "inner")
    in_range = Window.partitionBy(BUCKET).orderBy(seq) \
        .rangeBetween(Window.unboundedPreceding, -1)
    highest = F.greatest(F.col("_before"), F.max("_t").over(in_range))
    return joined.withColumn(out, highest - F.lit(delay_us)) \
        .drop("_t", "_b", "_before", BUCKET)
