"""Time-window counting: tumbling, sliding and fine sliding windows.

Windows are epoch-aligned and half-open, ``[start, end)``, and a window only
exists once a row falls in it. Sliding windows are counted on panes (slices
of one slide): rows are first counted per key and pane, so the hot keys of
the data collapse before any shuffle, and each pane is then spread to the
``size / slide`` windows that contain it.

Spreading multiplies the records that a task has to hold, so beyond a few windows
for each row, counts are built as running sums of pane changes instead:
a row adds one at its first window end and removes one after its last; the
running sum per key over window ends is the count. Running sums are taken per
key and *chunk* of window ends, so a single hot key still splits into many
tasks, each holding a bounded slice of time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import duration_us, floor_div, ts_micros

# Above this many windows per pane, use running sums instead of spreading.
SPREAD_LIMIT = 2
# Window ends per running-sum chunk (at least one window length).
MIN_CHUNK_ENDS = 8_192


def _window_grid(size: str, slide: str) -> tuple[int, int]:
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    return slide_us, size_us // slide_us


def tumbling_bounds(ts: str | Column, size: str) -> tuple[Column, Column]:
    """(start, end) TIMESTAMP columns of the tumbling window holding ``ts``."""
    size_us = duration_us(size)
    start = floor_div(ts_micros(ts), size_us) * F.lit(size_us)
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(size_us))


def _with_end_range(df: DataFrame, ts: str, slide_us: int, per_pane: int,
                    first_end: Column | None) -> DataFrame:
    pane = floor_div(ts_micros(ts), slide_us)
    out = df.withColumn("_e1", pane + F.lit(per_pane))
    lo = pane + F.lit(1)
    return out.withColumn("_e0", lo if first_end is None else F.greatest(lo, first_end))


def sliding_counts(df: DataFrame, ts: str, keys: Sequence[str], size: str, slide: str,
                   first_end: Column | None = None, count_col: str = "cnt",
                   spread_limit: int = SPREAD_LIMIT, earlier: DataFrame | None = None) -> DataFrame:
    """Rows per key and sliding window: ``keys, window_start, window_end, cnt``.

    ``first_end`` optionally gives, per row, the index (window end divided by
    the slide) of the first window the row may count in; windows ending
    before it are skipped. It is how late rows count only in windows still
    open. Rows that keep no window are not counted. ``earlier`` optionally
    gives counts of this same form, to which the rows are added.
    """
    slide_us, per_pane = _window_grid(size, slide)
    keys = list(keys)
    ranged = _with_end_range(df, ts, slide_us, per_pane, first_end) \
        .filter(F.col("_e0") <= F.col("_e1"))
    weight = None
    if earlier is not None:
        # A count weighs as many rows that fall in its window alone.
        weight, end = "_w", floor_div(ts_micros("window_end"), slide_us)
        ranged = ranged.select(*keys, "_e0", "_e1", F.lit(1).cast("bigint").alias(weight)).unionByName(
            earlier.select(*keys, end.alias("_e0"), end.alias("_e1"), F.col(count_col).alias(weight)))
    counts = counts_from_ranges(ranged, keys, per_pane, weight, spread_limit)
    return counts.select(
        *keys,
        F.timestamp_micros((F.col("_e") - F.lit(per_pane)) * F.lit(slide_us)).alias("window_start"),
        F.timestamp_micros(F.col("_e") * F.lit(slide_us)).alias("window_end"),
        F.col("_n").alias(count_col))


def counts_from_ranges(ranged: DataFrame, keys: Sequence[str], per_pane: int,
                       weight: str | None = None,
                       spread_limit: int = SPREAD_LIMIT) -> DataFrame:
    """Sum per key and window end index ``_e`` of records covering the end
    indexes ``_e0.._e1``: ``keys, _e, _n``.

    Each record weighs ``weight`` (a column) or one. ``per_pane`` is the
    longest possible range; it picks spreading or running sums.
    """
    keys = list(keys)
    if per_pane <= spread_limit:
        return _spread_panes(ranged, keys, weight)
    return expand_spans(_running_sums(ranged, keys, per_pane, weight), keys)


def count_spans(ranged: DataFrame, keys: Sequence[str], per_pane: int, weight: str | None = None) -> DataFrame:
    """What :func:`counts_from_ranges` gives, as stretches of window ends with equal counts.

    ``keys, _from, _to, _n``: there are at most a few rows for each record, however
    many windows it falls in.
    """
    return _running_sums(ranged, list(keys), per_pane, weight)


def expand_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, _e, _n`` for every window end of the stretches."""
    return spans.select(*keys, F.explode(F.sequence("_from", "_to")).alias("_e"), "_n")


def _weight(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def _spread_panes(ranged: DataFrame, keys: list[str], weight: str | None) -> DataFrame:
    # Count per key and pane range first (map-side partial aggregation), then
    # spread each pane count over its windows and add them up per window.
    panes = ranged.groupBy(*keys, "_e0", "_e1").agg(F.sum(_weight(weight)).alias("_n"))
    spread = panes.select(*keys, F.explode(F.sequence("_e0", "_e1")).alias("_e"), "_n")
    return spread.groupBy(*keys, "_e").agg(F.sum("_n").alias("_n"))


def _running_sums(ranged: DataFrame, keys: list[str], per_pane: int,
                  weight: str | None) -> DataFrame:
    chunk = max(per_pane, MIN_CHUNK_ENDS)
    c0 = floor_div(F.col("_e0"), chunk)
    c1 = floor_div(F.col("_e1"), chunk)
    stop = F.col("_e1") + F.lit(1)
    # A row's window range spans at most two chunks (range length <= chunk).
    # In the first chunk it starts at _e0; in the next one it is already
    # active at the chunk's first end. It stops after _e1.
    w = _weight(weight).cast("bigint")
    changes = F.array(
        F.struct(c0.alias("c"), F.col("_e0").alias("t"), w.alias("d")),
        F.struct(c1.alias("c"), (c1 * F.lit(chunk)).alias("t"),
                 F.when(c1 > c0, w).otherwise(F.lit(0).cast("bigint")).alias("d")),
        F.struct(c1.alias("c"), stop.alias("t"), (-w).alias("d")),
    )
    deltas = (ranged.select(*keys, F.inline(changes))
              .filter((F.col("d") != 0) & (F.col("t") < (F.col("c") + F.lit(1)) * F.lit(chunk)))
              .groupBy(*keys, "c", "t").agg(F.sum("d").alias("d")))
    w = Window.partitionBy(*keys, "c").orderBy("t")
    running = deltas.select(
        *keys, "t",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_n"),
        F.coalesce(F.lead("t").over(w), (F.col("c") + F.lit(1)) * F.lit(chunk)).alias("_next"))
    return running.filter(F.col("_n") > 0).select(
        *keys, F.col("t").alias("_from"), (F.col("_next") - F.lit(1)).alias("_to"), "_n")


def tumbling_counts(df: DataFrame, ts: str, keys: Sequence[str], size: str,
                    aggs: Sequence[Column]) -> DataFrame:
    """``aggs`` per key and tumbling window: ``window_start, window_end, keys, aggs``."""
    start, end = tumbling_bounds(ts, size)
    return (df.withColumn("window_start", start).withColumn("window_end", end)
            .groupBy("window_start", "window_end", *keys).agg(*aggs))
