"""Ordered work within keys that stays parallel when one key is huge.

Numbering rows, looking at earlier rows and finding the next matching row all
need a key's rows in order. A plain window puts every row of a key in one
task, which breaks down when one key (an attacked account, a crawler, a bot)
holds a large share of the data. Here the order column is cut into ranges of
fixed width, such as an hour of event time; work runs per (key, range), and
small per-range summaries (row counts, first matches, last rows) carry what
neighbouring ranges contribute. The ranges do not depend on the data, so one
wrong clock adds a range of its own and changes no other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_div

HOUR_S = 3600            # width for event time in epoch seconds
ARRIVAL_RANGE = 1_000_000  # width for arrival offsets
BUCKET = "_bkt"
STRETCH = 10_000         # ranges that a coarser range holds, when row counts are summed


def _same_bucket(rows: DataFrame, summary: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = rows[BUCKET] == summary[f"{prefix}{BUCKET}"]
    for k in keys:
        cond = cond & rows[k].eqNullSafe(summary[f"{prefix}{k}"])
    return cond


def _rows_before(counts: DataFrame, keys: Sequence[str], levels: int) -> DataFrame:
    """``_off`` for each range: the rows of its key in earlier ranges. Other columns begin with ``_o``.

    Each of the ``levels`` sums within coarser ranges, and adds what lies before those.
    """
    within = [*keys, "_far"] if levels else keys
    before = Window.partitionBy(*within).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0))
    if levels:
        far = floor_div(F.col(BUCKET), STRETCH)
        coarser = counts.groupBy(*keys, far.alias(BUCKET)).agg(F.sum("_n").alias("_n"))
        starts = _rows_before(coarser, keys, levels - 1)
        starts = starts.select(*[F.col(f"_o{k}").alias(f"_f{k}") for k in [*keys, BUCKET]], F.col("_off").alias("_start"))
        counts = counts.withColumn("_far", far)
        same = [counts[k].eqNullSafe(starts[f"_f{k}"]) for k in keys]
        counts = counts.join(starts, [counts["_far"] == starts[f"_f{BUCKET}"], *same])
        offset += F.col("_start")
    return counts.select(*[F.col(k).alias(f"_o{k}") for k in [*keys, BUCKET]], offset.alias("_off"))


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
                width: int, levels: int = 0) -> DataFrame:
    """Number each key's rows 1, 2, 3 in ``order``; ties get consecutive numbers.

    The first order column must be an integer; ``width`` is the size of its
    ranges. A running sum over each key's range counts gives the number that a
    range starts at. If the order has wide gaps, there are about as many ranges as
    rows; where a key holds much of the data, ``levels`` of coarser ranges keep their
    sum from being the work of one task.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumn(BUCKET, floor_div(F.col(order[0]), width))
    counts = rows.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _rows_before(counts, keys, levels)
    joined = rows.join(offsets, _same_bucket(rows, offsets, keys, "_o"), "inner")
    w = Window.partitionBy(*[rows[k] for k in keys], rows[BUCKET]).orderBy(*order)
    numbered = joined.withColumn(out, (F.row_number().over(w) + F.col("_off")).cast("long"))
    return numbered.drop(BUCKET, "_off", *[f"_o{k}" for k in [*keys, BUCKET]])


def consecutive_hits(df: DataFrame, keys: Sequence[str], order: Sequence[str], hit: Column,
                     length: int, carry: Sequence[str], width: int) -> DataFrame:
    """Every run of ``length`` successive rows of a key (in ``order``) that are all hits.

    Returns ``keys`` and ``run``: an array of ``length`` structs of the
    ``carry`` columns, first row first. Runs overlap. Rows that are not hits
    break runs wherever they fall in the order. The last ``length - 1`` rows
    before a range are put in front of it, so runs that cross ranges are found
    by the same look back as all others.
    """
    keys, order = list(keys), list(order)
    back = length - 1
    rows = df.select(*keys, floor_div(F.col(order[0]), width).alias(BUCKET),
                     F.struct(*[F.col(c) for c in order], hit.alias("_hit"),
                              F.struct(*[F.col(c) for c in carry]).alias("_row")).alias("_step"))
    by_order = [F.col(f"_step.{c}") for c in order]
    latest = Window.partitionBy(*keys, BUCKET).orderBy(*[c.desc() for c in by_order])
    tails = (rows.withColumn("_place", F.row_number().over(latest)).filter(F.col("_place") <= back)
             .groupBy(*keys, BUCKET).agg(F.sort_array(F.collect_list(F.struct((-F.col("_place")).alias("_back"), "_step")))
                  .alias("_tail")))
    # Each range with rows has one at least, so this many ranges before it are enough.
    ranges = Window.partitionBy(*keys).orderBy(BUCKET)
    none = F.array().cast(tails.schema["_tail"].dataType)
    earlier = F.concat(*[F.coalesce(F.lag("_tail", i).over(ranges), none) for i in range(back, 0, -1)])
    carried = (tails.select(*keys, BUCKET, earlier.alias("_earlier"))
               .select(*keys, BUCKET, F.explode(F.slice("_earlier", F.greatest(
                   F.lit(1), F.size("_earlier") - (back - 1)), back)["_step"]).alias("_step")))
    every = rows.withColumn("_own", F.lit(True)).union(carried.withColumn("_own", F.lit(False)))
    # Carried rows come first whatever ties there are.
    w = Window.partitionBy(*keys, BUCKET).orderBy("_own", *by_order)
    steps = every.select(*keys, "_own", F.array(*[F.lag("_step", i).over(w) for i in range(back, 0, -1)],
                                                F.col("_step")).alias("_steps"))
    all_hits = F.forall("_steps", lambda s: s.isNotNull() & F.coalesce(s["_hit"], F.lit(False)))
    return steps.filter(F.col("_own") & all_hits).select(
        *keys, F.transform("_steps", lambda s: s["_row"]).alias("run"))


def next_match(df: DataFrame, keys: Sequence[str], order: Sequence[str], is_match: Column,
               value: Column, out: str, width: int) -> DataFrame:
    """For each row, ``value`` of the first later row of its key that matches.

    "Later" is strictly after in ``order``; null when there is none. Per (key,
    range) the first match forms a small table; a reversed running ``last``
    over each key's ranges gives the first match in any later range, used when
    the row's own range has none after it.
    """
    keys, order = list(keys), list(order)
    candidate = F.when(is_match, value)
    rows = df.withColumn(BUCKET, floor_div(F.col(order[0]), width))
    w_in = (Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc() for c in order])
            .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_in", F.last(candidate, ignorenulls=True).over(w_in))
    first_in_bucket = F.min_by(candidate, F.when(is_match, F.struct(*[F.col(c) for c in order])))
    per_bucket = rows.groupBy(*keys, BUCKET).agg(first_in_bucket.alias("_first"))
    w_after = (Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    after = per_bucket.select(*[F.col(k).alias(f"_a{k}") for k in [*keys, BUCKET]],
                              F.last("_first", ignorenulls=True).over(w_after).alias("_after"))
    joined = rows.join(after, _same_bucket(rows, after, keys, "_a"), "inner")
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_after"))) \
        .drop(BUCKET, "_in", "_after", *[f"_a{k}" for k in [*keys, BUCKET]])


def session_starts(df: DataFrame, keys: Sequence[str], time: str, gap: int, out: str,
                   width: int) -> DataFrame:
    """Adds ``out``: the ``time`` at which the row's session began.

    A key's session ends where its next row comes ``gap`` or more later. The first
    and last times of the ranges show which of them continue a session. Such a range
    gets the last row before it, with the start of its session, put in front, so that
    all rows find their session by looking back within the range.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, BUCKET).orderBy(time)
    pause = F.col(time) - F.lag(time).over(w)
    rows = df.withColumn(BUCKET, floor_div(F.col(time), width))
    ranges = (rows.withColumn("_new", F.when(pause >= gap, F.col(time)))
              .groupBy(*keys, BUCKET).agg(F.min(time).alias("_first"), F.max(time).alias("_last"),
                                          F.max("_new").alias("_inner")))
    over = Window.partitionBy(*keys).orderBy(BUCKET)
    ranges = ranges.withColumn("_before", F.lag("_last").over(over))
    idle = F.col("_first") - F.col("_before")
    opened = F.when(idle.isNull() | (idle >= gap), F.col("_first"))
    running = F.max(F.coalesce("_inner", opened)).over(over.rowsBetween(Window.unboundedPreceding, -1))
    carried = (ranges.withColumn("_begun", running).filter(idle < gap)
               .select(*keys, BUCKET, F.col("_before").alias(time), "_begun"))
    every = rows.withColumn("_own", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    begun = F.coalesce("_begun", F.when(pause.isNull() | (pause >= gap), F.col(time)))
    return (every.withColumn("_begun", begun)
            .withColumn(out, F.max("_begun").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .filter("_own").drop(BUCKET, "_own", "_begun"))
