"""Sliding-window counts kept in a stored pane table, for ``foreachBatch``.

Spark's built-in sliding ``window()`` copies every row into each window it
falls in: 720 copies for hour windows sliding every 5 s, 17,280 for day
windows. These jobs instead keep, per micro-batch, one record per key and
*pane range*: the rows of a key that fall in the same slide and may count in
the same window ends ``_e0.._e1`` are one record with a count. Window counts
are running sums over those records (see :mod:`eventlens.operators.windows`),
so the cost follows the distinct panes, not rows times windows.

Event time follows the usual watermark rule. A micro-batch's watermark is
the highest event time seen in earlier micro-batches minus the delay. A row
counts only in windows whose end ``E`` satisfies ``E > watermark - margin``
(``margin`` is the allowed lateness less 1 ms, or zero), and a window is
final once ``E <= watermark - margin`` for a later watermark.

Everything is written under the store's folder, one folder per micro-batch
id with overwrite, so a micro-batch replayed after a failure replaces its own
records and output:

* ``progress/batch=N`` — the highest event time of micro-batch N;
* ``panes/span=F-N`` — the pane records of micro-batches F to N, sorted by
  their last window end so that reading those of recent windows skips the rest.
  Every eighth micro-batch takes in the records of the seven before it, every
  64th those of 63, and so on, without those that no open window needs. So a
  read opens few folders, however long the stream has run, and a record is
  rewritten once for each level;
* whatever the job emits (final windows, revised rankings, late rows).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.functions.timecols import duration_us, floor_div, ts_micros
from eventlens.operators.windows import count_spans, counts_from_ranges, expand_spans
from eventlens.streaming.runner import EventClock, read_batches

CLOCK = "_clock"
MERGED = 8  # spans of one level that make one of the next
# A stored record takes a few bytes, but a hundred times that in a task that sums up
# windows. Each file counts for 4 MB or more of what a task may read, so short files
# bound a task's records.
FILE_RECORDS = 250_000


def spans_up_to(batch_id: int) -> list[tuple[int, int]]:
    """First and last micro-batch of each stored span, which together are all up to ``batch_id``."""
    spans, last = [], batch_id
    while last >= 0:
        size = 1
        while (last + 1) % (size * MERGED) == 0:
            size *= MERGED
        spans.append((last + 1 - size, last))
        last -= size
    return spans[::-1]


@dataclass(frozen=True)
class Measure:
    """What a pane record holds: SQL that makes it from rows, and from other records' ``_n``."""

    of_rows: str
    of_records: str
    type: str


COUNT = Measure("count(1)", "sum(_n)", "long")


@dataclass
class PaneStore:
    """Pane records of one windowed measure, stored under ``root``."""

    spark: SparkSession
    root: str
    keys: dict[str, str]  # names and types
    size: str
    slide: str
    delay: str
    lateness: str = "0 seconds"
    measure: Measure = COUNT

    def __post_init__(self) -> None:
        self.made: set[tuple[int, int]] = set()
        self.slide_us = duration_us(self.slide)
        self.per_pane = duration_us(self.size) // self.slide_us
        lateness_us = duration_us(self.lateness)
        self.margin_us = lateness_us - 1_000 if lateness_us else 0
        self.delay_us = duration_us(self.delay)
        self.clock = EventClock(self.spark, self._path("progress"), self.delay_us)

    # -- watermark bookkeeping -------------------------------------------

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def record_progress(self, batch_id: int, highest_us: int | None) -> None:
        self.clock.record(batch_id, highest_us)

    def watermark_before(self, batch_id: int) -> int | None:
        """Watermark (epoch µs) of micro-batch ``batch_id``; None before any event."""
        return self.clock.watermark_before(batch_id)

    def first_open_end(self, watermark_us: int | None) -> int | None:
        """Index (end / slide) of the first window still open under a watermark."""
        if watermark_us is None:
            return None
        return (watermark_us - self.margin_us) // self.slide_us + 1

    # -- pane records ----------------------------------------------------

    def ranges(self, rows: DataFrame, ts: str, watermark_us: int | None) -> DataFrame:
        """Rows with ``_e0, _e1``: the window end indexes each may count in.
        Rows with ``_e0 > _e1`` are too late for all their windows."""
        pane = floor_div(ts_micros(ts), self.slide_us)
        lo = pane + F.lit(1)
        first = self.first_open_end(watermark_us)
        e0 = lo if first is None else F.greatest(lo, F.lit(first))
        return rows.withColumn("_e0", e0).withColumn("_e1", pane + F.lit(self.per_pane))

    def _folder(self, span: tuple[int, int]) -> str:
        return os.path.join(self._path("panes"), "span={}-{}".format(*span))

    def store(self, ranged: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate counting rows to pane records and store them for ``batch_id``.

        Returns the new records. Folders that a merge has made needless are removed
        one micro-batch later, if this object wrote them.
        """
        new = (ranged.filter(F.col("_e0") <= F.col("_e1"))
               .groupBy(*self.keys, "_e0", "_e1").agg(F.expr(self.measure.of_rows).alias("_n")))
        before, now = spans_up_to(batch_id - 1), spans_up_to(batch_id)
        records, merged = new, [span for span in before if span not in now]
        if merged:
            done = self.final_end(self.watermark_before(batch_id))
            earlier = self._read(merged)
            if done is not None:
                earlier = earlier.filter(F.col("_e1") > done)
            records = new.unionByName(earlier).groupBy(*self.keys, "_e0", "_e1") \
                .agg(F.expr(self.measure.of_records).alias("_n"))
        if not storage.exists(self.spark, self._folder(now[-1])):
            self.made.add(now[-1])
        records.sortWithinPartitions("_e1").write.mode("overwrite") \
            .option("maxRecordsPerFile", FILE_RECORDS).parquet(self._folder(now[-1]))
        for span in self.made - {*before, *now}:
            storage.remove_folder(self.spark, self._folder(span))
            self.made.remove(span)
        return new

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame:
        schema = ", ".join([*(f"{k} {t}" for k, t in self.keys.items()),
                            f"_e0 long, _e1 long, _n {self.measure.type}"])
        return self.spark.read.schema(schema).parquet(*map(self._folder, spans))

    def records(self, up_to_batch: int, lo_end: int | None, hi_end: int | None) -> DataFrame:
        """Stored records of batches ``<= up_to_batch`` clipped to ends ``lo_end..hi_end``."""
        recs = self._read(spans_up_to(up_to_batch))
        if lo_end is not None:
            recs = recs.filter(F.col("_e1") >= lo_end).withColumn("_e0", F.greatest("_e0", F.lit(lo_end)))
        if hi_end is not None:
            recs = recs.filter(F.col("_e0") <= hi_end).withColumn("_e1", F.least("_e1", F.lit(hi_end)))
        return recs.filter(F.col("_e0") <= F.col("_e1"))

    def final_records(self, batch_id: int, watermark_us: int | None) -> DataFrame:
        """Records of the windows that became final with this micro-batch: ends
        after the last window final under its own watermark, up to the last one
        final under the next micro-batch's watermark."""
        done = self.final_end(watermark_us)
        hi = self.final_end(self.watermark_before(batch_id + 1))
        if hi is None:
            return self.records(batch_id, 0, -1)
        return self.records(batch_id, None if done is None else done + 1, hi)

    def changed_ends(self, new: DataFrame) -> DataFrame:
        """``_e``: the ends of all windows that new records count in."""
        return counts_from_ranges(new.select("_e0", "_e1").distinct(), [], self.per_pane).select("_e")

    def counts_at(self, ends: DataFrame, batch_id: int, watermark_us: int | None) -> DataFrame:
        """Counts, from all stored records, of open windows with the given ends."""
        records = self.records(batch_id, self.first_open_end(watermark_us), None)
        counts = counts_from_ranges(records, list(self.keys), self.per_pane, "_n")
        return self._windows(counts.join(ends, "_e", "left_semi"))

    def _windows(self, counts: DataFrame) -> DataFrame:
        return counts.select(
            F.timestamp_micros((F.col("_e") - F.lit(self.per_pane)) * F.lit(self.slide_us))
            .alias("window_start"),
            F.timestamp_micros(F.col("_e") * F.lit(self.slide_us)).alias("window_end"),
            *self.keys, F.col("_n").cast("bigint").alias("cnt"))

    def window_counts(self, records: DataFrame) -> DataFrame:
        """``window_start, window_end, keys, cnt`` from (clipped) records."""
        return self._windows(counts_from_ranges(records, list(self.keys), self.per_pane, "_n"))

    def spans(self, records: DataFrame) -> DataFrame:
        """The same counts as stretches of windows, to be stored: see :meth:`read_spans`."""
        return count_spans(records, list(self.keys), self.per_pane, "_n")

    def read_spans(self, sink: str) -> DataFrame:
        """Window counts from the stretches that micro-batches wrote to ``sink``."""
        schema = ", ".join([*(f"{k} {t}" for k, t in self.keys.items()), "_from long, _to long, _n long"])
        return self._windows(expand_spans(read_batches(self.spark, sink, schema), list(self.keys)))

    def final_end(self, watermark_us: int | None) -> int | None:
        """Index of the last window final under a watermark."""
        if watermark_us is None:
            return None
        return (watermark_us - self.margin_us) // self.slide_us


def highest_micros(rows: DataFrame, ts: str) -> int | None:
    return rows.agg(F.max(ts_micros(ts))).first()[0]


def split_clock(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all rows, data rows): heartbeat rows move event time but never count."""
    return rows, rows.filter(~F.col(CLOCK)).drop(CLOCK)


def mark_clock(df: DataFrame, is_clock: bool) -> DataFrame:
    return df.withColumn(CLOCK, F.lit(is_clock))
