"""Capped ad clicks per province as a Structured Streaming query.

Each micro-batch (``foreachBatch``):

1. numbers its clicks per (user, ad, UTC+8 day) in ascending seq, starting
   after the clicks already taken for that key in earlier micro-batches;
2. writes warnings (the click just past the cap) to their own sink;
3. counts passing clicks in hour windows sliding every 5 s as pane records
   (:mod:`eventlens.streaming.panes`) and appends the windows that became
   final, as stretches of windows with equal counts;
4. stores the quota state: clicks taken per (user, ad, day), kept only while
   the day has not ended in event time.

All outputs are written per micro-batch id with overwrite and read only the
state of the micro-batch before, so a replayed micro-batch gives the same
result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import duration_us, epoch_to_ts, local_day
from eventlens.operators.ordering import ARRIVAL_RANGE, number_rows
from eventlens.plans.ads import CAP, DAY_OFFSET_HOURS, warnings_of
from eventlens.schemas import AD_CLICKS
from eventlens.session import ensure_utc
from eventlens.sources.tables import stream_table
from eventlens.streaming.panes import PaneStore, highest_micros, mark_clock, split_clock
from eventlens.streaming.runner import (END_OF_TIME_S, EventClock, StoredState, clock_stream,
                                        new_run_dir, read_batches, run_available_now,
                                        run_stream, write_batch)

WARNINGS_SCHEMA = "user_id bigint, ad_id bigint, day date, ts timestamp, seq bigint, msg string"
QUOTA_SCHEMA = "user_id bigint, ad_id bigint, day date, taken bigint"
QUOTA_KEYS = ["user_id", "ad_id", "day"]
DAY_US = 86_400 * 1_000_000


def _day_end_micros(day: str) -> F.Column:
    """End of a UTC+8 calendar day as epoch microseconds."""
    return (F.unix_date(F.col(day)).cast("bigint") + F.lit(1)) * F.lit(DAY_US) \
        - F.lit(DAY_OFFSET_HOURS * 3_600 * 1_000_000)


class ClickQuota:
    """Clicks taken per user, ad and day, until the day is over in event time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.taken = StoredState(spark, root, QUOTA_SCHEMA)

    def number(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Adds ``day`` and ``click_no``, which goes on from earlier micro-batches."""
        dated = clicks.withColumn("day", local_day("ts", DAY_OFFSET_HOURS))
        numbered = number_rows(dated, QUOTA_KEYS, ["seq"], "_local", ARRIVAL_RANGE)
        return numbered.join(self.taken.before(batch_id), QUOTA_KEYS, "left") \
            .withColumn("click_no", F.col("_local") + F.coalesce(F.col("taken"), F.lit(0)))

    def save(self, numbered: DataFrame, batch_id: int, next_watermark: int | None) -> None:
        state = self.taken.before(batch_id).unionByName(
            numbered.groupBy(*QUOTA_KEYS).agg(F.count(F.lit(1)).alias("taken"))) \
            .groupBy(*QUOTA_KEYS).agg(F.sum("taken").alias("taken"))
        if next_watermark is not None:
            state = state.filter(_day_end_micros("day") > F.lit(next_watermark))
        self.taken.save(batch_id, state)


def ad_blacklist_warnings_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                                    cap: int = CAP, delay: str = "1 millisecond",
                                    files_per_trigger: int | None = None) -> DataFrame:
    """Warn of each user who clicks an ad more than ``cap`` times in a day, once.

    Clicks of a day that is over under the micro-batch's watermark are ignored.
    """
    clock = EventClock(spark, os.path.join(run_dir, "progress"), duration_us(delay))
    quota = ClickQuota(spark, os.path.join(run_dir, "quota"))
    sink = os.path.join(run_dir, "warnings")

    def process(clicks: DataFrame, batch_id: int) -> None:
        watermark = clock.watermark_before(batch_id)
        clock.record(batch_id, highest_micros(clicks, "ts"))
        if watermark is not None:
            clicks = clicks.withColumn("day", local_day("ts", DAY_OFFSET_HOURS)) \
                .filter(_day_end_micros("day") > F.lit(watermark))
        numbered = quota.number(clicks, batch_id).persist()
        write_batch(warnings_of(numbered, cap), sink, batch_id)
        quota.save(numbered, batch_id, clock.watermark_before(batch_id + 1))
        numbered.unpersist()

    clicks = stream_table(spark, tables_dir, "ad_clicks", files_per_trigger) \
        .select("user_id", "ad_id", "seq", epoch_to_ts("epoch_s").alias("ts"))
    run_available_now(clicks.writeStream.foreachBatch(process), run_dir)
    return read_batches(spark, sink, WARNINGS_SCHEMA)


def ad_clicks_by_province_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                                    cap: int = CAP, size: str = "1 hour",
                                    slide: str = "5 seconds", delay: str = "1 millisecond",
                                    files_per_trigger: int | None = None, close: bool = False
                                    ) -> tuple[DataFrame, DataFrame]:
    """Run the stream to the end of its input; returns (counts, warnings)."""
    store = PaneStore(spark, os.path.join(run_dir, "state"), {"province": "string"},
                      size, slide, delay)
    counts_sink = os.path.join(run_dir, "province_counts")
    warnings_sink = os.path.join(run_dir, "warnings")
    quota = ClickQuota(spark, os.path.join(run_dir, "quota"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        everything, clicks = split_clock(batch)
        watermark = store.watermark_before(batch_id)
        store.record_progress(batch_id, highest_micros(everything, "ts"))
        # Quotas of days already over were dropped: such clicks start afresh.
        numbered = quota.number(clicks, batch_id).persist()
        write_batch(warnings_of(numbered, cap), warnings_sink, batch_id)
        passed = numbered.filter(F.col("click_no") <= cap).select("ts", "province")
        store.store(store.ranges(passed, "ts", watermark), batch_id)
        write_batch(store.spans(store.final_records(batch_id, watermark)), counts_sink, batch_id)
        quota.save(numbered, batch_id, store.watermark_before(batch_id + 1))
        numbered.unpersist()
        batch.unpersist()

    def start():
        data = mark_clock(stream_table(spark, tables_dir, "ad_clicks", files_per_trigger), False)
        clock = mark_clock(clock_stream(spark, run_dir, AD_CLICKS), True)
        rows = data.unionByName(clock).withColumn("ts", epoch_to_ts("epoch_s")) \
            .select("user_id", "ad_id", "province", "seq", "ts", "_clock")
        return rows.writeStream.foreachBatch(process)

    run_stream(spark, run_dir, start, AD_CLICKS, close, user_id=-1, ad_id=-1, seq=-1,
               epoch_s=END_OF_TIME_S)
    return (store.read_spans(counts_sink),
            read_batches(spark, warnings_sink, WARNINGS_SCHEMA))


def ad_clicks_by_province_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped clicks per province and sliding hour, computed as a stream in a
    fresh run folder; warnings are written beside the counts."""
    ensure_utc(spark)
    counts, _ = ad_clicks_by_province_stream_to(
        spark, tables_dir, new_run_dir(spark, "ad_clicks_by_province_stream"), close=True)
    return counts


def ad_blacklist_warnings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blacklist warnings, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return ad_blacklist_warnings_stream_to(spark, tables_dir,
                                           new_run_dir(spark, "ad_blacklist_warnings_stream"))
