"""Marketing channel counts as a Structured Streaming query.

Day-long windows sliding every 5 s give each event 17,280 windows, so the
counts are kept as pane records (:mod:`eventlens.streaming.panes`) by
``foreachBatch`` instead of Spark's per-row window expansion. Each
micro-batch stores its pane records and appends the windows that became
final, once each. The sink holds stretches of windows with equal counts, so its
size follows the events; readers get one row for every window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.timecols import epoch_to_ts
from eventlens.operators.filters import drop_events
from eventlens.plans.market import UNINSTALL
from eventlens.schemas import MARKET_EVENTS
from eventlens.session import ensure_utc
from eventlens.sources.tables import stream_table
from eventlens.streaming.panes import PaneStore, highest_micros, mark_clock, split_clock
from eventlens.streaming.runner import (END_OF_TIME_S, clock_stream, new_run_dir, run_stream,
                                        write_batch)


def channel_counts_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                             size: str = "1 day", slide: str = "5 seconds",
                             delay: str = "1 millisecond",
                             files_per_trigger: int | None = None, close: bool = False) -> DataFrame:
    """Non-uninstall events per channel and behaviour per sliding window,
    each final window appended once."""
    store = PaneStore(spark, os.path.join(run_dir, "state"), {"channel": "string", "behavior": "string"},
                      size, slide, delay)
    sink = os.path.join(run_dir, "channel_counts")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        everything, events = split_clock(batch)
        watermark = store.watermark_before(batch_id)
        store.record_progress(batch_id, highest_micros(everything, "ts"))
        kept = drop_events(events, "behavior", UNINSTALL)
        store.store(store.ranges(kept, "ts", watermark), batch_id)
        write_batch(store.spans(store.final_records(batch_id, watermark)), sink, batch_id)
        batch.unpersist()

    def start():
        data = mark_clock(stream_table(spark, tables_dir, "market_events", files_per_trigger),
                          False)
        clock = mark_clock(clock_stream(spark, run_dir, MARKET_EVENTS), True)
        rows = data.unionByName(clock).select(
            "channel", "behavior", epoch_to_ts("epoch_ms", "ms").alias("ts"), "_clock")
        return rows.writeStream.foreachBatch(process)

    run_stream(spark, run_dir, start, MARKET_EVENTS, close, epoch_ms=END_OF_TIME_S * 1000)
    return store.read_spans(sink)


def channel_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel counts, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return channel_counts_stream_to(spark, tables_dir,
                                    new_run_dir(spark, "channel_counts_stream"), close=True)
