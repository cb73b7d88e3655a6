"""Shop behaviour as streams: page views, unique visitors, hot items and categories.

Each micro-batch stores counts per key and slide of event time; a window is
written once, when event time has passed its end. Event time is the highest time
of any row in earlier micro-batches, page view or not, and a page view counts in
those of its windows that end after it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import epoch_to_ts
from eventlens.operators.filters import keep_events
from eventlens.operators.ranking import top_n
from eventlens.plans.behavior import PAGE_VIEW
from eventlens.schemas import BEHAVIOR_LOG
from eventlens.session import ensure_utc
from eventlens.sources.tables import stream_table
from eventlens.streaming.panes import (COUNT, Measure, PaneStore, highest_micros, mark_clock,
                                       split_clock)
from eventlens.streaming.runner import (END_OF_TIME_S, clock_stream, new_run_dir, read_batches,
                                        run_stream, write_batch)

DELAY = "1 millisecond"
# The visitors of a pane: one bit for each account number in a stretch of 32,768.
VISITORS = Measure("bitmap_construct_agg(bitmap_bit_position(user_id))", "bitmap_or_agg(_n)", "binary")
ACCOUNTS = "_accounts"


def _window_stream(spark: SparkSession, tables_dir: str, run_dir: str, key: dict[str, str],
                   slide: str, result: Callable[[PaneStore, DataFrame], DataFrame], schema: str,
                   files_per_trigger: int | None, close: bool, measure: Measure = COUNT) -> DataFrame:
    """``result`` of the final hour windows' page view records per ``key``."""
    store = PaneStore(spark, os.path.join(run_dir, "state"), key, "1 hour", slide, DELAY, measure=measure)
    sink = os.path.join(run_dir, "result")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        everything, rows = split_clock(batch)
        watermark = store.watermark_before(batch_id)
        store.record_progress(batch_id, highest_micros(everything, "ts"))
        views = keep_events(rows, "behavior", PAGE_VIEW)
        store.store(store.ranges(views, "ts", watermark), batch_id)
        write_batch(result(store, store.final_records(batch_id, watermark)), sink, batch_id)
        batch.unpersist()

    def start():
        data = mark_clock(stream_table(spark, tables_dir, "behavior_log", files_per_trigger), False)
        clock = mark_clock(clock_stream(spark, run_dir, BEHAVIOR_LOG), True)
        rows = data.unionByName(clock).withColumn(ACCOUNTS, F.bitmap_bucket_number("user_id")) \
            .select(*{*key, "behavior", "user_id"}, epoch_to_ts("epoch_s").alias("ts"), "_clock")
        return rows.writeStream.foreachBatch(process)

    run_stream(spark, run_dir, start, BEHAVIOR_LOG, close, epoch_s=END_OF_TIME_S)
    return read_batches(spark, sink, schema)


def page_views_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                         files_per_trigger: int | None = None, close: bool = False) -> DataFrame:
    """Page views per UTC hour, written once per closed hour."""
    return _window_stream(spark, tables_dir, run_dir, {"behavior": "string"}, "1 hour",
                          lambda store, records: store.window_counts(records)
                          .select("window_end", F.col("cnt").alias("pv")),
                          "window_end timestamp, pv bigint", files_per_trigger, close)


def unique_visitors_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                              files_per_trigger: int | None = None,
                              close: bool = False) -> DataFrame:
    """Exact distinct visitors per UTC hour, from stored bitmaps of account numbers.

    An hour has one bitmap of up to 4 KB for each stretch of account numbers in use,
    whatever the number of visits. Null accounts aren't counted.
    """
    def visitors(store: PaneStore, records: DataFrame) -> DataFrame:
        merged = records.groupBy(F.timestamp_micros(F.col("_e1") * store.slide_us).alias("window_end"), ACCOUNTS) \
            .agg(F.expr(VISITORS.of_records).alias("_n"))
        return merged.groupBy("window_end").agg(F.sum(F.bitmap_count("_n")).alias("uv")).filter(F.col("uv") > 0)

    return _window_stream(spark, tables_dir, run_dir, {ACCOUNTS: "bigint"}, "1 hour", visitors,
                          "window_end timestamp, uv bigint", files_per_trigger, close, VISITORS)


def _hot_keys_stream_to(spark: SparkSession, tables_dir: str, run_dir: str, key: str,
                        key_type: str, files_per_trigger: int | None, n: int,
                        close: bool) -> DataFrame:
    """Top n viewed values of ``key`` per 1-hour window sliding every 5
    minutes; rows with a null key are left out."""
    def ranked(store: PaneStore, records: DataFrame) -> DataFrame:
        best = top_n(store.window_counts(records).filter(F.col(key).isNotNull()), ["window_end"],
                     [F.desc("cnt"), F.asc(key)], n)
        return best.select("window_end", F.col("rank").cast("int"), key, "cnt")

    return _window_stream(spark, tables_dir, run_dir, {key: key_type}, "5 minutes", ranked,
                          f"window_end timestamp, rank int, {key} {key_type}, cnt bigint",
                          files_per_trigger, close)


def hot_items_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                        files_per_trigger: int | None = None, n: int = 5,
                        close: bool = False) -> DataFrame:
    """Top n viewed items per 1-hour window sliding every 5 minutes."""
    return _hot_keys_stream_to(spark, tables_dir, run_dir, "item_id", "bigint",
                               files_per_trigger, n, close)


def hot_categories_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                             files_per_trigger: int | None = None, n: int = 5,
                             close: bool = False) -> DataFrame:
    """Top n viewed categories per 1-hour window sliding every 5 minutes;
    unknown categories are left out."""
    return _hot_keys_stream_to(spark, tables_dir, run_dir, "category_id", "int",
                               files_per_trigger, n, close)


def page_views_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per hour, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return page_views_stream_to(spark, tables_dir, new_run_dir(spark, "page_views_stream"), close=True)


def unique_visitors_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per hour, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return unique_visitors_stream_to(spark, tables_dir,
                                     new_run_dir(spark, "unique_visitors_stream"), close=True)


def hot_items_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot items per sliding hour, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return hot_items_stream_to(spark, tables_dir, new_run_dir(spark, "hot_items_stream"), close=True)


def hot_categories_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot categories per sliding hour, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return hot_categories_stream_to(spark, tables_dir,
                                    new_run_dir(spark, "hot_categories_stream"), close=True)
