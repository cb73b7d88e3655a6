"""Login-failure alerts as Structured Streaming queries.

Each micro-batch (``foreachBatch``) is matched together with stored rows of
earlier ones by the batch jobs' operators, which split an attacked account
over many tasks. Alerts and state are written per micro-batch id with
overwrite, so a replayed micro-batch repeats nothing.

* Pairs follow arrival order: micro-batch order, then ascending ``seq``. The
  state is the last row of each user, where that is a failure; no row is late.
* Streaks follow event time with a 3 s watermark delay. Rows older than the
  micro-batch's watermark are dropped; the others wait until the watermark
  passes them and are then matched in ``(ts, seq)`` order. The state is the
  waiting rows and those matched so recently that a run can still go on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import LOGIN_PAIR_MSG, LOGIN_STREAK_MSG
from eventlens.functions.timecols import SECOND_US, duration_us
from eventlens.operators.ordering import ARRIVAL_RANGE, HOUR_S
from eventlens.plans.logins import FAIL, address_alerts, failure_runs, user_alerts
from eventlens.schemas import LOGIN_EVENTS
from eventlens.session import ensure_utc
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import (END_OF_TIME_S, EventClock, StoredState, clock_stream,
                                        new_run_dir, read_batches, run_available_now, run_stream,
                                        write_batch)

_TIMES = "first_fail_ts timestamp, last_fail_ts timestamp, first_seq long, last_seq long"
USER_ALERTS = f"user_id long, {_TIMES}, msg string"
ADDRESS_ALERTS = f"ip string, {_TIMES}, users long"
LAST_ROWS = "user_id long, event_type string, epoch_s long, seq long"
RECENT_ROWS = "user_id long, ip string, event_type string, epoch_s long, seq long, matched boolean"


def login_fail_pairs_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                               within_s: int = 2,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Two failures of a user back to back in arrival order, less than
    ``within_s`` apart; each alert appended once."""
    sink = os.path.join(run_dir, "login_fail_pairs")
    state = StoredState(spark, os.path.join(run_dir, "last_rows"), LAST_ROWS)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first_seq = batch.agg(F.min("seq")).first()[0] or 0
        # Stored rows arrived before all of these, whatever their seq.
        rows = batch.withColumn("_place", F.col("seq")).unionByName(
            state.before(batch_id).withColumn("_place", F.lit(first_seq - 1).cast("long"))).persist()
        runs = failure_runs(rows, "user_id", ["_place"], 2, within_s, ARRIVAL_RANGE)
        write_batch(user_alerts(runs, LOGIN_PAIR_MSG.format(within=within_s)), sink, batch_id)
        last = rows.groupBy("user_id").agg(
            F.max_by(F.struct("event_type", "epoch_s", "seq"), "_place").alias("_last"))
        state.save(batch_id, last.select("user_id", "_last.*").filter(F.col("event_type") == FAIL))
        rows.unpersist()
        batch.unpersist()

    rows = stream_table(spark, tables_dir, "login_events", files_per_trigger) \
        .select("user_id", "event_type", "epoch_s", "seq").filter(F.col("user_id").isNotNull())
    run_available_now(rows.writeStream.foreachBatch(process), run_dir)
    return read_batches(spark, sink, USER_ALERTS)


def _streaks_to(spark: SparkSession, tables_dir: str, run_dir: str, key: str, schema: str,
                alerts: Callable[[DataFrame], DataFrame], times: int, within_s: int, delay: str,
                files_per_trigger: int | None, close: bool) -> DataFrame:
    clock = EventClock(spark, os.path.join(run_dir, "progress"), duration_us(delay))
    state = StoredState(spark, os.path.join(run_dir, "recent_rows"), RECENT_ROWS)
    sink = os.path.join(run_dir, "alerts")
    at = F.col("epoch_s") * F.lit(SECOND_US)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        watermark = clock.watermark_before(batch_id)
        clock.record(batch_id, batch.agg(F.max(at)).first()[0])
        arrived = batch.filter(F.col(key).isNotNull()).withColumn("matched", F.lit(False))
        if watermark is not None:
            arrived = arrived.filter(at >= F.lit(watermark))
        # No row older than the next watermark will be accepted any more.
        passed = clock.watermark_before(batch_id + 1)
        due = F.lit(False) if passed is None else at < F.lit(passed)
        rows = state.before(batch_id).unionByName(arrived).withColumn("_due", due).persist()
        runs = failure_runs(rows.filter("_due"), key, ["epoch_s", "seq"], times, within_s, HOUR_S,
                            ("user_id", "matched"))
        write_batch(alerts(runs.filter(~F.col("run")[times - 1]["matched"])), sink, batch_id)
        # A later failure can only end a run that began less than within_s before it.
        recent = rows if passed is None else rows.filter(at > F.lit(passed - within_s * SECOND_US))
        state.save(batch_id, recent.withColumn("matched", F.col("_due")).drop("_due"))
        rows.unpersist()
        batch.unpersist()

    def start():
        return stream_table(spark, tables_dir, "login_events", files_per_trigger) \
            .unionByName(clock_stream(spark, run_dir, LOGIN_EVENTS)).writeStream.foreachBatch(process)

    run_stream(spark, run_dir, start, LOGIN_EVENTS, close, epoch_s=END_OF_TIME_S, seq=-1)
    return read_batches(spark, sink, schema)


def login_fail_streaks_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                                 times: int = 3, within_s: int = 5, delay: str = "3 seconds",
                                 files_per_trigger: int | None = None, close: bool = False) -> DataFrame:
    """``times`` successive failures of a user in event-time order, the last
    less than ``within_s`` after the first; each alert appended once."""
    return _streaks_to(spark, tables_dir, run_dir, "user_id", USER_ALERTS,
                       lambda runs: user_alerts(runs, LOGIN_STREAK_MSG), times, within_s, delay,
                       files_per_trigger, close)


def login_fail_streaks_by_ip_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                                       times: int = 3, within_s: int = 5, delay: str = "3 seconds",
                                       files_per_trigger: int | None = None,
                                       close: bool = False) -> DataFrame:
    """The same for one client address, across accounts."""
    return _streaks_to(spark, tables_dir, run_dir, "ip", ADDRESS_ALERTS, address_alerts, times,
                       within_s, delay, files_per_trigger, close)


def login_fail_pairs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login failure pairs, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return login_fail_pairs_stream_to(spark, tables_dir,
                                      new_run_dir(spark, "login_fail_pairs_stream"))


def login_fail_streaks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login failure streaks, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return login_fail_streaks_stream_to(spark, tables_dir,
                                        new_run_dir(spark, "login_fail_streaks_stream"), close=True)


def login_fail_streaks_by_ip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login failure streaks per client address, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return login_fail_streaks_by_ip_stream_to(
        spark, tables_dir, new_run_dir(spark, "login_fail_streaks_by_ip_stream"), close=True)
