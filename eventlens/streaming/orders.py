"""Order payment status as a Structured Streaming query.

Each micro-batch (``foreachBatch``) works on stored state, with the batch
job's operators:

* Rows strictly older than the micro-batch's watermark (highest event time
  of earlier micro-batches minus the delay) are dropped as late. The others
  are *held* until the watermark passes them (the watermark that includes
  this micro-batch, since nothing older is accepted after it), so they are
  processed in ``(ts, seq)`` order whatever order they arrived in.
* The rows the watermark has passed, together with the creates still
  *pending* from earlier micro-batches, are matched per order as in
  :func:`eventlens.plans.orders.pay_status_of`: each create takes the first
  pay after it. A create with such a pay is paid (before its deadline) or
  timed out; a create with none times out once the watermark reaches its
  deadline, since any pay still to come would be too late, and otherwise
  stays pending.
* Paid rows and timeouts go to their own sinks; held rows and pending
  creates are the new state.

State therefore holds only rows within the delay and creates within their
payment window. Every output and the state are written per micro-batch id
with overwrite and each micro-batch reads the state of the one before, so a
replayed micro-batch gives the same result. Matching splits a hot order over
many tasks (:func:`eventlens.operators.ordering.next_match`).
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import PAID_MSG, TIMEOUT_MSG_PREFIX
from eventlens.functions.timecols import duration_us, epoch_to_ts
from eventlens.operators.ordering import HOUR_S, next_match
from eventlens.plans.orders import CREATE, PAY, WITHIN_S
from eventlens.schemas import ORDER_EVENTS
from eventlens.session import ensure_utc
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import (END_OF_TIME_S, EventClock, StoredState, clock_stream,
                                        new_run_dir, read_batches, run_stream, write_batch)

STATUS_SCHEMA = ("order_id long, create_ts timestamp, create_seq long, status string, "
                 "pay_ts timestamp, deadline_ts timestamp, msg string")
STATE_SCHEMA = "order_id long, event_type string, epoch_s long, seq long, pending boolean"
HELD, PENDING = False, True


def _micros(epoch_s: F.Column) -> F.Column:
    return epoch_s * F.lit(1_000_000)


def order_pay_status_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                               within_s: int = WITHIN_S, delay: str = "1 millisecond",
                               files_per_trigger: int | None = None, close: bool = False) -> DataFrame:
    """One row per create: paid once its pay is matched, timeout once the
    watermark reaches its deadline. Paid rows and timeouts go to separate
    sinks; the result reads both."""
    clock = EventClock(spark, os.path.join(run_dir, "progress"), duration_us(delay))
    paid_sink = os.path.join(run_dir, "paid")
    timeout_sink = os.path.join(run_dir, "timeouts")
    state = StoredState(spark, os.path.join(run_dir, "state"), STATE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        watermark = clock.watermark_before(batch_id)
        clock.record(batch_id, batch.agg(F.max(_micros(F.col("epoch_s")))).first()[0])
        # Rows are dropped as late under this micro-batch's watermark; those
        # the next watermark (this micro-batch included) has passed can be
        # processed now, since no row older than it will be accepted later.
        passed = clock.watermark_before(batch_id + 1)
        arrived = batch.filter(F.col("event_type").isin(CREATE, PAY))
        if watermark is not None:
            arrived = arrived.filter(_micros(F.col("epoch_s")) >= F.lit(watermark))
        pool = state.before(batch_id).unionByName(
            arrived.select("order_id", "event_type", "epoch_s", "seq",
                           F.lit(HELD).alias("pending")))
        if passed is None:
            ready = F.col("pending")
        else:
            ready = F.col("pending") | (_micros(F.col("epoch_s")) < F.lit(passed))
        pool = pool.withColumn("_ready", ready).persist(StorageLevel.MEMORY_AND_DISK)

        matched = next_match(pool.filter("_ready"), ["order_id"], ["epoch_s", "seq"],
                             F.col("event_type") == PAY, F.col("epoch_s"), "pay_s", HOUR_S)
        deadline = F.col("epoch_s") + F.lit(within_s)
        closed = F.col("pay_s").isNotNull()
        if passed is not None:
            closed = closed | (_micros(deadline) <= F.lit(passed))
        creates = matched.filter(F.col("event_type") == CREATE) \
            .withColumn("_closed", closed).persist(StorageLevel.MEMORY_AND_DISK)

        paid = F.col("pay_s").isNotNull() & (F.col("pay_s") < deadline)
        status = creates.filter("_closed").select(
            "order_id", epoch_to_ts("epoch_s").alias("create_ts"),
            F.col("seq").alias("create_seq"),
            F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
            F.when(paid, epoch_to_ts("pay_s")).alias("pay_ts"),
            epoch_to_ts(deadline).alias("deadline_ts"),
            F.when(paid, F.lit(PAID_MSG)).otherwise(F.concat(
                F.lit(TIMEOUT_MSG_PREFIX), (deadline * F.lit(1000)).cast("string"))).alias("msg"))
        write_batch(status.filter(F.col("status") == "paid"), paid_sink, batch_id)
        write_batch(status.filter(F.col("status") == "timeout"), timeout_sink, batch_id)

        waiting = creates.filter(~F.col("_closed")).select(
            "order_id", "event_type", "epoch_s", "seq", F.lit(PENDING).alias("pending"))
        held = pool.filter(~F.col("_ready")).select(
            "order_id", "event_type", "epoch_s", "seq", F.lit(HELD).alias("pending"))
        state.save(batch_id, held.unionByName(waiting))
        creates.unpersist()
        pool.unpersist()
        batch.unpersist()

    def start():
        rows = stream_table(spark, tables_dir, "order_events", files_per_trigger) \
            .unionByName(clock_stream(spark, run_dir, ORDER_EVENTS))
        return rows.select("order_id", "event_type", "epoch_s", "seq") \
            .writeStream.foreachBatch(process)

    run_stream(spark, run_dir, start, ORDER_EVENTS, close, epoch_s=END_OF_TIME_S, seq=-1)
    return read_batches(spark, paid_sink, STATUS_SCHEMA) \
        .unionByName(read_batches(spark, timeout_sink, STATUS_SCHEMA))


def order_pay_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order payment status, computed as a stream in a fresh run folder."""
    ensure_utc(spark)
    return order_pay_status_stream_to(spark, tables_dir,
                                      new_run_dir(spark, "order_pay_status_stream"), close=True)
