"""Running a streaming job to the end of its input, with checkpoints.

Every job keeps its checkpoint, sinks and stored state under one *run
folder*. Starting a job again on the same run folder resumes from the
checkpointed offsets and state: file sinks keep a commit log, and
``foreachBatch`` sinks write one folder per micro-batch id with overwrite, so
a micro-batch replayed after a failure replaces its own output instead of
adding to it.

Jobs run with an available-now trigger: they read everything present at
start, in one or more micro-batches, and stop. A stream read continuously
uses the same plans with a processing-time trigger.

*End of input.* Windows are emitted once the watermark passes their end, so
the last windows of a finite input stay open until event time moves on. A
job whose input is finished is closed by appending one heartbeat row to its
clock stream: its event time lies beyond every window, so the watermark
passes all open windows and they are emitted. The heartbeat's own windows
lie beyond the watermark and are never emitted.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventlens import storage
from eventlens.session import scratch_path

# Event time of the end-of-input heartbeat: later than any real event, and
# within the range of nanosecond timestamps used by pandas.
END_OF_TIME = datetime.datetime(2200, 1, 1)
END_OF_TIME_S = int((END_OF_TIME - datetime.datetime(1970, 1, 1)).total_seconds())


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh run folder under ``spark.checkpoint.dir``."""
    return scratch_path(spark, name)


def run_available_now(writer: DataStreamWriter, run_dir: str, name: str = "query",
                      timeout_s: float | None = None) -> None:
    """Start ``writer`` with its checkpoint in ``run_dir`` and wait until it
    has processed all input available at start."""
    query = (writer.option("checkpointLocation", os.path.join(run_dir, "checkpoint", name))
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {name} did not finish in {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise error


def clock_dir(run_dir: str) -> str:
    return os.path.join(run_dir, "clock")


def clock_stream(spark: SparkSession, run_dir: str, schema: StructType) -> DataFrame:
    """A stream of heartbeat rows, empty until :func:`close_input` is called."""
    path = clock_dir(run_dir)
    storage.make_folder(spark, path)
    return spark.readStream.schema(schema).parquet(path)


def close_input(spark: SparkSession, run_dir: str, schema: StructType, **values) -> None:
    """Append the end-of-input heartbeat: one row of the clock stream's schema
    holding ``values`` (among them an event time at :data:`END_OF_TIME`),
    nulls elsewhere."""
    row = tuple(values.get(field.name) for field in schema.fields)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append") \
        .parquet(clock_dir(run_dir))


def run_stream(spark: SparkSession, run_dir: str, start, schema: StructType, close: bool,
               **heartbeat) -> None:
    """Process the input present now; with ``close``, also drain what is open.

    ``start()`` builds the stream writer. Without ``close`` the windows that
    event time has not passed stay open, and files that land later are picked
    up by the next run on the same folder. Close an input only when it is
    complete: what lands afterwards is late.
    """
    run_available_now(start(), run_dir)
    if close:
        close_input(spark, run_dir, schema, **heartbeat)
        run_available_now(start(), run_dir)


class StoredState:
    """What a ``foreachBatch`` job carries from one micro-batch to the next.

    Micro-batch N reads what N - 1 saved and saves its own, so a replayed one
    gives the same state. Once N has saved, nothing reads N - 2 again; its
    folder is removed if this object made it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark, self.root, self.schema = spark, root, schema
        self.made: set[int] = set()

    def before(self, batch_id: int) -> DataFrame:
        """The state that micro-batch ``batch_id`` starts from."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(batch_folder(self.root, batch_id - 1))

    def save(self, batch_id: int, state: DataFrame) -> None:
        if not storage.exists(self.spark, batch_folder(self.root, batch_id)):
            self.made.add(batch_id)
        write_batch(state, self.root, batch_id)
        if batch_id - 2 in self.made:
            storage.remove_folder(self.spark, batch_folder(self.root, batch_id - 2))
            self.made.remove(batch_id - 2)


class EventClock:
    """Event-time watermark of a ``foreachBatch`` job, kept in ``root``.

    The watermark of micro-batch N is the highest event time of the
    micro-batches before N minus the delay.
    """

    def __init__(self, spark: SparkSession, root: str, delay_us: int) -> None:
        self.spark, self.delay_us = spark, delay_us
        self.marks = StoredState(spark, root, "highest_us long")

    def _highest_before(self, batch_id: int) -> int | None:
        mark = self.marks.before(batch_id).first()
        return mark and mark.highest_us

    def record(self, batch_id: int, highest_us: int | None) -> None:
        """Take in the highest event time of micro-batch ``batch_id``."""
        seen = [us for us in (self._highest_before(batch_id), highest_us) if us is not None]
        self.marks.save(batch_id, self.spark.createDataFrame(
            [(max(seen, default=None),)], self.marks.schema).coalesce(1))

    def watermark_before(self, batch_id: int) -> int | None:
        """Watermark (epoch µs) of micro-batch ``batch_id``; None before any event."""
        highest = self._highest_before(batch_id)
        return None if highest is None else highest - self.delay_us


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-micro-batch output: a replayed batch replaces its folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All micro-batch folders written by :func:`write_batch` under ``root``."""
    if not storage.exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).drop("batch")
