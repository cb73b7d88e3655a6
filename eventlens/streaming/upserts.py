"""Stored tables kept up to date as new data lands.

*Item window counts.* Page views per item and sliding hour window are
merged batch by batch into a stored table partitioned by the UTC day of the
window end. A merge reads only the stored days its batch touches, adds the
batch's counts to them and writes those days as a new *version*; a small
commit table records, per version, the batch id and the days it wrote. The
current table is, per day, the highest committed version. A batch id already
committed is skipped, so re-running a merged batch changes nothing, and a
merge that failed before its commit leaves an uncommitted version that is
ignored and later overwritten.

*Order status.* One row per distinct create (keyed by its seq) with status
pending, paid or timeout. Loads append the distinct new order rows (by seq)
to a stored event table partitioned by event day, then recompute the status
of every create day the load can affect, from the stored events: the load's
days and the days before them (a pay may close a create of the previous
day), and the days whose pending creates reach their deadline under the new
event time. Status days are replaced with dynamic partition overwrite. The
status is a pure function of the stored events, so loading the same events
again, or re-running a load that failed halfway, gives the same table.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from eventlens import storage
from eventlens.functions.timecols import epoch_to_ts, floor_div
from eventlens.operators.filters import keep_events
from eventlens.plans import behavior as behavior_jobs
from eventlens.plans import orders as order_jobs
from eventlens.plans.behavior import item_window_counts_of
from eventlens.plans.orders import WITHIN_S, order_rows, pay_status_of
from eventlens.schemas import ORDER_EVENTS
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table
from eventlens.streaming.runner import END_OF_TIME_S, new_run_dir

COUNT_KEYS = ["window_start", "window_end", "item_id"]
SIZE_S, SLIDE_S = 3600, 300  # of the windows
COMMITS_SCHEMA = StructType([StructField("batch_id", StringType()),
                             StructField("v", IntegerType()),
                             StructField("day", DateType())])
COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, item_id bigint, cnt bigint, " \
                "v int, day date"


def _day_of(ts: str | Column) -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


# -- item window counts ------------------------------------------------------

def _commits(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, "commits")
    if not storage.exists(spark, path):
        return spark.createDataFrame([], COMMITS_SCHEMA)
    return spark.read.schema(COMMITS_SCHEMA).parquet(path)


def _stored_counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(os.path.join(root, "counts"))


def item_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored item window counts: per day, its highest committed version."""
    commits = _commits(spark, root)
    latest = commits.groupBy("day").agg(F.max("v").alias("v"))
    if not storage.exists(spark, os.path.join(root, "counts")):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, "
                                         "item_id bigint, cnt bigint")
    return _stored_counts(spark, root).join(latest, ["day", "v"], "left_semi") \
        .select(*COUNT_KEYS, "cnt")


def _daily_counts(behavior: DataFrame, earlier: DataFrame | None) -> DataFrame:
    return item_window_counts_of(behavior, f"{SIZE_S} seconds", f"{SLIDE_S} seconds", earlier) \
        .select(*COUNT_KEYS, "cnt", _day_of("window_end").alias("day"))


def _days_touched(behavior: DataFrame, event_day: datetime.date | None) -> list[datetime.date]:
    """Days on which windows of the page views end: a handful of dates."""
    views = keep_events(behavior, "behavior", behavior_jobs.PAGE_VIEW)
    if event_day and event_day < datetime.date.max:
        # Windows are shorter than a day, so they end on the views' day or the next.
        return [] if views.isEmpty() else [event_day, event_day + datetime.timedelta(days=1)]
    # Those of each view's first and last window.
    ends = [_day_of(epoch_to_ts(floor_div(F.col("epoch_s"), SLIDE_S) * SLIDE_S + s)) for s in (SLIDE_S, SIZE_S)]
    return [r[0] for r in views.select(F.explode(F.array(*ends))).distinct().collect()]


def merge_item_counts(spark: SparkSession, root: str, behavior: DataFrame,
                      batch_id: str, event_day: datetime.date | None = None) -> bool:
    """Merge one batch of behaviour rows into the stored counts under ``root``.

    If all rows are of one UTC day, ``event_day`` saves reading them once more to
    find the stored days that they touch. Returns False, changing nothing, when
    ``batch_id`` was merged before.
    """
    commits = _commits(spark, root)
    if commits.filter(F.col("batch_id") == batch_id).limit(1).count():
        return False
    version = (commits.agg(F.max("v")).first()[0] or 0) + 1
    days = _days_touched(behavior, event_day)
    if not days:
        return False
    latest = {r[0]: r[1] for r in commits.filter(F.col("day").isin(days))
              .groupBy("day").agg(F.max("v")).collect()}
    old = None
    if latest:
        pick = F.lit(False)
        for day, v in latest.items():
            pick = pick | ((F.col("day") == F.lit(day)) & (F.col("v") == F.lit(v)))
        old = _stored_counts(spark, root).filter(pick)
    merged = _daily_counts(behavior, old)
    merged.write.mode("overwrite").partitionBy("day") \
        .parquet(os.path.join(root, "counts", f"v={version}"))
    entry = [(batch_id, version, day) for day in sorted(days)]
    spark.createDataFrame(entry, COMMITS_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(root, "commits", f"v={version}"))
    return True


def _on_day(epoch_col: str, day: datetime.date) -> Column:
    """Rows of one UTC day, as a range on the raw epoch column so that the
    scan skips row groups by their statistics."""
    start = int(datetime.datetime.combine(day, datetime.time(), datetime.UTC).timestamp())
    return F.col(epoch_col).between(start, start + 86_399)


def _event_days(df: DataFrame, epoch_col: str = "epoch_s") -> list[datetime.date]:
    """Distinct UTC days of a table's events: the natural landing batches."""
    return sorted(r[0] for r in df.select(_day_of(epoch_to_ts(epoch_col)).alias("d"))
                  .distinct().collect() if r[0] is not None)


def item_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the stored item window counts by merging the behaviour log one
    event day at a time, as a daily landing does; returns the stored table."""
    ensure_utc(spark)
    root = new_run_dir(spark, "item_counts")
    behavior = read_table(spark, tables_dir, "behavior_log")
    for day in _event_days(behavior):
        batch = behavior.filter(_on_day("epoch_s", day))
        merge_item_counts(spark, root, batch, f"behavior_log/{day.isoformat()}", day)
    return item_counts_table(spark, root)


# -- order status -------------------------------------------------------------

STATUS_COLS = ["order_id", "create_ts", "create_seq", "status", "pay_ts", "deadline_ts", "msg"]
STATUS_SCHEMA = ("order_id bigint, create_ts timestamp, create_seq bigint, status string, "
                 "pay_ts timestamp, deadline_ts timestamp, msg string, day date")
EVENTS_SCHEMA = StructType(ORDER_EVENTS.fields + [StructField("day", DateType())])
PENDING = "pending"


def _events(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, "events")
    if not storage.exists(spark, path):
        return spark.createDataFrame([], EVENTS_SCHEMA)
    return spark.read.schema(EVENTS_SCHEMA).parquet(path)


def _clock(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, "clock")
    if not storage.exists(spark, path):
        return spark.createDataFrame([], "epoch_s bigint")
    return spark.read.schema("epoch_s bigint").parquet(path)


def _refreshed_to(spark: SparkSession, root: str) -> int | None:
    """Event time (epoch s) up to which the stored status was last brought.

    It is recorded after a refresh, so a load that stops between storing its
    events and refreshing the status leaves the gap to the next one.
    """
    path = os.path.join(root, "refreshed")
    if not storage.exists(spark, path):
        return None
    return spark.read.schema("epoch_s bigint").parquet(path).agg(F.max("epoch_s")).first()[0]


def _event_time(spark: SparkSession, root: str) -> int | None:
    """Highest event time (epoch s) seen, of which every load and clock tick leaves one row."""
    return _clock(spark, root).agg(F.max("epoch_s")).first()[0]


def _tick(spark: SparkSession, root: str, epoch_s: int) -> None:
    spark.createDataFrame([(epoch_s,)], "epoch_s bigint").coalesce(1).write.mode("append") \
        .parquet(os.path.join(root, "clock"))


def order_status_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored order status, one row per distinct create."""
    path = os.path.join(root, "status")
    if not storage.exists(spark, path):
        return spark.createDataFrame([], STATUS_SCHEMA).select(*STATUS_COLS)
    return spark.read.schema(STATUS_SCHEMA).parquet(path).select(*STATUS_COLS)


def _refresh_status(spark: SparkSession, root: str, pick, now_s: int) -> None:
    """Recompute and replace the status of the create days ``pick`` selects
    (a function of a date column giving a condition)."""
    events = _events(spark, root)
    # Creates of the chosen days; pays of those days and of the days after.
    creates = events.filter(pick(F.col("day")) & (F.col("event_type") == "create"))
    pays = events.filter((pick(F.col("day")) | pick(F.date_sub("day", 1)))
                         & (F.col("event_type") == "pay"))
    status = pay_status_of(creates.unionByName(pays).dropDuplicates(["seq"]))
    waiting = (F.col("status") == "timeout") & \
        (F.col("deadline_ts") > epoch_to_ts(F.lit(now_s)))
    status = status.select(
        "order_id", "create_ts", "create_seq",
        F.when(waiting, F.lit(PENDING)).otherwise(F.col("status")).alias("status"),
        "pay_ts", "deadline_ts",
        F.when(waiting, F.lit(None).cast("string")).otherwise(F.col("msg")).alias("msg"),
        _day_of("create_ts").alias("day"))
    status.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(os.path.join(root, "status"))


def load_order_events(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Load order events into the stored status under ``root``.

    Rows already stored (equal seq) are ignored; loading the same events
    again changes nothing.
    """
    rows = order_rows(events).select(*ORDER_EVENTS.fieldNames()) \
        .dropDuplicates(["seq"]).withColumn("day", _day_of(epoch_to_ts("epoch_s")))
    latest = {r.day: r.latest for r in rows.groupBy("day").agg(F.max("epoch_s").alias("latest")).collect()}
    if not latest:
        return
    days = sorted(latest)
    stored = _events(spark, root).filter(F.col("day").isin(days)).select("seq")
    rows.join(stored, "seq", "left_anti").select(*EVENTS_SCHEMA.fieldNames()) \
        .write.mode("append").partitionBy("day").parquet(os.path.join(root, "events"))
    _tick(spark, root, max(latest.values()))
    _refresh_after(spark, root, days)


def advance_event_time(spark: SparkSession, root: str, epoch_s: int) -> None:
    """Move event time forward without events (end of input, or a clock
    tick), timing out the pending creates whose deadline it passes."""
    _tick(spark, root, epoch_s)
    _refresh_after(spark, root, [])


def _refresh_after(spark: SparkSession, root: str, days: list) -> None:
    before, now = _refreshed_to(spark, root), _event_time(spark, root)
    chosen = sorted(set(days) | {d - datetime.timedelta(days=1) for d in days})
    since = None
    if before is None:
        # No refresh has finished yet: take every stored day.
        chosen = [r[0] for r in _events(spark, root).select("day").distinct().collect()]
    elif now > before:
        # Creates still pending under the old event time are younger than
        # the payment window; they may time out now.
        lo = datetime.datetime.fromtimestamp(before - WITHIN_S, datetime.UTC).date()
        hi = datetime.datetime.fromtimestamp(min(now, END_OF_TIME_S), datetime.UTC).date()
        since = (lo, hi)

    def pick(day: Column) -> Column:
        cond = day.isin(chosen) if chosen else F.lit(False)
        if since is not None:
            cond = cond | day.between(F.lit(since[0]), F.lit(since[1]))
        return cond

    _refresh_status(spark, root, pick, now)
    if before is None or now > before:
        spark.createDataFrame([(now,)], "epoch_s bigint").coalesce(1).write.mode("append") \
            .parquet(os.path.join(root, "refreshed"))


def order_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the order status table by loading the order log one event day at
    a time, then moving event time past every deadline; returns the table."""
    ensure_utc(spark)
    root = new_run_dir(spark, "order_status")
    events = read_table(spark, tables_dir, "order_events")
    for day in _event_days(events):
        load_order_events(spark, root, events.filter(_on_day("epoch_s", day)))
    advance_event_time(spark, root, END_OF_TIME_S)
    return order_status_table(spark, root)


# Reference SQL (DuckDB): once every batch is merged and every deadline has
# passed, the stored tables equal the batch jobs' results, with one status
# row per distinct create.
ITEM_COUNTS_TABLE_SQL = behavior_jobs.ITEM_WINDOW_COUNTS_SQL
ORDER_STATUS_TABLE_SQL = f"SELECT DISTINCT * FROM ({order_jobs.ORDER_PAY_STATUS_SQL})"
