"""Order payment jobs: paid-or-timed-out status per created order, timeouts,
orphan and duplicate payments, and payment-delay summaries.

Only rows whose event_type is exactly ``'create'`` or ``'pay'`` take part.
Per order, rows are ordered by event time, then ``seq``. Each create is
matched with the first pay after it (anything between is skipped); it is
paid when that pay comes less than ``within`` after the create, otherwise it
times out at ``create + within``. One pay may close several creates, and
another order's pay never counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import PAID_MSG, TIMEOUT_MSG_PREFIX
from eventlens.functions.timecols import epoch_to_ts, floor_div, local_day
from eventlens.operators.windows import tumbling_bounds
from eventlens.operators.ordering import HOUR_S, next_match
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table

CREATE, PAY = "create", "pay"
WITHIN_S = 15 * 60


def order_rows(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type").isin(CREATE, PAY))


def pay_status_of(events: DataFrame, within_s: int = WITHIN_S,
                  width: int = HOUR_S) -> DataFrame:
    """One row per create row: order_id, create_ts, create_seq, status, pay_ts, deadline_ts, msg."""
    rows = order_rows(events).select("order_id", "event_type", "epoch_s", "seq")
    matched = next_match(rows, ["order_id"], ["epoch_s", "seq"],
                         F.col("event_type") == PAY, F.col("epoch_s"), "pay_s", width)
    creates = matched.filter(F.col("event_type") == CREATE)
    deadline = F.col("epoch_s") + F.lit(within_s)
    paid = F.col("pay_s").isNotNull() & (F.col("pay_s") < deadline)
    msg = F.when(paid, F.lit(PAID_MSG)).otherwise(
        F.concat(F.lit(TIMEOUT_MSG_PREFIX), (deadline * F.lit(1000)).cast("string")))
    return creates.select(
        "order_id", epoch_to_ts("epoch_s").alias("create_ts"), F.col("seq").alias("create_seq"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.when(paid, epoch_to_ts("pay_s")).alias("pay_ts"),
        epoch_to_ts(deadline).alias("deadline_ts"), msg.alias("msg"))


def timeouts_of(status: DataFrame) -> DataFrame:
    return status.filter(F.col("status") == "timeout") \
        .select("order_id", "create_ts", "create_seq", "deadline_ts", "msg")


def orphan_payments_of(events: DataFrame) -> DataFrame:
    """Pays of orders with no create anywhere in the log."""
    rows = order_rows(events)
    created = rows.filter(F.col("event_type") == CREATE).select("order_id").distinct()
    pays = rows.filter(F.col("event_type") == PAY)
    return pays.join(created, "order_id", "left_anti").select(
        "order_id", "tx_id", epoch_to_ts("epoch_s").alias("pay_ts"), "seq")


def duplicate_payments_of(events: DataFrame) -> DataFrame:
    """Orders with pay records of at least two distinct seq."""
    pays = order_rows(events).filter(F.col("event_type") == PAY)
    tx = F.when(F.col("tx_id") != "", F.col("tx_id"))
    agg = pays.groupBy("order_id").agg(
        F.count_distinct("seq").alias("pays"), F.count_distinct(tx).alias("tx_ids"),
        F.min("epoch_s").alias("_first"), F.max("epoch_s").alias("_last"))
    return agg.filter(F.col("pays") >= 2).select(
        "order_id", "pays", "tx_ids", epoch_to_ts("_first").alias("first_pay_ts"),
        epoch_to_ts("_last").alias("last_pay_ts"))


def _delay_s() -> F.Column:
    return F.unix_seconds("pay_ts") - F.unix_seconds("create_ts")


def pay_delay_hourly_of(status: DataFrame) -> DataFrame:
    start, _ = tumbling_bounds("create_ts", "1 hour")
    paid = F.col("status") == "paid"
    return (status.withColumn("window_start", start).groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("creates"), F.count_if(paid).alias("paid"),
                 F.count_if(~paid).alias("timed_out"),
                 F.avg(F.when(paid, _delay_s())).cast("double").alias("avg_delay_s"),
                 F.max(F.when(paid, _delay_s())).cast("long").alias("max_delay_s")))


def pay_delay_daily_of(status: DataFrame, within_s: int = WITHIN_S) -> DataFrame:
    """Orders per UTC day of creation and whole minutes until payment; orders
    that timed out count under the minutes of the limit itself."""
    minutes = F.when(F.col("status") == "paid", floor_div(_delay_s(), 60)).otherwise(within_s // 60)
    return (status.groupBy(local_day("create_ts", 0).alias("day"),
                           minutes.cast("int").alias("delay_min"))
            .agg(F.count(F.lit(1)).alias("orders")))


def pay_delay_quantiles_of(status: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of payment delay per UTC day of creation.

    ``percentile_approx`` keeps a bounded quantile summary per group and task,
    so the cost does not grow with the number of paid orders per day.
    """
    paid = status.filter(F.col("status") == "paid") \
        .withColumn("day", local_day("create_ts", 0)).withColumn("delay", _delay_s())
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return (paid.groupBy("day").agg(F.count(F.lit(1)).alias("paid"), q.alias("_q"))
            .select("day", "paid", F.col("_q")[0].cast("long").alias("p50_delay_s"),
                    F.col("_q")[1].cast("long").alias("p99_delay_s")))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "order_events")


def order_pay_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each created order paid within 15 minutes or timed out."""
    return pay_status_of(_events(spark, tables_dir))


def order_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created orders with no payment within 15 minutes."""
    return timeouts_of(pay_status_of(_events(spark, tables_dir)))


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of orders never created in the log."""
    return orphan_payments_of(_events(spark, tables_dir))


def duplicate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders paid more than once."""
    return duplicate_payments_of(_events(spark, tables_dir))


def order_pay_delay_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates, paid, timed out and payment delays per creation hour."""
    return pay_delay_hourly_of(pay_status_of(_events(spark, tables_dir)))


def order_pay_delay_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of payment delay in minutes per creation day."""
    return pay_delay_daily_of(pay_status_of(_events(spark, tables_dir)))


def approx_pay_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p99 payment delay per creation day."""
    return pay_delay_quantiles_of(pay_status_of(_events(spark, tables_dir)))


# Reference SQL (DuckDB): the first later pay by a correlated scan per create.
_STATUS_SQL = """
WITH r AS (SELECT * FROM order_events WHERE event_type IN ('create', 'pay')),
c AS (SELECT * FROM r WHERE event_type = 'create'),
m AS (SELECT c.order_id, c.epoch_s, c.seq,
             (SELECT p.epoch_s FROM r p
              WHERE p.order_id = c.order_id AND p.event_type = 'pay'
                AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))
              ORDER BY p.epoch_s, p.seq LIMIT 1) AS pay_s
      FROM c),
s AS (SELECT order_id, make_timestamp(epoch_s * 1000000) AS create_ts, seq AS create_seq,
             CASE WHEN pay_s < epoch_s + 900 THEN 'paid' ELSE 'timeout' END AS status,
             CASE WHEN pay_s < epoch_s + 900 THEN make_timestamp(pay_s * 1000000) END AS pay_ts,
             make_timestamp((epoch_s + 900) * 1000000) AS deadline_ts,
             CASE WHEN pay_s < epoch_s + 900 THEN 'payed successfully'
                  ELSE 'timeout : +' || ((epoch_s + 900) * 1000)::VARCHAR END AS msg
      FROM m)
"""

ORDER_PAY_STATUS_SQL = _STATUS_SQL + "SELECT * FROM s"

ORDER_TIMEOUTS_SQL = _STATUS_SQL + """
SELECT order_id, create_ts, create_seq, deadline_ts, msg FROM s WHERE status = 'timeout'
"""

ORPHAN_PAYMENTS_SQL = """
SELECT order_id, tx_id, make_timestamp(epoch_s * 1000000) AS pay_ts, seq
FROM order_events p
WHERE event_type = 'pay' AND NOT EXISTS (
  SELECT 1 FROM order_events c WHERE c.event_type = 'create' AND c.order_id = p.order_id)
"""

DUPLICATE_PAYMENTS_SQL = """
SELECT order_id, count(DISTINCT seq) AS pays,
       count(DISTINCT tx_id) FILTER (WHERE tx_id <> '') AS tx_ids,
       make_timestamp(min(epoch_s) * 1000000) AS first_pay_ts,
       make_timestamp(max(epoch_s) * 1000000) AS last_pay_ts
FROM order_events WHERE event_type = 'pay'
GROUP BY order_id HAVING count(DISTINCT seq) >= 2
"""

ORDER_PAY_DELAY_HOURLY_SQL = _STATUS_SQL + """
SELECT date_trunc('hour', create_ts) AS window_start, count(*) AS creates,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'timeout') AS timed_out,
       avg(epoch(pay_ts) - epoch(create_ts)) FILTER (WHERE status = 'paid') AS avg_delay_s,
       max(epoch(pay_ts) - epoch(create_ts)) FILTER (WHERE status = 'paid')::BIGINT
         AS max_delay_s
FROM s GROUP BY 1
"""

ORDER_PAY_DELAY_DAILY_SQL = _STATUS_SQL + """
SELECT CAST(create_ts AS DATE) AS day,
       CASE WHEN status = 'paid' THEN floor((epoch(pay_ts) - epoch(create_ts)) / 60)::INTEGER
            ELSE 15 END AS delay_min, count(*) AS orders
FROM s GROUP BY 1, 2
"""
