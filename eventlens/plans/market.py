"""App marketing jobs: events per channel and behaviour in day-long windows
sliding every 5 seconds (uninstalls left out), and a daily funnel.

Channel and behaviour are grouped as stored: case and spaces are kept and
null is a group of its own. Event times are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import epoch_to_ts, local_day
from eventlens.operators.filters import drop_events
from eventlens.operators.ordering import HOUR_S, next_match
from eventlens.operators.windows import sliding_counts
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table

VIEW, INSTALL, UNINSTALL = "view", "install", "uninstall"
FUNNEL_STEPS = ["view", "download", "install", "uninstall"]


def channel_counts_of(market: DataFrame, size: str = "1 day",
                      slide: str = "5 seconds") -> DataFrame:
    kept = drop_events(market, "behavior", UNINSTALL) \
        .select("channel", "behavior", epoch_to_ts("epoch_ms", "ms").alias("ts"))
    return sliding_counts(kept, "ts", ["channel", "behavior"], size, slide) \
        .select("window_start", "window_end", "channel", "behavior", "cnt")


def channel_funnel_daily_of(market: DataFrame) -> DataFrame:
    day = local_day(epoch_to_ts("epoch_ms", "ms"), 0)
    steps = [F.count_if(F.col("behavior") == F.lit(s)).alias(f"{s}s") for s in FUNNEL_STEPS]
    known = F.col("behavior").isin(*FUNNEL_STEPS)
    return (market.withColumn("day", day).groupBy("day", "channel")
            .agg(*steps, F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
                 F.count_distinct("user_id").alias("users")))


def install_attribution_of(market: DataFrame, width: int = HOUR_S * 1000) -> DataFrame:
    """Each install with the device's latest view strictly before it.

    Rows are read backwards in time, so that view is an install's next match.
    At equal times installs come after views, and of several views the one
    with the first channel in binary order counts, null last.
    """
    rows = market.filter(F.col("behavior").isin(VIEW, INSTALL)).select(
        "user_id", "channel", "epoch_ms", (-F.col("epoch_ms")).alias("_back"),
        (F.col("behavior") == INSTALL).alias("_install"), F.isnull("channel").alias("_no_channel"))
    matched = next_match(rows, ["user_id"], ["_back", "_install", "_no_channel", "channel"],
                         ~F.col("_install"), F.struct("epoch_ms", "channel"), "_view", width)
    view = F.when(F.col("user_id").isNotNull(), F.col("_view"))
    return matched.filter("_install").select(
        "user_id", epoch_to_ts("epoch_ms", "ms").alias("install_ts"), "channel",
        epoch_to_ts(view["epoch_ms"], "ms").alias("view_ts"), view["channel"].alias("view_channel"))


def _market(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "market_events")


def channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per channel and behaviour in 1-day windows sliding every 5 seconds."""
    return channel_counts_of(_market(spark, tables_dir))


def channel_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, downloads, installs, uninstalls, others and devices per day and channel."""
    return channel_funnel_daily_of(_market(spark, tables_dir))


def install_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every install credited to the channel that its device viewed last before."""
    return install_attribution_of(_market(spark, tables_dir))


INSTALL_ATTRIBUTION_SQL = """
WITH i AS (SELECT row_number() OVER () AS n, * FROM market_events WHERE behavior = 'install'),
v AS (SELECT * FROM market_events WHERE behavior = 'view')
SELECT i.user_id, make_timestamp(i.epoch_ms * 1000) AS install_ts, i.channel,
       make_timestamp(v.epoch_ms * 1000) AS view_ts, v.channel AS view_channel
FROM i LEFT JOIN v ON v.user_id = i.user_id AND v.epoch_ms < i.epoch_ms
QUALIFY row_number() OVER (PARTITION BY i.n ORDER BY v.epoch_ms DESC NULLS LAST,
                                                   v.channel NULLS LAST) = 1
"""

CHANNEL_FUNNEL_DAILY_SQL = """
SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, channel,
       count(*) FILTER (WHERE behavior = 'view') AS views,
       count(*) FILTER (WHERE behavior = 'download') AS downloads,
       count(*) FILTER (WHERE behavior = 'install') AS installs,
       count(*) FILTER (WHERE behavior = 'uninstall') AS uninstalls,
       count(*) FILTER (WHERE behavior IS NULL
                          OR behavior NOT IN ('view', 'download', 'install', 'uninstall'))
         AS other,
       count(DISTINCT user_id) AS users
FROM market_events GROUP BY 1, 2
"""

# Brute force over every window end is 17,280 rows per event; the reference
# SQL instead counts, for each distinct window end where a count can change,
# the events inside it by a range self-join on pane indexes.
CHANNEL_COUNTS_SQL = """
WITH k AS (SELECT channel, behavior, floor(epoch_ms / 5000)::BIGINT AS p FROM market_events
           WHERE behavior IS DISTINCT FROM 'uninstall'),
pc AS (SELECT channel, behavior, p, count(*) AS n FROM k GROUP BY ALL),
ends AS (SELECT DISTINCT channel, behavior, unnest(range(p + 1, p + 17281)) AS e FROM pc)
SELECT make_timestamp((e - 17280) * 5000000) AS window_start,
       make_timestamp(e * 5000000) AS window_end, ends.channel, ends.behavior, sum(pc.n) AS cnt
FROM ends JOIN pc ON ends.channel IS NOT DISTINCT FROM pc.channel
                 AND ends.behavior IS NOT DISTINCT FROM pc.behavior
                 AND pc.p BETWEEN ends.e - 17280 AND ends.e - 1
GROUP BY ALL
"""
