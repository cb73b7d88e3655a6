"""Shop behaviour jobs: trending items and categories, page views, visitors.

Input is the behaviour log ``(user_id, item_id, category_id, behavior,
epoch_s)``. A page view is a row whose behavior is exactly ``'pv'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import ITEM_REPORT, ranking_report
from eventlens.functions.timecols import epoch_to_ts
from eventlens.operators.filters import keep_events
from eventlens.operators.ranking import top_n
from eventlens.operators.sketches import heavy_hitters
from eventlens.operators.windows import sliding_counts, tumbling_counts
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table

PAGE_VIEW = "pv"


def with_event_time(behavior: DataFrame) -> DataFrame:
    return behavior.withColumn("ts", epoch_to_ts("epoch_s", "s"))


def page_view_rows(behavior: DataFrame) -> DataFrame:
    return with_event_time(keep_events(behavior, "behavior", PAGE_VIEW))


def item_window_counts_of(behavior: DataFrame, size: str = "1 hour",
                          slide: str = "5 minutes", earlier: DataFrame | None = None) -> DataFrame:
    """Page views per item and sliding window, every window with a view.

    They are added to ``earlier`` counts, if given.
    """
    return sliding_counts(page_view_rows(behavior).select("ts", "item_id"), "ts",
                          ["item_id"], size, slide, earlier=earlier) \
        .select("window_start", "window_end", "item_id", "cnt")


def hot_items_of(behavior: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                 n: int = 5) -> DataFrame:
    """The n most-viewed items per sliding window, ties to the lower item id."""
    counts = item_window_counts_of(behavior, size, slide)
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("item_id")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "cnt")


def hot_categories_of(behavior: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                      n: int = 5) -> DataFrame:
    """The n most-viewed categories per sliding window; unknown categories are dropped."""
    views = page_view_rows(behavior).filter(F.col("category_id").isNotNull())
    counts = sliding_counts(views.select("ts", "category_id"), "ts", ["category_id"], size, slide)
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("category_id")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "category_id", "cnt")


def page_views_of(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Total page views per tumbling window."""
    counts = tumbling_counts(page_view_rows(behavior), "ts", [], size,
                             [F.count(F.lit(1)).alias("pv")])
    return counts.select("window_end", "pv")


def unique_visitors_of(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct users with a page view per tumbling window."""
    counts = tumbling_counts(page_view_rows(behavior), "ts", [], size,
                             [F.count_distinct("user_id").alias("uv")])
    return counts.select("window_end", "uv")


def approx_unique_visitors_of(behavior: DataFrame, size: str = "1 hour",
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window (relative error ``rsd``).

    Each task keeps fixed-size sketches per window, so memory does not grow
    with the number of users.
    """
    counts = tumbling_counts(page_view_rows(behavior), "ts", [], size,
                             [F.approx_count_distinct("user_id", rsd).alias("uv")])
    return counts.select("window_end", "uv")


def behavior_hourly_counts_of(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Events and distinct users per stored behaviour value per tumbling window."""
    counts = tumbling_counts(with_event_time(behavior), "ts", ["behavior"], size,
                             [F.count(F.lit(1)).alias("events"),
                              F.count_distinct("user_id").alias("users")])
    return counts.select("window_end", "behavior", "events", "users")


def approx_top_items_of(behavior: DataFrame, support: float = 0.001,
                        error: float = 0.0005) -> DataFrame:
    """Items holding at least ``support`` of all page views, with estimated counts."""
    views = keep_events(behavior, "behavior", PAGE_VIEW).select("item_id")
    return heavy_hitters(views, "item_id", support, error).withColumnRenamed("est", "est_cnt")


def hot_items_report_of(behavior: DataFrame) -> DataFrame:
    return ranking_report(hot_items_of(behavior), "item_id", ITEM_REPORT)


def _behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "behavior_log")


def hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 viewed items per 1-hour window sliding every 5 minutes."""
    return hot_items_of(_behavior(spark, tables_dir))


def hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot-items ranking of each window as a plain-text block."""
    return hot_items_report_of(_behavior(spark, tables_dir))


def item_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of every item in every 1-hour window sliding every 5 minutes."""
    return item_window_counts_of(_behavior(spark, tables_dir))


def hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 viewed categories per 1-hour window sliding every 5 minutes."""
    return hot_categories_of(_behavior(spark, tables_dir))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per UTC hour."""
    return page_views_of(_behavior(spark, tables_dir))


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per UTC hour."""
    return unique_visitors_of(_behavior(spark, tables_dir))


def approx_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per UTC hour."""
    return approx_unique_visitors_of(_behavior(spark, tables_dir))


def behavior_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per behaviour value and UTC hour."""
    return behavior_hourly_counts_of(_behavior(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter items over the whole behaviour log."""
    return approx_top_items_of(_behavior(spark, tables_dir))


# Reference SQL (DuckDB) over the raw tables, written as brute-force window
# expansion so that it shares no plan with the Spark jobs.
_PV_WINDOWS_SQL = """
WITH pv AS (SELECT item_id, category_id, epoch_s FROM behavior_log WHERE behavior = 'pv'),
ends AS (SELECT item_id, category_id, (floor(epoch_s / 300)::BIGINT + k) * 300 AS end_s
         FROM pv, range(1, 13) AS t(k))
"""

ITEM_WINDOW_COUNTS_SQL = _PV_WINDOWS_SQL + """
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, item_id, count(*) AS cnt
FROM ends GROUP BY end_s, item_id
"""

HOT_ITEMS_SQL = _PV_WINDOWS_SQL + """
, c AS (SELECT end_s, item_id, count(*) AS cnt FROM ends GROUP BY end_s, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, rk::INTEGER AS rank, item_id, cnt
FROM r WHERE rk <= 5
"""

HOT_CATEGORIES_SQL = _PV_WINDOWS_SQL + """
, c AS (SELECT end_s, category_id, count(*) AS cnt FROM ends WHERE category_id IS NOT NULL
        GROUP BY end_s, category_id),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, category_id) AS rk FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, rk::INTEGER AS rank, category_id, cnt
FROM r WHERE rk <= 5
"""

PAGE_VIEWS_SQL = """
SELECT make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(*) AS pv
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

BEHAVIOR_HOURLY_COUNTS_SQL = """
SELECT make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       behavior, count(*) AS events, count(DISTINCT user_id) AS users
FROM behavior_log GROUP BY 1, 2
"""
