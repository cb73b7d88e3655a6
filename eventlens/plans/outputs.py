"""The ad, order and page jobs run as one, with a table for every output.

Besides its results a job sets rows aside: warnings of blocked users, orders that
timed out, page hits that came too late. All of them are published together, so a
reader never sees the counts of one run beside the warnings of another. Steps that
two outputs share run once, and their rows are written down in between.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import local_day
from eventlens.plans import ads, orders, pages
from eventlens.session import ensure_utc, scratch_path
from eventlens.sources.tables import read_table
from eventlens.storage import store
from eventlens.tablesets import TableSet

# The output tables, with the time that dates a row.
OUTPUTS = {"count result": "window_end", "warning": "ts", "Payed": "create_ts", "Timeout": "create_ts",
           "hot pages": "window_end", "late data": "ts"}


def job_outputs(clicks: DataFrame, events: DataFrame, access: DataFrame) -> dict[str, DataFrame]:
    """Rows of every output, from ad clicks, order events and typed access rows."""
    clicks = store(ads.classify_clicks(clicks).drop("city", "epoch_s"), "numbered-clicks")
    status = store(orders.pay_status_of(events), "order-status")
    hits = store(pages.page_hits_of(access.drop("user_id")), "page-hits")
    return {
        "count result": ads.province_counts_of(clicks),
        "warning": ads.warnings_of(clicks),
        "Payed": status.filter(F.col("status") == "paid"),
        "Timeout": orders.timeouts_of(status),
        "hot pages": pages.ranked_pages(hits),
        "late data": pages.late_hits(hits),
    }


def publish_job_outputs_to(spark: SparkSession, tables_dir: str, root: str) -> TableSet:
    """Run the jobs and show their outputs under ``root`` in place of the last run's."""
    ensure_utc(spark)
    logs = (read_table(spark, tables_dir, name) for name in ("ad_clicks", "order_events", "access_log_lines"))
    clicks, events, lines = logs
    tables = TableSet(spark, root)
    tables.replace(job_outputs(clicks, events, pages.access_rows_of(lines)))
    return tables


def rows_by_day(tables: TableSet) -> DataFrame:
    """Rows of each published table per UTC day: ``output, day, row_count``."""
    counts = [tables.read(output).groupBy(local_day(ts).alias("day")).agg(F.count("*").alias("row_count"))
              .select(F.lit(output).alias("output"), "day", "row_count") for output, ts in OUTPUTS.items()]
    return reduce(DataFrame.unionByName, counts)


def publish_job_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all outputs in a new folder and count what readers see there."""
    return rows_by_day(publish_job_outputs_to(spark, tables_dir, scratch_path(spark, "job-outputs")))


# Reference SQL (DuckDB): the rows of the six jobs, each computed on its own.
_JOBS_SQL = {"count result": ads.AD_CLICKS_BY_PROVINCE_SQL, "warning": ads.AD_BLACKLIST_WARNINGS_SQL,
             "Payed": f"SELECT * FROM ({orders.ORDER_PAY_STATUS_SQL}) WHERE status = 'paid'",
             "Timeout": orders.ORDER_TIMEOUTS_SQL, "hot pages": pages.HOT_PAGES_SQL,
             "late data": pages.LATE_PAGE_HITS_SQL}
PUBLISHED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{output}' AS output, CAST({OUTPUTS[output]} AS DATE) AS day, count(*) AS row_count FROM ({sql}) GROUP BY 2"
    for output, sql in _JOBS_SQL.items())
