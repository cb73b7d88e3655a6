"""Web-server log jobs: parsing, hot pages with late-row handling, traffic.

A log line is ``IP USER - dd/MM/yyyy:HH:mm:ss ZONE METHOD URL``. Lines are
split on every single space; a valid line has at least 7 fields, a non-empty
address, method and url, and a time of exactly that layout. Times are local times
of the server's zone, a parameter; the line's own zone field is not used.

Hot pages rank URLs by GET requests in 10-minute windows sliding every 5
seconds. Rows arrive out of order: the watermark a row meets is the highest
time that arrived before it minus a 1-second delay, and a window accepts rows
until the watermark passes its end plus 60 seconds of allowed lateness. A row
counts only in its windows still open; a row with none left open is diverted
to a late output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import access_time, strip_one_cr
from eventlens.functions.text import PAGE_REPORT, ranking_report
from eventlens.functions.timecols import duration_us, floor_div, ts_micros
from eventlens.operators.lateness import with_arrival_watermark
from eventlens.operators.ordering import HOUR_S, next_match
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import sliding_counts, tumbling_counts
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table
from eventlens.storage import store

GET = "GET"
SIZE, SLIDE, DELAY, LATENESS, TOP = "10 minutes", "5 seconds", "1 second", "1 minute", 3


def parse_access_lines(lines: DataFrame, strict: bool = False, zone: str = "UTC") -> DataFrame:
    """``seq, ip, user_id, ts, method, url, line, _valid`` for every line of a server in ``zone``."""
    fields = F.split(strip_one_cr(F.col("line")), " ", -1)
    ts = access_time(F.get(fields, 3), zone)
    valid = F.coalesce(
        (F.size(fields) >= 7) & (F.get(fields, 0) != "") & (F.get(fields, 5) != "")
        & (F.get(fields, 6) != "") & ts.isNotNull(), F.lit(False))
    if strict:
        valid = F.when(valid, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("malformed access line at seq "), F.col("seq").cast("string"))))
    return lines.select("seq", F.get(fields, 0).alias("ip"), F.get(fields, 1).alias("user_id"),
                        ts.alias("ts"), F.get(fields, 5).alias("method"),
                        F.get(fields, 6).alias("url"), "line", valid.alias("_valid"))


def access_rows_of(lines: DataFrame, strict: bool = False, zone: str = "UTC") -> DataFrame:
    return parse_access_lines(lines, strict, zone).filter("_valid") \
        .select("seq", "ip", "user_id", "ts", "method", "url")


def page_hits_of(access: DataFrame, size: str = SIZE, slide: str = SLIDE, delay: str = DELAY,
                 lateness: str = LATENESS) -> DataFrame:
    """GET rows with the range of windows each may count in.

    ``_first_end`` and ``_last_end`` are window ends divided by the slide; a row
    whose first lies after its last is late for all its windows. The typed rows are
    written down, so the lines behind them are parsed once.
    """
    slide_us, size_us = duration_us(slide), duration_us(size)
    marked = with_arrival_watermark(store(access, "access-rows"), "seq", "ts", duration_us(delay), "_wm")
    gets = marked.filter(F.col("method") == GET)
    # Window end E is open for a row while E + lateness - 1 ms > watermark.
    open_from = floor_div(F.col("_wm") - F.lit(duration_us(lateness) - 1_000), slide_us) + 1
    last_end = floor_div(ts_micros("ts"), slide_us) + F.lit(size_us // slide_us)
    return gets.withColumn("_first_end", open_from).withColumn("_last_end", last_end).drop("_wm")


def ranked_pages(hits: DataFrame, n: int = TOP, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Top ``n`` URLs of each window, from :func:`page_hits_of`."""
    counts = sliding_counts(hits, "ts", ["url"], size, slide, first_end=F.col("_first_end"))
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "url", "cnt")


def late_hits(hits: DataFrame) -> DataFrame:
    """Hits too late for all their windows, from :func:`page_hits_of`."""
    return hits.filter(F.col("_first_end") > F.col("_last_end")).select("seq", "ts", "ip", "url")


def hot_pages_of(access: DataFrame, n: int = TOP) -> DataFrame:
    return ranked_pages(page_hits_of(access.select("seq", "ts", "method", "url")), n)


def late_page_hits_of(access: DataFrame) -> DataFrame:
    return late_hits(page_hits_of(access.select("seq", "ts", "ip", "method", "url")))


def site_traffic_hourly_of(access: DataFrame) -> DataFrame:
    return tumbling_counts(access, "ts", [], "1 hour", [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("method") == GET).alias("get_requests"),
        F.count_distinct("ip").alias("unique_ips")])


def hot_client_ips_of(access: DataFrame, n: int = 10) -> DataFrame:
    counts = tumbling_counts(access, "ts", ["ip"], "1 hour",
                             [F.count(F.lit(1)).alias("requests")])
    ranked = top_n(counts, ["window_start"], [F.desc("requests"), F.asc("ip")], n)
    return ranked.select("window_start", F.col("rank").cast("int"), "ip", "requests")


def page_transitions_of(access: DataFrame, gap_s: int = 30 * 60, width: int = HOUR_S) -> DataFrame:
    """How often each page is followed by each other within ``gap_s``, or by none.

    A page is a URL without its query string; a visitor is a client address.
    """
    hits = (access.filter(F.col("method") == GET).dropDuplicates(["seq"])
            .select("ip", "seq", F.unix_seconds("ts").alias("_s"), F.substring_index("url", "?", 1).alias("page")))
    followed = next_match(hits, ["ip"], ["_s", "seq"], F.lit(True), F.struct("page", "_s"), "_next", width)
    soon = F.col("_next._s") - F.col("_s") < gap_s
    moves = followed.groupBy("page", F.when(soon, F.col("_next.page")).alias("next_page")) \
        .agg(F.count(F.lit(1)).alias("moves"))
    every = moves.groupBy("page").agg(F.sum("moves").alias("_all"))
    return moves.join(every, "page").select("page", "next_page", "moves", (F.col("moves") / F.col("_all")).alias("share"))


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return access_rows_of(read_table(spark, tables_dir, "access_log_lines"))


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed access rows from valid log lines."""
    return _access(spark, tables_dir)


def hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 URLs by GET requests per 10-minute window sliding every 5 seconds."""
    return hot_pages_of(_access(spark, tables_dir))


def hot_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot-pages ranking of each window as a plain-text block."""
    return ranking_report(hot_pages_of(_access(spark, tables_dir)), "url", PAGE_REPORT)


def late_page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GET requests too late for every window they belong to."""
    return late_page_hits_of(_access(spark, tables_dir))


def site_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, GET requests and distinct addresses per UTC hour."""
    return site_traffic_hourly_of(_access(spark, tables_dir))


def hot_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 addresses by requests per UTC hour."""
    return hot_client_ips_of(_access(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that visitors open next, and how often a visit ends on each page."""
    return page_transitions_of(_access(spark, tables_dir))


# Reference SQL (DuckDB). Parsing by regular expression over the whole line.
_PARSED_SQL = r"""
WITH l AS (SELECT seq, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                       ELSE line END AS line FROM access_log_lines),
f AS (SELECT seq, string_split(line, ' ') AS a FROM l),
p AS (SELECT seq, a[1] AS ip, a[2] AS user_id,
             try_strptime(a[4], '%d/%m/%Y:%H:%M:%S') AS ts, a[6] AS method, a[7] AS url
      FROM f
      WHERE len(a) >= 7 AND a[1] <> '' AND a[6] <> '' AND a[7] <> ''
        AND regexp_full_match(a[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')),
parsed AS (SELECT seq, ip, user_id, ts::TIMESTAMP AS ts, method, url FROM p
           WHERE ts IS NOT NULL)
"""

INGEST_ACCESS_LOG_SQL = _PARSED_SQL + "SELECT * FROM parsed"

SITE_TRAFFIC_HOURLY_SQL = _PARSED_SQL + """
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR
         AS window_end, count(*) AS requests, count(*) FILTER (WHERE method = 'GET')
         AS get_requests, count(DISTINCT ip) AS unique_ips
FROM parsed GROUP BY 1, 2
"""

HOT_CLIENT_IPS_SQL = _PARSED_SQL + """
, c AS (SELECT date_trunc('hour', ts) AS window_start, ip, count(*) AS requests
        FROM parsed GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, ip)
        AS rk FROM c)
SELECT window_start, rk::INTEGER AS rank, ip, requests FROM r WHERE rk <= 10
"""

# Brute force: every GET row against every window end it could count in.
PAGE_ROWS_SQL = _PARSED_SQL + """
, w AS (SELECT *, epoch(ts)::BIGINT AS t,
               max(epoch(ts)::BIGINT) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                            AND 1 PRECEDING) - 1 AS wm
        FROM parsed),
g AS (SELECT * FROM w WHERE method = 'GET')
"""

HOT_PAGES_SQL = PAGE_ROWS_SQL + """
, e AS (SELECT url, (floor(t / 5)::BIGINT + k) * 5 AS end_s, wm
        FROM g, range(1, 121) AS r(k)),
c AS (SELECT end_s, url, count(*) AS cnt FROM e
      WHERE wm IS NULL OR end_s * 1000 + 60000 - 1 > wm * 1000 GROUP BY end_s, url),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) AS rk FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, rk::INTEGER AS rank, url, cnt
FROM r WHERE rk <= 3
"""

LATE_PAGE_HITS_SQL = PAGE_ROWS_SQL + """
SELECT seq, ts, ip, url FROM g
WHERE wm IS NOT NULL AND (floor(t / 5)::BIGINT * 5 + 600) * 1000 + 60000 - 1 <= wm * 1000
"""

PAGE_TRANSITIONS_SQL = _PARSED_SQL + """
, h AS (SELECT DISTINCT seq, ip, epoch(ts)::BIGINT AS t, split_part(url, '?', 1) AS page FROM parsed WHERE method = 'GET'),
n AS (SELECT page, lead(page) OVER w AS following, lead(t) OVER w - t AS wait FROM h
      WINDOW w AS (PARTITION BY ip ORDER BY t, seq)),
m AS (SELECT page, CASE WHEN wait < 1800 THEN following END AS next_page, count(*) AS moves FROM n GROUP BY 1, 2)
SELECT page, next_page, moves, moves / sum(moves) OVER (PARTITION BY page) AS share FROM m
"""
