"""Plain-text renderings of results: report blocks and alert messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layout of a window's ranking block. Items and pages differ only in the
# header's colon (pages use the full-width colon U+FF1A), the label of the
# ranked key and the length of the closing rule.
ITEM_REPORT = {"header": "Window End Time: ", "label": "Item ID", "rule": "=" * 28}
PAGE_REPORT = {"header": "Window End Time：", "label": "Page URL", "rule": "=" * 34}

# Alert messages.
CLICK_WARNING_MSG = "Click ad over {cap} times today."
LOGIN_PAIR_MSG = "login fail 2 times in {within}s"
LOGIN_STREAK_MSG = "login fail"
PAID_MSG = "payed successfully"
TIMEOUT_MSG_PREFIX = "timeout : +"

WINDOW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def render_time(ts: Column) -> Column:
    """A window bound as text, e.g. ``2025-06-02 01:00:00.0`` (session zone, UTC)."""
    return F.date_format(ts, WINDOW_TIME_FORMAT)


def ranking_report(ranked: DataFrame, key: str, layout: dict,
                   window_col: str = "window_end") -> DataFrame:
    """One text block per window from ``(window_end, rank, <key>, cnt)`` rows.

    Rankings hold at most n rows per window, so gathering a window's lines
    into one array is bounded by n.
    """
    line = F.format_string("NO.%d: \t%s = %s\tHot = %d\n", F.col("rank"),
                           F.lit(layout["label"]), F.col(key).cast("string"), F.col("cnt"))
    per_window = (ranked.groupBy(window_col)
                  .agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line"))))
                       .alias("lines")))
    body = F.array_join(F.transform("lines", lambda x: x["line"]), "")
    report = F.concat(F.lit(layout["header"]), render_time(F.col(window_col)), F.lit("\n"),
                      body, F.lit("\n" + layout["rule"] + "\n\n"))
    return per_window.select(window_col, report.alias("report"))
