"""Continuous ingestion of landing lines into typed tables and a quarantine.

Landing lines of all sources arrive in one stream. Each micro-batch is parsed
once per source (:mod:`eventlens.plans.ingest`): valid rows go to the
source's typed table, malformed lines to the quarantine. Every output is
written per micro-batch id with overwrite, and the checkpoint records which
input files each micro-batch covered, so a restart after a failure neither
loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans import ingest as batch_ingest
from eventlens.plans.ingest import LAYOUTS, parse_landing, quarantine_rows, valid_rows
from eventlens.session import ensure_utc
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import new_run_dir, read_batches, run_available_now, write_batch

# Typed table written for each landing source.
TABLES = {
    "user_behavior": "user_behavior",
    "ad_click": "ad_clicks",
    "login": "logins",
    "order": "orders",
}
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "source string, seq bigint, line string, reason string"


def _table_schema(source: str) -> str:
    kinds = {"bigint": "bigint", "int": "int", "text": "string"}
    cols = ["seq bigint"] + [f"{name} {kinds[kind]}" for name, kind in LAYOUTS[source]
                             if kind != "epoch"] + ["ts timestamp"]
    return ", ".join(cols)


def ingest_landing_to(spark: SparkSession, tables_dir: str, run_dir: str,
                      files_per_trigger: int | None = None) -> dict[str, str]:
    """Ingest every landing line present now; returns the output folders by name.

    Starting again on the same ``run_dir`` picks up only files not yet
    ingested.
    """
    outputs = {table: os.path.join(run_dir, table) for table in TABLES.values()}
    outputs[QUARANTINE] = os.path.join(run_dir, QUARANTINE)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = None
        for source, table in TABLES.items():
            parsed = parse_landing(batch, source)
            write_batch(valid_rows(parsed, source), outputs[table], batch_id)
            rejected = quarantine_rows(parsed)
            bad = rejected if bad is None else bad.unionByName(rejected)
        unknown = batch.filter(~F.col("source").isin(*TABLES)).select(
            "source", "seq", "line", F.lit("unknown source").alias("reason"))
        write_batch(bad.unionByName(unknown), outputs[QUARANTINE], batch_id)
        batch.unpersist()

    writer = stream_table(spark, tables_dir, "landing_lines", files_per_trigger) \
        .writeStream.foreachBatch(process)
    run_available_now(writer, run_dir, "ingest")
    return outputs


def read_ingested(spark: SparkSession, outputs: dict[str, str]) -> dict[str, DataFrame]:
    """The typed tables and the quarantine written by :func:`ingest_landing_to`."""
    frames = {QUARANTINE: read_batches(spark, outputs[QUARANTINE], QUARANTINE_SCHEMA)}
    for source, table in TABLES.items():
        frames[table] = read_batches(spark, outputs[table], _table_schema(source))
    return frames


def ingested_summary(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows per output: ``output, rows``, the quarantine split by source."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("output"), "rows")
             for name, df in frames.items() if name != QUARANTINE]
    parts.append(frames[QUARANTINE].groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.concat(F.lit(QUARANTINE + ":"), F.col("source")).alias("output"),
                         "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing lines as a stream in a fresh run folder; returns the
    number of rows in each typed table and in the quarantine per source."""
    ensure_utc(spark)
    outputs = ingest_landing_to(spark, tables_dir, new_run_dir(spark, "ingest_landing"))
    return ingested_summary(read_ingested(spark, outputs))


# Reference SQL (DuckDB): valid lines per source from the batch parsers'
# SQL, and the rest of each source's lines as its quarantine.
def _summary_sql() -> str:
    valid = {"user_behavior": batch_ingest.INGEST_USER_BEHAVIOR_SQL,
             "ad_click": batch_ingest.INGEST_AD_CLICKS_SQL,
             "login": batch_ingest.INGEST_LOGINS_SQL,
             "order": batch_ingest.INGEST_ORDERS_SQL}
    typed = " UNION ALL ".join(
        f"SELECT '{TABLES[source]}' AS output, count(*) AS rows FROM ({sql})"
        for source, sql in valid.items())
    per_source = " UNION ALL ".join(
        f"SELECT '{source}' AS source, count(*) AS n FROM ({sql})" for source, sql in valid.items())
    return (f"{typed} UNION ALL "
            f"SELECT 'quarantine:' || t.source AS output, t.n - coalesce(v.n, 0) AS rows "
            f"FROM (SELECT source, count(*) AS n FROM landing_lines GROUP BY source) t "
            f"LEFT JOIN ({per_source}) v USING (source) WHERE t.n - coalesce(v.n, 0) > 0")


INGESTED_SUMMARY_SQL = _summary_sql()
