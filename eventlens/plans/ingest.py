"""Ingestion of raw comma-separated landing lines into typed tables.

Each landing source has a fixed field layout. A line is valid when, after
removing one trailing carriage return and splitting on every comma (no
trimming, no quoting), it has exactly the layout's number of fields and every
numeric field is a plain decimal integer in range; the epoch field must give
a time in years 1 to 9999. Malformed lines go to a quarantine table with
their source, seq and raw text; a strict mode fails on the first one.

Loads have names. The rows and the malformed lines of a load become visible
together, and a load that has been added before, or that stopped half-way and is
started again, adds its rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import strict_epoch_seconds, strict_integer, strip_one_cr
from eventlens.plans.pages import parse_access_lines
from eventlens.session import ensure_utc
from eventlens.sources.lines import read_numbered_lines
from eventlens.sources.tables import read_table
from eventlens.tablesets import TableSet

# Field layouts per landing source, in line order: (column, kind).
LAYOUTS = {
    "user_behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                      ("behavior", "text"), ("epoch_s", "epoch")],
    "ad_click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "text"),
                 ("city", "text"), ("epoch_s", "epoch")],
    "login": [("user_id", "bigint"), ("ip", "text"), ("event_type", "text"),
              ("epoch_s", "epoch")],
    "order": [("order_id", "bigint"), ("event_type", "text"), ("tx_id", "text"),
              ("epoch_s", "epoch")],
}
ACCESS_LOG = "access_log"
QUARANTINE = "quarantine"


def _fields(line: Column) -> Column:
    return F.split(strip_one_cr(line), ",", -1)


def _typed(source: str, fields: Column) -> list[Column]:
    out = []
    for i, (name, kind) in enumerate(LAYOUTS[source]):
        raw = F.get(fields, i)
        if kind == "text":
            out.append(raw.alias(name))
        elif kind == "epoch":
            out.append(strict_epoch_seconds(raw).alias("ts"))
        else:
            out.append(strict_integer(raw, kind).alias(name))
    return out


def is_valid(source: str, line: Column) -> Column:
    """True when ``line`` is a valid line of landing source ``source``."""
    fields = _fields(line)
    ok = F.size(fields) == len(LAYOUTS[source])
    for col, (_, kind) in zip(_typed(source, fields), LAYOUTS[source]):
        if kind != "text":
            ok = ok & col.isNotNull()
    return F.coalesce(ok, F.lit(False))


def parse_landing(lines: DataFrame, source: str, strict: bool = False) -> DataFrame:
    """Typed rows of one landing source, with ``_valid`` marking each line.

    In strict mode the first malformed line raises an error in the task that
    reads it.
    """
    rows = lines.filter(F.col("source") == F.lit(source))
    fields = _fields(F.col("line"))
    valid = is_valid(source, F.col("line"))
    if strict:
        valid = F.when(valid, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit(f"malformed {source} line at seq "), F.col("seq").cast("string"))))
    return rows.select("source", "seq", "line", *_typed(source, fields), valid.alias("_valid"))


def valid_rows(parsed: DataFrame, source: str) -> DataFrame:
    if source == ACCESS_LOG:
        names = ["ip", "user_id", "ts", "method", "url"]
    else:
        names = [n for n, k in LAYOUTS[source] if k != "epoch"] + ["ts"]
    return parsed.filter("_valid").select("seq", *names)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("_valid")).select(
        "source", "seq", "line", F.lit("malformed").alias("reason"))


def parse_source(lines: DataFrame, source: str, strict: bool = False, log_zone: str = "UTC") -> DataFrame:
    """Typed columns of a source's lines, with ``source, seq, line`` and ``_valid``.

    The access log comes without lines of other sources, and its times are local
    times of ``log_zone``.
    """
    if source != ACCESS_LOG:
        return parse_landing(lines, source, strict)
    return parse_access_lines(lines, strict, log_zone).withColumn("source", F.lit(source))


def ingest_source(lines: DataFrame, source: str, tables: TableSet, load: str,
                  strict: bool = False, log_zone: str = "UTC") -> bool:
    """Add a source's valid rows to the table of its name and its malformed lines to ``quarantine``.

    ``load`` names the input, for example its day or its file. Returns False, and
    changes nothing, if that load of the source was added before. In strict mode the
    first malformed line stops the load before anything is visible.
    """
    parsed = parse_source(lines, source, strict, log_zone)
    outputs = {source: valid_rows(parsed, source)}
    if not strict:
        outputs[QUARANTINE] = quarantine_rows(parsed)
    return tables.add(f"{source}: {load}", outputs)


def import_log_files(spark: SparkSession, files: dict[str, str], folder: str,
                     strict: bool = False, log_zone: str = "UTC") -> DataFrame:
    """Load text files, given by source, into typed tables ``<folder>/<source>``.

    Returns the malformed lines, ``source, line_no, line``, of all files loaded into
    ``folder``. ``line_no`` takes the place of ``seq``. A file that was loaded before
    is left out, so an import that stopped goes on where it was.
    """
    ensure_utc(spark)
    tables = TableSet(spark, folder)
    for source, path in files.items():
        load = f"{source}: {path}"
        if tables.has(load):
            continue
        lines = read_numbered_lines(spark, path).select(
            F.lit(source).alias("source"), F.col("line_no").alias("seq"), "line")
        parsed = parse_source(lines, source, strict, log_zone)
        malformed = quarantine_rows(parsed).select("source", F.col("seq").alias("line_no"), "line")
        tables.add(load, {source: valid_rows(parsed, source).withColumnRenamed("seq", "line_no"),
                          QUARANTINE: malformed})
    return tables.read(QUARANTINE, "source string, line_no long, line string")


def line_quality_of(lines: DataFrame) -> DataFrame:
    """Lines, valid and malformed per landing source, in one scan."""
    valid = F.lit(False)
    for source in LAYOUTS:
        valid = F.when(F.col("source") == F.lit(source), is_valid(source, F.col("line"))) \
            .otherwise(valid)
    return (lines.groupBy("source")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(valid).alias("valid"))
            .withColumn("malformed", F.col("lines") - F.col("valid")))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "landing_lines")


def ingest_user_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed behaviour rows from valid landing lines."""
    return valid_rows(parse_landing(_lines(spark, tables_dir), "user_behavior"), "user_behavior")


def ingest_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ad click rows from valid landing lines."""
    return valid_rows(parse_landing(_lines(spark, tables_dir), "ad_click"), "ad_click")


def ingest_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed login rows from valid landing lines."""
    return valid_rows(parse_landing(_lines(spark, tables_dir), "login"), "login")


def ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order rows from valid landing lines."""
    return valid_rows(parse_landing(_lines(spark, tables_dir), "order"), "order")


def landing_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and malformed line counts per landing source."""
    return line_quality_of(_lines(spark, tables_dir))


# Reference SQL (DuckDB): regular expressions over the whole line.
_INT = r"[+-]?[0-9]+"


def _landing_sql(source: str) -> str:
    layout = LAYOUTS[source]
    n = len(layout)
    cols, checks = [], [f"len(string_split(l, ',')) = {n}"]
    for i, (name, kind) in enumerate(layout, start=1):
        f = f"string_split(l, ',')[{i}]"
        if kind == "text":
            cols.append(f"{f} AS {name}")
        elif kind == "epoch":
            checks.append(f"regexp_full_match({f}, '{_INT}')")
            checks.append(f"TRY_CAST({f} AS BIGINT) BETWEEN -62135596800 AND 253402300799")
            cols.append(f"make_timestamp(TRY_CAST({f} AS BIGINT) * 1000000) AS ts")
        else:
            checks.append(f"regexp_full_match({f}, '{_INT}')")
            checks.append(f"TRY_CAST({f} AS {kind.upper()}) IS NOT NULL")
            cols.append(f"TRY_CAST({f} AS {kind.upper()}) AS {name}")
    ordered = [c for c in cols if not c.endswith(" ts")] + [c for c in cols if c.endswith(" ts")]
    return (f"WITH s AS (SELECT seq, CASE WHEN suffix(line, chr(13)) "
            f"THEN left(line, length(line) - 1) ELSE line END AS l "
            f"FROM landing_lines WHERE source = '{source}') "
            f"SELECT seq, {', '.join(ordered)} FROM s WHERE {' AND '.join(checks)}")


INGEST_USER_BEHAVIOR_SQL = _landing_sql("user_behavior")
INGEST_AD_CLICKS_SQL = _landing_sql("ad_click")
INGEST_LOGINS_SQL = _landing_sql("login")
INGEST_ORDERS_SQL = _landing_sql("order")
