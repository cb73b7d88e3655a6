"""Raw log text files, loaded into typed tables as they land.

Files lie in ``<folder>/source=<name>/file_no=<number>/``. Each micro-batch numbers
the lines of its files, parses them by their source, and adds valid rows, malformed
lines and one row for every file to a :class:`TableSet` in a single commit. The rows
about files are the ledger: a file that is in it is never loaded again, whether its
micro-batch runs a second time or a copy of the file lands. So neither restarts nor
the order in which files land change the tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.ingest import (ACCESS_LOG, LAYOUTS, QUARANTINE, parse_source, quarantine_rows,
                                    valid_rows)
from eventlens.session import ensure_utc
from eventlens.sources.lines import line_blocks, number_lines, store_lines, stream_text_files
from eventlens.streaming.runner import run_available_now
from eventlens.tablesets import TableSet

FILE = ["source", "file_no"]
FILES = "files"
FILES_SCHEMA = ("source string, file_no int, lines bigint, valid bigint, malformed bigint, "
                "first_bad_line bigint, first_ts timestamp, last_ts timestamp")


def _new_blocks(blocks: DataFrame, ledger: DataFrame) -> tuple[DataFrame, str | None]:
    """Blocks of the files missing in ``ledger``, and a name for this load.

    Of several files with one source and number, the first by name counts. The
    smallest file names the load: no other load can have it.
    """
    new = blocks.groupBy(*FILE).agg(F.min("_file").alias("_file")).join(ledger.select(*FILE), FILE, "left_anti")
    smallest = new.agg(F.min(F.concat_ws("/", *FILE))).first()[0]
    return blocks.join(new, [*FILE, "_file"], "left_semi"), smallest


def _about_files(parsed: DataFrame) -> DataFrame:
    """One row for each file of parsed lines."""
    bad = ~F.col("_valid")
    good_ts = F.when(F.col("_valid"), F.col("ts"))
    return parsed.groupBy("source", F.col("seq.file_no").alias("file_no")).agg(
        F.count("*").alias("lines"), F.count_if("_valid").alias("valid"), F.count_if(bad).alias("malformed"),
        F.min(F.when(bad, F.col("seq.line_no"))).alias("first_bad_line"),
        F.min(good_ts).alias("first_ts"), F.max(good_ts).alias("last_ts"))


def follow_log_folder(spark: SparkSession, folder: str, run_dir: str, log_zone: str = "UTC",
                      files_per_trigger: int | None = None) -> TableSet:
    """Load the files that have landed in ``folder`` since the last run on ``run_dir``.

    Returns the tables: one of typed rows for each source, with ``file_no`` and
    ``line_no``; ``quarantine`` with the malformed lines and those of unknown sources;
    ``files``. The access log's times are local times of ``log_zone``. A file must not
    change once it has landed; one without lines leaves no trace.
    """
    ensure_utc(spark)
    tables = TableSet(spark, os.path.join(run_dir, "tables"))
    sources = [*LAYOUTS, ACCESS_LOG]

    def load(batch: DataFrame, _: int) -> None:
        stored = store_lines(batch)
        new, name = _new_blocks(line_blocks(stored, FILE), tables.read(FILES, FILES_SCHEMA))
        if name is None:
            return
        lines = number_lines(stored, new, FILE).select("source", "line", F.struct("file_no", "line_no").alias("seq"))
        lines = lines.persist()
        parsed = {s: parse_source(lines.filter(F.col("source") == s), s, log_zone=log_zone) for s in sources}
        unknown = lines.filter(~F.coalesce(F.col("source").isin(sources), F.lit(False))) \
            .withColumns({"ts": F.lit(None).cast("timestamp"), "_valid": F.lit(False)})
        every = reduce(DataFrame.unionByName, [rows.select("source", "seq", "line", "ts", "_valid")
                                               for rows in (*parsed.values(), unknown)])
        outputs = {s: valid_rows(rows, s) for s, rows in parsed.items()} | {QUARANTINE: quarantine_rows(every)}
        outputs = {table: rows.select("seq.*", *rows.columns).drop("seq") for table, rows in outputs.items()}
        outputs[FILES] = _about_files(every)
        tables.add(name, outputs)
        lines.unpersist()

    run_available_now(stream_text_files(spark, folder, files_per_trigger).writeStream.foreachBatch(load), run_dir)
    return tables
