"""Reading input tables, and column helpers for texts and ids."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# A word is a run of anything but space and the controls tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


# Texts can be long; this many at most go to a Python task at once.
TEXTS_PER_BATCH = 2000


def limit_batches(spark: SparkSession) -> None:
    """Bound the rows that Spark hands to Python code together in this session."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, str(TEXTS_PER_BATCH))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def unused(df: DataFrame, *names: str) -> list[str]:
    """Column names like the given ones that ``df`` doesn't have yet."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def broadcast_value(spark: SparkSession, value):
    return spark.sparkContext.broadcast(value)


def remainder(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds
