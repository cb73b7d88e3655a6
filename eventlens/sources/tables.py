"""Scans of the raw logs with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens import storage
from eventlens.schemas import RAW_TABLES

# Log rows are short, a few bytes each when compressed, and take many times that in a
# task's sorts and hash tables.
MOST_BYTES = {"spark.sql.files.maxPartitionBytes": 16 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20}
SHUFFLE_PARTITIONS = 480  # at first; adaptive execution puts small ones together


def limit_tasks(spark: SparkSession) -> None:
    """Bound what a task of this session reads, so that its memory doesn't grow with the tables.

    Lower limits and higher numbers of partitions that are already set stay.
    """
    for name, most in MOST_BYTES.items():
        if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)) > most:
            spark.conf.set(name, str(most))
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions")) < SHUFFLE_PARTITIONS:
        spark.conf.set(name, str(SHUFFLE_PARTITIONS))


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    limit_tasks(spark)
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the same table as a stream of parquet files.

    A stored table is either one parquet file or a folder of them; new files
    landing in a folder become new micro-batches. A file stream watches a
    folder or a glob, so a single-file table is named by a glob matching
    only itself.
    """
    limit_tasks(spark)
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if storage.is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
