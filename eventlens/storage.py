"""Folders in any storage that Spark reaches, by local path or URI."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import scratch_path

# Whether Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _at(spark, path)
    return files.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    files, where = _at(spark, path)
    return files.exists(where) and files.getFileStatus(where).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    files, where = _at(spark, path)
    files.mkdirs(where)


def remove_folder(spark: SparkSession, path: str) -> None:
    files, where = _at(spark, path)
    files.delete(where, True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps start from the written rows, so a lost executor costs no
    recomputation and rows keep whatever ids they were given.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query that is made and run in this block when it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def store_parts(spark: SparkSession, parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Write ``parts`` one after another to one new folder and read it back.

    The shuffle files of a part are removed before the next one starts, so the disk
    holds those of one part at a time.
    """
    path = scratch_path(spark, name)
    with shuffle_files_removed(spark):
        for part in parts:
            part.write.mode("append").parquet(path)
            schema = part.schema
    return spark.read.schema(schema).parquet(path)
