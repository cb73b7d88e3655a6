"""Log text files as tables of numbered lines.

Only a newline ends a line; a carriage return belongs to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.storage import store


def _placed(lines: DataFrame, *others: str) -> DataFrame:
    """``line`` with the file and the block of it that the line was read from."""
    return lines.select(*others, F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"))


def stream_text_files(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that land in ``<folder>/source=<name>/file_no=<number>/``.

    The lines are ready for :func:`number_lines`, to be called on each micro-batch;
    a file is always read whole in one.
    """
    reader = spark.readStream.schema("value string, source string, file_no int").option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _placed(reader.text(folder), "source", "file_no")


def store_lines(lines: DataFrame) -> DataFrame:
    """Write placed lines down, which fixes the order found in this read as ``_at``."""
    return store(lines.withColumn("_at", F.monotonically_increasing_id()), "text-lines")


def line_blocks(stored: DataFrame, text: Sequence[str] = ()) -> DataFrame:
    """The blocks that stored lines were read in, with the first ``_at`` and the number of lines.

    They are few, and written down: Spark then knows their size and needn't shuffle the
    lines to join them.
    """
    return store(stored.groupBy(*text, "_file", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")),
                 "line-blocks")


def number_lines(stored: DataFrame, blocks: DataFrame, text: Sequence[str] = ()) -> DataFrame:
    """Adds ``line_no``, from 1 in each ``text``; without one, all files are one text by name.

    Files are read in blocks side by side; the lines of each block give the number that
    a block starts at. Files whose ``blocks`` are left out are left out.
    """
    earlier = F.sum("_n").over(Window.partitionBy(*text).orderBy("_file", "_block")) - F.col("_n")
    starts = blocks.select("_file", "_block", (earlier + 1 - F.col("_first")).alias("_shift"))
    return stored.join(starts, ["_file", "_block"]) \
        .withColumn("line_no", F.col("_at") + F.col("_shift")).drop("_file", "_block", "_at", "_shift")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (from 1) and ``line`` of a text file, or of a folder's files by name."""
    stored = store_lines(_placed(spark.read.text(path, lineSep="\n")))
    return number_lines(stored, line_blocks(stored)).select("line_no", "line")
