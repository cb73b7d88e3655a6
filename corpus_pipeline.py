"""Documents to training tokens, in five stages.

Each stage reads what the stage before it kept, from Parquet in the shared
checkpoint folder, and returns the columns of ``documents``; the last one adds
the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, linededup, mixing, neardup, tables, toxicity
from eventlens.storage import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity classifier rejects.

    Null and empty texts are scored too; repeated rows stay or go together.
    """
    return toxicity.drop_toxic(docs, tables.read(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document already has.

    A document that loses all its words this way goes. Texts that were null or
    without words before stay as they are. Rows alike in id and text are one document.
    """
    cut = linededup.drop_repeated(docs)
    n_chars = F.when(F.col("removed_spans").isNull(), F.col("n_chars")).otherwise(
        F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return (cut.where(F.col("removed_spans").isNull() | F.col("text").rlike(tables.WORD_PATTERN))
            .withColumn("n_chars", n_chars).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Null ids, null texts and texts without words are in no group and stay.
    """
    return neardup.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or skip documents until the sources have their target weights.

    A null source is a source of its own; null texts count as without words.
    """
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the byte-level BPE ids of every text; a null text has none."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
