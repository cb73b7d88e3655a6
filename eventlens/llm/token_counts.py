"""Token counts of whole texts, from automata compiled for a tokenizer."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import tables
from eventlens.llm.transducer import TokenCounter

VOCABULARY_FILE = "byte_bpe_50k.json"


@lru_cache(maxsize=2)
def _counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def read_vocabulary(path: str | None = None) -> bytes:
    """A tokenizer's JSON file, by default the one in the TOKENIZER_DIR folder."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, vocabulary: bytes, text: str = "text", limit: int = 1024) -> DataFrame:
    """Add ``n_bytes`` (in UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    Texts are counted whole. No tokens for their begin or end are added, and an
    added token's string inside a text counts as that one token. A null text
    counts as empty and gives zeros. Rows are independent, so repeated rows repeat
    their counts. Columns that already have one of the three names are replaced.
    """
    shared = tables.broadcast_value(docs.sparkSession, vocabulary)

    @F.arrow_udf("bigint")
    def tokens_of(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(shared.value).count(texts.to_pylist()).astype(np.int64))

    return (docs.withColumns({"n_bytes": F.octet_length(tables.text_of(text)).cast("long"),
                              "n_tokens": tokens_of(tables.text_of(text))})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def counted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary()).drop("text")
