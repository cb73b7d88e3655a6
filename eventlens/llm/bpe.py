"""Byte-level BPE: encode texts of any length and decode ids back to bytes.

A long text is cut into overlapping chunks. Each chunk is split into
pre-tokens on its own, from an arbitrary first character, on several threads.
The split pattern looks only forward, so once two scans share a boundary they
agree from there on; the first boundary that a chunk shares with the trusted
scan before it becomes a cut. The pieces between cuts are then encoded
separately and give the ids of the whole text. Decoding joins raw bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import tables

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# The encoder's \s is the Unicode property; regex's own \s has four more controls.
_SCAN = regex.compile(SPLIT_PATTERN.replace(r"(?!\S)", r"(?!\P{White_Space})")
                      .replace(r"\s", r"\p{White_Space}"))
# A match is settled when it ends this far before the end of what the scan saw.
_SETTLED = 3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_THREADS = 4  # that scan the chunks of a long text


class Codec:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, rank_lines: bytes, chunk_chars: int = 1 << 16,
                 overlap_chars: int = 1 << 10, threads: int = 1) -> None:
        ranks = {}
        for line in rank_lines.splitlines():
            if line:
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN,
                                          mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.id_digits = [str(i).encode() for i in range(len(self.token_bytes))]
        self.chunk_chars, self.overlap_chars, self.threads = chunk_chars, overlap_chars, threads

    def _scan(self, text: str, start: int, border: int) -> tuple[set[int], list[int]]:
        """Boundaries just after ``start``, and those from ``border`` on."""
        end = min(len(text), border + self.overlap_chars)
        settled = end if end == len(text) else end - _SETTLED
        head, tail = {start}, []
        for match in _SCAN.finditer(text, start, end, concurrent=self.threads > 1):
            at = match.end()
            if at > settled:
                break
            if text[at - 1].isspace():
                continue  # white space at the end of a piece could match further
            if at <= start + self.overlap_chars:
                head.add(at)
            if at >= border:
                tail.append(at)
        return head, tail

    def cuts(self, text: str) -> list[int]:
        """Boundaries of the whole text's pre-tokens, about one per chunk."""
        step, length = self.chunk_chars, len(text)
        starts = list(range(0, length, step)) or [0]
        if len(starts) == 1:
            return [0, length]
        borders = [min(length, s + step) for s in starts]
        if self.threads > 1:
            with ThreadPoolExecutor(self.threads) as pool:
                scans = list(pool.map(lambda i: self._scan(text, starts[i], borders[i]),
                                      range(len(starts))))
        else:
            scans = [self._scan(text, s, b) for s, b in zip(starts, borders)]
        found, trusted = [0], scans[0][1]
        for i in range(1, len(starts)):
            head, tail = scans[i]
            cut = next((b for b in trusted if b in head), None)
            if cut is None:
                # No shared boundary within the overlap: go on from the last cut.
                trusted = self._scan(text, found[-1], borders[i])[1]
            else:
                if cut > found[-1]:
                    found.append(cut)
                trusted = tail
        return found + [length] if found[-1] < length else found

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; strings of special tokens are ordinary text."""
        cuts = self.cuts(text)
        parts = [self.encoding.encode_to_numpy(text[a:b], disallowed_special=())
                 for a, b in zip(cuts, cuts[1:])]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> Codec:
    return Codec(rank_lines, threads=_THREADS)


def read_ranks(path: str | None = None) -> bytes:
    """Contents of a rank file, by default the one in the TOKENIZER_DIR folder."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an ``array<int>`` column.

    A null text counts as empty and gives an empty array. Rows are independent,
    so repeated rows repeat their result. A column already called ``into`` is
    replaced.
    """
    shared = tables.broadcast_value(docs.sparkSession, ranks)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        ids = [codec.encode(t) for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        values = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return docs.withColumn(into, ids_of(tables.text_of(text)))


def decode(encoded: DataFrame, ranks: bytes, ids: str = "token_ids",
           into: str = "decoded") -> DataFrame:
    """Add the bytes that an id column stands for; a null array gives null."""
    shared = tables.broadcast_value(encoded.sparkSession, ranks)

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array([None if x is None else codec.decode(x) for x in lists.to_pylist()],
                        pa.binary())

    return encoded.withColumn(into, bytes_of(F.col(ids)))


def round_trip(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Encode and decode every text; add counts and digests of both directions.

    Adds ``n_tokens``, ``ids_sha256`` (over the decimal ids joined by commas)
    and ``decoded_sha256`` (over the decoded bytes). The ids stay inside the
    task, which saves moving several numbers per word between processes. A null
    text counts as empty; repeated rows repeat their result.
    """
    shared = tables.broadcast_value(docs.sparkSession, ranks)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        counts, encoded, decoded = [], [], []
        for value in texts:
            ids = codec.encode(value.as_py()).tolist()
            counts.append(len(ids))
            listed = b",".join(map(codec.id_digits.__getitem__, ids))
            encoded.append(hashlib.sha256(listed).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
             pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    made, = tables.unused(docs, "made")
    return docs.withColumn(made, digests(tables.text_of(text))).withColumns(
        {c: F.col(made)[c] for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop(made)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding and decoding."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return round_trip(docs, read_ranks()).drop("text")
