"""Words of many texts at once, as 64-bit hashes computed with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return. Whole Arrow string columns are split in a few vector
operations, so no Python code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1
_BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# All of ASCII but letters and digits, for words without their punctuation.
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


# One number for each byte, the same for both cases of an ASCII letter.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[65:91] = _VALUES[97:123]


class _Powers:
    """Powers of the multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _BLOCK_BYTES + 1)
            for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
                steps = np.full(size, base & _MASK, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string or binary column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = _BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(rows, max(row + 1, end))
        yield row, end
        row = end


def word_hashes(texts: pa.Array, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words before each row.

    ``between`` marks the bytes that part words; A-Z count as a-z. The second array has one entry more than there are rows: the words of row
    ``i`` are ``hashes[firsts[i]:firsts[i + 1]]``.
    """
    data, offsets = text_buffers(texts)
    values = np.where(between, np.uint64(0), _VALUES)
    hashes, counts = [], [np.zeros(1, np.int64)]
    for row, end in blocks(offsets):
        part = data[offsets[row]:offsets[end]]
        bounds = offsets[row:end + 1] - offsets[row]
        if not len(part):
            counts.append(np.zeros(end - row, np.int64))
            continue
        word = ~between[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = bounds[:-1][bounds[:-1] < len(part)]
        begins[inner] = word[inner]
        starts = np.flatnonzero(begins)
        counts.append(np.diff(np.searchsorted(starts, bounds)))
        if len(starts):
            up, down = _POWERS.upto(len(part))
            terms = values[part]
            terms *= up[:len(part)]
            hashes.append(mix(np.add.reduceat(terms, starts) * down[starts]))
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
            np.cumsum(np.concatenate(counts)))
