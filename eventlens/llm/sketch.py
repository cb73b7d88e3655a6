"""Word shingle sets and their SetSketch registers, computed with numpy.

A register keeps the smallest exponentially distributed hash of a set on an
exponential scale: ``floor(1 - log_b(x))``, cut to two bytes. Registers of two
sets merge by taking the larger one and are equal with a probability close to
the sets' Jaccard similarity, so bands of registers find similar sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventlens.llm.words import mix, word_hashes

BASE = 1.001
_LIMIT = (1 << 16) - 1
_RATE = 20.0  # keeps sets of any practical size within the scale
_FACTORS = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each row starts.

    A text with fewer than ``width`` words gives one shingle of them all, one
    without words none.
    """
    words, firsts = word_hashes(texts)
    counts = np.diff(firsts)
    rows = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - firsts[:-1][rows]
    made = words.copy()
    for k in range(1, width):
        made[:len(words) - k] = mix(made[:len(words) - k] * np.uint64(5) + words[k:])
    keep = place <= (counts - width)[rows]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        whole = counts[row:row + 1].astype(np.uint64)
        for at in range(firsts[row], firsts[row + 1]):
            whole = mix(whole * np.uint64(5) + words[at:at + 1])
        keep[firsts[row]] = True
        made[firsts[row]] = whole[0]
    made, rows = made[keep], rows[keep]
    starts = np.searchsorted(rows, np.arange(len(counts) + 1))
    for a, b in zip(starts, starts[1:]):
        made[a:b].sort()
    new = np.ones(len(made), bool)
    new[1:] = (made[1:] != made[:-1]) | (rows[1:] != rows[:-1])
    return made[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def registers(sets: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` registers for each set, as a matrix; empty sets are all zero."""
    made = np.zeros((len(starts) - 1, count), np.uint16)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        least = np.stack([np.minimum.reduceat(sets * f, starts[full]) for f in _FACTORS[:count]], axis=1)
        share = (least.astype(np.float64) + 0.5) / 2.0 ** 64
        scaled = np.floor(1 - np.log(-np.log1p(-share) / _RATE) / np.log(BASE))
        made[full] = np.clip(scaled, 0, _LIMIT)
    return made


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity most likely to give the registers' joint order.

    With known sizes, the chances that a register of one set is larger or
    smaller than the other's follow from the similarity; at this base the
    likelihood peaks where a quadratic equation does.
    """
    total = (size_a + size_b).astype(np.float64)
    u, v = size_a / total, size_b / total
    above = (a > b).sum(-1)
    below = (a < b).sum(-1)
    equal = a.shape[-1] - above - below
    # P(a > b) = u - v J, P(a < b) = v - u J, P(a = b) = J.
    m = a.shape[-1]
    spread = u ** 2 * (equal + below) + v ** 2 * (equal + above)
    root = (spread) ** 2 - 4 * m * equal * (u * v) ** 2
    return (spread - np.sqrt(np.maximum(0, root))) / (2 * m * u * v)
