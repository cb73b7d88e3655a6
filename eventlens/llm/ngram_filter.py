"""Counts of n-grams in a Bloom filter, kept on a logarithmic scale.

An n-gram with count ``c`` is stored with every level from 1 to
``1 + floor(log(c))``; its count is read back by asking for level after level
until one is missing. All bits of an entry lie in one 64-bit word, so a probe reads
memory once. The filter is built in independent segments.
"""

from __future__ import annotations

import numpy as np

from eventlens.llm.words import mix

LOG_BASE = 1.35
BITS_PER_ENTRY = 10  # with four bits set for each, about 2% of absent entries seem present
KEY_BITS = 32  # of a hash within its segment, which holds about a million entries
_KEY_MASK = np.uint64((1 << KEY_BITS) - 1)
_LOW = np.uint64(0xFFFFFFFF)
_BIT_SHIFTS = (32, 38, 44, 50)
_STARTS = np.unique(np.floor(LOG_BASE ** np.arange(150)).astype(np.float64))  # of each level


def levels_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_STARTS, counts, side="right")


# The count that a level stands for: the geometric middle of its range; level 0 is none.
LEVEL_COUNTS = np.concatenate([[0.0], np.sqrt(_STARTS[:-1] * np.maximum(_STARTS[:-1], _STARTS[1:] - 1))])


def split_hashes(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment number of each n-gram hash and its key within the segment."""
    return ((hashes >> np.uint64(KEY_BITS)) % np.uint64(segments)).astype(np.int64), hashes & _KEY_MASK


def _place(keys: np.ndarray, level: int, sizes: np.ndarray | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Word and bits of one level of each key in segments of the given sizes."""
    hashed = mix(keys | np.uint64(level << KEY_BITS))
    bits = np.zeros(len(keys), np.uint64)
    for shift in _BIT_SHIFTS:
        bits |= np.uint64(1) << ((hashed >> np.uint64(shift)) & np.uint64(63))
    return ((hashed & _LOW) * sizes) >> np.uint64(32), bits


def build_segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Filter words that hold ``counts`` for distinct ``keys``."""
    levels = levels_of(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        place, bits = _place(keys[levels >= level], level, np.uint64(len(words)))
        np.bitwise_or.at(words, place, bits)
    return words.tobytes()


class NgramFilter:
    """Read access to neighbouring segments, from number ``first`` on."""

    def __init__(self, segments: list[bytes], first: int = 0) -> None:
        self.first = first
        self.sizes = np.array([len(s) // 8 for s in segments], dtype=np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.empty(int(self.sizes.sum()), np.uint64)
        for start, segment in zip(self.starts.tolist(), segments):
            self.words[start:start + len(segment) // 8] = np.frombuffer(segment, np.uint64)

    def levels(self, segment: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Highest level stored for each key of a segment, 0 for n-grams never stored."""
        starts, sizes = self.starts[segment - self.first], self.sizes[segment - self.first]
        found = np.zeros(len(keys), np.uint8)
        left = np.arange(len(keys))
        for level in range(1, len(_STARTS)):
            place, bits = _place(keys, level, sizes)
            on = (self.words[starts + place] & bits) == bits
            left, keys, starts, sizes = left[on], keys[on], starts[on], sizes[on]
            if not len(left):
                break
            found[left] = level
        return found
