"""Leading eigenvalues and eigenvectors of whole-number matrices, without rounding.

The characteristic polynomial of the matrix is found modulo many primes, by
reduction to Hessenberg form, and put together by the Chinese remainder theorem.
All its roots are real, so Descartes' rule of signs counts exactly how many lie
above a number, equal roots included. That isolates each root and narrows it to
any precision. Inverse iteration next to a root then finds the null space.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_PRIME_TOP = 1 << 31     # products of two residues fit in a long
_TASK_NUMBERS = 1 << 19  # matrix entries that a task reduces at once
_ROOT_BITS = 192         # of the matrix's trace, once scaled for the root search
_EXTRA_BITS = 96         # of precision beyond that in eliminations


def primes_below(top: int, product_above: int) -> list[int]:
    """The largest primes below ``top`` whose product exceeds a number."""
    small = [n for n in range(2, isqrt(top) + 1) if all(n % k for k in range(2, isqrt(n) + 1))]
    found, product, end = [], 1, top
    while product <= product_above:
        start = end - (1 << 15)
        prime = np.ones(end - start, bool)
        for p in small:
            prime[-start % p::p] = False
        for n in start + np.flatnonzero(prime)[::-1]:
            if product > product_above:
                break
            found.append(int(n))
            product *= int(n)
        end = start
    return found


def polynomials(matrices: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials of matrices modulo a prime each, lowest power first."""
    h, size = matrices.copy(), matrices.shape[1]
    every, p = np.arange(len(primes)), primes[:, None]
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[every, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[every, pivot]
        h[every, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[every, :, pivot]
        # Where the column is empty, the factors are zero and the inverse doesn't matter.
        inverse = np.array([pow(int(a) or 1, -1, int(q)) for a, q in zip(h[:, k + 1, k], primes)])
        factor = h[:, k + 2:, k] * inverse[:, None] % p
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1, None] % p[:, None]) % p[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p[:, None]).sum(axis=2)) % p
    # By size of the leading block, expanding its last column.
    found = np.zeros((len(primes), size + 1, size + 1), np.int64)
    found[:, 0, 0] = 1
    for m in range(1, size + 1):
        found[:, m, 1:] = found[:, m - 1, :-1]
        weight = np.empty((len(primes), m), np.int64)
        below = np.ones(len(primes), np.int64)
        for i in range(m - 1, -1, -1):
            weight[:, i] = h[:, i, m - 1] * below % primes
            if i:
                below = below * h[:, i, i - 1] % primes
        found[:, m] = (found[:, m] - (weight[:, :, None] * found[:, :m] % p[:, None]).sum(axis=1)) % p
    return found[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients, lowest power first, for a matrix of Python integers without negative roots.

    Spark deals the primes over its tasks; each returns one row per prime.
    """
    size = len(matrix)
    trace = int(np.trace(matrix))
    primes = primes_below(_PRIME_TOP, 2 * (2 + trace // size) ** size)
    per_task = max(1, _TASK_NUMBERS // size ** 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), per_task):
                some = batch["prime"][start:start + per_task].to_numpy()
                parts = np.stack([(matrix % int(p)).astype(np.int64) for p in some])
                yield pa.RecordBatch.from_pydict({"prime": some, "residues": list(polynomials(parts, some))})

    tasks = min(len(primes), max(1, len(primes) // per_task), spark.sparkContext.defaultParallelism * 64)
    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
            .mapInArrow(reduce, "prime long, residues array<long>").collect())
    product, total = 1, [0] * (size + 1)
    for p in primes:
        product *= p
    for row in rows:
        rest = product // row.prime
        rest *= pow(rest, -1, row.prime)
        total = [t + r * rest for t, r in zip(total, row.residues)]
    total = [t % product for t in total]
    return [t - product if 2 * t > product else t for t in total]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots lie above ``bound``, all roots being real: sign changes once it is moved to 0."""
    moved = polynomial[::-1]
    for end in range(len(moved) - 1, 0, -1):
        for k in range(1, end + 1):
            moved[k] += bound * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * at + c
    return total


def largest_root(polynomial: list[int], number: int, top: int) -> int:
    """The ``number``-th largest root, from 1, rounded up; ``top`` is above all roots.

    Gives 0 if that root is not positive.
    """
    low, high, above_low, above_high = 0, top, roots_above(polynomial, 0), 0
    if above_low < number:
        return 0
    while high - low > 1:
        middle = (low + high) // 2
        if above_low - above_high > 1:
            above = roots_above(polynomial, middle)
        else:  # isolated: the sign tells on which side it lies
            value = _value(polynomial, middle)
            above = above_high if value == 0 or (value < 0) == above_high % 2 else above_low
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return high


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution with ``_ROOT_BITS + _EXTRA_BITS`` binary places, by elimination with pivots."""
    bits = _ROOT_BITS + _EXTRA_BITS
    a = np.column_stack([matrix, right])
    size = len(matrix)
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(a[i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        factor = (a[k + 1:, k] << bits) // a[k, k]
        a[k + 1:, k + 1:] -= factor[:, None] * a[k, k + 1:] >> bits
    out = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        out[k] = ((a[k, size] << bits) - (a[k, k + 1:size] * out[k + 1:]).sum()) // a[k, k]
    return out


@dataclass
class Pair:
    """An eigenvalue, relative to the trace as well, and its unit vector."""

    value: Fraction
    share: Fraction
    vector: np.ndarray


def leading_pairs(spark: SparkSession, matrix: np.ndarray, count: int) -> list[Pair]:
    """Up to ``count`` largest positive eigenvalues of a symmetric matrix without negative ones.

    Takes a matrix of Python integers. Equal eigenvalues give orthogonal vectors.
    """
    trace = int(np.trace(matrix)) if len(matrix) else 0
    if not trace:
        return []
    shift = max(0, _ROOT_BITS - trace.bit_length())
    polynomial = [c << shift * (len(matrix) - k) for k, c in enumerate(characteristic_polynomial(spark, matrix))]
    scaled, bits = matrix * (1 << shift), _ROOT_BITS + _EXTRA_BITS
    pairs, vectors = [], []
    for number in range(1, min(count, len(matrix)) + 1):
        root = largest_root(polynomial, number, (trace << shift) + 1)
        if not root:
            break
        # One step above the root the matrix can still be solved, and the null space outweighs all else.
        near = scaled.copy()
        near[np.diag_indices(len(matrix))] -= root + 1
        near = near * (1 << _EXTRA_BITS)
        rng = random.Random(number)
        vector = np.array([rng.getrandbits(bits) - (1 << bits - 1) for _ in matrix], object)
        for _ in range(3):
            vector = _solve(near, vector)
            for other in vectors:
                vector = vector - ((vector * other).sum() * other >> 2 * bits)
            vector = (vector << bits) // isqrt((vector * vector).sum())
        vectors.append(vector)
        pairs.append(Pair(Fraction(root, 1 << shift), Fraction(root, trace << shift),
                          np.array([x / (1 << bits) for x in vector])))
    return pairs
