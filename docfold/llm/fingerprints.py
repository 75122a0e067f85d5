"""Fingerprints of texts that tell how much two versions of a document have in common.

A text's prefix hashes are the values of a polynomial in a fixed base, modulo a prime, with
the code points as coefficients.  The difference of two of them is the hash of the span
between, so any two spans, wherever they start, are compared in constant time.  Two prefixes that are equal
stay equal when both are cut, so the longest common extension of two places is found by
binary search.

A fingerprint is the hash of the whole text with a few landmarks: hashes of the spans that
reach from the start, and from the end, to every multiple of a step.  Steps are powers of
two, so the landmarks of two texts of different length meet.  Its size is bounded, and two
fingerprints are compared like two texts: by binary search over their landmarks.

Hashes are taken modulo two primes, so texts that weren't made to collide do so with a chance of about
2^-62 a pair; for single landmarks it is 2^-31.  A null text counts as empty.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIMES = np.array([[2147483647], [2147483629]], np.uint64)  # the two largest below 2^31
BASES = [1103515245, 1220703125]
LANDMARKS = 32  # at most, from either end
BLOCK = 1 << 16  # code points hashed at once


def _power_table(sign: int, step: int) -> np.ndarray:
    """Each base, modulo its prime, to the powers ``sign * step`` times 0 to ``BLOCK - 1``."""
    rows = []
    for base, prime in zip(BASES, PRIMES[:, 0].tolist()):
        factor, row = pow(base, sign * step, prime), [1]
        for _ in range(BLOCK - 1):
            row.append(row[-1] * factor % prime)
        rows.append(row)
    return np.array(rows, np.uint64)


@cache
def _tables(sign: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_table(sign, 1), _power_table(sign, BLOCK)


def powers(exponents: np.ndarray, sign: int = 1) -> np.ndarray:
    """Both bases raised to ``exponents`` below 2^32, or to their negatives, from two short tables."""
    low, high = _tables(sign)
    return low[:, exponents % BLOCK] * high[:, exponents // BLOCK] % PRIMES


class PrefixHashes:
    """The prefix hashes of one text: 8 bytes for each of its code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.length = len(points)
        self.sums = np.zeros((2, self.length + 1), np.uint32)
        for at in range(0, self.length, BLOCK):
            block = points[at:at + BLOCK].astype(np.uint64) + np.uint64(1)
            low, high = _tables(1)
            terms = block * low[:, :len(block)] % PRIMES
            if at:
                terms = terms * high[:, at // BLOCK, None] % PRIMES
            terms[:, 0] += self.sums[:, at]
            self.sums[:, at + 1:at + 1 + len(block)] = np.cumsum(terms, axis=1) % PRIMES

    def spans(self, starts, ends) -> np.ndarray:
        """Hashes of the spans from ``starts`` to ``ends``; equal spans have equal ones, wherever they stand."""
        starts, ends = np.atleast_1d(starts), np.atleast_1d(ends)
        return (self.sums[:, ends] + PRIMES - self.sums[:, starts]) * powers(starts, -1) % PRIMES

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points are equal from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if (self.spans(start, start + middle) == other.spans(other_start, other_start + middle)).all():
                low = middle
            else:
                high = middle - 1
        return low


def _step(length: int) -> int:
    """The smallest power of two that fits ``LANDMARKS`` times or less into ``length``."""
    return 1 << max(0, (-(-length // LANDMARKS) - 1).bit_length())


def text_fingerprint(text: str) -> str:
    """``length-whole-starts-ends`` in hex: the whole text's hash and the landmarks from both ends, 8 digits each."""
    hashes = PrefixHashes(text)
    n = hashes.length
    reach = np.arange(1, n // _step(n) + 1) * _step(n)
    starts = hashes.spans(np.zeros_like(reach), reach)[0]
    ends = hashes.spans(n - reach, np.full_like(reach, n))[0]
    whole = hashes.sums[:, -1]
    return "-".join([f"{n:x}", "".join(f"{h:08x}" for h in whole), "".join(f"{h:08x}" for h in starts),
                     "".join(f"{h:08x}" for h in ends)])


def _common_landmarks(a: str, b: str, step_a: int, step_b: int) -> int:
    """The longest reach at which both texts' landmarks agree."""
    step = max(step_a, step_b)
    low, high = 0, min(len(a) // 8 * step_a, len(b) // 8 * step_b) // step
    while low < high:
        middle = (low + high + 1) // 2
        at_a, at_b = (middle * step // s * 8 for s in (step_a, step_b))
        if a[at_a - 8:at_a] == b[at_b - 8:at_b]:
            low = middle
        else:
            high = middle - 1
    return low * step


def fingerprint_likeness(a: str, b: str) -> float:
    """The part of the longer text, from 0 to 1, that the common start and the common end of two texts cover."""
    if a == b:
        return 1.0
    (n_a, _, starts_a, ends_a), (n_b, _, starts_b, ends_b) = a.split("-"), b.split("-")
    lengths = int(n_a, 16), int(n_b, 16)
    steps = _step(lengths[0]), _step(lengths[1])
    common = _common_landmarks(starts_a, starts_b, *steps) + _common_landmarks(ends_a, ends_b, *steps)
    return min(common, *lengths) / max(lengths)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each text.  Texts leave Arrow's memory one at a time."""
    return pa.array([text_fingerprint(text.as_py() or "") for text in texts], pa.string())


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: how much of two texts is alike, going by their fingerprints."""
    return pd.Series([fingerprint_likeness(*pair) for pair in zip(a, b)], dtype="float64")


@F.pandas_udf(T.LongType())
def common_start(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: how many code points two texts have in common from their start."""
    return pd.Series([PrefixHashes(x).common_extension(0, PrefixHashes(y), 0)
                      for x, y in zip(a.fillna(""), b.fillna(""))], dtype="int64")
