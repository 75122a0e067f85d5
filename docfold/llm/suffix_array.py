"""Suffix arrays by difference cover, over numpy arrays.

Suffixes that start at positions 1 and 2 modulo 3 are the sample.  Their first three
symbols are sorted and named; where names repeat, the string of names is sorted the
same way.  Any two suffixes reach sampled ones within two steps, so the others are
sorted and merged by at most two symbols and a sample's rank.
"""

from __future__ import annotations

import numpy as np

MOST_SYMBOLS = 2**21  # keys of two symbols and a rank then fit into 64 bits


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``symbols`` (not negative), in lexicographic order."""
    n = len(symbols)
    if n > MOST_SYMBOLS:
        raise ValueError(f"{n} symbols are too many, the limit is {MOST_SYMBOLS}")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    # Zeros stand for what follows the end.
    text = np.zeros(n + 4, np.int64)
    text[:n] = symbols
    text[:n] += 1
    radix = int(text.max()) + 1
    first, second = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([first, second])
    triples = (text[sample] * radix + text[sample + 1]) * radix + text[sample + 2]
    values, names = np.unique(triples, return_inverse=True)
    if len(values) < len(sample):
        # A least name between the halves keeps comparisons from running on into the second one.
        order = suffix_array(np.concatenate([names[:len(first)] + 1, [0], names[len(first):] + 1]))
        order = order[order != len(first)]
        order -= order > len(first)
        names = np.empty(len(sample), np.int64)
        names[order] = np.arange(len(sample))
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names + 1
    scale = len(sample) + 1

    by_one = lambda at: text[at] * scale + rank[at + 1]
    by_two = lambda at: (text[at] * radix + text[at + 1]) * scale + rank[at + 2]
    others = np.arange(0, n, 3)
    others = others[np.argsort(by_one(others))]
    sampled = np.empty(len(sample), np.int64)
    sampled[names] = sample
    sampled = sampled[sampled < n]
    before = (np.searchsorted(by_one(sampled[sampled % 3 == 1]), by_one(others))
              + np.searchsorted(by_two(sampled[sampled % 3 == 2]), by_two(others)))
    merged = np.empty(n, np.int64)
    places = before + np.arange(len(others))
    merged[places] = others
    rest = np.ones(n, bool)
    rest[places] = False
    merged[rest] = sampled
    return merged


def repeated_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``length`` bytes at each of ``starts`` also stand at another of them.

    ``starts`` is a mask over the bytes of ``text``; so is the result.
    """
    order = suffix_array(text)
    order = order[starts[order]]
    equal = np.arange(len(order) - 1)  # neighbours whose prefixes agree so far
    words = np.lib.stride_tricks.sliding_window_view(text, 8).copy().view(np.uint64).ravel()
    for offset in [*range(0, length - 8, 8), length - 8]:
        equal = equal[words[order[equal] + offset] == words[order[equal + 1] + offset]]
    found = np.zeros(len(text), bool)
    found[order[equal]] = found[order[equal + 1]] = True
    return found
