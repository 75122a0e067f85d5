"""Texts as sequences of word hashes, and as sets of hashed shingles.

Words are compared with A-Z lower-cased; a shingle is ``WIDTH`` words in a row.  A
text with fewer words is one shingle; a text without words has none.  Hashes have
64 bits, so that two shingles of a pair of texts practically never share one.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_KNOWN_WORDS = 500_000


class _WordHashes(dict):
    """Word to hash; forgets its words when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads small differences over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word of a text, in order."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The hash of each shingle of a sequence of word hashes, in order."""
    width = min(width, len(words))
    if not width:
        return words
    value = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        value = value * _BASE + words[i:len(words) - width + 1 + i]
    return mix(value)


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingle_hashes(word_hashes(text), width))
