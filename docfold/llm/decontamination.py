"""Find passages of benchmark items inside documents.

An item leaks into a document if some window of as many words as the item has is
similar to it: a weighted Jaccard similarity of 0.75 or more of their five-word
shingles, each weighted by how often it occurs.  Letters of all scripts are lower-cased.

Windows are compared by SimHash, with one fingerprint per item and one per window.
Fingerprints are cut into blocks.  If two are within the radius, some block differs in no
more bits than the radius divided by the number of blocks.  For every value of every block,
a table tells which items are that close, so a window finds its candidates by one lookup a
block.  What then lies within the radius in full is compared exactly.

Most windows are ruled out before they get a fingerprint.  A window can reach the
similarity only if at least three sevenths of the shingles of both sides are shared,
so windows with fewer shingles that occur in any item are skipped, without loss.  Long
texts are taken in pieces, so that memory does not grow with the fingerprints of a text.

The items go to every task, in parts of bounded size; a benchmark of several parts
takes one scan of the documents for each.  Null and wordless texts contain nothing and
null or wordless items leak nowhere.  Items of fewer than five words are one shingle.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.llm.shingles import WIDTH, mix, shingle_hashes, word_hashes

PERCENT = 75
BLOCKS, BLOCK_BITS = 10, 12
# Similar windows differ in 21 of 120 bits on average, with a standard deviation of 4.
RADIUS = 39
PIECE = 1 << 12  # windows that get their fingerprints together
PART_BYTES = 16_000_000
LEAK = "array<struct<item_id:{id},start:int,n_words:int,similarity:double>>"


def _bits(shingles: np.ndarray) -> np.ndarray:
    """A row of numbers, 1 or -1, for each shingle: one for each bit of a fingerprint."""
    words = np.stack([shingles, mix(shingles + np.uint64(1))], axis=1)
    return np.unpackbits(words.view(np.uint8), axis=1, count=BLOCKS * BLOCK_BITS).astype(np.int32) * 2 - 1


def _block_values(prints: np.ndarray) -> np.ndarray:
    """The value of each block (first axis) of each fingerprint."""
    return (prints.reshape(-1, BLOCKS, BLOCK_BITS) @ (1 << np.arange(BLOCK_BITS))).astype(np.uint16).T


class _Items:
    """Items of one number of words, with a multi-index of their fingerprints."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [item_id for item_id, _ in items]
        self.counts = [Counter(shingles.tolist()) for _, shingles in items]
        prints = np.stack([_bits(shingles).sum(axis=0) > 0 for _, shingles in items])
        self.prints = np.packbits(prints, axis=1)
        every = np.arange(1 << BLOCK_BITS, dtype=np.uint16)[:, None]
        self.close = [np.packbits(np.bitwise_count(every ^ values) <= RADIUS // BLOCKS, axis=1)
                      for values in _block_values(prints)]

    def near(self, prints: np.ndarray) -> np.ndarray:
        """(window, item) for all pairs within the radius, by window."""
        found = np.zeros((len(prints), self.close[0].shape[1]), np.uint8)
        for close, values in zip(self.close, _block_values(prints)):
            found |= close[values]
        pairs = np.argwhere(np.unpackbits(found, axis=1, count=len(self.ids)))
        different = np.packbits(prints, axis=1)[pairs[:, 0]] ^ self.prints[pairs[:, 1]]
        return pairs[np.bitwise_count(different).sum(axis=1) <= RADIUS]


class Benchmark:
    """An index of benchmark items that finds them in texts."""

    def __init__(self, items: list[tuple[int, str | None]]):
        grouped = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = word_hashes((text or "").lower())
            if len(words):
                width = min(WIDTH, len(words))
                grouped[width][len(words)].append((item_id, shingle_hashes(words, width)))
        self.by_width = {width: {n_words: _Items(found) for n_words, found in lengths.items()}
                         for width, lengths in grouped.items()}
        self.known = {width: np.unique(np.concatenate([shingles for found in lengths.values() for _, shingles in found]))
                      for width, lengths in grouped.items()}

    def _hits(self, shingles: np.ndarray, width: int) -> np.ndarray:
        """Which shingles occur in some item."""
        known = self.known[width]
        return known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles

    def leaks(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """(item, first word, number of words, similarity) of the most similar window for each leaked item."""
        words, best = word_hashes((text or "").lower()), {}
        for width, lengths in self.by_width.items():
            if len(words) < width:
                continue
            shingles = shingle_hashes(words, width)
            hits = self._hits(shingles, width)
            if not hits.any():
                continue
            so_far, starts = np.concatenate([[0], np.cumsum(hits)]), {}
            for n_words in lengths:
                size = min(n_words, len(words)) - width + 1
                least = PERCENT * (size + n_words - width + 1) / (100 + PERCENT)
                found = np.flatnonzero(so_far[size:] - so_far[:-size] >= least)
                if len(found):
                    starts[n_words] = found
            for low in range(0, len(shingles), PIECE) if starts else ():
                here = {n: found[slice(*np.searchsorted(found, (low, low + PIECE)))] for n, found in starts.items()}
                here = {n: found for n, found in here.items() if len(found)}
                if here:
                    self._compare(shingles, width, len(words), low, here, so_far, best)
        return list(best.values())

    def _compare(self, shingles: np.ndarray, width: int, words: int, low: int, starts: dict[int, np.ndarray],
                 so_far: np.ndarray, best: dict) -> None:
        """Put into ``best`` what the windows of one piece, given by item length, have in common with items."""
        sums = np.cumsum(_bits(shingles[low:low + PIECE + max(starts)]), axis=0, dtype=np.int32)
        sums = np.concatenate([np.zeros((1, sums.shape[1]), np.int32), sums])
        for n_words, found in starts.items():
            items, size, wanted = self.by_width[width][n_words], min(n_words, words) - width + 1, n_words - width + 1
            step = 1 + PIECE * 64 // len(items.ids)
            for part in (found[i:i + step] for i in range(0, len(found), step)):
                # The similarity if all known shingles of a window were one item's.
                known = np.minimum(so_far[part + size] - so_far[part], wanted)
                at_most = known / (size + wanted - known)
                useful = at_most > min(best[item_id][3] if item_id in best else 0.0 for item_id in items.ids)
                part, at_most = part[useful], at_most[useful]
                for window, item in items.near(sums[part - low + size] > sums[part - low]).tolist():
                    item_id, start = items.ids[item], int(part[window])
                    so_good = best[item_id][3] if item_id in best else 0.0
                    if at_most[window] <= so_good:
                        continue
                    shared = (Counter(shingles[start:start + size].tolist()) & items.counts[item]).total()
                    similarity = shared / (size + wanted - shared)
                    if similarity * 100 >= PERCENT and similarity > so_good:
                        best[item_id] = (item_id, start, min(n_words, words), similarity)


def leak_finders(benchmark: DataFrame) -> list:
    """Functions of a text column that give its leaks, one for each part of ``benchmark`` (item_id, text)."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    kind = benchmark.schema["item_id"].dataType.simpleString()

    def finder(part: int):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text")
        items = [tuple(row) for row in rows.collect()]
        index: list[Benchmark] = []

        def leaks(texts: pd.Series) -> pd.Series:
            if not index:
                index.append(Benchmark(items))
            return pd.Series([[dict(zip(("item_id", "start", "n_words", "similarity"), leak))
                               for leak in index[0].leaks(text)] for text in texts])

        return F.pandas_udf(leaks, LEAK.format(id=kind))

    return [finder(part) for part in range(parts)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """One row for each document and item that leaks into it: ``docs`` without its text, and the window.

    The window's columns replace any named ``item_id``, ``start``, ``n_words`` or ``similarity``.
    Repeated rows are each searched, and of equally similar windows the first is given.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "item_id", "start", "n_words", "similarity")]
    found = None
    for leaks in leak_finders(benchmark):
        rows = docs.select(*others, F.inline(leaks(F.col(f"`{text}`"))))
        found = rows if found is None else found.unionByName(rows)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents into which no item leaks."""
    def clean(leaks) -> Column:
        return F.size(leaks(F.col(f"`{text}`"))) == 0

    for leaks in leak_finders(benchmark):
        docs = docs.where(clean(leaks))
    return docs
