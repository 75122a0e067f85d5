"""Group documents that are near copies of each other.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; a group is all that can be reached over links.

1. Every text is hashed once: to a digest of its words, to MinHash samples, and to an
   odd sketch, which folds the samples into a bitmap of parities.  Documents with the
   same words are one class from here on, however many there are.
2. Bands of three samples give the candidates: classes at 0.75 miss all of the 32
   bands once in 40 million pairs.
3. The number of bits in which two odd sketches differ tells how similar the classes
   are; it is most exact where they are alike.  Pairs far below the threshold end here.
4. The full shingle sets of the other pairs are compared.

Bands that thousands of near copies share are not expanded into pairs.  Each band has a
leader, the member that shares bands with the most others; near copies of one text have
the same leader in nearly all their bands, and so meet once.  The classes of a leader are
dealt into blocks of bounded size, and a task compares two blocks.  It starts with the
most alike sketches and skips classes that it has already found to be in one group, so
what it returns are the links that hold groups together, not all of them.

Null and wordless texts have no shingles and are linked with nothing.  Null ids are
allowed: they are never a group's smallest id unless it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.components import connected_components
from docfold.llm.shingles import mix, shingle_hashes, shingle_set, word_hashes
from docfold.session import cut_lineage

BANDS, BAND_SAMPLES = 32, 3
SAMPLES, SKETCH_BITS = 384, 1024
BLOCK_CLASSES, BLOCK_BYTES = 1_000, 4_000_000  # of a block of classes that one task compares with another
PERCENT = 75  # links need 100 * intersection >= PERCENT * union
# Sketches of a pair at the threshold differ in about 160 bits, with a standard deviation below 17.
MOST_DIFFERENT_BITS = 250

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**32, SAMPLES, np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, SAMPLES, np.uint32)
_INDEX = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each of SAMPLES random orders, the first shingle of the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 1024):
        part = np.multiply.outer(_FACTORS, low[start:start + 1024])
        part += _OFFSETS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """SKETCH_BITS parities as 64-bit words: a sample flips the bit that it hashes to."""
    bits = np.bincount((mix(samples + _INDEX) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = word_hashes(text)
            shingles = np.unique(shingle_hashes(words))
            if not len(shingles):
                rows.append((None, 0, None, None))
                continue
            samples = min_hashes(shingles)
            bands = np.zeros(BANDS, np.uint64)
            for column in samples[:BANDS * BAND_SAMPLES].astype(np.uint64).reshape(BANDS, BAND_SAMPLES).T:
                bands = mix(bands * np.uint64(31) + column + np.arange(BANDS, dtype=np.uint64) * np.uint64(2**40))
            rows.append((xxhash.xxh3_128_digest(words.tobytes()), len(shingles), bands.view(np.int64),
                         odd_sketch(samples)))
        yield pd.concat([batch.drop(columns="text"),
                         pd.DataFrame(rows, columns=["words", "n_shingles", "bands", "sketch"], index=batch.index)], axis=1)


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two full shingle sets are similar enough to be linked."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def _candidates(sketches: np.ndarray, sizes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of a class of ``first`` and one of ``second`` that may be linked, the most alike ones first."""
    found = [np.empty((3, 0), np.int64)]
    for x in first:
        others = second[second > x] if first is second else second
        bits = np.bitwise_count(sketches[x] ^ sketches[others]).sum(axis=1, dtype=np.int64)
        alike = (bits <= MOST_DIFFERENT_BITS) & (100 * np.minimum(sizes[x], sizes[others])
                                                 >= PERCENT * np.maximum(sizes[x], sizes[others]))
        found.append(np.stack([bits[alike], np.full(alike.sum(), x), others[alike]]))
    pairs = np.concatenate(found, axis=1)
    return pairs[1:, np.argsort(pairs[0], kind="stable")].T


def _compare_blocks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the classes of two blocks, or of one block with itself, into groups."""
    _, low, high = key
    rows = rows.reset_index(drop=True)
    sets = [shingle_set(text) for text in rows["text"]]
    first = np.flatnonzero(rows["block"] == low)
    second = first if low == high else np.flatnonzero(rows["block"] == high)
    group = list(range(len(rows)))

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    links = []
    sketches = np.stack(rows["sketch"].to_numpy()).view(np.uint64)
    for x, y in _candidates(sketches, rows["n_shingles"].to_numpy(), first, second).tolist():
        if (a := top(x)) != (b := top(y)) and _similar(sets[x], sets[y]):
            group[a] = b
            links.append((rows["words"][x], rows["words"][y]))
    return pd.DataFrame(links, columns=["a", "b"])


def _links(hashed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between word sequences: enough of them to reach every group from each of its members."""
    bands = hashed.where(F.col("n_shingles") > 0).select("words", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    members = cut_lineage(bands.join(shared, "band"))
    weight = members.groupBy("words").agg(F.sum("members").alias("weight"))
    leaders = (members.join(weight, "words").groupBy("band")
               .agg(F.max(F.struct("weight", "words"))["words"].alias("leader")))
    led = members.join(leaders, "band").select("leader", "words").distinct()

    # One row stands for all that have the same words.
    classes = (hashed.join(weight.select("words"), "words").groupBy("words")
               .agg(F.min(F.struct("doc_id", "text_digest")).alias("row"), F.first("n_shingles").alias("n_shingles"),
                    F.first("sketch").alias("sketch"), F.first("n_bytes").alias("n_bytes")))
    led = cut_lineage(led.join(classes, "words"))
    blocks = led.groupBy("leader").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES), F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    dealt = led.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("words"), "blocks").cast("int"))
    met = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return (met.join(texts, (met["row.text_digest"] == texts["text_digest"])
                     & met["row.doc_id"].eqNullSafe(texts["doc_id"]))
            .select("leader", "low", "high", "block", "words", "n_shingles", "sketch", "text")
            .groupBy("leader", "low", "high").applyInPandas(_compare_blocks, "a binary, b binary"))


def text_digest(text: str = "text") -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(f"`{text}`"), F.lit(""))))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_digest, n_shingles, component_id, first_digest) for every row of ``docs``.

    ``component_id`` is the smallest document id of the row's group, and ``first_digest``
    that of a text with this id: it tells rows apart that repeat an id.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_digest"),
                         F.octet_length(text).cast("long").alias("n_bytes"), F.col(text).alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    hashed = cut_lineage(narrow.mapInPandas(
        _fingerprints, f"doc_id {id_type}, text_digest binary, n_bytes long, words binary, n_shingles long, "
                       "bands array<long>, sketch array<long>"))

    groups = connected_components(_links(hashed, narrow))
    grouped = (hashed.select("doc_id", "text_digest", "words", "n_shingles")
               .join(groups.withColumnRenamed("node", "words"), "words", "left")
               .withColumn("component", F.coalesce("component", "words")))
    least = (grouped.where(F.col("n_shingles") > 0).groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_digest")).alias("first")))
    linked = F.col("n_shingles") > 0
    return (grouped.join(least, "component", "left")
            .select("doc_id", "text_digest", "n_shingles",
                    F.when(linked, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(linked, F.col("first.text_digest")).otherwise(F.col("text_digest")).alias("first_digest")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies: that with the smallest id.

    Documents without words are all kept.
    """
    groups = near_duplicate_groups(docs, doc_id, text)
    first = (groups.where((F.col("n_shingles") == 0) | F.col("doc_id").eqNullSafe(F.col("component_id"))
                          & (F.col("text_digest") == F.col("first_digest")))
             .select(F.col("doc_id").alias("_id"), F.col("text_digest").alias("_digest"), "n_shingles").distinct())
    kept = (docs.withColumn("_text", text_digest(text))
            .join(first, (F.col("_text") == F.col("_digest")) & F.col(f"`{doc_id}`").eqNullSafe(F.col("_id"))))
    # Rows that repeat both the id and the text are one document, too.
    again = Window.partitionBy("_text", f"`{doc_id}`").orderBy(F.lit(0))
    return (kept.withColumn("_copy", F.when(F.col("n_shingles") > 0, F.row_number().over(again)).otherwise(1))
            .where(F.col("_copy") == 1).select([f"`{c}`" for c in docs.columns]))
