"""Remove passages that stand more than once in a corpus, to the byte.

A byte goes if some string of ``length`` bytes that covers it also starts anywhere else,
in another document or in the same one.  Such strings are found in a suffix array, as
neighbours with equal prefixes.  Most of a corpus never repeats, and most of what does is
copied as a whole, so only the rest is sorted:

1. Every window of ``length`` bytes has an anchor, the run of GRAM bytes in it with the
   least hash.  Equal windows have equal anchors.  Neighbouring windows that share one
   anchor are a segment.  Segments whose anchor occurs once in the corpus cannot repeat.
2. Segments that are equal as a whole repeat as a whole.
3. What is left are segments with the anchor of a different one, as at the ends of a
   copied passage.  Their text, once for all equal ones, is dealt out by anchor; each task
   builds suffix arrays by difference cover (``suffix_array``) and compares neighbours.

An anchor whose different segments may exceed GROUP_BYTES would be too much for one
task.  Its windows are counted one by one instead, by a digest of 128 bits.

Texts are known by a digest, so ids may be null or repeat.  Null texts count as empty;
texts shorter than ``length`` stay as they are.  Other columns pass through, but for
those that have the name of a new one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.llm.shingles import mix
from docfold.llm.suffix_array import repeated_windows
from docfold.session import run_dir

LENGTH = 200
GRAM = 64
GROUP_BYTES = 1_000_000
SORTED_BYTES = 1_000_000  # text for one suffix array, and at most one group more
BLOCK_WINDOWS = 1_000_000  # of a long text that are looked at together
FRAME_ROWS = 200_000
SEGMENT = "anchor long, content long, text_a long, text_b long, first long, windows int"
RESULT = "kept binary, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>"
TEXT_KEY = ["text_a", "text_b"]


def _gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes (a power of two) at each position."""
    value, factor, done = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while done < width:
        value = value[:-done] * np.uint64(factor) + value[done:]
        factor, done = factor * factor % 2**64, 2 * done
    return mix(value)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:done - width], values[width - done:]) if done < width else values


def segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hashes, first windows, numbers of windows) of the segments of a text."""
    hashes = _gram_hashes(np.frombuffer(data, np.uint8), GRAM)
    # The low bits hold the position: of equal hashes the leftmost counts.
    low = np.uint64(2**21 - 1)
    least = _sliding_min((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return hashes[(least[first] & low).astype(np.int64)], first, np.diff(np.append(first, len(least)))


def _frames(parts: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pd.DataFrame]:
    """The columns of many small parts, put together into few frames."""
    waiting, rows = [], 0
    for part in parts:
        waiting.append(part)
        rows += len(part[0])
        if rows >= FRAME_ROWS:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*waiting)))))
            waiting, rows = [], 0
    if waiting:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*waiting)))))


def _all_segments(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for a, b, data in zip(batch["text_a"], batch["text_b"], batch["data"]):
                for start in range(0, len(data) - length + 1, BLOCK_WINDOWS):
                    block = data[start:start + BLOCK_WINDOWS + length - 1]
                    anchors, first, windows = segments(block, length)
                    content = [xxhash.xxh3_64_intdigest(block[i:i + n + length - 1])
                               for i, n in zip(first.tolist(), windows.tolist())]
                    yield (anchors.view(np.int64), np.array(content, np.uint64).view(np.int64),
                           np.full(len(first), a), np.full(len(first), b), first + start, windows)
    names = ["anchor", "content", *TEXT_KEY, "first", "windows"]
    return texts.mapInPandas(lambda batches: _frames(cut(batches), names), SEGMENT)


def _sort_segments(length: int):
    """Runs of repeated windows among segments that come sorted by anchor."""
    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["data"].str.len().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        starts = np.ones(sizes.sum(), bool)
        for end in (offsets + sizes).tolist():
            starts[end - length + 1:end] = False
        found = repeated_windows(np.frombuffer(b"".join(rows["data"]), np.uint8), starts, length)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        row = np.searchsorted(offsets, begin, "right") - 1
        return pd.DataFrame({"text_a": rows["text_a"].to_numpy()[row], "text_b": rows["text_b"].to_numpy()[row],
                             "first": rows["first"].to_numpy()[row] + begin - offsets[row], "windows": end - begin})

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = None
        for batch in batches:
            rows = batch if rows is None else pd.concat([rows, batch])
            anchors, sizes = rows["anchor"].to_numpy(), rows["data"].str.len().to_numpy()
            groups = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            part = (np.cumsum(sizes) - sizes)[groups] // SORTED_BYTES
            cuts = [0, *groups[1:][part[1:] != part[:-1]]]
            for start, end in pairwise(cuts):
                yield runs(rows[start:end])
            rows = rows[cuts[-1]:]  # its last group may go on in the next batch
        if rows is not None:
            yield runs(rows)
    return sort


def _count_windows(crowded: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows among segments of anchors that are too frequent for one task."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for a, b, first, data in zip(batch["text_a"], batch["text_b"], batch["first"], batch["data"]):
                n = len(data) - length + 1
                digest = b"".join(xxhash.xxh3_128_digest(data[i:i + length]) for i in range(n))
                yield (*np.frombuffer(digest, np.int64).reshape(-1, 2).T, np.full(n, a), np.full(n, b),
                       np.arange(first, first + n), np.ones(n, np.int32))

    key = ["digest_a", "digest_b"]
    windows = crowded.mapInPandas(lambda batches: _frames(digests(batches), [*key, *TEXT_KEY, "first", "windows"]),
                                  "digest_a long, digest_b long, text_a long, text_b long, first long, windows int")
    repeated = windows.groupBy(key).count().where("count > 1")
    return windows.join(repeated, key, "left_semi").drop(*key)


def _cut_out(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` segments with their bytes as ``data``, each once however many copies of its text there are."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(s["anchor"], s["content"], s["different"], a, b, s["first"],
                     data[s["first"]:s["first"] + s["windows"] + length - 1])
                    for a, b, data, found in zip(batch["text_a"], batch["text_b"], batch["data"], batch["wanted"])
                    for s in found]
            yield pd.DataFrame(rows, columns=["anchor", "content", "different", *TEXT_KEY, "first", "data"])

    by_text = wanted.groupBy(TEXT_KEY).agg(
        F.collect_list(F.struct("anchor", "content", "different", "first", "windows")).alias("wanted"))
    return (texts.join(by_text, TEXT_KEY)
            .mapInPandas(cut, "anchor long, content long, different long, text_a long, text_b long, first long, data binary")
            .dropDuplicates(["anchor", "content"]))


def _keyed(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b")]


def repeated_runs(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """(text_a, text_b, first, windows): runs of windows that also start elsewhere, by the digest of their text."""
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    spark, root = docs.sparkSession, run_dir(docs.sparkSession, "repeated-passages")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    value = F.col(f"`{text}`")
    texts = docs.where(F.octet_length(value) >= length).select(*_keyed(value), value.cast("binary").alias("data"))
    found = _all_segments(texts, length)
    # Written, so that the join reads plain shuffles, which adaptive execution can split at a hot anchor.
    frequent = written(found.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    found = written(found.join(frequent, "anchor", "left_semi"), "segments")

    place = F.min(F.struct(*TEXT_KEY, "first", "windows")).alias("place")
    contents = written(found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), place), "contents")
    whole = found.join(contents.where("copies > 1"), ["anchor", "content"], "left_semi")

    # Segments that have copies need no search, but those without may repeat parts of them.
    mixed = (contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.min("copies").alias("least"))
             .where("different > 1 and least = 1"))
    wanted = contents.join(mixed, "anchor").select("anchor", "content", "different", "place.*")
    pieces = written(_cut_out(texts, wanted, length), "pieces")
    run = "text_a long, text_b long, first long, windows int"
    fits = F.col("different") * 2 * length <= GROUP_BYTES  # a segment is shorter than two windows
    in_order = (pieces.where(fits).select("anchor", *TEXT_KEY, "first", "data")
                .repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_sort_segments(length), run))
    crowded = _count_windows(pieces.where(~fits), length)
    return whole.select(*TEXT_KEY, "first", "windows").unionByName(in_order).unionByName(crowded)


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` plus ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``spans`` (the bytes that go)."""
    @F.pandas_udf(RESULT)
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(texts, runs):
            spans = []
            for first, windows in sorted((r["first"], r["windows"]) for r in (found if found is not None else ())):
                end = first + windows + length - 1
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([first, end])
            edges = [0, *(edge for span in spans for edge in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(data), len(data) - len(kept), [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "spans"])

    runs = (repeated_runs(docs, text, length).groupBy(TEXT_KEY)
            .agg(F.collect_set(F.struct("first", "windows")).alias("runs")).alias("r"))
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    new = ["kept", "n_bytes", "n_removed", "spans"]
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in new]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), value.alias("value"), *_keyed(value))
    return (keyed.join(runs, TEXT_KEY, "left")
            .select(*others, cut(F.col("value").cast("binary"), "runs").alias("result"))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c not in new], "result.*"))
