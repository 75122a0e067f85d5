"""Repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from docfold.llm import repeated_passages
from docfold.llm.suffix_array import suffix_array


def _expected(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if windows[d[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum())
        rows.append((bytes(b for b, g in zip(d, gone) if not g), int(gone.sum()), spans))
    return rows


def _texts() -> list[str | None]:
    rng = random.Random(5)
    make = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passage, edge, short = make(400), make(190), make(150)
    texts = [make(rng.randrange(900)) + passage[rng.randrange(150):rng.randrange(250, 400)] + make(rng.randrange(300))
             for _ in range(40)]
    texts += [make(50) + edge + make(60) for _ in range(20)] + [short + make(100) for _ in range(20)]
    return [*texts, texts[0], texts[0], None, "", "short", "short", "a" * 199, "b" * 200, "c" * 201, "xy" * 300,
            passage + make(10) + passage, make(5000)]


@pytest.mark.parametrize("group", [repeated_passages.GROUP_BYTES, 1200])
def test_repeated_passages_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group)
    monkeypatch.setattr(repeated_passages, "BLOCK_WINDOWS", 700)
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 3000)
    texts = _texts()
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "n int, text string, spans string")
    found = {r.n: (bytes(r.kept), r.n_removed, len(r.spans))
             for r in repeated_passages.remove_repeated_passages(rows).collect()}
    assert [found[i] for i in range(len(texts))] == _expected(texts, repeated_passages.LENGTH)


def test_empty_table_and_null_ids(spark):
    rows = spark.createDataFrame([(None, "q" * 150 + "r" * 150), (None, "q" * 150 + "r" * 150)], "doc_id int, text string")
    assert {r.n_removed for r in repeated_passages.remove_repeated_passages(rows).collect()} == {300}
    assert repeated_passages.remove_repeated_passages(rows.limit(0)).count() == 0


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(1)
    for size in range(60):
        symbols = rng.integers(0, 1 + size % 4, size)
        assert suffix_array(symbols).tolist() == sorted(range(size), key=lambda i: symbols[i:].tolist())
