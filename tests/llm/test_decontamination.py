"""Benchmark leaks against a comparison of every window with every item."""

from __future__ import annotations

import random
import time
from collections import Counter

from docfold.llm.decontamination import Benchmark, find_leaks, without_leaks


def shingles(words: list[str]) -> Counter:
    width = min(5, len(words))
    return Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def brute_force(text: str | None, items: list) -> dict[int, float]:
    """Item to the similarity of its most similar window, where that is 0.75 or more."""
    words, best = (text or "").lower().split(), {}
    for item_id, item in items:
        wanted = (item or "").lower().split()
        if not wanted or len(words) < min(5, len(wanted)):
            continue
        size, target = min(len(words), len(wanted)), shingles(wanted)
        for start in range(len(words) - size + 1):
            found = shingles(words[start:start + size])
            similarity = (found & target).total() / (found | target).total()
            if similarity >= 0.75:
                best[item_id] = max(best.get(item_id, 0), similarity)
    return best


def made_up(seed: int) -> tuple[list, list]:
    """Items of 1 to 60 words, some much alike, and texts with altered passages of them."""
    rnd = random.Random(seed)
    items = [(i, " ".join(rnd.choices("abcdefghij", k=rnd.choice([1, 3, 5, 9, 30, 30, 60])))) for i in range(40)]
    items += [(100 + i, text.upper() + " z") for i, text in items[:20]] + [(200, None), (201, " \n"), (202, items[3][1])]
    texts = [None, "", "a", "a b c d"]
    for _ in range(60):
        words = []
        for _, item in rnd.choices(items[:60], k=3):
            words += item.split() + rnd.choices("klmno", k=rnd.randrange(9))
            for _ in range(rnd.randrange(4)):
                words[rnd.randrange(len(words))] = "odd"
        texts.append(" ".join(words))
    return items, texts


def test_leaks_equal_brute_force(spark):
    items, texts = made_up(4)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)] + [(0, None, "mine")], "id int, text string, start string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {(i, item): round(s, 9) for i, text in enumerate(texts) for item, s in brute_force(text, items).items()}
    assert {(r.id, r.item_id): round(r.similarity, 9) for r in find_leaks(docs, benchmark).collect()} == expected
    clean = set(range(len(texts))) - {i for i, _ in expected}
    assert len(expected) > 100 and {r.id for r in without_leaks(docs, benchmark).collect()} == clean
    assert find_leaks(docs.limit(0), benchmark).count() == 0 and find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_long_text_full_of_passages():
    rnd = random.Random(7)
    items = [(i, " ".join(f"w{rnd.randrange(5000)}" for _ in range(20 + i % 40))) for i in range(200)]
    text = " ".join(f"{item} filler" for _, item in rnd.choices(items, k=15_000))
    began = time.monotonic()
    found = Benchmark(items).leaks(text)
    assert len(found) == 200 and all(similarity == 1 for *_, similarity in found)
    assert time.monotonic() - began < 30
