"""Corpus operators against plain Python over all rows, on the odd tables and on random texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docfold.llm import line_dedup, near_duplicates, quality, url_filter
from docfold.llm.queries import URL_RULES

SPACE = " \t\n\v\f\r"


def words(text: str | None) -> list[str]:
    for space in SPACE[1:]:
        text = (text or "").replace(space, " ")
    return [word for word in text.split(" ") if word]


def lowered(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def random_texts(seed: int) -> list[str | None]:
    """Edited copies of a few texts, short and empty ones, odd spaces, and one very long text."""
    rnd = random.Random(seed)
    bases = [[f"w{rnd.randrange(400)}" for _ in range(rnd.choice([3, 8, 40, 150]))] for _ in range(25)]
    texts: list[str | None] = [None, "", " \t\n", "\u00a0", "a b", "A B", "É é"]
    for _ in range(250):
        copy = list(rnd.choice(bases))
        for _ in range(rnd.choice([0, 0, 1, 1, 2, 4])):
            copy[rnd.randrange(len(copy))] = rnd.choice(["X", "\u2003", "new\nline"])
        texts.append(rnd.choice([" ", "\n", "\t"]).join(copy))
    return [*texts, "long text " * 100_000]


@pytest.fixture(scope="module", params=["odd", "random"])
def rows(request, spark, odd_dir) -> list[tuple[int, str | None]]:
    if request.param == "random":
        return list(enumerate(random_texts(11)))
    return [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = []
    for _, text in rows:
        found = words(lowered(text or ""))
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(rows)))

    def top(x: int) -> int:
        while group[x] != x:
            x = group[x]
        return x

    holders = defaultdict(set)
    for i, shingles in enumerate(sets):
        for j, shared in Counter(j for s in shingles for j in holders[s]).items():
            if 100 * shared >= 75 * (len(shingles) + len(sets[j]) - shared):
                group[top(i)] = top(j)
        for s in shingles:
            holders[s].add(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), (True, 0)), (doc_id is None, doc_id or 0))
    expected = Counter((doc_id, len(sets[i]), doc_id if not sets[i] else None if least[top(i)][0] else least[top(i)][1])
                       for i, (doc_id, _) in enumerate(rows))
    found = near_duplicates.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected


def test_shared_lines_equal_a_count_over_all_documents(spark, docs, rows):
    def key(line: str) -> str:
        return lowered(line.strip(SPACE))

    numbered = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(rows)], "n long, text string").repartition(5)
    seen = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    found = {r.n: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(numbered).collect()}
    for n, (_, text) in enumerate(rows):
        lines = (text or "").split("\n")
        kept = [line for line in lines if seen[key(line)] < 10]
        assert found[n] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_text_statistics_equal_plain_counts(docs, rows):
    expected = Counter()
    for doc_id, text in rows:
        found = words(text)
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {i + j for i, window in enumerate(zip(found, found[1:], found[2:])) if windows[window] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected[doc_id, len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
                 len(lines) - len(set(lines)), len(repeated)] += 1
    measured = quality.text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, measured.collect())) == expected


def test_longest_url_rule_wins(spark):
    hosts = ["example.com", "WWW.Example.com", "a.b.net", "net", "xnet", "example.com.", "com", "", "www.example.comx"]
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "", "x://y://") for host in hosts
            for path in ("", "/", "/en/", "/en", "/es/x", "/fr/?q", "?/en/", "#/es/", "/EN/")] + [None]

    def split(url: str | None) -> tuple[str, str]:
        if url is None or "://" not in url:
            return "", ""
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        path = rest[end:]
        return lowered(rest[:end]), path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]

    frame = spark.createDataFrame([(u,) for u in urls], "url string").withColumns(
        {"host": url_filter.url_host(F.col("url")), "path": url_filter.url_path(F.col("url"))})
    for r in frame.withColumn("rule", url_filter.matching_rule(URL_RULES)).collect():
        host, path = split(r.url)
        assert (r.host, r.path) == (host, path)
        fitting = [(len(rule), rule) for _, rule in URL_RULES
                   if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        assert (r.rule and r.rule["rule"]) == (max(fitting)[1] if fitting else None), r.url
