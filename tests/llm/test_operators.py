"""Corpus operators on small made-up rows, odd ones included, against brute force and exact round trips."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docfold.llm import decontamination, line_dedup, mixing, near_duplicates, quality, sharding, surrogates, url_filter, warc

WORDS = [f"word{i}" for i in range(60)]
LONG = " ".join(WORDS)


@pytest.fixture(scope="module")
def docs(spark):
    near = " ".join([*WORDS[:-1], "other"])
    rows = [(0, LONG), (1, near), (2, LONG), (3, None), (4, ""), (4, "a b"), (None, "a b"), (6, "x\nshared line\ny")]
    return spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, slot string")


def test_shards_are_even_and_slots_gapless(spark, docs):
    rows = spark.range(1003).withColumn("shard", F.lit("old"))
    found = sharding.shard_rows(rows, 7, block_rows=50)
    sizes = found.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot"), F.max("slot"), F.count_distinct("slot")).collect()
    assert {r.n for r in sizes} == {143, 144} and all(r[2] == 0 and r[3] + 1 == r.n == r[4] for r in sizes)
    assert sorted(found.collect()) == sorted(sharding.shard_rows(rows.repartition(3), 7, block_rows=50).collect())
    assert sharding.shard_rows(docs, 3).count() == 8 and sharding.shard_rows(docs.limit(0), 3).count() == 0


def test_equal_rows_are_shuffled_and_spread(spark):
    rows = spark.range(2000).select(F.when(F.col("id") < 1000, F.col("id") % 500).otherwise(-1).alias("id"))
    found = sharding.shard_rows(rows, 4, block_rows=200).orderBy("shard", "slot").collect()
    assert sorted(r.id for r in found) == sorted([*range(500)] * 2 + [-1] * 1000)
    assert [tuple(r) for r in found] == [tuple(r) for r in sharding.shard_rows(rows.repartition(3), 4, block_rows=200)
                                         .orderBy("shard", "slot").collect()]
    pairs = [(a.id, b.id) for a, b in zip(found, found[1:]) if a.shard == b.shard]
    assert sum(a == b >= 0 for a, b in pairs) < 10  # about one of 500 pairs stays together by chance
    assert 400 < sum(a == b == -1 for a, b in pairs) < 600  # half of the rows are equal, so a quarter of neighbours
    assert all(200 < sum(r.id == -1 for r in found if r.shard == shard) < 300 for shard in range(4))


def test_hypergeometric_draws_have_the_right_mean_and_spread(spark):
    draw = sharding.hypergeometric(F.lit(40).cast("long"), F.lit(60).cast("long"), F.lit(30).cast("long"), F.col("id"))
    mean, variance = spark.range(4000).select(draw.alias("k")).agg(F.avg("k"), F.var_pop("k")).first()
    assert abs(mean - 12) < 0.2 and abs(variance - 30 * 0.4 * 0.6 * 70 / 99) < 0.5


def test_near_duplicates(docs):
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in groups if r.doc_id in (0, 1, 2, 3, 6)) == [(0, 0), (1, 0), (2, 0), (3, 3), (6, 6)]
    assert {r.component_id for r in groups if r.n_shingles == 1} >= {4}
    assert near_duplicates.drop_near_duplicates(docs).count() == 5


def test_leaks(spark, docs):
    items = spark.createDataFrame([(7, " ".join(WORDS[10:40]).upper()), (8, None), (9, "not there at all")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.start) for r in decontamination.find_leaks(docs, items).collect()) == [
        (0, 7, 10), (1, 7, 10), (2, 7, 10)]
    assert decontamination.without_leaks(docs, items).count() == 5


def test_statistics_count_repeated_windows_once(spark):
    texts = spark.createDataFrame([("a b c a b c x",), (None,), ("z\nz\n \nq",)], "text string")
    found = [tuple(r) for r in quality.text_statistics(texts).select("n_words", "n_repeat_words", "n_dup_lines").collect()]
    assert found == [(7, 6, 0), (0, 0, 0), (3, 0, 1)]


def test_verdicts_agree_with_labels(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    judged = quality.judge_quality(quality.text_statistics(texts).drop("text"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    good = dict(judged.join(labels, "doc_id").groupBy("label").agg(F.avg((F.col("quality") >= 0.5).cast("int"))).collect())
    assert good[1] > 0.97 and good[0] < 0.1


def test_pipeline_keeps_short_good_texts(spark):
    rows = [(i, " ".join(WORDS[i % 10:i % 10 + 20 + i % 2 * 30])) for i in range(40)] + [(99, "buy ### $$$ now *** " * 30)]
    kept = corpus_pipeline.keep_good_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40)]


def test_each_flaw_counts_though_another_is_more_frequent():
    # Votes of four rules; two of them see the frequent flaw, only the last sees the rare one.
    patterns = [((1, 1, 1, 1), 8500), ((-1, -1, 1, 1), 400), ((1, 1, 1, -1), 300), ((1, 0, 1, 1), 100)]
    good = quality.estimate_beliefs(patterns)
    assert good[0] > 0.9 and good[1] < 0.1 and good[2] < 0.1 and good[3] > 0.5


def test_surrogates_keep_format_and_identity(spark):
    # Made up for the test.
    text = "Mail ann.7@mail.example.com or +1 (555) 555-0100; Frau Anna Berg, 4000123412341234; ann.7@mail.example.com"
    rows = spark.createDataFrame([(text, 1), (None, 2), ("Clean text 4.0.", 3)], "text string, n_entities int")
    found = {r.text: r.n_entities for r in surrogates.replace_entities(rows, "k").collect()}
    new = next(t for t in found if t and t.startswith("Mail"))
    assert found[new] == 5 and found["Clean text 4.0."] == 0 and None in found
    assert not any(part in new for part in ("ann.7", "555-0100", "Berg", "4000123412341234"))
    assert new.split()[1] == new.split()[-1] and "Frau " in new


def test_url_filter_learns_from_all_urls(spark):
    # Hosts below bad.test are blocked; every third URL has no label, and those of free.test have none at all.
    rows = [(f"http://h{i % 50}.{('bad', 'good', 'free')[i % 3]}.test/{i}", i % 3, i // 3 % 3) for i in range(900)]
    urls = spark.createDataFrame(rows, "url string, kind int, part int").withColumns({
        "host": url_filter.url_host(F.col("url")), "path": url_filter.url_path(F.col("url")),
        "blocked": F.when((F.col("kind") < 2) & (F.col("part") > 0), (F.col("kind") == 0).cast("int"))})
    trained = url_filter.UrlFilter.train(urls, limit=100)
    stats = {r.suffix: r.stats for r in trained.statistics.collect()}
    assert abs(stats["free.test"].share - 1 / 3) < 1e-9 and stats["free.test"].blocked == 0.5
    assert stats["bad.test"].blocked == 201 / 202
    held_out = trained.judge(urls.where("kind < 2 and part = 0").drop("blocked")).collect()
    assert len(held_out) == 200 and sum(r.blocked == (r.kind == 0) for r in held_out) > 190


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/\r\nx", "same"), (2, None, "same"), (3, "http://b", None), (3, "http://b", None)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = sorted((r.page_id, bytes(r.payload), r.record_type, r.refers_to or 0) for r in warc.read_archive(spark, str(tmp_path / "a")).collect())
    assert found == [(1, b"same", "revisit", 2), (2, b"same", "response", 0), (3, b"", "response", 0), (3, b"", "revisit", 3)]


def test_shared_lines_go(spark):
    rows = spark.createDataFrame([(i, f"own {i}\n Menu \n\nend {i}", 5) for i in range(10)] + [(10, None, 5)], "id int, text string, n_lines int")
    found = {r.id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(rows).collect()}
    assert found[3] == ("own 3\n\nend 3", 4, 1) and found[10] == ("", 1, 0)
    assert hashlib.sha256(found[3][0].encode()).hexdigest()


def test_targets_stop_at_the_cap(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), (None, 90, 2), ("d", 0, 3)], "source string, source_size long, weight int")
    found = {r.source: r.target for r in mixing.fill_targets(sources).collect()}
    assert found == {"a": 30.0, "b": 800.0, None: 270.0, "d": 0.0}
