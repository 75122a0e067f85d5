"""The pipeline keeps callers' columns, the mix its limits, and the archive exact records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import corpus_pipeline
from docfold.llm import mixing, warc

CLASHING = ["quality", "n_words", "n_shingles", "size", "copy", "copies", "target", "source_size", "text_digest", "item_id", "n_chars"]


def test_columns_of_any_name_go_through_the_pipeline(spark, tmp_path):
    # Made-up texts: distinct ones, a near copy, repeated rows, nulls, an empty one and a benchmark passage.
    words = [f"w{i % 89}x{i // 89}" for i in range(9000)]
    texts = [" ".join(words[i * 80:i * 80 + 80]) for i in range(100)]
    texts += [texts[0], texts[0], texts[1] + " more", None, "", "passage " + " ".join(f"item{i}" for i in range(40))]
    rows = [(None if i == 50 else i, text, ["a", "b", None][i % 3]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.coalesce("text", F.lit("null"))) for c in CLASHING})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(40)))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r[c] == c + ("null" if r.text is None else r.text) for r in found for c in CLASHING)
    ids = {r.doc_id for r in found}
    assert not ids & {100, 101, 102, 105} and len(ids & set(range(100))) > 60 and found[0].asDict().keys() >= {"shard", "slot"}

    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.read.parquet(str(tmp_path / "benchmark.parquet")).write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_no_document_is_taken_more_than_three_times(spark):
    rows = spark.range(400).select("id", F.when(F.col("id") < 20, "small").when(F.col("id") < 30, F.lit(None)).otherwise("large").alias("source"),
                                   F.when(F.col("id") % 10 > 0, F.col("id") % 7 + 1).alias("length"), F.lit("mine").alias("target"))
    weights = spark.createDataFrame([("small", 5), (None, 1), ("large", 1)], "source string, weight int")
    mixed = mixing.mix_sources(rows, F.col("length"), weights)
    found = mixed.collect()
    assert len(found) == 400 and max(r.copies for r in found) == 3 == {r.copies for r in found if r.source == "small"}.pop()
    for source in ("small", None, "large"):
        taken = [(r.size * r.copies, r.target) for r in found if r.source == source]
        assert abs(sum(t for t, _ in taken) - taken[0][1]) <= 4
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(rows.repartition(5), F.col("length"), weights).collect()))


def test_records_have_utc_dates_and_exact_bytes(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pages = spark.createDataFrame([(1, "http://a/\tx y", "<p>é</p>"), (2, None, "<p>é</p>")], "page_id long, url string, html string")
        warc.write_archive(pages, str(tmp_path / "a"))
        records = {r.page_id: bytes(r.record).decode() for r in warc.warc_records(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    head, http, body = records[2].split("\r\n\r\n", 2)
    fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    assert body == "<p>é</p>\r\n\r\n" and int(fields["Content-Length"]) == len((http + "\r\n\r\n<p>é</p>").encode())
    written = dt.datetime.fromisoformat(fields["WARC-Date"])
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(minutes=5)
    assert "WARC-Target-URI: http://a/%09x%20y\r\n" in records[1] and "WARC-Type: revisit" in records[1]
    assert "WARC-Target-URI" not in fields and records[1].endswith("\r\n\r\n\r\n\r\n")
