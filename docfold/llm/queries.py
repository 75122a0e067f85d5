"""Ready-made corpus queries: each applies one operator to its whole table, with production parameters.

Every function takes a session and the folder of the tables.  Texts come back as
digests and counts; the operators themselves return the texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import (decontamination, line_dedup, mixing, near_duplicates, quality, repeated_passages, sharding,
                         surrogates, url_filter, warc)
from docfold.llm.words import word_count
from docfold.operators.ordering import global_row_number
from docfold.session import cut_lineage, run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents shuffled uniformly into 8 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


# Hosts and paths to take or leave; URLs without a rule go to the trained filter.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL taken apart and allowed or blocked, by rule or by the filter trained on ruled URLs."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to; the one with the smallest id is kept."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document and benchmark item that leaks into it, with the passage and its similarity."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, _table(spark, folder, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that also stand elsewhere."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = "example key") -> DataFrame:
    """Documents with made-up data in place of personal data; pass a secret ``key`` for texts that leave the house."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, key).select("doc_id", "text", "n_entities")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is worth keeping.

    Documents of fewer than 50 words, or with half of their words in repeated windows, fail at once.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    measured = cut_lineage(quality.text_statistics(docs).drop("text"))
    return quality.judge_quality(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails_outright().alias("base_failed"), quality.worth_keeping().alias("kept"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to a content-addressed web archive and read back from it."""
    root = run_dir(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), root)
    return warc.read_archive(spark, root).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten documents or more have."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): 1, 2, 3 and again from 1, over the sources in code point order, null last."""
    sources = docs.select("source").distinct().withColumn("missing", F.col("source").isNull())
    ranked = global_row_number(sources, [], ["missing", "source"])
    return ranked.select("source", ((F.col("row_number") - 1) % 3 + 1).alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weight takes from each document, at most three epochs of any."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, word_count("text"), source_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
