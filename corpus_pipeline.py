"""The corpus pipeline: from raw documents to shuffled training shards.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the tables; its result is written and read again before the next stage.

Documents may have any further columns, of any name; they go through unchanged, apart from ``shard``
and ``slot``, which the last stage sets.  Null texts count as empty.  Texts without words are
no copies of each other.  Of rows that repeat a text, one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import decontamination, mixing, near_duplicates, quality, sharding
from docfold.llm.queries import source_weights
from docfold.llm.words import word_count
from docfold.session import run_dir

SHARDS = 8


def _apply(docs: DataFrame, columns: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` over the named columns, with all others packed away, so that no name clashes with its own."""
    named = [c for c in columns if c in docs.columns]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in named]
    kept = stage(docs.select(*named, F.struct(*others, F.lit(0).alias("_packed")).alias("_others")))
    return kept.select(*[F.col(c) if c in named else F.col(f"_others.`{c}`") for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, weighted by their accuracy, find more likely good than bad; short ones too."""
    def good(texts: DataFrame) -> DataFrame:
        # The statistics are read twice, to count all votes and to judge; written down, they are computed once.
        path = run_dir(spark, "text-statistics")
        quality.text_statistics(texts).write.parquet(path)
        return quality.judge_quality(spark.read.parquet(path)).where(quality.likely_good())

    return _apply(docs, ["text"], good)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return _apply(docs, ["doc_id", "text"], near_duplicates.drop_near_duplicates)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: up to three times, or not at all."""
    def taken(texts: DataFrame) -> DataFrame:
        mixed = mixing.mix_sources(texts, word_count("text"), source_weights(texts))
        return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))

    return _apply(docs, ["text", "source"], taken)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in random order, with the shard and the place in it where each belongs."""
    return sharding.shard_rows(docs, SHARDS)


STAGES = [("quality rules", keep_good_texts), ("near duplicates", keep_one_of_near_duplicates),
          ("benchmark decontamination", drop_benchmark_leaks), ("source mixing", mix_sources), ("sharding", shard)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table below ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage={number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
