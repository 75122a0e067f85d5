"""Search documents in which films that were entered more than once are one.

Only films of a duplicate group get new ids; their rows and links are then folded by
the ordinary document build, so a film without duplicates keeps its usual document.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.documents import canonical_documents
from docfold.session import cut_lineage
from docfold.sources.catalog import Catalog


def duplicate_groups(pairs: DataFrame) -> DataFrame:
    """(id, merged_into): the smallest id that each film of ``pairs`` (film_a, film_b) is connected with.

    In each round a film takes the smallest id that its neighbours know, and then what that
    one knows, so long chains take few rounds.
    """
    ways = cut_lineage(pairs.select(F.col("film_a").alias("id"), F.col("film_b").alias("other"))
                       .unionByName(pairs.select(F.col("film_b").alias("id"), F.col("film_a").alias("other"))))
    known = cut_lineage(ways.groupBy("id").agg(F.least("id", F.min("other")).alias("merged_into")))
    while True:
        heard = (ways.join(known.select(F.col("id").alias("other"), "merged_into"), "other")
                 .groupBy("id").agg(F.min("merged_into").alias("heard")))
        nearer = known.join(heard, "id").select("id", F.col("merged_into").alias("before"), F.least("merged_into", "heard").alias("via"))
        found = cut_lineage(nearer.join(known.select(F.col("id").alias("via"), "merged_into"), "via")
                            .select("id", "before", F.least("via", "merged_into").alias("merged_into")))
        known = found.select("id", "merged_into")
        if found.where(F.col("before") != F.col("merged_into")).isEmpty():
            return known


def merge_duplicate_films(cat: Catalog, pairs: DataFrame) -> DataFrame:
    """One document for each group of films connected by ``pairs``, with ``merged_ids``, the ids that it stands for besides its own.

    Title, rating and description are each the first that is not null, by ascending film id.
    """
    groups = duplicate_groups(pairs)

    def merged(rows: DataFrame, key: str) -> DataFrame:
        return (rows.join(groups.withColumnRenamed("id", key), key, "left")
                .withColumn(key, F.coalesce("merged_into", key)).drop("merged_into"))

    alone = cat.film_work.join(groups, "id", "left_anti").select("id", "title", "rating", "description")
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in ("title", "rating", "description")]
    together = (cat.film_work.join(groups, "id").groupBy("merged_into").agg(*first).withColumnRenamed("merged_into", "id"))
    docs = canonical_documents(SimpleNamespace(
        film_work=alone.unionByName(together), person=cat.person, genre=cat.genre,
        person_film_work=merged(cat.person_film_work, "film_work_id"), genre_film_work=merged(cat.genre_film_work, "film_work_id")))
    away = (groups.where(F.col("id") != F.col("merged_into")).groupBy(F.col("merged_into").alias("id"))
            .agg(F.array_sort(F.collect_set("id")).alias("merged_ids")))
    return (docs.join(away, "id", "left")
            .withColumn("merged_ids", F.coalesce("merged_ids", F.array().cast("array<string>"))))
