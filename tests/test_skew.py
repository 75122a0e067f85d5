"""A person linked to a third of all films: the document build splits that hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from docfold.operators import documents as D
from docfold.sources.catalog import TABLE_SCHEMAS, Catalog

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


class FrameCatalog(Catalog):
    def __init__(self, spark, frames):
        super().__init__(spark, "")
        self._cache.update(frames)


def test_hot_person_is_split_across_tasks(spark):
    # Made-up catalogue: 300k links, one person ("hot") on every third of them.
    n, films = 300_000, 20_000
    ts = F.lit(None).cast("timestamp_ntz")
    links = spark.range(n).select(
        F.concat(F.lit("l"), F.col("id")).alias("id"),
        F.concat(F.lit("f"), (F.col("id") % films).cast("string")).alias("film_work_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
         .otherwise(F.concat(F.lit("p"), (F.col("id") % films).cast("string"))).alias("person_id"),
        F.lit("actor").alias("role"), ts.alias("created_at"))
    people = spark.range(films).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("id"),
                                       F.lit("Someone").alias("full_name"), ts.alias("created_at"),
                                       ts.alias("updated_at"))
    people = people.unionByName(spark.createDataFrame([("hot", "Placeholder", None, None)], TABLE_SCHEMAS["person"]))
    film_rows = spark.range(films).select(
        F.concat(F.lit("f"), F.col("id").cast("string")).alias("id"), F.lit("t").alias("title"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("date").alias("creation_date"),
        F.lit(1.0).alias("rating"), F.lit("movie").alias("type"), ts.alias("created_at"), ts.alias("updated_at"))
    cat = FrameCatalog(spark, {
        "film_work": film_rows, "person": people, "person_film_work": links,
        "genre": spark.createDataFrame([], TABLE_SCHEMAS["genre"]),
        "genre_film_work": spark.createDataFrame([], TABLE_SCHEMAS["genre_film_work"])})
    previous = {k: spark.conf.get(k, None) for k in SMALL_PARTITIONS}
    try:
        for k, v in SMALL_PARTITIONS.items():
            spark.conf.set(k, v)
        docs = D.canonical_documents(cat)
        rows = docs.collect()
        plan = docs._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == films
    assert sum(1 for r in rows if any(p["id"] == "hot" for p in r["actors"])) == len(
        {i % films for i in range(0, n, 3)})
    assert "SortMergeJoin(skew=true)" in plan
