"""Approximate catalogue statistics and genre suggestions, built for large scale.

* Distinct people per genre: one HyperLogLog sketch of person ids per film,
  unioned per genre.  Each film's sketch is replicated only to its own few
  genres, so the person-by-genre product per film is never materialized.
* Catalogue cube: each film is folded to one row with a sketch of its people per
  role, and stands once in every group it belongs to.  Films are then plain counts,
  exact without a distinct, and all groupings come from one pass.
* Rating quantiles per genre: Greenwald-Khanna digests (``percentile_approx``)
  merged map-side, so a genre on a third of all films is no single large task.
* Genre suggestions: a multinomial naive Bayes model over description terms,
  trained and applied with joins and aggregations keyed by term and genre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.operators.analysis import analyze_fields
from docfold.operators.documents import ROLES, build_documents, genre_links, person_links
from docfold.session import cut_lineage
from docfold.sources.catalog import Catalog

HLL_LG_K = 14            # sketch size 2^14 registers: about 0.8% relative standard error
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def _named_genre_films(cat: Catalog) -> DataFrame:
    return (genre_links(cat, keep_dangling=False).where(F.col("name").isNotNull())
            .select("film_id", F.col("name").alias("genre")).distinct())


def approx_distinct_people_per_genre(cat: Catalog, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct linked people (any role) per genre name."""
    sketches = (cat.person_film_work.where(F.col("person_id").isNotNull())
                .groupBy(F.col("film_work_id").alias("film_id"))
                .agg(F.hll_sketch_agg("person_id", lg_k).alias("sk")))
    per_genre = (_named_genre_films(cat).join(sketches, "film_id", "inner")
                 .groupBy("genre").agg(F.hll_union_agg("sk").alias("sk")))
    return per_genre.select("genre", F.hll_sketch_estimate("sk").cast("double").alias("people_estimate"))


def catalogue_cube(cat: Catalog, lg_k: int = HLL_LG_K) -> DataFrame:
    """Films and estimated people for every combination of genre, role and rating band, totals included.

    ``by_genre``, ``by_role`` and ``by_rating`` say what a row is split by.  A film without a
    genre, role or finite rating counts under null in that split.
    """
    def split(name: str, values: Column, total: Column) -> Column:
        """All groups of one dimension that a film is in: the total, and each of its values."""
        return F.inline(F.concat(F.array(F.struct(F.lit(False).alias(f"by_{name}"), total.alias(name))),
                                 F.transform(values, lambda v: F.struct(F.lit(True).alias(f"by_{name}"), v.alias(name)))))

    def or_null(values: Column, kind: str) -> Column:
        return F.when(F.size(values) > 0, values).otherwise(F.array(F.lit(None).cast(kind)))

    crew = (person_links(cat, keep_dangling=False).groupBy(F.col("film_id").alias("id"))
            .agg(F.hll_sketch_agg("pid", lg_k).alias("people"), F.collect_set("role").alias("roles"),
                 *[F.hll_sketch_agg(F.when(F.col("role") == role, F.col("pid")), lg_k).alias(role) for role in ROLES]))
    credited = "struct<role:string,people:binary>"
    by_role = F.filter(F.array(*[F.when(F.array_contains("roles", role), F.struct(F.lit(role).alias("role"), F.col(role).alias("people")))
                                 for role in ROLES]), lambda r: r.isNotNull())
    rating = F.col("rating")
    band = F.when(~F.isnan(rating) & (F.abs(rating) < float("inf")), F.floor(rating))
    films = (build_documents(cat, people=False).select("id", "genre", band.alias("band")).join(crew, "id", "left")
             .select("genre", "band", by_role.alias("credits"), F.struct(F.lit(None).cast("string").alias("role"), "people").alias("crew")))
    groups = (films.select("band", "credits", "crew", split("genre", or_null(F.col("genre"), "string"), F.lit(None).cast("string")))
              .select("band", "by_genre", "genre", split("role", or_null(F.col("credits"), credited), F.col("crew")))
              .select("by_genre", "genre", "by_role", "role", split("rating", F.array("band"), F.lit(None).cast("long"))))
    return (groups.groupBy("by_genre", "by_role", "by_rating", "genre", F.col("role.role").alias("role"),
                           F.col("rating").alias("rating_band"))
            .agg(F.count(F.lit(1)).alias("films"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("role.people")), F.lit(0)).cast("double").alias("people_estimate")))


def approx_rating_quantiles(cat: Catalog, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of ratings per genre."""
    rated = cat.film_work.where(F.col("rating").isNotNull()).select(F.col("id").alias("film_id"), "rating")
    pairs = _named_genre_films(cat).join(rated, "film_id", "inner")
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("genre", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def description_terms(cat: Catalog, films: DataFrame | None = None) -> DataFrame:
    """``film_id, term, n``: analyzed description terms per film with counts."""
    src = cat.film_work if films is None else cat.film_work.join(films.select("id"), "id", "left_semi")
    docs = src.select("id", F.lit(None).cast("string").alias("title"), "description",
                      F.array().cast("array<string>").alias("director"),
                      F.array().cast("array<string>").alias("actors_names"),
                      F.array().cast("array<string>").alias("writers_names"),
                      F.array().cast("array<struct<id:string,name:string>>").alias("actors"),
                      F.array().cast("array<struct<id:string,name:string>>").alias("writers"))
    terms = analyze_fields(docs)
    return terms.groupBy("film_id", "term").agg(F.count(F.lit(1)).alias("n"))


def train_genre_model(labels: DataFrame, terms: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes statistics from labelled films.

    ``labels``: ``film_id, genre``; ``terms``: ``film_id, term, n``.  Returns
    (``genre, term, weight``) with ``weight = log(1 + count / alpha)`` and
    (``genre, log_prior, log_norm``) with ``log_norm = log(N_genre + alpha V)``.
    """
    genre_terms = (labels.join(terms, "film_id", "inner")
                   .groupBy("genre", "term").agg(F.sum("n").alias("c")))
    # Two scalars (vocabulary size and labelled film count), read as single numbers.
    vocab = terms.select("term").distinct().count()
    films = labels.select("film_id").distinct().count()
    genre_stats = (labels.groupBy("genre").agg(F.count(F.lit(1)).alias("docs"))
                   .join(genre_terms.groupBy("genre").agg(F.sum("c").alias("total")), "genre", "left"))
    priors = genre_stats.select(
        "genre", F.log(F.col("docs") / F.lit(max(films, 1))).alias("log_prior"),
        F.log(F.coalesce("total", F.lit(0)) + F.lit(alpha * vocab)).alias("log_norm"))
    weights = genre_terms.select("genre", "term", F.log1p(F.col("c") / F.lit(alpha)).alias("weight"))
    return weights, priors


def score_genres(weights: DataFrame, priors: DataFrame, terms: DataFrame, top_k: int | None = None) -> DataFrame:
    """Genres per film ranked by naive Bayes log-probability: all, or the first ``top_k``.

    Only genres that share at least one term with the film are scored.
    """
    length = terms.groupBy("film_id").agg(F.sum("n").alias("length"))
    evidence = (terms.join(weights, "term", "inner")
                .groupBy("film_id", "genre").agg(F.sum(F.col("n") * F.col("weight")).alias("evidence")))
    scored = (evidence.join(length, "film_id").join(priors, "genre")
              .select("film_id", "genre",
                      (F.col("log_prior") - F.col("length") * F.col("log_norm") + F.col("evidence")).alias("score")))
    w = Window.partitionBy("film_id").orderBy(F.col("score").desc(), F.col("genre").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if top_k is None else ranked.where(F.col("rank") <= top_k)


def genre_from_description(cat: Catalog, top_k: int | None = None) -> DataFrame:
    """Suggested genres for films without genre links, learned from described films with genres."""
    labels = _named_genre_films(cat).join(cat.film_work.select(F.col("id").alias("film_id")), "film_id", "left_semi")
    unlabeled = cat.film_work.select("id").join(
        cat.genre_film_work.select(F.col("film_work_id").alias("id")), "id", "left_anti")
    # Training and scoring read the analyzed terms four times; analyze the descriptions once.
    terms = cut_lineage(description_terms(cat))
    weights, priors = train_genre_model(labels, terms)
    target = terms.join(unlabeled.select(F.col("id").alias("film_id")), "film_id", "left_semi")
    return score_genres(weights, priors, target, top_k)
