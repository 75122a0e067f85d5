"""Approximate statistics within their error bounds; genre suggestions on held-out films."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docfold.operators import stats as S
from docfold.operators.documents import canonical_documents, genre_links
from docfold.sources.catalog import Catalog


def test_people_per_genre_within_5_percent(spark, sf001):
    cat = Catalog(spark, sf001)
    exact = {r["genre"]: r["n"] for r in
             genre_links(cat, keep_dangling=False).where(F.col("name").isNotNull())
             .join(cat.person_film_work.where(F.col("person_id").isNotNull()),
                   F.col("film_id") == F.col("film_work_id"))
             .groupBy(F.col("name").alias("genre")).agg(F.count_distinct("person_id").alias("n")).collect()}
    est = {r["genre"]: r["people_estimate"] for r in S.approx_distinct_people_per_genre(cat).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_counts_films_exactly_and_people_within_5_percent(spark, data_root, folder):
    cat = Catalog(spark, str(data_root / folder))
    people = {r["id"] for r in cat.person.collect()}
    genres = {r["id"]: r["genre"] for r in canonical_documents(cat).collect()}
    crews: dict = {}
    for r in cat.person_film_work.where(F.col("role").isin("actor", "writer", "director")).collect():
        if r["person_id"] in people:
            crews.setdefault(r["film_work_id"], {}).setdefault(r["role"], set()).add(r["person_id"])
    films, linked = Counter(), defaultdict(set)
    for film, rating in {r["id"]: r["rating"] for r in cat.film_work.collect()}.items():
        crew = crews.get(film, {})
        band = None if rating is None or not math.isfinite(rating) else math.floor(rating)
        for genre in [(False, None), *((True, g) for g in genres[film] or [None])]:
            for role in [(False, None), *((True, r) for r in crew or [None])]:
                for rated in [(False, None), (True, band)]:
                    key = (genre, role, rated)
                    films[key] += 1
                    linked[key] |= crew.get(role[1], set()) if role[0] else set().union(*crew.values())
    found = {((r.by_genre, r.genre), (r.by_role, r.role), (r.by_rating, r.rating_band)): r
             for r in S.catalogue_cube(cat).collect()}
    assert {key: r.films for key, r in found.items()} == films
    assert all(abs(r.people_estimate - len(linked[key])) <= 0.05 * len(linked[key]) for key, r in found.items())


def test_rating_quantiles_rank_error(spark, sf001):
    cat = Catalog(spark, sf001)
    pairs = (genre_links(cat, keep_dangling=False).where(F.col("name").isNotNull())
             .select("film_id", F.col("name").alias("genre")).distinct()
             .join(cat.film_work.where(F.col("rating").isNotNull()).select(F.col("id").alias("film_id"), "rating"),
                   "film_id"))
    values: dict = {}
    for r in pairs.collect():
        values.setdefault(r["genre"], []).append(r["rating"])
    for r in S.approx_rating_quantiles(cat).collect():
        vals = sorted(values[r["genre"]])
        n = len(vals)
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_genre_suggestions_target_films_without_genre(spark, sf001):
    cat = Catalog(spark, sf001)
    out = S.genre_from_description(cat)
    without = {r["id"] for r in cat.film_work.join(
        cat.genre_film_work.select(F.col("film_work_id").alias("id")), "id", "left_anti").collect()}
    rows = out.collect()
    assert rows and {r["film_id"] for r in rows} <= without
    # Every scored genre comes back, ranked from 1 without gaps; a limit is the caller's.
    ranks = {}
    for r in rows:
        ranks.setdefault(r["film_id"], []).append(r["rank"])
    assert all(sorted(found) == list(range(1, len(found) + 1)) for found in ranks.values())
    assert max(map(len, ranks.values())) > 3
