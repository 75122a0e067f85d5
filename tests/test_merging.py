"""Merged documents: groups by chains of pairs, first values by id, and all films kept once."""

from __future__ import annotations

from docfold.operators.documents import canonical_documents
from docfold.operators.merging import duplicate_groups, merge_duplicate_films
from docfold.sources.catalog import Catalog


def test_long_chains_are_one_group(spark):
    pairs = [(f"{i:03}", f"{i + 1:03}") for i in range(10, 60)] + [("900", "800"), ("800", "700")]
    found = dict(map(tuple, duplicate_groups(spark.createDataFrame(pairs, "film_a string, film_b string")).collect()))
    assert found == {f"{i:03}": "010" for i in range(10, 61)} | dict.fromkeys(("700", "800", "900"), "700")


def test_merged_films_share_one_document(spark, odd_dir):
    cat = Catalog(spark, odd_dir)
    before = {r["id"]: r.asDict() for r in canonical_documents(cat).collect()}
    ids = sorted(i for i in before if i)
    chain = ids[5:9]
    pairs = spark.createDataFrame(list(zip(chain, chain[1:])), "film_a string, film_b string")
    after = {r["id"]: r.asDict() for r in merge_duplicate_films(cat, pairs).collect()}
    merged = after.pop(chain[0])
    assert merged["merged_ids"] == chain[1:] and set(after) == set(before) - set(chain)
    assert all(doc == before[i] | {"merged_ids": []} for i, doc in after.items())
    for field in ("title", "rating", "description"):
        assert merged[field] == next((before[i][field] for i in chain if before[i][field] is not None), None)
    for field in ("genre", "director", "actors_names", "writers_names", "actors", "writers"):
        assert merged[field] == sorted({v for i in chain for v in before[i][field]})
