"""Quality reports that plain SQL cannot state, against brute-force Python versions."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from itertools import combinations

from docfold.operators import quality as Q
from docfold.sources.catalog import Catalog


def normal(s: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_name_variant_groups_brute_force(spark, odd_dir):
    cat = Catalog(spark, odd_dir)
    groups = defaultdict(lambda: (set(), set()))
    for r in cat.person.collect():
        if r["full_name"] is not None:
            names, ids = groups[normal(r["full_name"])]
            names.add(r["full_name"])
            ids.add(r["id"])
    expected = {k: (sorted(v[0]), len(v[1])) for k, v in groups.items() if len(v[0]) >= 2}
    got = {r["normal_name"]: (r["variants"], r["people"]) for r in Q.name_variant_groups(cat).collect()}
    assert got == expected


def test_probable_duplicate_films_brute_force(spark, odd_dir):
    cat = Catalog(spark, odd_dir)
    titles = {r["id"]: normal(r["title"]) for r in cat.film_work.collect() if r["title"] is not None}
    people = defaultdict(set)
    for r in cat.person_film_work.collect():
        if r["person_id"] is not None and r["film_work_id"] is not None:
            people[r["film_work_id"]].add(r["person_id"])
    by_title = defaultdict(list)
    for fid, t in titles.items():
        by_title[t].append(fid)
    expected = {}
    for ids in by_title.values():
        for a, b in combinations(sorted(ids), 2):
            shared = len(people[a] & people[b])
            if shared >= 2:
                expected[(a, b)] = shared
    got = {(r["film_a"], r["film_b"]): r["shared_people"] for r in Q.probable_duplicate_films(cat).collect()}
    assert got == expected


def test_probable_duplicates_with_a_shared_placeholder(spark, tmp_path):
    """Many same-titled films share one placeholder credit; only pairs with a second shared person count."""
    from tests.fixtures import T0
    from docfold.sources.catalog import TABLE_SCHEMAS

    # Made-up films and credits for the test.
    films = [(f"f{i:02d}", "Same Title" if i % 2 else "SAME  title", None, None, 1.0, "movie", T0, T0)
             for i in range(40)]
    links = [(f"l{i}", f"f{i:02d}", "crowd", "actor", T0) for i in range(40)]
    links += [("x1", "f03", "pa", "actor", T0), ("x2", "f08", "pa", "writer", T0), ("x3", "f11", "pb", "actor", T0)]
    folder = str(tmp_path / "dup")
    spark.createDataFrame(films, TABLE_SCHEMAS["film_work"]).write.parquet(f"{folder}/film_work.parquet")
    spark.createDataFrame(links, TABLE_SCHEMAS["person_film_work"]).write.parquet(f"{folder}/person_film_work.parquet")
    pairs = Q.probable_duplicate_films(Catalog(spark, folder)).collect()
    got = {(r["film_a"], r["film_b"]): r["shared_people"] for r in pairs}
    assert got == {("f03", "f08"): 2}
