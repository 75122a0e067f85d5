"""Property tests: canonical documents of random small catalogues against a plain-Python fold."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docfold.operators import documents as D
from docfold.sources.catalog import TABLE_SCHEMAS, Catalog

T0 = dt.datetime(2021, 1, 1)
FILM_IDS = [f"f{i}" for i in range(6)]
PERSON_IDS = [f"p{i}" for i in range(6)]
GENRE_IDS = [f"g{i}" for i in range(4)]
# Made-up names; repeats make namesakes, None makes null names.
NAMES = ["Ann Lee", "Bob Ray", "ann lee", None, "Zoë", "Ann Lee "]
ROLES = ["actor", "writer", "director", "Actor", "producer", None]


class FrameCatalog(Catalog):
    """A catalogue backed by in-memory DataFrames."""

    def __init__(self, spark, frames):
        super().__init__(spark, "")
        self._cache.update(frames)


catalogues = st.fixed_dictionaries({
    "films": st.lists(st.sampled_from(FILM_IDS), unique=True, max_size=5),
    "people": st.lists(st.tuples(st.sampled_from(PERSON_IDS), st.sampled_from(NAMES)),
                       unique_by=lambda p: p[0], max_size=5),
    "genres": st.lists(st.tuples(st.sampled_from(GENRE_IDS), st.sampled_from(["Drama", "Drama ", None, "Action"])),
                       unique_by=lambda g: g[0], max_size=4),
    "person_links": st.lists(st.tuples(st.sampled_from(FILM_IDS), st.sampled_from(PERSON_IDS),
                                       st.sampled_from(ROLES)), max_size=14),
    "genre_links": st.lists(st.tuples(st.sampled_from(FILM_IDS), st.sampled_from(GENRE_IDS)), max_size=8),
})


def frames(spark, c):
    return {
        "film_work": spark.createDataFrame([(f, f"Title {f}", None, None, 1.0, "movie", T0, T0) for f in c["films"]],
                                           TABLE_SCHEMAS["film_work"]),
        "person": spark.createDataFrame([(p, n, T0, T0) for p, n in c["people"]], TABLE_SCHEMAS["person"]),
        "genre": spark.createDataFrame([(g, n, None, T0, T0) for g, n in c["genres"]], TABLE_SCHEMAS["genre"]),
        "person_film_work": spark.createDataFrame(
            [(f"l{i}", f, p, r, T0) for i, (f, p, r) in enumerate(c["person_links"])],
            TABLE_SCHEMAS["person_film_work"]),
        "genre_film_work": spark.createDataFrame(
            [(f"k{i}", f, g, T0) for i, (f, g) in enumerate(c["genre_links"])], TABLE_SCHEMAS["genre_film_work"]),
    }


def expected_documents(c):
    people, genres = dict(c["people"]), dict(c["genres"])
    out = {}
    for f in c["films"]:
        links = [(p, r) for fl, p, r in c["person_links"] if fl == f and p in people]

        def names(role):
            return sorted({people[p] for p, r in links if r == role and people[p] is not None})

        def pairs(role):
            return sorted({(p, people[p]) for p, r in links if r == role})

        out[f] = {"actors": pairs("actor"), "writers": pairs("writer"), "actors_names": names("actor"),
                  "writers_names": names("writer"), "director": names("director"),
                  "genre": sorted({genres[g] for fl, g in c["genre_links"]
                                   if fl == f and g in genres and genres[g] is not None})}
    return out


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(c=catalogues)
def test_canonical_documents_match_python_fold(spark, c):
    cat = FrameCatalog(spark, frames(spark, c))
    got = {}
    for r in D.canonical_documents(cat).collect():
        got[r["id"]] = {"actors": [(p["id"], p["name"]) for p in r["actors"]],
                        "writers": [(p["id"], p["name"]) for p in r["writers"]],
                        "actors_names": r["actors_names"], "writers_names": r["writers_names"],
                        "director": r["director"], "genre": r["genre"]}
    assert got == expected_documents(c)


@settings(max_examples=6, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(c=catalogues, subset=st.lists(st.sampled_from(FILM_IDS + ["nope"]), max_size=4))
def test_refresh_of_subset_equals_rows_of_rebuild(spark, c, subset):
    cat = FrameCatalog(spark, frames(spark, c))
    ids = spark.createDataFrame([(i,) for i in subset], "id string")
    part = {r["id"]: r for r in D.canonical_documents(cat, ids).collect()}
    full = {r["id"]: r for r in D.canonical_documents(cat).collect()}
    assert set(part) == set(subset) & set(full)
    assert all(part[i] == full[i] for i in part)
