"""Change detection and propagation on the hand-made catalogue."""

from __future__ import annotations

import datetime as dt

import pytest

from docfold.operators import changes as C
from docfold.sources.catalog import TABLE_SCHEMAS, Catalog
from tests.fixtures import T0, T1, write_catalog


def affected(spark, tmp_path, updated):
    cat = Catalog(spark, write_catalog(spark, str(tmp_path), updated={k: T1 for k in updated}))
    marks = C.read_marks(cat.sync_cursors)
    return cat, marks, sorted(r["id"] for r in C.affected_films(cat, marks).collect())


@pytest.mark.parametrize("updated, expected", [
    ([], []),                      # equal to the mark: not changed (strict comparison)
    (["p2"], ["f1", "f3"]),
    (["p5"], []),                  # linked to nothing
    (["g2"], ["f1", "f2"]),
    (["p2", "g2", "f4"], ["f1", "f2", "f3", "f4"]),
])
def test_affected_films(spark, tmp_path, updated, expected):
    assert affected(spark, tmp_path, updated)[2] == expected


def test_person_cursor_moves_without_affected_films(spark, tmp_path):
    cat, _, films = affected(spark, tmp_path, ["p5"])
    assert films == []
    marks = {r["source"]: r for r in C.advance_cursors(cat, cat.sync_cursors).collect()}
    assert marks["person"]["high_water"] == T1 and marks["person"]["changed_rows"] == 1
    assert marks["genre"]["high_water"] == T0 and marks["genre"]["changed_rows"] == 0


def test_missing_marks_admit_every_row(spark, tmp_path):
    cat = Catalog(spark, write_catalog(spark, str(tmp_path), cursors=[]))
    marks = C.read_marks(cat.sync_cursors)
    assert marks == {"person": None, "genre": None, "film_work": None}
    assert C.changed_since(cat, marks).count() == 6 + 6 + 3
    adv = {r["source"]: r for r in C.advance_cursors(cat, cat.sync_cursors).collect()}
    assert adv["film_work"]["old_mark"] is None and adv["film_work"]["high_water"] == T0


def test_paging_covers_every_changed_row_once(spark, sf001):
    cat = Catalog(spark, sf001)
    marks = {"person": None, "genre": None, "film_work": None}
    scan = C.paged_change_scan(cat, marks, page_size=7).collect()
    changed = C.changed_since(cat, marks, ("person", "genre")).collect()
    assert sorted((r["source"], r["id"]) for r in scan) == sorted((r["source"], r["id"]) for r in changed)
    for source in ("person", "genre"):
        rows = sorted((r for r in scan if r["source"] == source), key=lambda r: (r["page"], r["rank"]))
        keys = [(r["updated_at"], r["id"]) for r in rows]
        assert keys == sorted(keys)
        assert [(r["page"], r["rank"]) for r in rows] == [(i // 7 + 1, i % 7 + 1) for i in range(len(rows))]


def test_first_page_is_prefix_of_scan(spark, sf001):
    cat = Catalog(spark, sf001)
    marks = {"person": None, "genre": None, "film_work": None}
    page = {(r["source"], r["id"]): r["rank"] for r in C.changed_page(cat, marks, n=100).collect()}
    scan = {(r["source"], r["id"]): r["rank"] for r in C.paged_change_scan(cat, marks).collect() if r["page"] == 1}
    assert page == scan


def test_changes_seen_only_through_links(spark, tmp_path):
    """New links of unchanged films are reported, unless a changed person already leads to the film."""
    folder = write_catalog(spark, str(tmp_path), updated={"p4": T1})
    cat = Catalog(spark, folder)
    new = {"person_film_work": [("n1", "f3", "p5", "actor", T1), ("n2", "f3", "p5", "writer", T1), ("n4", "f1", "p5", "actor", T1)],
           "genre_film_work": [("n3", "f2", "g1", T1)]}
    for name, rows in new.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")
    marks = C.read_marks(cat.sync_cursors)
    assert {tuple(r) for r in C.link_only_changes(cat, marks).collect()} == {("f3", 2), ("f2", 1)}
