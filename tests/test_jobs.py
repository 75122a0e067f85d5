"""Sync jobs: loads, refreshes and their laws, overlapping writers, delivery to a search server."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from docfold.operators import changes as C
from docfold.operators import documents as D
from docfold.plans import jobs
from docfold.plans.film_index import FilmIndex, utc_time
from docfold.sources.catalog import Catalog
from tests.fixtures import T0, T1, FolderServer, write_catalog


def new_index(spark, tmp_path):
    return FilmIndex(spark, str(tmp_path / f"index-{uuid.uuid4().hex[:6]}"))


def batches(index):
    return index.table("documents").select("batch").distinct().count()


def rows(df):
    return sorted(df.select(*D.DOCUMENT_COLUMNS).collect())


def test_full_load_runs_once(spark, sf001, tmp_path):
    cat, index = Catalog(spark, sf001), new_index(spark, tmp_path)
    first = rows(jobs.full_index_load(cat, index))
    assert first == rows(D.full_documents(cat))
    assert rows(jobs.full_index_load(cat, index)) == first and batches(index) == 1
    marks = {r["source"]: r["high_water"] for r in index.cursors().collect()}
    assert marks["film_work"] == cat.film_work.agg(F.max("updated_at")).first()[0]


def test_resume_after_partial_load_equals_full_load(spark, sf001, tmp_path):
    cat, index = Catalog(spark, sf001), new_index(spark, tmp_path)
    # A load that stopped after writing some documents.
    index.write(D.full_documents(cat).where(F.col("id") < "8"), utc_time())
    assert not index.load_complete()
    written = jobs.resume_interrupted_load(cat, index)
    assert written.where(F.col("id") < "8").count() == 0 and index.load_complete()
    assert rows(index.current()) == rows(D.full_documents(cat))
    assert jobs.resume_interrupted_load(cat, index).count() == 0


def test_refresh_then_upsert_equals_rebuild(spark, tmp_path):
    cat = Catalog(spark, write_catalog(spark, str(tmp_path / "cat"), updated={"p2": T1, "g2": T1}))
    index = new_index(spark, tmp_path)
    index.write(D.incremental_documents(cat).where(F.col("id") != "f3"), utc_time())  # stale, without f3
    delta = jobs.incremental_refresh(cat, index, cat.sync_cursors)
    assert sorted(r["id"] for r in delta.collect()) == ["f1", "f2", "f3"]
    assert rows(index.current()) == rows(D.incremental_documents(cat))
    # Cursors moved to the data's newest timestamp, never back.
    marks = {r["source"]: r["high_water"] for r in index.cursors().collect()}
    assert marks["person"] == T1 and marks["genre"] == T1
    index.save_cursors(cat.sync_cursors)
    assert {r["high_water"] for r in index.cursors().where("source = 'person'").collect()} == {T1}
    # The next pass finds nothing.
    assert jobs.incremental_refresh(cat, index).count() == 0


def test_rerun_after_stop_before_cursor_save(spark, tmp_path):
    cat = Catalog(spark, write_catalog(spark, str(tmp_path / "cat"), updated={"p2": T1}))
    index, marks = new_index(spark, tmp_path), C.read_marks(cat.sync_cursors)
    # The documents were written but the cursors were never saved.
    index.write(D.incremental_documents(cat, C.affected_films(cat, marks).select("id")), utc_time())
    before = rows(index.current())
    jobs.incremental_refresh(cat, index, cat.sync_cursors)
    assert rows(index.current()) == before


def test_overlapping_writers_lose_nothing(spark, sf001, tmp_path):
    """Four writers at once, of which two write the same films; the later reading of the catalogue wins."""
    docs, index = D.canonical_documents(Catalog(spark, sf001)).select(*D.DOCUMENT_COLUMNS).cache(), new_index(spark, tmp_path)
    low, high = docs.where("id < '8'"), docs.where("id >= '8'")
    writes = [(low.withColumn("title", F.lit("newer")), T1), (low, T0), (high.where("id < 'c'"), T0), (high.where("id >= 'c'"), T1)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda write: index.write(*write), writes))
    current = {r["id"]: r["title"] for r in index.current().collect()}
    assert current == {r["id"]: "newer" if r["id"] < "8" else r["title"] for r in docs.collect()}


def test_the_strict_mapping_and_deletions(spark, tmp_path):
    cat, index = Catalog(spark, write_catalog(spark, str(tmp_path / "cat"))), new_index(spark, tmp_path)
    docs = D.canonical_documents(cat)
    index.write(docs, T0)
    broken = docs.where("id = 'f1'").withColumn("rating", F.lit(float("nan")))
    batch = index.write(broken, T1, deleted=docs.where("id = 'f2'"))
    assert [(r["id"], r["reason"]) for r in index.refused(batch).collect()] == [("f1", "bad_rating")]
    assert rows(index.current()) == rows(docs.where("id <> 'f2'"))
    copy = index.copy_to(str(tmp_path / "copy"))
    assert rows(copy.current()) == rows(index.current()) and batches(copy) == 1
    index.write(docs.where("id = 'f2'"), utc_time())
    assert rows(index.current()) == rows(docs)


def test_passes_see_films_added_meanwhile(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path / "cat"))
    cat, index = Catalog(spark, folder), new_index(spark, tmp_path)
    jobs.full_index_load(cat, index)
    jobs.incremental_refresh(cat, index)
    (spark.createDataFrame([("f7", "Added later", None, None, 5.0, "movie", T1, T1)], cat.film_work.schema)
     .write.mode("append").parquet(f"{folder}/film_work.parquet"))
    assert [r["id"] for r in jobs.incremental_refresh(cat, index).collect()] == ["f7"]


def test_look_back_finds_rows_committed_late(spark, tmp_path):
    """A film saved before the mark, in a transaction that was committed only after the last pass."""
    folder = write_catalog(spark, str(tmp_path / "cat"), updated={"f1": T1}, cursors=[])
    cat, index = Catalog(spark, folder), new_index(spark, tmp_path)
    jobs.incremental_refresh(cat, index)
    late = T1 - dt.timedelta(seconds=30)
    (spark.createDataFrame([("f7", "Committed late", None, None, 5.0, "movie", late, late)], cat.film_work.schema)
     .write.mode("append").parquet(f"{folder}/film_work.parquet"))
    assert jobs.incremental_refresh(cat, index).count() == 0
    assert "f7" in {r["id"] for r in jobs.incremental_refresh(cat, index, look_back=60).collect()}


def test_sync_survives_lost_connections_and_records_refusals(spark, tmp_path):
    cat = Catalog(spark, write_catalog(spark, str(tmp_path / "cat"), updated={"p1": T1, "f2": T1}))
    index, server = new_index(spark, tmp_path), FolderServer(tmp_path / "server", drops="f1 f2 f4", refuses=("f4",))
    sent = rows(jobs.search_server_sync(cat, index, server, cat.sync_cursors, look_back=0))
    assert [r["id"] for r in sent] == ["f1", "f2", "f4"]
    assert server.documents() == {r["id"]: r.asDict(recursive=True) for r in sent if r["id"] != "f4"}
    assert not server.create_index({})  # it was created by the sync, with the strict mapping
    outcomes = {r["film_id"]: (r["status"], r["last_error"]) for r in index.table("deliveries").collect()}
    assert outcomes == {"f1": ("accepted", None), "f2": ("accepted", None), "f4": ("rejected", "refused")}
    answers = index.table("answers")
    assert answers.where("status_code = 0").count() >= 1 and answers.where("status_code = 200").count() >= 1
    # A second pass over unchanged tables leaves the index as it is; a longer look-back finds no fewer films.
    everything = rows(jobs.search_server_sync(cat, index, server))
    assert everything == rows(D.canonical_documents(cat)) == rows(index.current())
    assert rows(jobs.search_server_sync(cat, index, server)) == everything == rows(index.current())


def test_cursors_move_only_after_delivery(spark, tmp_path):
    cat = Catalog(spark, write_catalog(spark, str(tmp_path / "cat"), updated={"f1": T1}))
    index, server = new_index(spark, tmp_path), FolderServer(tmp_path / "server")
    down = DownServer(tmp_path / "down")
    with pytest.raises(jobs.DeliveryError):
        jobs.incremental_refresh(cat, index, cat.sync_cursors, server=down)
    assert index.cursors().isEmpty()
    sent = jobs.incremental_refresh(cat, index, cat.sync_cursors, server=server)
    assert [r["id"] for r in sent.collect()] == ["f1"] and not index.cursors().isEmpty()
    with pytest.raises(jobs.DeliveryError):
        jobs.full_index_load(cat, index, down)
    assert not index.load_complete()
    jobs.resume_interrupted_load(cat, index, server=server)
    assert index.load_complete() and server.documents().keys() == {"f1", "f2", "f4", "f5", "f6"}


class DownServer(FolderServer):
    def __call__(self, body, ids, attempt=1):
        return 503, ""


def test_link_edits_reach_the_index_once(spark, tmp_path):
    """A removed link is in the feed alone; late and repeated changes count by their arrival."""
    feed = [(1, "person_film_work", "gone", "delete", "f3", T0, T1), (1, "person_film_work", "gone", "delete", "f3", T0, T1),
            (2, "genre_film_work", "x", "insert", "f2", T1, T0), (3, "genre_film_work", "x", "insert", None, None, T1),
            (4, "genre_film_work", "x", "insert", "no film", T1, T1)]
    folder = write_catalog(spark, str(tmp_path / "cat"), link_changes=feed)
    cat, index = Catalog(spark, folder), new_index(spark, tmp_path)
    index.write(D.canonical_documents(cat).withColumn("director", F.array(F.lit("removed since"))), T0)
    assert rows(jobs.link_edit_refresh(cat, index, cat.sync_cursors)) == rows(D.canonical_documents(cat).where("id = 'f3'"))
    assert index.current().where("id = 'f3' and size(director) = 0").count() == 1
    assert jobs.link_edit_refresh(cat, index, cat.sync_cursors).count() == 0
    late = [(5, "person_film_work", "y", "update", "f1", dt.datetime(2020, 1, 1), T1 + dt.timedelta(seconds=1))]
    spark.createDataFrame(late, cat.link_changes.schema).write.mode("append").parquet(f"{folder}/link_changes.parquet")
    assert [r["id"] for r in jobs.link_edit_refresh(cat, index, cat.sync_cursors).collect()] == ["f1"]
