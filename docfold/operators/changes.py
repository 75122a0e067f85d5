"""Change detection and propagation: which rows changed, which films they touch.

A poll compares each entity table's ``updated_at`` with the saved
high-water mark of its source.  The marks are read once per run as bounded
metadata (one value per polled source), so every comparison becomes a
literal predicate that Parquet (or JDBC) evaluates at the scan, and the
upper bound of a run is fixed even though the plan is lazy.

Changed people and genres are mapped to films with semi-joins through the
link tables; the id sets never leave the executors.  A change to a popular
genre or to a person linked to a large share of films simply produces a
large semi-join result, which is handled like any other partitioned data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.operators.ordering import global_row_number
from docfold.sources.catalog import Catalog

# Entity tables that are polled for changes; the source name is the table name.
POLLED_SOURCES = ("person", "genre", "film_work")

Marks = dict  # source name -> high-water mark as 'yyyy-MM-dd HH:mm:ss[.ffffff]' text, or None


def read_marks(cursors: DataFrame, sources: tuple[str, ...] = POLLED_SOURCES, look_back: int = 0) -> Marks:
    """The saved high-water mark of each polled source (None when missing or null).

    The cursor table holds one row per source, so this collects at most
    ``len(sources)`` values.  ``look_back`` seconds are taken off each mark.
    """
    mark = F.col("high_water") - F.make_dt_interval(secs=F.lit(look_back))
    rows = (cursors.where(F.col("source").isin(*sources))
            .select("source", mark.cast("string").alias("mark"))
            .collect())
    marks = {s: None for s in sources}
    for row in rows:
        marks[row["source"]] = row["mark"]
    return marks


def mark_literal(mark: str | None) -> Column:
    return F.lit(mark).cast("timestamp_ntz")


def changed_condition(mark: str | None, column: str = "updated_at") -> Column:
    """Strictly newer than the mark; a null timestamp never counts, a null mark admits all."""
    cond = F.col(column).isNotNull()
    if mark is not None:
        cond = cond & (F.col(column) > mark_literal(mark))
    return cond


def changed_rows(cat: Catalog, source: str, marks: Marks) -> DataFrame:
    """``id, updated_at`` of the rows of ``source`` saved after its mark."""
    return (cat.table(source).where(changed_condition(marks.get(source)))
            .select("id", "updated_at"))


def changed_since(cat: Catalog, marks: Marks, sources: tuple[str, ...] = POLLED_SOURCES) -> DataFrame:
    """Every changed entity row: ``source, id, updated_at``."""
    parts = [changed_rows(cat, s, marks).select(F.lit(s).alias("source"), "id", "updated_at")
             for s in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_page(cat: Catalog, marks: Marks, n: int = 100,
                 sources: tuple[str, ...] = ("person", "genre")) -> DataFrame:
    """The oldest ``n`` changed rows per source, ordered by ``(updated_at, id)``.

    Ordering on the pair means rows sharing a timestamp are never skipped by
    the next page.  Each source is a top-k (partial top-k per partition,
    then a merge of at most ``n`` rows per partition).
    """
    parts = []
    for s in sources:
        top = changed_rows(cat, s, marks).orderBy("updated_at", "id").limit(n)
        w = Window.orderBy("updated_at", "id")  # over at most n rows
        parts.append(top.select(F.lit(s).alias("source"), "id", "updated_at",
                                F.row_number().over(w).cast("int").alias("rank")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def paged_change_scan(cat: Catalog, marks: Marks, page_size: int = 100,
                      sources: tuple[str, ...] = ("person", "genre")) -> DataFrame:
    """All changed rows, numbered into pages that each start after the previous page's last key.

    Paging on the unique key ``(updated_at, id)`` is the same as numbering
    the rows in that order, so every row gets ``page`` and ``rank`` from its
    global row number, computed with a range-partitioned sort (no single-task
    window).
    """
    changed = changed_since(cat, marks, sources)
    numbered = global_row_number(changed, ["source"], ["updated_at", "id"], "rn")
    return numbered.select(
        "source", "id", "updated_at",
        (F.floor((F.col("rn") - 1) / page_size) + 1).cast("int").alias("page"),
        (((F.col("rn") - 1) % page_size) + 1).cast("int").alias("rank"))


def _films_linked_to(cat: Catalog, link_table: str, link_column: str, changed_ids: DataFrame) -> DataFrame:
    links = cat.table(link_table).select("film_work_id", link_column)
    hit = links.join(changed_ids.select(F.col("id").alias("_cid")),
                     F.col(link_column) == F.col("_cid"), "left_semi")
    return hit.select(F.col("film_work_id").alias("id"))


def films_by_person(cat: Catalog, marks: Marks) -> DataFrame:
    """Films linked (any role) to a person changed after the person mark: ``id, updated_at``."""
    ids = _films_linked_to(cat, "person_film_work", "person_id", changed_rows(cat, "person", marks))
    return cat.film_work.select("id", "updated_at").join(ids, "id", "left_semi")


def films_by_genre(cat: Catalog, marks: Marks) -> DataFrame:
    """Films linked to a genre changed after the genre mark: ``id, updated_at``."""
    ids = _films_linked_to(cat, "genre_film_work", "genre_id", changed_rows(cat, "genre", marks))
    return cat.film_work.select("id", "updated_at").join(ids, "id", "left_semi")


def affected_films(cat: Catalog, marks: Marks) -> DataFrame:
    """The films to rebuild, each once, with how each was reached.

    Changed films come from a filtered scan (no shuffle).  Film ids reached
    through changed people and genres are folded by id, then kept only if
    the film exists, with an inner join whose small side (the reached ids)
    can be broadcast; the two small sets are merged by one aggregation on id.
    A pass therefore never shuffles the whole film table just to find a
    few affected films.
    """
    film_mark = marks.get("film_work")
    by_film = cat.film_work.where(changed_condition(film_mark)).select("id", F.lit(True).alias("by_film"))
    via_person = _films_linked_to(cat, "person_film_work", "person_id", changed_rows(cat, "person", marks))
    via_genre = _films_linked_to(cat, "genre_film_work", "genre_id", changed_rows(cat, "genre", marks))
    reached = (via_person.select("id", F.lit(True).alias("p"), F.lit(False).alias("g"))
               .unionByName(via_genre.select("id", F.lit(False).alias("p"), F.lit(True).alias("g")))
               .groupBy("id").agg(F.bool_or("p").alias("by_person"), F.bool_or("g").alias("by_genre")))
    reached = reached.join(cat.film_work.select("id"), "id", "inner")
    merged = (by_film.select("id", "by_film", F.lit(False).alias("by_person"), F.lit(False).alias("by_genre"))
              .unionByName(reached.select("id", F.lit(False).alias("by_film"), "by_person", "by_genre")))
    return merged.groupBy("id").agg(F.bool_or("by_film").alias("by_film"),
                                    F.bool_or("by_person").alias("by_person"),
                                    F.bool_or("by_genre").alias("by_genre"))


def films_in_set(cat: Catalog, ids: DataFrame) -> DataFrame:
    """Film rows whose id is in ``ids`` (exact match); an empty set gives no rows."""
    return (cat.film_work.select("id", "title", "description", "rating", "updated_at")
            .join(ids.select("id"), "id", "left_semi"))


def change_fanout(cat: Catalog, marks: Marks) -> DataFrame:
    """How many existing films each changed person or genre forces to be rebuilt."""
    film_ids = cat.film_work.select(F.col("id").alias("_fid"))
    parts = []
    for source, link_table, link_column in (("person", "person_film_work", "person_id"),
                                            ("genre", "genre_film_work", "genre_id")):
        changed = changed_rows(cat, source, marks).select("id")
        # Narrow the links to the changed ids first (a broadcastable semi-join), then keep
        # links to existing films with an inner join whose small side can be broadcast.
        links = (cat.table(link_table).select("film_work_id", link_column)
                 .join(changed.select(F.col("id").alias("_cid")),
                       F.col(link_column) == F.col("_cid"), "left_semi")
                 .join(film_ids, F.col("film_work_id") == F.col("_fid"), "inner"))
        counts = links.groupBy(F.col(link_column).alias("id")).agg(
            F.count_distinct("film_work_id").alias("films"))
        parts.append(changed.join(counts, "id", "left").select(
            F.lit(source).alias("source"), "id", F.coalesce("films", F.lit(0)).cast("long").alias("films")))
    return parts[0].unionByName(parts[1])


def link_only_changes(cat: Catalog, marks: Marks) -> DataFrame:
    """Films made stale only by new link rows, which entity polling cannot see.

    New links are link rows created after the film mark.  Films that changed
    themselves or are linked to a changed person are excluded, since the
    poll already rebuilds them.  Without a film mark nothing is reported.
    """
    mark = marks.get("film_work")
    if mark is None:
        return cat.spark.createDataFrame([], "id string, new_links bigint")
    new = (cat.person_film_work.select("film_work_id", "created_at")
           .unionByName(cat.genre_film_work.select("film_work_id", "created_at"))
           .where(F.col("created_at") > mark_literal(mark))
           .groupBy(F.col("film_work_id").alias("id")).agg(F.count(F.lit(1)).alias("new_links")))
    unchanged = cat.film_work.where(~changed_condition(mark)).select("id")
    via_person = _films_linked_to(cat, "person_film_work", "person_id",
                                  changed_rows(cat, "person", marks))
    # Inner join (not a semi-join) so the few films with new links can be the broadcast side.
    return (new.join(unchanged, "id", "inner")
            .join(via_person, "id", "left_anti")
            .select("id", F.col("new_links").cast("long").alias("new_links")))


def advance_cursors(cat: Catalog, cursors: DataFrame,
                    sources: tuple[str, ...] = POLLED_SOURCES) -> DataFrame:
    """The new high-water mark per source: never earlier than the old one.

    ``changed_rows`` counts rows newer than the old mark and ``high_water``
    is the greatest of the old mark and their ``updated_at``.  Derived from
    the data read, not the clock, so a change committed during the pass is
    not skipped.  Save the result only after the documents it covers are
    written.
    """
    marks = read_marks(cursors, sources)
    parts = []
    for s in sources:
        old = mark_literal(marks.get(s))
        stats = cat.table(s).where(changed_condition(marks.get(s))).agg(
            F.count(F.lit(1)).alias("changed_rows"), F.max("updated_at").alias("newest"))
        parts.append(stats.select(
            F.lit(s).alias("source"), old.alias("old_mark"),
            F.col("changed_rows").cast("long").alias("changed_rows"),
            F.coalesce(F.greatest(old, F.col("newest")), old).alias("high_water")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_backlog(cat: Catalog, marks: Marks, sources: tuple[str, ...] = POLLED_SOURCES) -> DataFrame:
    """Per polled source: rows waiting for the next poll, their oldest and newest save time.

    ``lag_seconds`` is how far the newest pending save is ahead of the saved
    mark (null when nothing is pending or there is no mark): how stale the
    index is at most for that source.  One small aggregation per source.
    """
    parts = []
    for s in sources:
        stats = changed_rows(cat, s, marks).agg(
            F.count(F.lit(1)).alias("pending_rows"), F.min("updated_at").alias("oldest_pending"),
            F.max("updated_at").alias("newest_pending"))
        mark = mark_literal(marks.get(s))
        lag = F.timestamp_diff("SECOND", mark, F.col("newest_pending"))
        parts.append(stats.select(F.lit(s).alias("source"), mark.alias("mark"),
                                  F.col("pending_rows").cast("long").alias("pending_rows"),
                                  "oldest_pending", "newest_pending", lag.cast("long").alias("lag_seconds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def films_with_changed_links(cat: Catalog, since: dt.datetime | None) -> tuple[DataFrame, dt.datetime | None]:
    """The films whose links changed in the feed after ``since`` (ever, if None), and when the last change arrived.

    The feed names each link's film, so removed links count too.
    """
    new = cat.link_changes if since is None else cat.link_changes.where(
        F.col("received_at") > F.lit(since).cast("timestamp_ntz"))
    read_to = new.agg(F.max("received_at")).first()[0]
    # Changes that arrive from here on are left to the next pass.
    new = new.where(F.col("received_at") <= F.lit(read_to).cast("timestamp_ntz"))
    films = new.select(F.col("film_work_id").alias("id")).distinct()
    return films.join(cat.film_work.select("id"), "id"), read_to
