"""Catalogue quality checks and reports: the defects the document build must tolerate.

Each report is one or two aggregations keyed by what it reports on.  Link
rows that point nowhere are found with anti-joins (a null reference never
matches, so it counts as missing).  Reports that group by a person are
partially aggregated before the shuffle, which keeps a person linked to a
large share of all films from becoming a single oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfold.functions.text import normal_form
from docfold.operators.documents import ROLES, genre_links
from docfold.session import cut_lineage
from docfold.sources.catalog import Catalog


def dangling_links(cat: Catalog) -> DataFrame:
    """Link rows pointing to a film, person or genre that does not exist."""
    checks = (("person_film_work", "film", "film_work_id", cat.film_work),
              ("person_film_work", "person", "person_id", cat.person),
              ("genre_film_work", "film", "film_work_id", cat.film_work),
              ("genre_film_work", "genre", "genre_id", cat.genre))
    parts = []
    for table, missing, column, target in checks:
        links = cat.table(table).select("id", column)
        orphans = links.join(target.select(F.col("id").alias("_tid")),
                             F.col(column) == F.col("_tid"), "left_anti")
        parts.append(orphans.select(F.lit(table).alias("link_table"), F.col("id").alias("link_id"),
                                    F.lit(missing).alias("missing"), F.col(column).alias("ref_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_links(cat: Catalog) -> DataFrame:
    """Links stored more than once under different row ids (nulls compare equal)."""
    p = (cat.person_film_work.groupBy("film_work_id", F.col("person_id").alias("other_id"), "role")
         .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("link_ids"))
         .select(F.lit("person_film_work").alias("link_table"), "film_work_id", "other_id", "role",
                 "copies", "link_ids"))
    g = (cat.genre_film_work.groupBy("film_work_id", F.col("genre_id").alias("other_id"))
         .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("link_ids"))
         .select(F.lit("genre_film_work").alias("link_table"), "film_work_id", "other_id",
                 F.lit(None).cast("string").alias("role"), "copies", "link_ids"))
    return p.unionByName(g).where(F.col("copies") >= 2)


def namesake_people(cat: Catalog) -> DataFrame:
    """Exact full names held by two or more person ids."""
    return (cat.person.where(F.col("full_name").isNotNull())
            .groupBy("full_name")
            .agg(F.count_distinct("id").alias("people"), F.array_sort(F.collect_set("id")).alias("person_ids"))
            .where(F.col("people") >= 2))


def name_variant_groups(cat: Catalog) -> DataFrame:
    """Names equal after NFKC, case folding and whitespace collapsing, but stored differently."""
    named = cat.person.where(F.col("full_name").isNotNull()).select(
        "id", "full_name", normal_form(F.col("full_name")).alias("normal_name"))
    return (named.groupBy("normal_name")
            .agg(F.array_sort(F.collect_set("full_name")).alias("variants"),
                 F.count_distinct("id").alias("people"))
            .where(F.size("variants") >= 2))


def films_without_genre(cat: Catalog) -> DataFrame:
    """Films with no genre link at all (a link to a missing genre still counts)."""
    return (cat.film_work.select("id", "title")
            .join(cat.genre_film_work.select(F.col("film_work_id").alias("id")), "id", "left_anti"))


def films_without_people(cat: Catalog) -> DataFrame:
    """Films with no actor, writer or director link to an existing person, with their link count."""
    people = cat.person.select(F.col("id").alias("_pid"))
    links = cat.person_film_work.select("film_work_id", "person_id", "role")
    flagged = links.join(people, links.person_id == people._pid, "left").select(
        "film_work_id", (F.col("role").isin(*ROLES) & F.col("_pid").isNotNull()).alias("credited"))
    per_film = flagged.groupBy(F.col("film_work_id").alias("id")).agg(
        F.count(F.lit(1)).alias("links"), F.bool_or("credited").alias("credited"))
    return (cat.film_work.select("id", "title").join(per_film, "id", "left")
            .where(~F.coalesce(F.col("credited"), F.lit(False)))
            .select("id", "title", F.coalesce("links", F.lit(0)).cast("long").alias("links")))


def role_value_counts(cat: Catalog) -> DataFrame:
    """Every stored role value (null is one group) with link and film counts."""
    return (cat.person_film_work.groupBy("role")
            .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("film_work_id").alias("films"))
            .select("role", "links", "films",
                    F.coalesce(F.col("role").isin(*ROLES), F.lit(False)).alias("used")))


def people_without_films(cat: Catalog) -> DataFrame:
    """People that no link row references."""
    return (cat.person.select("id", "full_name")
            .join(cat.person_film_work.select(F.col("person_id").alias("id")), "id", "left_anti"))


def top_linked_people(cat: Catalog, k: int = 20) -> DataFrame:
    """The ``k`` people linked to the most distinct films (ties by person id)."""
    counts = (cat.person_film_work.where(F.col("person_id").isNotNull())
              .groupBy("person_id").agg(F.count_distinct("film_work_id").alias("films")))
    top = counts.orderBy(F.col("films").desc(), F.col("person_id").asc()).limit(k)
    names = cat.person.select(F.col("id").alias("_pid"), "full_name")
    ranked = top.join(names, top.person_id == names._pid, "left")
    w = Window.orderBy(F.col("films").desc(), F.col("person_id").asc())  # over k rows
    return ranked.select("person_id", "full_name", "films", F.row_number().over(w).cast("int").alias("rank"))


def title_keyword_collisions(cat: Catalog) -> DataFrame:
    """Exact titles held by two or more films."""
    return (cat.film_work.where(F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.count_distinct("id").alias("films"), F.array_sort(F.collect_set("id")).alias("film_ids"))
            .where(F.col("films") >= 2))


def person_filmography(cat: Catalog) -> DataFrame:
    """Films per person and document role, for links whose person and film exist."""
    links = (cat.person_film_work.where(F.col("role").isin(*ROLES))
             .select("person_id", "role", "film_work_id")
             .join(cat.film_work.select(F.col("id").alias("film_work_id")), "film_work_id", "left_semi"))
    people = cat.person.select(F.col("id").alias("person_id"), "full_name")
    per = (links.groupBy("person_id", "role")
           .agg(F.count_distinct("film_work_id").alias("films"),
                F.array_sort(F.collect_set("film_work_id")).alias("film_ids")))
    return per.join(people, "person_id", "inner").select("person_id", "role", "full_name", "films", "film_ids")


def genre_facet_counts(cat: Catalog) -> DataFrame:
    """Documents per genre value.

    Equal to counting the genre arrays of the canonical documents, computed
    straight from the links: distinct (film, name) pairs of existing films
    and named, existing genres.
    """
    pairs = (genre_links(cat, keep_dangling=False).where(F.col("name").isNotNull())
             .join(cat.film_work.select(F.col("id").alias("film_id")), "film_id", "left_semi"))
    return pairs.groupBy(F.col("name").alias("genre")).agg(F.count_distinct("film_id").alias("documents"))


def probable_duplicate_films(cat: Catalog, min_shared: int = 2) -> DataFrame:
    """Film pairs with equal normalized titles sharing at least ``min_shared`` people.

    Candidate pairs come from films that share a title and a person.  A
    person credited on a large share of the films with one title (a
    placeholder credit, say) would make that candidate group quadratic, so
    candidates use prefix filtering: each film offers all but its
    ``min_shared - 1`` most common people (by frequency within the title).
    Any pair sharing ``min_shared`` people shares one offered person, so the
    candidates are complete; they are then verified by an exact count.
    """
    titled = cut_lineage(cat.film_work.where(F.col("title").isNotNull())
                         .select(F.col("id").alias("film_id"), normal_form(F.col("title")).alias("norm")).distinct())
    repeated = titled.groupBy("norm").agg(F.count(F.lit(1)).alias("_films")).where(F.col("_films") > 1)
    credits = cat.person_film_work.where(F.col("person_id").isNotNull()).select(
        F.col("film_work_id").alias("film_id"), "person_id")
    # Few titles repeat, so few links are left for the steps below.
    tp = cut_lineage(credits.join(titled.join(repeated, "norm", "left_semi"), "film_id").distinct())
    freq = tp.groupBy("norm", "person_id").agg(F.count(F.lit(1)).alias("_freq"))
    ranked = tp.join(freq, ["norm", "person_id"], "inner")
    w = Window.partitionBy("film_id").orderBy(F.col("_freq").desc(), F.col("person_id").desc())
    offered = (ranked.withColumn("_r", F.row_number().over(w))
               .where(F.col("_r") >= min_shared).select("norm", "person_id", "film_id"))
    a, b = offered.alias("a"), offered.alias("b")
    candidates = (a.join(b, (F.col("a.norm") == F.col("b.norm")) & (F.col("a.person_id") == F.col("b.person_id"))
                         & (F.col("a.film_id") < F.col("b.film_id")), "inner")
                  .select(F.col("a.film_id").alias("film_a"), F.col("b.film_id").alias("film_b")).distinct())
    pa = tp.select(F.col("film_id").alias("film_a"), "person_id")
    pb = tp.select(F.col("film_id").alias("film_b"), "person_id")
    shared = (candidates.join(pa, "film_a", "inner").join(pb, ["film_b", "person_id"], "inner")
              .groupBy("film_a", "film_b").agg(F.count_distinct("person_id").alias("shared_people")))
    return shared.where(F.col("shared_people") >= min_shared)


def _counts(df: DataFrame, **checks) -> DataFrame:
    """One global aggregation emitting one (check, count) row per named expression."""
    agg = df.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(k) for k, e in checks.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).alias("count"))
                                  for k in checks]))
    return agg.select(stacked.alias("c")).select("c.check", "c.count")


def _sum_flag(cond) -> F.Column:
    return F.sum(cond.cast("long"))


def source_integrity_check(cat: Catalog) -> DataFrame:
    """Counts of each catalogue defect, one row per check."""
    films = cat.film_work.select(F.col("id").alias("_fid"))
    people = cat.person.select(F.col("id").alias("_pid"))
    genres = cat.genre.select(F.col("id").alias("_gid"))
    pfw = cat.person_film_work
    gfw = cat.genre_film_work

    p_checked = (pfw.join(people, pfw.person_id == people._pid, "left")
                 .join(films, pfw.film_work_id == films._fid, "left"))
    g_checked = (gfw.join(genres, gfw.genre_id == genres._gid, "left")
                 .join(films, gfw.film_work_id == films._fid, "left"))
    film_links = (pfw.select(F.col("film_work_id").alias("id"), F.lit(False).alias("genre_link"))
                  .unionByName(gfw.select(F.col("film_work_id").alias("id"), F.lit(True).alias("genre_link")))
                  .groupBy("id").agg(F.bool_or("genre_link").alias("has_genre"),
                                     F.bool_or(~F.col("genre_link")).alias("has_people")))
    film_checked = cat.film_work.select("id").join(film_links, "id", "left")
    entity_ts = None
    for name in ("film_work", "person", "genre"):
        t = cat.table(name).select("updated_at")
        entity_ts = t if entity_ts is None else entity_ts.unionByName(t)

    parts = [
        _counts(p_checked.select("_pid", "_fid", "role"),
                dangling_person_link=_sum_flag(F.col("_pid").isNull()),
                dangling_film_link=_sum_flag(F.col("_fid").isNull()),
                unknown_role=_sum_flag(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)))),
        _counts(g_checked.select("_gid", "_fid"),
                dangling_film_link=_sum_flag(F.col("_fid").isNull()),
                dangling_genre_link=_sum_flag(F.col("_gid").isNull())),
        _counts(pfw.groupBy("film_work_id", "person_id", "role").count(),
                repeated_person_link=F.sum(F.col("count") - 1)),
        _counts(gfw.groupBy("film_work_id", "genre_id").count(),
                repeated_genre_link=F.sum(F.col("count") - 1)),
        _counts(film_checked,
                film_without_genre=_sum_flag(~F.coalesce(F.col("has_genre"), F.lit(False))),
                film_without_people=_sum_flag(~F.coalesce(F.col("has_people"), F.lit(False)))),
        _counts(entity_ts, null_updated_at=_sum_flag(F.col("updated_at").isNull())),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("check").agg(F.sum("count").cast("long").alias("count"))
