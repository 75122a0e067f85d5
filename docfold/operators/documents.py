"""Folding the normalized catalogue into one nested document per film.

All document forms come from one builder.  Instead of joining films to
person links and genre links (which multiplies people by genres per film and
then needs DISTINCT to undo it), each link branch is tagged and unioned with
the film rows, and a single ``groupBy(film_id)`` folds everything: one
shuffle keyed by film id, with partial (map-side) aggregation of the sets.
Person names come from one join of the person links to ``person`` on
``person_id``; a person linked to a large share of films is a skewed key
that adaptive execution splits (or the person table is broadcast when its
measured size allows).

Three rule sets cover the forms the sync needs:

* ``CANONICAL``: every film, dangling links and null names dropped, arrays
  sorted and never null.  A refresh of any subset equals the same rows of a
  full rebuild, because a document depends only on its film's rows.
* ``FULL_LOAD``: the first-load form.  Only films with a genre link; a
  dangling link or null name is a null element; role name arrays are null
  when the film has no link in the role; people arrive as positional pairs
  (``f1``/``f2``) and ``normalize_people`` turns them into objects.
* ``INCREMENTAL``: the change-path fold.  One person per distinct name,
  null elements kept, and a film without genre links gets ``[null]``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.sources.catalog import Catalog

# Person-link role values that feed documents; any other value is ignored.
ROLES = ("actor", "writer", "director")
# Role array names in the document: people (id, name) arrays and name arrays.
PEOPLE_FIELDS = {"actor": "actors", "writer": "writers"}
NAME_FIELDS = {"actor": "actors_names", "writer": "writers_names", "director": "director"}
DOCUMENT_COLUMNS = ["id", "title", "rating", "description", "writers", "actors",
                    "writers_names", "actors_names", "director", "genre"]
_PEOPLE = "array<struct<id:string,name:string>>"
DOCUMENT_SCHEMA = (f"id string, title string, rating double, description string, writers {_PEOPLE}, actors {_PEOPLE}, "
                   "writers_names array<string>, actors_names array<string>, director array<string>, genre array<string>")
_GENRE_TAG = "__genre__"


@dataclass(frozen=True)
class DocumentRules:
    """How links become document arrays."""

    require_genre: bool = False        # keep only films with at least one genre link
    keep_null_elements: bool = False   # dangling links and null names give null elements
    people_by_name: bool = False       # one person per distinct name (else distinct id/name pairs)
    empty_names_as_null: bool = False  # name arrays are null when the film has no link in the role
    no_genre_as_null: bool = False     # a film without genre links gets genre = [null]
    positional_people: bool = False    # people as (f1, f2) pairs, null when no link in the role


CANONICAL = DocumentRules()
FULL_LOAD = DocumentRules(require_genre=True, keep_null_elements=True,
                          empty_names_as_null=True, positional_people=True)
INCREMENTAL = DocumentRules(keep_null_elements=True, people_by_name=True, no_genre_as_null=True)


def _restrict(df: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
    """Semi-join ``df`` to a set of film ids (column ``id``) when one is given."""
    if ids is None:
        return df
    return df.join(ids.select(F.col("id").alias("_rid")), F.col(key) == F.col("_rid"), "left_semi")


def person_links(cat: Catalog, ids: DataFrame | None = None, keep_dangling: bool = True) -> DataFrame:
    """Person links in a document role with the linked person's id and name.

    Returns ``film_id, role, pid, name``; ``pid`` and ``name`` are null for a
    link to a missing person (dropped unless ``keep_dangling``).
    """
    links = (_restrict(cat.person_film_work, "film_work_id", ids)
             .where(F.col("role").isin(*ROLES))
             .select(F.col("film_work_id").alias("film_id"), "person_id", "role"))
    people = cat.person.select(F.col("id").alias("pid"), F.col("full_name").alias("name"))
    if ids is not None:
        # A refresh touches few films: narrow the person table to the people their links name
        # (a semi-join whose small side is broadcast) instead of shuffling all of it.
        people = people.join(links.select(F.col("person_id").alias("pid")), "pid", "left_semi")
    joined = links.join(people, links.person_id == people.pid, "left" if keep_dangling else "inner")
    return joined.select("film_id", "role", "pid", "name")


def genre_links(cat: Catalog, ids: DataFrame | None = None, keep_dangling: bool = True) -> DataFrame:
    """Genre links with the linked genre's name: ``film_id, name``."""
    links = (_restrict(cat.genre_film_work, "film_work_id", ids)
             .select(F.col("film_work_id").alias("film_id"), "genre_id"))
    genres = cat.genre.select(F.col("id").alias("gid"), F.col("name").alias("gname"))
    joined = links.join(genres, links.genre_id == genres.gid, "left" if keep_dangling else "inner")
    return joined.select("film_id", F.col("gname").alias("name"))


def _tagged_rows(cat: Catalog, ids: DataFrame | None, rules: DocumentRules,
                 people: bool, genres: bool) -> DataFrame:
    films = _restrict(cat.film_work, "id", ids)
    film_struct = F.struct("title", "rating", "description")
    rows = films.select(F.col("id").alias("film_id"), film_struct.alias("film"),
                        F.lit(None).cast("string").alias("role"),
                        F.lit(None).cast("string").alias("pid"),
                        F.lit(None).cast("string").alias("name"))
    null_film = F.lit(None).cast("struct<title:string,rating:double,description:string>")
    if people:
        p = person_links(cat, ids, keep_dangling=rules.keep_null_elements)
        rows = rows.unionByName(p.select("film_id", null_film.alias("film"), "role", "pid", "name"))
    if genres:
        g = genre_links(cat, ids, keep_dangling=True)
        rows = rows.unionByName(g.select("film_id", null_film.alias("film"),
                                         F.lit(_GENRE_TAG).alias("role"),
                                         F.lit(None).cast("string").alias("pid"), "name"))
    return rows


def _is(role: str) -> Column:
    return F.col("role") == F.lit(role)


def _name_set(role: str, keep_null: bool) -> Column:
    if keep_null:
        # collect_set drops null inputs; wrapping the value keeps a null name.
        return F.collect_set(F.when(_is(role), F.struct(F.col("name").alias("v"))))
    return F.collect_set(F.when(_is(role), F.col("name")))


def _unwrap(arr: Column, keep_null: bool) -> Column:
    return F.transform(arr, lambda x: x["v"]) if keep_null else arr


def build_documents(cat: Catalog, ids: DataFrame | None = None,
                    rules: DocumentRules = CANONICAL,
                    people: bool = True, genres: bool = True) -> DataFrame:
    """One document per film (optionally only films in ``ids``).

    ``people``/``genres`` switch a link branch off when a caller needs only
    the other arrays; the switched-off arrays are then empty.
    """
    rows = _tagged_rows(cat, ids, rules, people, genres)
    keep_null = rules.keep_null_elements
    aggs = [F.first("film", ignorenulls=True).alias("film"),
            F.max(_is(_GENRE_TAG)).alias("has_genre"),
            _name_set(_GENRE_TAG, keep_null).alias("genre_set")]
    for role in ROLES:
        aggs.append(F.max(_is(role)).alias(f"has_{role}"))
        aggs.append(_name_set(role, keep_null).alias(f"names_{role}"))
    for role in PEOPLE_FIELDS:
        if rules.people_by_name:
            pair = F.struct(F.col("name").alias("name"), F.col("pid").alias("id"))
        else:
            pair = F.struct(F.col("pid").alias("id"), F.col("name").alias("name"))
        aggs.append(F.collect_set(F.when(_is(role), pair)).alias(f"people_{role}"))
    folded = rows.groupBy("film_id").agg(*aggs).where(F.col("film").isNotNull())
    if rules.require_genre:
        folded = folded.where(F.col("has_genre"))

    out = {"id": F.col("film_id"),
           "title": F.col("film.title"),
           "rating": F.col("film.rating"),
           "description": F.col("film.description")}

    genre = F.array_sort(_unwrap(F.col("genre_set"), keep_null))
    if rules.no_genre_as_null:
        genre = F.when(F.col("has_genre"), genre).otherwise(F.array(F.lit(None).cast("string")))
    out["genre"] = genre

    for role, field in NAME_FIELDS.items():
        names = F.array_sort(_unwrap(F.col(f"names_{role}"), keep_null))
        if rules.empty_names_as_null:
            names = F.when(F.col(f"has_{role}"), names)
        out[field] = names

    if rules.people_by_name:
        # Sort once into a column, so the filter below reads it instead of re-sorting per element.
        folded = folded.select("*", *[F.array_sort(f"people_{role}").alias(f"sorted_{role}")
                                      for role in PEOPLE_FIELDS])
    for role, field in PEOPLE_FIELDS.items():
        arr = F.array_sort(F.col(f"people_{role}"))
        if rules.people_by_name:
            # Sorted by (name, id): keep the first person of each name.
            sorted_col = F.col(f"sorted_{role}")
            arr = F.filter(sorted_col, lambda x, i: (i == 0) | ~x["name"].eqNullSafe(
                F.get(sorted_col, i - 1)["name"]))
            arr = F.transform(arr, lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name")))
        if rules.positional_people:
            arr = F.transform(arr, lambda x: F.struct(x["id"].alias("f1"), x["name"].alias("f2")))
            arr = F.when(F.col(f"has_{role}"), arr)
        out[field] = arr

    return folded.select(*[out[c].alias(c) for c in DOCUMENT_COLUMNS])


def normalize_people(docs: DataFrame) -> DataFrame:
    """Positional person pairs to ``{id, name}`` objects; a null array becomes ``[]``.

    Element order and null elements inside the pairs are kept; the name
    arrays and ``director`` are left as they are.
    """
    empty = F.array().cast("array<struct<id:string,name:string>>")
    cols = []
    for c in docs.columns:
        if c in ("actors", "writers"):
            cols.append(F.coalesce(F.transform(F.col(c), lambda p: F.struct(
                p["f1"].alias("id"), p["f2"].alias("name"))), empty).alias(c))
        else:
            cols.append(F.col(c))
    return docs.select(*cols)


def canonical_documents(cat: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """Every film's document under consistent rules (see ``CANONICAL``)."""
    return build_documents(cat, ids, CANONICAL)


def full_load_records(cat: Catalog) -> DataFrame:
    """The first-load aggregate as the database returns it: people as (f1, f2) pairs."""
    return build_documents(cat, None, FULL_LOAD)


def full_documents(cat: Catalog) -> DataFrame:
    """Documents of the first full load: films with a genre link, null elements kept."""
    return normalize_people(full_load_records(cat))


def incremental_documents(cat: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """The change-path fold of the given films (all films when ``ids`` is None)."""
    return build_documents(cat, ids, INCREMENTAL)


def film_genres(cat: Catalog) -> DataFrame:
    """Sorted distinct genre names per film with at least one named, existing genre."""
    docs = build_documents(cat, None, CANONICAL, people=False)
    return docs.where(F.size("genre") > 0).select(F.col("id").alias("film_id"), "genre")


def film_role_names(cat: Catalog) -> DataFrame:
    """Distinct actor, writer and director names per film."""
    docs = build_documents(cat, None, CANONICAL, genres=False)
    return docs.select(F.col("id").alias("film_id"), "actors_names", "writers_names", "director")


def film_role_people(cat: Catalog) -> DataFrame:
    """Distinct (id, name) actors and writers per film, sorted by id."""
    docs = build_documents(cat, None, CANONICAL, genres=False)
    return docs.select(F.col("id").alias("film_id"), "actors", "writers")


def flat_film_rows(cat: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """Film x person-link x genre-link rows of chosen films (all by default).

    This is the wide row form a row-at-a-time fold reads: every pair of a
    film's person links and genre links.  Its size is the product per film by
    design; the document builder never materializes it.
    """
    films = _restrict(cat.film_work, "id", ids).select(
        F.col("id").alias("fw_id"), "title", "description", "rating")
    pfw = _restrict(cat.person_film_work, "film_work_id", ids).select(
        F.col("film_work_id").alias("p_film"), "person_id", "role")
    people = cat.person.select(F.col("id").alias("pid"), "full_name")
    p = pfw.join(people, pfw.person_id == people.pid, "left").select("p_film", "role", "pid", "full_name")
    gfw = _restrict(cat.genre_film_work, "film_work_id", ids).select(
        F.col("film_work_id").alias("g_film"), "genre_id")
    genres = cat.genre.select(F.col("id").alias("gid"), "name")
    g = gfw.join(genres, gfw.genre_id == genres.gid, "left").select("g_film", "name")
    rows = (films.join(p, films.fw_id == p.p_film, "left")
            .join(g, films.fw_id == g.g_film, "left"))
    return rows.select("fw_id", "title", "description", "rating", "role",
                       F.col("pid").alias("id"), "full_name", "name")


def full_load_rows(cat: Catalog) -> DataFrame:
    """The joined rows of the first load: films with genre links, their genres and people."""
    # Links get their names first, while rows are narrow.  The film texts are then moved once, by film
    # id, and never as often as they stand in the result.
    films = cat.film_work.select("id", "title", "description", "rating")
    gfw = cat.genre_film_work.select(F.col("film_work_id").alias("g_film"), "genre_id")
    genres = cat.genre.select(F.col("id").alias("gid"), F.col("name").alias("genre_name"))
    g = gfw.join(genres, gfw.genre_id == genres.gid, "left").select("g_film", "genre_name")
    pfw = cat.person_film_work.select(F.col("film_work_id").alias("p_film"),
                                      F.col("person_id").alias("link_pid"), "role")
    people = cat.person.select(F.col("id").alias("person_id"), "full_name")
    p = pfw.join(people, pfw.link_pid == people.person_id, "left").select("p_film", "role", "person_id", "full_name")
    rows = films.join(g, films.id == g.g_film, "inner").join(p, films.id == p.p_film, "left")
    return rows.select("id", "title", "description", "rating", "genre_name", "role",
                       "person_id", "full_name")


def nested_people_records(docs: DataFrame) -> DataFrame:
    """One row per actor or writer element, id and name kept together."""
    paths = F.array(F.struct(F.lit("actors").alias("path"), F.col("actors").alias("people")),
                    F.struct(F.lit("writers").alias("path"), F.col("writers").alias("people")))
    per_path = docs.select(F.col("id").alias("film_id"), F.explode(paths).alias("p"))
    return (per_path.select("film_id", F.col("p.path").alias("path"),
                            F.posexplode(F.col("p.people")).alias("position", "person"))
            .select("film_id", "path", F.col("position").cast("int").alias("position"),
                    F.col("person.id").alias("person_id"), F.col("person.name").alias("name")))


def typed_index_fields(docs: DataFrame) -> DataFrame:
    """Exact-match and numeric index fields: keyword id and genre, raw title, 32-bit rating."""
    return docs.select("id", F.col("title").alias("title_raw"),
                       F.col("rating").cast("float").alias("rating32"), "genre")
