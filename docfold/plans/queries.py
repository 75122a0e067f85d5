"""Ready-to-run queries over a folder of catalogue tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
(index loads, refreshes, streams) write into a new run folder below the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators import bulk, changes, documents, drift, merging, quality, stats
from docfold.plans import jobs
from docfold.plans.film_index import FilmIndex
from docfold.session import cut_lineage, run_dir
from docfold.sources.catalog import Catalog


def _cat(spark: SparkSession, base: str) -> Catalog:
    return Catalog(spark, base)


def _marks(cat: Catalog) -> dict:
    return changes.read_marks(cat.sync_cursors)


# ---------------------------------------------------------------- change detection

def changed_since(spark: SparkSession, base: str) -> DataFrame:
    """Entity rows saved after their source's cursor."""
    cat = _cat(spark, base)
    return changes.changed_since(cat, _marks(cat))


def changed_page(spark: SparkSession, base: str) -> DataFrame:
    """First page (100 rows) of changed people and genres, oldest first."""
    cat = _cat(spark, base)
    return changes.changed_page(cat, _marks(cat))


def paged_change_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every changed person and genre numbered into pages of 100."""
    cat = _cat(spark, base)
    return changes.paged_change_scan(cat, _marks(cat))


def films_by_person(spark: SparkSession, base: str) -> DataFrame:
    """Films to rebuild because a linked person changed."""
    cat = _cat(spark, base)
    return changes.films_by_person(cat, _marks(cat))


def films_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Films to rebuild because a linked genre changed."""
    cat = _cat(spark, base)
    return changes.films_by_genre(cat, _marks(cat))


def affected_films(spark: SparkSession, base: str) -> DataFrame:
    """All films to rebuild, each once, with how each was reached."""
    cat = _cat(spark, base)
    return changes.affected_films(cat, _marks(cat))


def films_in_set(spark: SparkSession, base: str) -> DataFrame:
    """Film rows of the affected films."""
    cat = _cat(spark, base)
    return changes.films_in_set(cat, changes.affected_films(cat, _marks(cat)))


def change_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Films each changed person or genre forces to be rebuilt."""
    cat = _cat(spark, base)
    return changes.change_fanout(cat, _marks(cat))


def link_only_changes(spark: SparkSession, base: str) -> DataFrame:
    """Films made stale by new link rows alone."""
    cat = _cat(spark, base)
    return changes.link_only_changes(cat, _marks(cat))


def refresh_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Rows waiting for the next poll per source, and how far they are ahead of the mark."""
    cat = _cat(spark, base)
    return changes.refresh_backlog(cat, _marks(cat))


def advance_cursors(spark: SparkSession, base: str) -> DataFrame:
    """New high-water marks per polled source."""
    cat = _cat(spark, base)
    return changes.advance_cursors(cat, cat.sync_cursors)


# ---------------------------------------------------------------- change feed


# ---------------------------------------------------------------- documents

def full_documents(spark: SparkSession, base: str) -> DataFrame:
    """First-load documents of films with a genre link."""
    return documents.full_documents(_cat(spark, base))


def incremental_documents(spark: SparkSession, base: str) -> DataFrame:
    """Change-path documents of every film."""
    return documents.incremental_documents(_cat(spark, base))


def canonical_documents(spark: SparkSession, base: str) -> DataFrame:
    """Consistent documents of every film."""
    return documents.canonical_documents(_cat(spark, base))


def flat_film_rows(spark: SparkSession, base: str) -> DataFrame:
    """Film x person-link x genre-link rows of every film."""
    return documents.flat_film_rows(_cat(spark, base))


def full_load_rows(spark: SparkSession, base: str) -> DataFrame:
    """The joined rows the first load aggregates."""
    return documents.full_load_rows(_cat(spark, base))


def film_genres(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct genre names per film."""
    return documents.film_genres(_cat(spark, base))


def film_role_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct actor, writer and director names per film."""
    return documents.film_role_names(_cat(spark, base))


def film_role_people(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (id, name) actors and writers per film."""
    return documents.film_role_people(_cat(spark, base))


def normalize_people_arrays(spark: SparkSession, base: str) -> DataFrame:
    """First-load records with positional person pairs turned into objects."""
    normalized = documents.normalize_people(documents.full_load_records(_cat(spark, base)))
    return normalized.select("id", "actors", "writers")


def nested_people_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per actor or writer of every canonical document."""
    return documents.nested_people_records(documents.canonical_documents(_cat(spark, base)))


def typed_index_fields(spark: SparkSession, base: str) -> DataFrame:
    """Keyword, raw-title and 32-bit rating fields of every canonical document."""
    return documents.typed_index_fields(documents.build_documents(_cat(spark, base), people=False))


# ---------------------------------------------------------------- index


def merge_duplicate_films(spark: SparkSession, base: str) -> DataFrame:
    """Search documents with films entered more than once merged into one.

    Their bulk index actions, and delete actions for the ids merged away, are written as request lines.
    """
    cat, root = _cat(spark, base), run_dir(spark, "merged-films")
    docs = jobs.write_table(merging.merge_duplicate_films(cat, quality.probable_duplicate_films(cat)), f"{root}/documents")
    bulk.write_ndjson(bulk.bulk_ndjson(docs.drop("merged_ids")), f"{root}/requests")
    bulk.write_ndjson(bulk.delete_actions(docs.select(F.explode("merged_ids").alias("id"))), f"{root}/deletions")
    return docs


# ---------------------------------------------------------------- bulk

def bulk_batches(spark: SparkSession, base: str, server: Callable | None = None) -> DataFrame:
    """The bulk request, of at most 200 first-load documents, that each document goes into.

    The requests are written to a table, and sent from there if a ``server`` is given, whose answers are stored.
    """
    docs = documents.full_documents(_cat(spark, base))
    requests = jobs.store_requests(docs, run_dir(spark, "bulk-batches"), server=server)
    return requests.select(F.explode("ids").alias("id"), F.col("request_id").alias("batch"))


def bulk_ndjson_export(spark: SparkSession, base: str) -> DataFrame:
    """Bulk index request lines of every canonical document, also written as NDJSON files."""
    encoded = cut_lineage(bulk.bulk_ndjson(documents.canonical_documents(_cat(spark, base))))
    bulk.write_ndjson(encoded, run_dir(spark, "bulk-ndjson"))
    return encoded


def bulk_send(spark: SparkSession, base: str, server: Callable | None = None) -> DataFrame:
    """Deliver every first-load document in bulk requests; the ``server``'s answer to each, or the requests without one."""
    root = run_dir(spark, "bulk-send")
    requests = jobs.store_requests(documents.full_documents(_cat(spark, base)), root, server=server)
    return spark.read.parquet(f"{root}/answers") if server else requests


def bulk_reject_report(spark: SparkSession, base: str) -> DataFrame:
    """Rejected items of every bulk response."""
    return jobs.store_bulk_rejects(_cat(spark, base).bulk_responses, run_dir(spark, "bulk-rejects"))


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bulk failures per error type."""
    return bulk.reject_reason_counts(bulk.bulk_reject_report(_cat(spark, base).bulk_responses))


def response_versions(spark: SparkSession, base: str) -> DataFrame:
    """The document version that was online when each answered write was sent."""
    cat = _cat(spark, base)
    return bulk.response_versions(cat.bulk_responses, cat.movie_index)


def pending_resend(spark: SparkSession, base: str) -> DataFrame:
    """Films whose latest bulk write failed."""
    return bulk.pending_resend(_cat(spark, base).bulk_responses)


# ---------------------------------------------------------------- submissions

def submission_validation(spark: SparkSession, base: str) -> DataFrame:
    """Strict-mapping verdict per distinct submission."""
    return jobs.store_submission_verdicts(_cat(spark, base).doc_submissions, run_dir(spark, "submissions"))


def producer_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Fields that producers submit without or against the index mapping."""
    return drift.producer_schema_drift(_cat(spark, base).doc_submissions)


# ---------------------------------------------------------------- catalogue quality


def source_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Defect counts of the catalogue tables."""
    return jobs.write_table(quality.source_integrity_check(_cat(spark, base)), run_dir(spark, "integrity"))


def dangling_links(spark: SparkSession, base: str) -> DataFrame:
    """Link rows pointing to missing rows."""
    return quality.dangling_links(_cat(spark, base))


def duplicate_links(spark: SparkSession, base: str) -> DataFrame:
    """Links stored more than once."""
    return quality.duplicate_links(_cat(spark, base))


def namesake_people(spark: SparkSession, base: str) -> DataFrame:
    """Full names held by several people."""
    return quality.namesake_people(_cat(spark, base))


def name_variant_groups(spark: SparkSession, base: str) -> DataFrame:
    """Names that differ only by case, spacing or Unicode form."""
    return quality.name_variant_groups(_cat(spark, base))


def films_without_genre(spark: SparkSession, base: str) -> DataFrame:
    """Films the first load drops for lack of a genre link."""
    return quality.films_without_genre(_cat(spark, base))


def films_without_people(spark: SparkSession, base: str) -> DataFrame:
    """Films with no credited actor, writer or director."""
    return quality.films_without_people(_cat(spark, base))


def role_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every stored role value with counts."""
    return quality.role_value_counts(_cat(spark, base))


def people_without_films(spark: SparkSession, base: str) -> DataFrame:
    """People linked to no film."""
    return quality.people_without_films(_cat(spark, base))


def top_linked_people(spark: SparkSession, base: str) -> DataFrame:
    """The 20 people linked to the most films."""
    return quality.top_linked_people(_cat(spark, base))


def probable_duplicate_films(spark: SparkSession, base: str) -> DataFrame:
    """Film pairs with equal normalized titles and two shared people."""
    return quality.probable_duplicate_films(_cat(spark, base))


def title_keyword_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Exact titles shared by several films."""
    return quality.title_keyword_collisions(_cat(spark, base))


def person_filmography(spark: SparkSession, base: str) -> DataFrame:
    """Films per person and role."""
    return quality.person_filmography(_cat(spark, base))


def genre_facet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Documents per genre value."""
    return quality.genre_facet_counts(_cat(spark, base))


# ---------------------------------------------------------------- statistics

def approx_distinct_people_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct people per genre."""
    return stats.approx_distinct_people_per_genre(_cat(spark, base))


def catalogue_cube(spark: SparkSession, base: str) -> DataFrame:
    """Films and people for every combination of genre, role and rating band."""
    return stats.catalogue_cube(_cat(spark, base))


def approx_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile rating per genre."""
    return stats.approx_rating_quantiles(_cat(spark, base))


def genre_from_description(spark: SparkSession, base: str) -> DataFrame:
    """Suggested genres for films without genre links."""
    return stats.genre_from_description(_cat(spark, base))


# ---------------------------------------------------------------- text analysis


# ---------------------------------------------------------------- jobs

def full_index_load(spark: SparkSession, base: str) -> DataFrame:
    """First start: load every first-load document into a new index."""
    return jobs.full_index_load(_cat(spark, base), FilmIndex(spark, run_dir(spark, "index")))


def resume_interrupted_load(spark: SparkSession, base: str) -> DataFrame:
    """Finish a stopped load whose index already holds the version log's documents."""
    cat = _cat(spark, base)
    return jobs.resume_interrupted_load(cat, FilmIndex(spark, run_dir(spark, "index")), log=cat.movie_index)


def incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    """One polling pass from the saved cursors into a new index."""
    cat = _cat(spark, base)
    return jobs.incremental_refresh(cat, FilmIndex(spark, run_dir(spark, "index")), cat.sync_cursors)


def search_server_sync(spark: SparkSession, base: str, server: Callable | None = None) -> DataFrame:
    """One pass from the catalogue to a search ``server``, late commits of 30 days included: the documents sent."""
    cat = _cat(spark, base)
    return jobs.search_server_sync(cat, FilmIndex(spark, run_dir(spark, "index")), server, cat.sync_cursors)


def link_edit_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the films whose links were added, edited or removed since the film cursor was saved."""
    cat = _cat(spark, base)
    return jobs.link_edit_refresh(cat, FilmIndex(spark, run_dir(spark, "index")), cat.sync_cursors)
