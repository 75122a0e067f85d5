"""Jobs that keep a search index in step with the catalogue: loads, refreshes, repairs.

Each job ends in writes to a ``FilmIndex`` and, if one is given, to a search server.  Their order
makes the jobs safe to run again after any failure:

* marks are taken before the catalogue is read, so what changes meanwhile is found next time;
* documents are written, and every answer of the server is stored, before the marks are
  saved or a load counts as complete;
* a document depends only on the catalogue, so writing it twice changes nothing.

A search server is any object with ``create_index(mapping)`` and, called on the executors,
``(body, ids, attempt) -> (status code, answer)``; see ``operators.bulk.HttpTransport``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.bulk import bulk_reject_report, bulk_requests, resend_until_accepted, send_requests, unparsable_responses
from docfold.operators.changes import advance_cursors, affected_films, films_with_changed_links, read_marks
from docfold.operators.documents import DOCUMENT_COLUMNS, canonical_documents, full_documents, incremental_documents
from docfold.operators.index import missing_from_index
from docfold.operators.validation import INDEX_MAPPING, document_from_body, validate_submissions
from docfold.plans.film_index import FilmIndex, utc_time
from docfold.session import cut_lineage
from docfold.sources.catalog import Catalog

NO_CURSORS = "source string, high_water timestamp_ntz, saved_at timestamp_ntz"
LATEST_COMMIT = 30 * 24 * 3600  # seconds after its time stamp that a row may still be committed


class DeliveryError(RuntimeError):
    """The search server did not take all documents; load marks and cursors stay, so a rerun sends them again."""


def source_marks(cat: Catalog) -> DataFrame:
    """The newest ``updated_at`` of each polled source (one row per source)."""
    return advance_cursors(cat, cat.spark.createDataFrame([], NO_CURSORS)).select("source", "high_water")


def fixed(rows: DataFrame) -> DataFrame:
    """A table of a few rows with the values it has now."""
    return rows.sparkSession.createDataFrame(rows.collect(), rows.schema)


def full_index_load(cat: Catalog, index: FilmIndex, server: Callable | None = None) -> DataFrame:
    """Create the index and write every first-load document to it, unless a load was completed.

    Returns the documents that the index holds.
    """
    if not index.load_complete():
        cat, as_of = cat.refreshed(), utc_time()
        index.create()
        # Saved first: if the load stops, what changes before it is resumed is still found by the next pass.
        index.save_cursors(fixed(source_marks(cat)))
        batch = index.write(full_documents(cat), as_of)
        if server:
            deliver(index.written(batch), index, server)
        index.mark_load_complete()
    return index.current()


def resume_interrupted_load(cat: Catalog, index: FilmIndex, log: DataFrame | None = None,
                            server: Callable | None = None) -> DataFrame:
    """Finish a stopped full load: write only the first-load documents whose ids the index lacks.

    ``log`` holds the ids that were written (the index's own documents by default).  A search
    server gets the whole index, since nobody knows what the stopped load had sent.
    Returns the documents written by this run.
    """
    if index.load_complete():
        return cat.spark.createDataFrame([], full_documents(cat).schema)
    as_of = utc_time()
    index.create()
    written = log if log is not None else index.table("documents").where("reason is null")
    batch = index.write(missing_from_index(full_documents(cat), written), as_of)
    if server:
        deliver(index.current(), index, server)
    index.mark_load_complete()
    return index.written(batch)


def incremental_refresh(cat: Catalog, index: FilmIndex, cursors: DataFrame | None = None, look_back: int = 0,
                        server: Callable | None = None, build: Callable = incremental_documents) -> DataFrame:
    """One polling pass: rebuild and write every film affected since the saved cursors.

    Cursors come from the index, or from ``cursors`` before it has any.  ``look_back``
    seconds before each mark are read again, for rows that were committed late.
    Returns the documents written by this pass.
    """
    cat, as_of = cat.refreshed(), utc_time()
    saved = fixed(index.cursors())
    if saved.isEmpty():
        saved = cursors if cursors is not None else cat.spark.createDataFrame([], NO_CURSORS)
    new_marks = fixed(advance_cursors(cat, saved))
    # Three scans are restricted to these ids, so they are worked out once.
    affected = cut_lineage(affected_films(cat, read_marks(saved, look_back=look_back)).select("id"))
    batch = index.write(build(cat, affected), as_of)
    if server:
        deliver(index.written(batch), index, server)
    index.save_cursors(new_marks.select("source", F.coalesce("high_water", "old_mark").alias("high_water")))
    return index.written(batch)


def search_server_sync(cat: Catalog, index: FilmIndex, server: Callable | None, cursors: DataFrame | None = None,
                       look_back: int = LATEST_COMMIT) -> DataFrame:
    """One pass from the catalogue (``JdbcCatalog`` for a database) to the search server.

    Like ``incremental_refresh``, with canonical documents and a look-back that covers the latest
    commits.  Without a server, the bulk requests are left to be sent in the index folder's ``requests``.
    """
    docs = incremental_refresh(cat, index, cursors, look_back, server, canonical_documents)
    if not server:
        index.add("requests", bulk_requests(docs))
    return docs


def link_edit_refresh(cat: Catalog, index: FilmIndex, cursors: DataFrame | None = None,
                      server: Callable | None = None) -> DataFrame:
    """Rebuild the films whose links were added, edited or removed since the feed was last read.

    What counts is when a change arrived, not when it was made, so late ones are found too.
    The first time, the feed is read from the moment the film cursor was saved.
    """
    cat, as_of = cat.refreshed(), utc_time()
    own = index.cursors().where("source = 'link_changes'").select("high_water").first()
    if own is None and cursors is not None:
        own = cursors.where("source = 'film_work'").select("saved_at").first()
    films, read_to = films_with_changed_links(cat, own[0] if own else None)
    batch = index.write(canonical_documents(cat, cut_lineage(films)), as_of)
    if server:
        deliver(index.written(batch), index, server)
    if read_to:
        index.save_cursors(cat.spark.createDataFrame([("link_changes", read_to)], "source string, high_water timestamp_ntz"))
    return index.written(batch)


def deliver(docs: DataFrame, index: FilmIndex, server: Callable) -> DataFrame:
    """Send documents (or actions, see ``bulk_ndjson``) to the search server until it has taken or refused each.

    The server's index is created first if it is absent.  Every answer is stored, and so is each document's
    outcome, with the error of those refused for good.  Raises ``DeliveryError`` if documents
    still met temporary errors at the last attempt.
    """
    server.create_index(INDEX_MAPPING)
    keep = lambda answers: index.table("answers", index.add("answers", answers))
    outcomes = index.table("deliveries", index.add("deliveries", resend_until_accepted(docs, server, keep=keep)))
    undelivered = outcomes.where(F.col("status") == "given_up").count()
    if undelivered:
        raise DeliveryError(f"{undelivered} documents could not be delivered; run the job again")
    return outcomes


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` (never over an existing one) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def store_submission_verdicts(submissions: DataFrame, root: str) -> DataFrame:
    """Validate submissions; write accepted documents keyed by body id and a quarantine table.

    ``<root>/accepted``: the typed document of each valid submission with its
    submission id; ``<root>/quarantine``: rejected submissions with their
    reason.  Returns the verdict per distinct submission.
    """
    checked = cut_lineage(validate_submissions(submissions))
    accepted = checked.where(F.col("valid")).select(
        "submission_id", "film_work_id", "submitted_at", document_from_body(F.col("body")).alias("d"))
    write_table(accepted.select("submission_id", "film_work_id", "submitted_at", "d.*"), f"{root}/accepted")
    write_table(checked.where(~F.col("valid")).select("submission_id", "film_work_id", "source", "submitted_at",
                                                      "body", "reason"), f"{root}/quarantine")
    return checked.select("submission_id", "film_work_id", "valid", "reason")


def store_bulk_rejects(responses: DataFrame, root: str) -> DataFrame:
    """Write the reject table and quarantine unparsable bodies; return the rejects."""
    write_table(unparsable_responses(responses), f"{root}/quarantine")
    return write_table(bulk_reject_report(responses), f"{root}/rejects")


def store_requests(docs: DataFrame, root: str, batch_size: int = 200, server: Callable | None = None) -> DataFrame:
    """Write the bulk requests of ``docs`` to ``<root>/requests``, one row each.

    With a ``server`` they are sent from there, and its answer to each is written to ``<root>/answers``.
    """
    requests = write_table(bulk_requests(docs, batch_size=batch_size), f"{root}/requests")
    if server:
        write_table(send_requests(requests, server), f"{root}/answers")
    return requests
