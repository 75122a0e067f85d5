"""The search index kept as plain Parquet tables below one folder.

``documents``  every document as it was written or deleted, with the time of the catalogue it shows
``cursors``    how far each source had been read after a pass
``loads``      one row for each completed full load
``answers``    the search server's answer to each bulk request
``deliveries`` what became of each document sent to it

Nothing is ever replaced: every write adds a folder of its own to a table, so writers that
overlap keep all their rows, and a reader is never disturbed.  What holds now is an
aggregation over the rows: the latest document of each film, the furthest mark of each
source.  Where two passes write the same film, the one that read the catalogue later wins,
whichever finished first.  Doing a pass twice changes nothing but the history.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.time import utc_now
from docfold.operators.documents import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from docfold.operators.validation import INDEX_MAPPING, mapping_verdict
from docfold.session import path_exists, touch

_SCHEMAS = {
    "documents": f"{DOCUMENT_SCHEMA}, as_of timestamp_ntz, deleted boolean, reason string",
    "cursors": "source string, high_water timestamp_ntz, saved_at timestamp_ntz",
    "loads": "finished_at timestamp_ntz",
    "answers": "request_id long, ids array<string>, documents int, bytes long, status_code int, body string",
    "deliveries": "film_id string, attempts int, status string, last_error string",
}


class FilmIndex:
    """The index below ``root``, a folder that all executors can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, table: str, rows: DataFrame) -> str:
        """Write ``rows`` to a table as a new batch and return the batch's name."""
        batch = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/{table}/batch={batch}")
        return batch

    def table(self, name: str, batch: str | None = None) -> DataFrame:
        """All rows of a table, or those of one batch."""
        schema = f"{_SCHEMAS[name]}, batch string"
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return rows if batch is None else rows.where(F.col("batch") == batch)

    def create(self) -> None:
        """Write down the strict mapping that documents are held to, unless that was done."""
        path = f"{self.root}/mapping.json"
        if not path_exists(self.spark, path):
            touch(self.spark, path, json.dumps(INDEX_MAPPING, indent=2, ensure_ascii=False))

    # ---- documents

    def write(self, docs: DataFrame, as_of: dt.datetime, deleted: DataFrame | None = None) -> str:
        """Put ``docs`` in place of what the index holds for their ids, and take the ids ``deleted`` out.

        ``as_of`` is when the catalogue they come from was read.  Documents that the strict
        mapping refuses are kept aside with the reason (``refused``).
        """
        rows = mapping_verdict(docs.select(*DOCUMENT_COLUMNS)).withColumn("deleted", F.lit(False))
        if deleted is not None:
            rows = rows.unionByName(deleted.select("id", F.lit(True).alias("deleted")), allowMissingColumns=True)
        return self.add("documents", rows.withColumn("as_of", F.lit(as_of).cast("timestamp_ntz")))

    def current(self) -> DataFrame:
        """The documents that the index holds now, one per film."""
        rows = self.table("documents").where("reason is null")
        latest = F.max_by(F.struct("deleted", *DOCUMENT_COLUMNS), F.struct("as_of", "batch"))
        return rows.groupBy(F.col("id").alias("film")).agg(latest.alias("d")).where("not d.deleted").select(
            *[f"d.{c}" for c in DOCUMENT_COLUMNS])

    def written(self, batch: str) -> DataFrame:
        """The documents that one write put into the index."""
        return self.table("documents", batch).where("reason is null and not deleted").select(*DOCUMENT_COLUMNS)

    def refused(self, batch: str) -> DataFrame:
        """The documents of one write that the strict mapping refuses, with the reason."""
        return self.table("documents", batch).where("reason is not null").select(*DOCUMENT_COLUMNS, "reason")

    def copy_to(self, root: str) -> FilmIndex:
        """The same index without its history, in a new folder, for when reading the history takes too long."""
        other = FilmIndex(self.spark, root)
        other.create()
        other.write(self.current(), utc_time())
        other.add("cursors", self.cursors())
        other.add("loads", self.table("loads").drop("batch"))
        return other

    # ---- progress

    def load_complete(self) -> bool:
        return not self.table("loads").isEmpty()

    def mark_load_complete(self) -> None:
        self.add("loads", self.spark.range(1).select(utc_now().alias("finished_at")))

    def save_cursors(self, marks: DataFrame) -> None:
        """Save ``source, high_water``, once everything up to these marks has been written."""
        self.add("cursors", marks.select("source", "high_water", utc_now().alias("saved_at")))

    def cursors(self) -> DataFrame:
        """The furthest mark saved for each source: a cursor never moves back."""
        return self.table("cursors").groupBy("source").agg(F.max("high_water").alias("high_water"),
                                                           F.max("saved_at").alias("saved_at"))


def utc_time() -> dt.datetime:
    """Now, as UTC wall time without a zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
