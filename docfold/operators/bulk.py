"""Bulk index requests: NDJSON encoding, batching, delivery and response handling.

A bulk request is an action line and a document line per document.  Each
pair is encoded as one value (two JSON lines joined by a newline), so a
pair can never be split across output files or requests.  Delivery runs on
the executors with ``mapInPandas``: each task groups its rows into bounded
requests and hands each request body to a caller-supplied transport, so
throughput grows with the number of tasks and no document passes through
the driver.
"""

from __future__ import annotations

import http.client
import itertools
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import is_json
from docfold.operators.documents import DOCUMENT_COLUMNS
from docfold.operators.ordering import running_value
from docfold.session import cut_lineage

DEFAULT_INDEX = "movies"
BULK_BATCH_SIZE = 200
_ITEM = "struct<_id:string,status:int,error:string>"
_ITEM_SCHEMA = f"struct<items:array<struct<index:{_ITEM},delete:{_ITEM}>>>"


def bulk_ndjson(docs: DataFrame, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """``id, action, document``: the two JSON lines of each document's index request.

    Null fields are written as ``null``; people are ``{"id", "name"}`` objects.  Where ``docs`` has a column
    ``action`` that says 'delete', the request deletes the id and has no document line (null).
    """
    target = F.struct(F.lit(index_name).alias("_index"), F.col("id").alias("_id"))
    action = F.to_json(F.struct(target.alias("index")))
    document = F.to_json(F.struct(*DOCUMENT_COLUMNS), {"ignoreNullFields": "false"})
    if "action" in docs.columns:
        deletes = F.col("action") == "delete"
        action = F.when(deletes, F.to_json(F.struct(target.alias("delete")))).otherwise(action)
        document = F.when(~deletes, document)
    return docs.select("id", action.alias("action"), document.alias("document"))


def delete_actions(ids: DataFrame, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """``id, action, document``: the request that deletes each id of ``ids`` from the index."""
    target = F.struct(F.lit(index_name).alias("_index"), F.col("id").alias("_id"))
    return ids.select("id", F.to_json(F.struct(target.alias("delete"))).alias("action"), F.lit(None).cast("string").alias("document"))


def write_ndjson(encoded: DataFrame, path: str) -> None:
    """Write action/document pairs (or lone delete actions) as newline-delimited JSON text files.

    Each file ends with a newline and never splits a pair.  Fails if
    ``path`` exists, so a snapshot is never overwritten in place.
    """
    (encoded.select(F.concat_ws("\n", "action", "document").alias("value"))
     .write.mode("errorifexists").text(path))


class HttpTransport:
    """A search server reached over HTTP.

    Calling it posts a request body to the ``_bulk`` endpoint, on the executors, one at a
    time per task.  Lost connections and 429/5xx answers are retried with exponential
    backoff (``base_delay`` doubling up to ``max_delay``) at most ``attempts`` times; the last
    answer or error is returned as the response.
    """

    def __init__(self, url: str, index_name: str = DEFAULT_INDEX, attempts: int = 5, base_delay: float = 0.1,
                 max_delay: float = 10.0, timeout: float = 60.0, headers: dict | None = None):
        self.url = url.rstrip("/")
        self.index_name = index_name
        self.attempts = attempts
        self.base_delay = base_delay
        self.max_delay = max_delay
        self.timeout = timeout
        self.headers = headers or {}

    def _request(self, method: str, path: str, body: str | None, content_type: str) -> tuple[int, str]:
        status, text = 0, ""
        for n in range(self.attempts):
            request = urllib.request.Request(f"{self.url}/{path}", data=None if body is None else body.encode("utf-8"),
                                             headers={"Content-Type": content_type, **self.headers}, method=method)
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return response.status, response.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                status, text = err.code, err.read().decode("utf-8", "replace")
                if err.code != 429 and err.code < 500:
                    return status, text
            except (OSError, http.client.HTTPException) as err:
                status, text = 0, json.dumps({"errors": True, "transport_error": str(err)})
            time.sleep(min(self.max_delay, self.base_delay * 2 ** n))
        return status, text

    def create_index(self, mapping: dict) -> bool:
        """Create the index with its strict ``mapping`` unless the server has it; True when created."""
        status, text = self._request("HEAD", self.index_name, None, "application/json")
        if status == 200:
            return False
        if status == 404:
            status, text = self._request("PUT", self.index_name, json.dumps(mapping), "application/json")
            if status == 200:
                return True
            if "resource_already_exists" in text:  # somebody else was faster
                return False
        raise ConnectionError(f"cannot create the index {self.index_name}: status {status}, {text[:500]}")

    def __call__(self, body: str, ids: list[str], attempt: int = 1) -> tuple[int, str]:
        return self._request("POST", "_bulk", body, "application/x-ndjson")


_REQUESTS = "request_id long, ids array<string>, documents int, bytes long, body string"
_REQUEST_BATCH = pa.schema([("request_id", pa.int64()), ("ids", pa.list_(pa.string())), ("documents", pa.int32()),
                            ("bytes", pa.int64()), ("body", pa.string())])
_RESPONSES = "request_id long, ids array<string>, documents int, bytes long, status_code int, body string"


def _packer(batch_size: int, max_bytes: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task side of ``bulk_requests``; it holds the documents of one request at a time, not those of a batch."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        numbers = itertools.count(TaskContext.get().partitionId() << 26)
        ids, pairs, size = [], [], 0

        def request() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"request_id": [next(numbers)], "ids": [ids], "documents": [len(ids)],
                                               "bytes": [size], "body": ["".join(pairs)]}, schema=_REQUEST_BATCH)

        for start, batch in ((start, batch) for batch in batches for start in range(0, batch.num_rows, BULK_BATCH_SIZE)):
            for doc_id, action, document in zip(*(column.to_pylist() for column in batch.slice(start, BULK_BATCH_SIZE).columns)):
                pair = f"{action}\n{document}\n" if document is not None else f"{action}\n"
                pair_size = len(pair.encode("utf-8"))
                if ids and (len(ids) == batch_size or (max_bytes and size + pair_size > max_bytes)):
                    yield request()
                    ids, pairs, size = [], [], 0
                ids.append(doc_id)
                pairs.append(pair)
                size += pair_size
        if ids:
            yield request()

    return pack


def bulk_requests(docs: DataFrame, index_name: str = DEFAULT_INDEX, batch_size: int = BULK_BATCH_SIZE,
                  max_bytes: int | None = None) -> DataFrame:
    """Documents packed into request bodies of at most ``batch_size`` documents.

    ``max_bytes`` also bounds a body's size (a single larger document still
    goes alone), which keeps requests of long descriptions within the
    server's limit.  Each body is action and document lines ending in a
    newline.  Output: ``request_id, ids, documents, bytes, body``; the id is
    the partition index times 2^26 plus the request's number in it.
    """
    return bulk_ndjson(docs, index_name).mapInArrow(_packer(batch_size, max_bytes), _REQUESTS)


def send_requests(requests: DataFrame, transport: Callable, attempt: int = 1) -> DataFrame:
    """Send each request and return its response: ``request_id, ids, documents, bytes, status_code, body``.

    The transport is called on the executors as ``transport(body, ids,
    attempt)`` and returns ``(status_code, response_body)``; a lost connection
    counts as an answer with status 0.  Sending is a
    side effect of evaluating the result, so write the result once
    (re-evaluation re-sends, which an index upsert by id tolerates).
    """
    def answer(body: str, ids: list[str]) -> tuple[int, str]:
        try:
            return transport(body, ids, attempt)
        except OSError as err:
            return 0, json.dumps({"errors": True, "transport_error": str(err)})

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = [answer(body, list(ids)) for body, ids in zip(pdf["body"], pdf["ids"])]
            yield pdf.assign(status_code=[int(status) for status, _ in answers], body=[text for _, text in answers])

    return requests.mapInPandas(send, _RESPONSES)


def bulk_send(docs: DataFrame, transport: Callable, index_name: str = DEFAULT_INDEX,
              batch_size: int = BULK_BATCH_SIZE, attempt: int = 1, max_bytes: int | None = None) -> DataFrame:
    """Pack documents into bounded requests, send them and return each response."""
    return send_requests(bulk_requests(docs, index_name, batch_size, max_bytes), transport, attempt)


def parsable(body: F.Column) -> F.Column:
    """Whether a response body is valid JSON."""
    return is_json(body)


def response_items(responses: DataFrame, order_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of each parsable response body.

    ``response_id, position, film_id, status, failed, error_type, reason``
    plus any ``order_cols`` carried from the response.  An item fails when
    its error is a non-empty JSON object.
    """
    parsed = (responses.where(F.col("body").isNotNull() & parsable(F.col("body")))
              .select("response_id", *order_cols, F.from_json("body", _ITEM_SCHEMA).alias("j")))
    items = parsed.select("response_id", *order_cols,
                          F.posexplode(F.col("j.items")).alias("position", "item"))
    item = F.coalesce("item.index", "item.delete")
    err = item["error"]
    failed = F.coalesce(F.size(F.json_object_keys(err)) > 0, F.lit(False))
    return items.select("response_id", *order_cols, F.col("position").cast("int").alias("position"),
                        item["_id"].alias("film_id"),
                        item["status"].alias("status"),
                        failed.alias("failed"),
                        F.get_json_object(err, "$.type").alias("error_type"),
                        F.get_json_object(err, "$.reason").alias("reason"))


def bulk_reject_report(responses: DataFrame) -> DataFrame:
    """Failed document writes: one row per item whose error is a non-empty object."""
    return (response_items(responses).where(F.col("failed"))
            .select("response_id", "position", "film_id", "status", "error_type", "reason"))


def unparsable_responses(responses: DataFrame) -> DataFrame:
    """Null or invalid response bodies, to quarantine with their response id."""
    return responses.where(F.col("body").isNull() | ~parsable(F.col("body"))).select("response_id", "body")


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Failed items, distinct films and distinct responses per error type (null is a group)."""
    return rejects.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("film_id").alias("films"),
        F.count_distinct("response_id").alias("responses"))


def pending_resend(responses: DataFrame) -> DataFrame:
    """Films whose latest write (by sent_at, response_id, position) failed."""
    items = response_items(responses, ("sent_at",)).where(F.col("film_id").isNotNull())
    last = F.max_by(F.struct("failed", "response_id", "error_type"),
                    F.struct("sent_at", "response_id", "position"))
    return (items.groupBy("film_id").agg(last.alias("l"))
            .where(F.col("l.failed"))
            .select("film_id", F.col("l.response_id").alias("response_id"),
                    F.col("l.error_type").alias("error_type")))


def response_versions(responses: DataFrame, log: DataFrame) -> DataFrame:
    """Each answered document write with the document version that was online when it was sent.

    That is the greatest version indexed by then.  Writes and versions of a film are
    sorted together by time, and the greatest version so far is carried along, so no write is paired
    with all versions.  Writes before the first version stay, with nulls.
    """
    none = F.lit(None).cast("struct<version:bigint,indexed_at:timestamp_ntz>")
    item = F.struct("response_id", "position", F.col("failed").alias("rejected"))
    writes = response_items(responses, ("sent_at",)).select(
        "film_id", F.col("sent_at").alias("at"), F.lit(1).alias("kind"), none.alias("indexed"), item.alias("item"))
    versions = log.select(F.col("id").alias("film_id"), F.col("indexed_at").alias("at"), F.lit(0).alias("kind"),
                          F.struct("version", "indexed_at").alias("indexed"))
    both = writes.unionByName(versions, allowMissingColumns=True)
    online = running_value(both, "film_id", ["at", "kind"], "indexed", "online")
    return online.where("kind = 1").select("item.response_id", "item.position", "film_id", "item.rejected", "online.version",
                                           "online.indexed_at")


def document_outcomes(sent: DataFrame) -> DataFrame:
    """One row per sent document: ``film_id, failed, temporary, error_type``.

    Each document is matched to the response item at its position in its
    request.  A document without an item (the request failed or its
    response is unreadable) counts as failed, with error type
    ``request_failed``.  Errors are temporary unless the status of the item,
    or else of the request, is 4xx other than 429: sending the same document
    again cannot mend those.
    """
    per_doc = sent.select("request_id", "status_code", F.posexplode("ids").alias("position", "film_id"))
    items = response_items(sent.select(F.col("request_id").alias("response_id"), "body")).select(
        F.col("response_id").alias("request_id"), "position", F.col("failed").alias("_failed"), "status",
        F.col("error_type").alias("_error"))
    joined = per_doc.join(items, ["request_id", "position"], "left")
    status = F.coalesce("status", "status_code")
    return joined.select("film_id", F.coalesce("_failed", F.lit(True)).alias("failed"),
                         (~status.between(400, 499) | (status == 429)).alias("temporary"),
                         F.when(F.col("_failed").isNull(), F.lit("request_failed"))
                         .otherwise(F.col("_error")).alias("error_type"))


def resend_until_accepted(docs: DataFrame, transport: Callable, index_name: str = DEFAULT_INDEX,
                          batch_size: int = BULK_BATCH_SIZE, max_rounds: int = 5,
                          base_delay: float = 0.1, max_delay: float = 10.0,
                          keep: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """Send, then resend documents with temporary errors, with exponential backoff, round after round.

    ``keep`` stores the answers of a round and gives them back, so that nothing is sent
    again when they are read.  Returns one row per
    document: ``film_id, attempts, status`` ('accepted', 'rejected' for good,
    or 'given_up' after the last round) and the last error type.
    """
    pending = docs
    outcomes = None
    for attempt in range(1, max_rounds + 1):
        sent = keep(bulk_send(pending, transport, index_name, batch_size, attempt))
        items = cut_lineage(document_outcomes(sent).withColumn("attempt", F.lit(attempt)))
        outcomes = items if outcomes is None else outcomes.unionByName(items)
        failed = items.where(F.col("failed") & F.col("temporary")).select(F.col("film_id").alias("id")).distinct()
        if failed.isEmpty():
            break
        pending = docs.join(failed, "id", "left_semi")
        if attempt < max_rounds:
            time.sleep(min(max_delay, base_delay * 2 ** (attempt - 1)))
    last = F.max_by(F.struct("failed", "temporary", "error_type"), "attempt")
    status = F.when(~F.col("l.failed"), "accepted").when(F.col("l.temporary"), "given_up").otherwise("rejected")
    return (outcomes.groupBy("film_id").agg(last.alias("l"), F.max("attempt").alias("attempts"))
            .select("film_id", F.col("attempts").cast("int").alias("attempts"), status.alias("status"),
                    F.when(F.col("l.failed"), F.col("l.error_type")).alias("last_error")))
