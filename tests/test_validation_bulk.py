"""Strict-mapping validation, bulk encoding, response parsing and delivery."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from docfold.operators import bulk as B
from docfold.operators import documents as D
from docfold.plans import queries
from docfold.sources.catalog import Catalog
from tests.fixtures import search_server, write_catalog

# Made-up submission bodies for the tests.
CASES = [
    ('{"id":"f1","title":"A"}', None),
    ('{"id":"f1","rating":null}', None),
    ('{"id":"f1","rating":"7.5"}', None),
    ('{"id":"f1","rating":7}', None),
    ('{"id":"f1","genre":"Drama"}', None),
    ('{"id":"f1","year":1999}', "unknown_field"),
    ('{"id":"f1","Title":"x"}', "unknown_field"),
    ('{"id":"f1","actors":[{"id":"p1","age":3}]}', "unknown_field"),
    ('{"id":"f1","writers":[{"id":"p1","name":"B"},{"role":"w"}]}', "unknown_field"),
    ('{"id":"f1","rating":"high"}', "bad_rating"),
    ('{"id":"f1","rating":"7,5"}', "bad_rating"),
    ('{"id":"f1","rating":""}', "bad_rating"),
    ('{"id":"f1","rating":true}', "bad_rating"),
    ('[{"id":"f1"}]', "unparsable"),
    ("null", "unparsable"),
    ('{"id":"f1","title":', "unparsable"),
    (None, "unparsable"),
]


@pytest.fixture(scope="module")
def cat(spark, tmp_path_factory):
    return Catalog(spark, write_catalog(spark, str(tmp_path_factory.mktemp("bulkcat"))))


def test_ndjson_document_line(cat, tmp_path):
    encoded = B.bulk_ndjson(D.canonical_documents(cat))
    f2 = encoded.where("id = 'f2'").first()
    assert json.loads(f2["action"]) == {"index": {"_index": "movies", "_id": "f2"}}
    assert json.loads(f2["document"]) == {
        "id": "f2", "title": "Звёздные войны", "rating": None, "description": None, "writers": [],
        "actors": [], "writers_names": [], "actors_names": [], "director": [], "genre": ["Drama"]}
    out = str(tmp_path / "ndjson")
    B.write_ndjson(encoded, out)
    lines = []
    for path in glob.glob(os.path.join(out, "part-*")):
        text = open(path, encoding="utf-8").read()
        assert text == "" or text.endswith("\n")
        lines += text.splitlines()
    assert len(lines) == 2 * encoded.count()
    assert all("index" in json.loads(lines[i]) for i in range(0, len(lines), 2))


def test_reject_report_and_pending(spark):
    # Made-up bulk responses: one error, one empty error, one cut-off body, one null body.
    bodies = [
        (1, dt.datetime(2021, 1, 1), '{"items":[{"index":{"_id":"f1"}},{"index":{"_id":"f2","status":400,'
                                     '"error":{"type":"mapper","reason":"unknown field"}}}]}'),
        (2, dt.datetime(2021, 1, 2),
         '{"items":[{"index":{"_id":"f3","error":{}}},{"index":{"_id":"f1","error":null}}]}'),
        (3, dt.datetime(2021, 1, 3), '{"items":[{"index":{"_id":"f3","error":{"type":"x"'),
        (4, dt.datetime(2021, 1, 4), None),
    ]
    responses = spark.createDataFrame(bodies, "response_id bigint, sent_at timestamp_ntz, body string")
    rejects = B.bulk_reject_report(responses).collect()
    assert [(r["response_id"], r["position"], r["film_id"], r["status"], r["error_type"], r["reason"])
            for r in rejects] == [(1, 1, "f2", 400, "mapper", "unknown field")]
    assert sorted(r["response_id"] for r in B.unparsable_responses(responses).collect()) == [3, 4]
    assert [r["film_id"] for r in B.pending_resend(responses).collect()] == ["f2"]


def test_requests_are_bounded_and_hold_each_document_once(cat):
    docs = D.canonical_documents(cat)
    for bounds in ({"batch_size": 4}, {"max_bytes": 400}):
        sent = B.bulk_send(docs, search_server(), **bounds).collect()
        assert sorted(i for r in sent for i in r["ids"]) == ["f1", "f2", "f3", "f4", "f5", "f6"]
        assert all(r["documents"] == len(r["ids"]) and r["status_code"] == 200 for r in sent)
        assert all(r["documents"] <= bounds.get("batch_size", 6) for r in sent)
        assert all(r["bytes"] <= bounds.get("max_bytes", 10_000) or r["documents"] == 1 for r in sent)


def test_stored_requests_hold_at_most_200_documents(spark, sf001):
    requests = queries.bulk_send(spark, sf001).collect()
    assert all(r["documents"] <= 200 and r["body"].count("\n") == 2 * r["documents"] for r in requests)
    batches = queries.bulk_batches(spark, sf001)
    assert batches.count() == batches.select("id").distinct().count() == sum(r["documents"] for r in requests)


def test_only_temporary_errors_are_resent(cat):
    def outcomes(server, **kwargs):
        rows = B.resend_until_accepted(D.canonical_documents(cat), server, base_delay=0.01, **kwargs).collect()
        return {r["film_id"]: (r["status"], r["attempts"]) for r in rows}

    busy = outcomes(search_server(lambda i, attempt: i in ("f1", "f4") and attempt < 3))
    assert busy["f1"] == busy["f4"] == ("accepted", 3) and busy["f2"] == ("accepted", 1)
    assert outcomes(search_server(lambda i, attempt: i == "f2"), max_rounds=2)["f2"] == ("given_up", 2)
    assert outcomes(search_server(lambda i, attempt: i == "f2", status=400))["f2"] == ("rejected", 1)


def test_failed_requests_are_resent(cat):
    """A request whose response cannot be read counts as failed for all its documents."""
    server = search_server()

    def flaky(body, ids, attempt=1):
        return server(body, ids) if attempt > 1 else (0, "connection reset")  # made-up transport failure

    out = B.resend_until_accepted(D.canonical_documents(cat), flaky, base_delay=0.01).collect()
    assert len(out) == 6 and all(r["attempts"] == 2 and r["status"] == "accepted" for r in out)


def test_only_whole_json_values_are_json(spark):
    from docfold.functions.json import is_json

    good = ['{"id":"a"}', ' [1, 2] ', '"x"', "null"]
    bad = ['{"id":"a"} x', "{}{}", "{}, {}", "{}]", "{}}", "{", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(is_json(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_each_request_leaves_when_it_is_full(monkeypatch):
    """A task never holds the requests of a whole batch of documents."""
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 2))
    ids = [f"f{n}" for n in range(450)]
    batch = pa.RecordBatch.from_pydict({"id": ids, "action": ["{}"] * 450, "document": ["{}"] * 449 + [None]})
    pieces = [piece.to_pylist() for piece in B._packer(100, None)(iter([batch]))]
    assert [len(piece) for piece in pieces] == [1] * 5
    requests = [piece[0] for piece in pieces]
    assert sum((r["ids"] for r in requests), []) == ids and [r["documents"] for r in requests] == [100] * 4 + [50]
    assert [r["request_id"] for r in requests] == [(2 << 26) + n for n in range(5)]
    assert requests[-1]["body"] == "{}\n{}\n" * 49 + "{}\n" and requests[-1]["bytes"] == len(requests[-1]["body"])
