"""Departures of submitted documents from the mapping, on bodies made up for the test."""

from __future__ import annotations

import datetime as dt

from docfold.operators.drift import departures, producer_schema_drift


def test_fields_and_types_of_one_body():
    body = ('{"rating": "7.5", "genre": [["Drama", 3], null], "year": null, "tags": [[], [true, "x"]], "Title": {"id": 1},'
            ' "actors": [[{"id": "a", "name": null, "age": 5}], "Ann", {"age": "old", "name": ["n"]}], "writers": null}')
    assert {(d["field"], d["json_type"]) for d in departures(body)} == {
        ("rating", "string"), ("genre", "number"), ("year", None), ("tags", "boolean"), ("tags", "string"), ("Title", "object"),
        ("actors", "string"), ("actors.age", "number"), ("actors.age", "string")}
    for other in (None, "", "null", "[1]", '{"year": 1', '{"year": NaN}', "[" * 100_000):
        assert departures(other) == []


def test_submissions_count_once(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "a", day, '{"year": 1}'), (1, "a", day, '{"year": 1}'), (2, "a", day - dt.timedelta(1), '{"year": 2}'),
            (3, None, day, '{"year": []}'), (4, "a", None, None)]
    submissions = spark.createDataFrame(rows, "submission_id long, source string, submitted_at timestamp_ntz, body string")
    assert {tuple(r) for r in producer_schema_drift(submissions).collect()} == {
        ("a", "year", "number", "undeclared", 2, day - dt.timedelta(1)), (None, "year", None, "undeclared", 1, day)}
