"""How the documents that producers submit depart from the declared index mapping.

Each body is parsed once, in Arrow batches, as its arrays may nest to any depth; only
the few departures leave the parser, so bodies are never shuffled.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.validation import INDEX_MAPPING, PEOPLE_ARRAY_FIELDS

_JSON_TYPES = {"keyword": "string", "text": "string", "float": "number", "nested": "object"}


def _declared(properties: dict, prefix: str = "") -> dict[str, str]:
    """Field name to JSON type, people's fields as ``actors.name``."""
    types = {}
    for name, mapping in properties.items():
        types[prefix + name] = _JSON_TYPES[mapping["type"]]
        types |= _declared(mapping.get("properties", {}), f"{name}.")
    return types


DECLARED_TYPES = _declared(INDEX_MAPPING["mappings"]["properties"])


def _elements(value: object) -> list:
    """The values in a field: its own, or those in its arrays, however deep."""
    found, waiting = [], [value]
    while waiting:
        item = waiting.pop()
        if isinstance(item, list):
            waiting.extend(item)
        else:
            found.append(item)
    return found


def _json_type(value: object) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    return "string" if isinstance(value, str) else "object" if isinstance(value, dict) else "number"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def departures(body: str | None) -> list[dict]:
    """Each field of a JSON object with a type that the mapping does not declare for it.

    An undeclared field without any typed value comes with a null type.  Null bodies and
    those that hold no JSON object depart in nothing.
    """
    try:
        document = json.loads(body or "", parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return []
    if not isinstance(document, dict):
        return []
    types: dict[str, set] = {}
    for name, value in document.items():
        values = _elements(value)
        types.setdefault(name, set()).update(map(_json_type, values))
        if name in PEOPLE_ARRAY_FIELDS:
            for person in values:
                for key, inner in person.items() if isinstance(person, dict) else ():
                    types.setdefault(f"{name}.{key}", set()).update(map(_json_type, _elements(inner)))
    return [{"field": name, "json_type": found} for name, all_found in types.items()
            for found in (all_found - {None} or ({None} if name not in DECLARED_TYPES else ()))
            if found != DECLARED_TYPES.get(name, "")]


def _all_departures(bodies: pd.Series) -> pd.Series:
    return bodies.map(departures)


def producer_schema_drift(submissions: DataFrame) -> DataFrame:
    """Undeclared fields and changed types per producer, with the submissions that have them and the first time seen.

    Repeated rows count once; submissions without a source form a group of their own.
    """
    parsed = F.pandas_udf(_all_departures, "array<struct<field:string,json_type:string>>")
    found = submissions.select("submission_id", "source", "submitted_at", F.inline(parsed("body")))
    problem = F.when(F.col("field").isin(*DECLARED_TYPES), "changed_type").otherwise("undeclared")
    return (found.groupBy("source", "field", "json_type")
            .agg(F.count_distinct("submission_id").alias("submissions"), F.min("submitted_at").alias("first_seen"))
            .select("source", "field", "json_type", problem.alias("problem"), "submissions", "first_seen"))
