"""Order-insensitive comparison of Spark and DuckDB result rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def canon(value):
    """A hashable, engine-neutral form of a result value (arrays compare as multisets)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        return round(float(value), 6)
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(sorted((canon(v) for v in value), key=repr))
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in records)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    left, right = rows_of(spark_rows), rows_of(duck_rows)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_duck = list((right - left).elements())[:5]
        raise AssertionError(f"{label}: {sum(left.values())} spark rows vs {sum(right.values())} sql rows\n"
                             f"only in spark: {only_spark}\nonly in sql: {only_duck}")
