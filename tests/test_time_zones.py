"""Results do not depend on the session time zone: the tables' timestamps carry none."""

from __future__ import annotations

import pytest

from docfold.plans import queries

TIME_QUERIES = ["changed_since", "advance_cursors",
                
                "paged_change_scan", "refresh_backlog"]


@pytest.mark.parametrize("name", TIME_QUERIES)
def test_same_rows_in_another_zone(spark, odd_dir, name):
    utc = sorted(getattr(queries, name)(spark, odd_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(getattr(queries, name)(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
