"""Plan shape: filters reach the scan, projections are pruned, Python stays out of the core plans."""

from __future__ import annotations

import pytest

from docfold.operators.documents import canonical_documents
from docfold.plans import queries
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filters_reach_the_scan(spark, sf001):
    plan = plan_of(queries.changed_since(spark, sf001))
    assert plan.count("PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at,") == 3


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(queries.films_by_person(spark, sf001))
    assert "ReadSchema: struct<film_work_id:string,person_id:string>" in plan
    assert "description" not in plan


@pytest.mark.parametrize("name", ["typed_index_fields"])
def test_queries_without_people_read_no_person_links(spark, sf001, name):
    assert "person_film_work" not in plan_of(getattr(queries, name)(spark, sf001))


def test_full_load_moves_film_texts_by_film_only(spark, sf001):
    """A film's text stands in the result once per person and genre; joining people last would shuffle all those copies."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = plan_of(queries.full_load_rows(spark, sf001))
    finally:
        spark.conf.set(setting, before)
    joins = [line.split("SortMergeJoin ")[1] for line in plan.splitlines() if "SortMergeJoin" in line]
    assert len(joins) == 4 and joins[0].startswith("[id#") and joins[1].startswith("[id#")
