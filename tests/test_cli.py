"""The command line runs jobs and queries."""

from __future__ import annotations

from docfold.__main__ import main
from docfold.plans.film_index import FilmIndex


def test_cli_query_and_jobs(spark, data_root, tmp_path):
    catalog = str(data_root / "sf0.001")
    out = str(tmp_path / "changed")
    assert main(["query", "changed_since", "--catalog", catalog, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    index = str(tmp_path / "index")
    assert main(["full-load", "--catalog", catalog, "--index", index], spark=spark) == 0
    assert FilmIndex(spark, index).load_complete()
    assert main(["refresh", "--catalog", catalog, "--index", index], spark=spark) == 0
    assert FilmIndex(spark, index).table("cursors").select("batch").distinct().count() == 2
