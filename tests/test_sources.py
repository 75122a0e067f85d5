"""The validating table reader."""

from __future__ import annotations

import pytest

from docfold.sources.catalog import Catalog, SchemaMismatch, read_table


def test_reader_projects_declared_columns(spark, sf001):
    df = read_table(spark, sf001, "person")
    assert df.columns == ["id", "full_name", "created_at", "updated_at"]
    assert dict(df.dtypes)["updated_at"] == "timestamp_ntz"


def test_reader_fails_on_missing_column_or_type(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([("g1", "Drama")], "id string, name string").write.parquet(f"{folder}/genre.parquet")
    with pytest.raises(SchemaMismatch, match="missing column updated_at"):
        Catalog(spark, folder).genre
    spark.createDataFrame([("s", 1)], "source string, high_water int").write.parquet(
        f"{folder}/sync_cursors.parquet")
    with pytest.raises(SchemaMismatch, match="high_water is int"):
        read_table(spark, folder, "sync_cursors")


def test_jdbc_catalog_maps_types_and_checks_columns(spark, monkeypatch):
    """The JDBC reader is replaced by in-memory rows shaped like a database's answer (made up)."""
    import datetime as dt
    from decimal import Decimal

    from docfold.sources import catalog, jdbc

    def fake_read(spark_, url, table, properties=None, **options):
        if table == "content.person":
            return spark_.createDataFrame([("p1", "Ann Lee", dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2))],
                                          "id string, full_name string, created_at timestamp, updated_at timestamp")
        return spark_.createDataFrame([("f1", "A", Decimal("7.50"))], "id string, title string, rating decimal(4,2)")

    monkeypatch.setattr(jdbc, "read_jdbc_table", fake_read)
    cat = catalog.JdbcCatalog(spark, "jdbc:postgresql://db/movies")
    person = cat.person
    assert dict(person.dtypes)["updated_at"] == "timestamp_ntz"
    assert person.first()["updated_at"] == dt.datetime(2021, 1, 2)
    with pytest.raises(SchemaMismatch, match="missing column description"):
        cat.film_work
