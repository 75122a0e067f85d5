"""Declared schemas and a validating reader for the catalogue tables.

Each table is read from ``<base>/<name>.parquet``.  The reader checks the
file schema against the declared one before any data is read (a missing
column or a changed type fails fast) and projects only the declared
columns, so Parquet column pruning and filter pushdown stay intact.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NTZ = T.TimestampNTZType()
STR = T.StringType()
PERSON_ARRAY = T.ArrayType(T.StructType([T.StructField("id", STR), T.StructField("name", STR)]))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "film_work": _schema(("id", STR), ("title", STR), ("description", STR),
                         ("creation_date", T.DateType()), ("rating", T.DoubleType()),
                         ("type", STR), ("created_at", NTZ), ("updated_at", NTZ)),
    "person": _schema(("id", STR), ("full_name", STR), ("created_at", NTZ), ("updated_at", NTZ)),
    "genre": _schema(("id", STR), ("name", STR), ("description", STR),
                     ("created_at", NTZ), ("updated_at", NTZ)),
    "person_film_work": _schema(("id", STR), ("film_work_id", STR), ("person_id", STR),
                                ("role", STR), ("created_at", NTZ)),
    "genre_film_work": _schema(("id", STR), ("film_work_id", STR), ("genre_id", STR),
                               ("created_at", NTZ)),
    "entity_changes": _schema(("change_seq", T.LongType()), ("source", STR), ("entity_id", STR),
                              ("op", STR), ("updated_at", NTZ), ("received_at", NTZ)),
    "link_changes": _schema(("change_seq", T.LongType()), ("source", STR), ("entity_id", STR), ("op", STR),
                            ("film_work_id", STR), ("updated_at", NTZ), ("received_at", NTZ)),
    "bulk_responses": _schema(("response_id", T.LongType()), ("sent_at", NTZ), ("index_name", STR),
                              ("status_code", T.IntegerType()), ("body", STR)),
    "doc_submissions": _schema(("submission_id", T.LongType()), ("film_work_id", STR), ("source", STR),
                               ("submitted_at", NTZ), ("body", STR)),
    "movie_index": _schema(("id", STR), ("version", T.LongType()), ("indexed_at", NTZ),
                           ("title", STR), ("rating", T.DoubleType()), ("description", STR),
                           ("genre", T.ArrayType(STR)), ("director", T.ArrayType(STR)),
                           ("actors_names", T.ArrayType(STR)), ("writers_names", T.ArrayType(STR)),
                           ("actors", PERSON_ARRAY), ("writers", PERSON_ARRAY)),
    "sync_cursors": _schema(("source", STR), ("high_water", NTZ), ("saved_at", NTZ)),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _strip_nullability(dtype: T.DataType) -> str:
    return dtype.simpleString()


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(found[field.name]) != _strip_nullability(field.dataType):
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet``, validated against its declared schema."""
    declared = schema or TABLE_SCHEMAS[name]
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


class Catalog:
    """The catalogue and side tables under one base folder, read lazily.

    Attribute access (``cat.film_work``) returns the validated DataFrame;
    each table is resolved once per catalogue object, so that one pass sees
    one state of it.  Repeated passes start from ``refreshed()``.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def refreshed(self) -> Catalog:
        """The same catalogue as it is now, with files that were added since tables were first read."""
        other = copy.copy(self)
        other._cache = {}
        return other

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


class JdbcCatalog(Catalog):
    """The catalogue read from a relational database through Spark's JDBC source.

    ``tables`` maps table names to ``read_jdbc_table`` keyword arguments
    (partition column and bounds, or predicates) so large tables are read by
    many tasks; every table is checked against its declared schema after the
    JDBC types are mapped (timestamps without time zone are cast to
    ``timestamp_ntz``).
    """

    def __init__(self, spark: SparkSession, url: str, schema: str = "content",
                 properties: dict | None = None, tables: dict | None = None):
        super().__init__(spark, url)
        self.url = url
        self.db_schema = schema
        self.properties = properties or {}
        self.options = tables or {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            from docfold.sources.jdbc import read_jdbc_table

            declared = TABLE_SCHEMAS[name]
            df = read_jdbc_table(self.spark, self.url, f"{self.db_schema}.{name}",
                                 properties=self.properties, **self.options.get(name, {}))
            missing = [f.name for f in declared.fields if f.name not in df.columns]
            if missing:
                raise SchemaMismatch(f"{name}: " + "; ".join(f"missing column {m}" for m in missing))
            # JDBC types map loosely (numeric, timestamp with zone): cast to the declared ones.
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
            check_schema(name, df.schema, declared)
            self._cache[name] = df
        return self._cache[name]
