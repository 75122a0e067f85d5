"""Parallel reads of a relational source through Spark's JDBC data source.

The catalogue normally lives in a relational database.  Reading it with one
connection and a client-side cursor does not scale; Spark's JDBC source
splits the scan into ``num_partitions`` range queries on a numeric or date
column (or explicit ``predicates``), each fetched in ``fetch_size`` batches
by its own task.  Filters and projections applied to the result are pushed
into the generated SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, *,
                    properties: dict | None = None,
                    partition_column: str | None = None,
                    lower_bound: object = None, upper_bound: object = None,
                    num_partitions: int | None = None,
                    predicates: list[str] | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` (or a parenthesized query with an alias) in parallel."""
    # Timestamps without time zone stay zone-free (read as timestamp_ntz, not shifted by the JVM zone).
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
