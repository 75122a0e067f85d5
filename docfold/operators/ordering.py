"""Order-dependent numbering and prefix maxima without single-task windows.

A window with an ``ORDER BY`` but no ``PARTITION BY`` (or partitioned by a
handful of sources) pulls all rows into one task.  These helpers instead
range-partition the rows on the ordering keys, materialize that layout in
the shared checkpoint folder (so partition ids are stable across the two
reads below), compute one small summary row per partition, and combine the
per-partition prefix of those summaries with a per-partition local pass.
The summaries hold one row per partition (and group), so they stay small
at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docfold.functions.time import ntz_micros
from docfold.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_number(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      name: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number per group in ``order_cols`` order.

    ``group_cols`` should have few distinct values (e.g. a source name); the
    summary table has one row per (partition, group).  The ordering must be
    total (unique keys) for the numbering to be deterministic.
    """
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    ranged = cut_lineage(ranged)
    summary = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.select("_part", *group_cols, "_first",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(summary, ["_part", *group_cols], "inner")
    return numbered.withColumn(
        name, F.col("_local") - F.col("_first") + F.col("_offset") + 1
    ).drop("_part", "_local", "_first", "_offset")


def prior_max(df: DataFrame, order_col: str, value_col: str, name: str,
              num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` over rows whose ``order_col`` is strictly smaller.

    ``order_col`` is a timestamp; rows sharing it never see each other.
    Null when no earlier row exists.
    """
    order_micros = ntz_micros(order_col)
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), order_col)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_ord", order_micros))
    ranged = cut_lineage(ranged)
    per_part = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select("_part", F.max("_pmax").over(earlier_parts).alias("_before"))
    within = Window.partitionBy("_part").orderBy("_ord").rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_lmax", F.max(value_col).over(within))
    return (local.join(prefix, "_part", "inner")
            .withColumn(name, F.greatest("_before", "_lmax"))
            .drop("_part", "_ord", "_before", "_lmax"))


def session_numbers(df: DataFrame, key_cols: list[str], time_col: str, tie_cols: list[str],
                    gap_seconds: int, name: str = "session", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: a session number, new whenever a key's next event is ``gap_seconds`` or more later.

    Rows are range-partitioned on ``(keys, time, ties)``, so one key with a
    large share of all rows is spread over many tasks.  Each row compares
    itself with its predecessor in that order: inside its partition, or the
    last row of the previous non-empty partition (from a one-row-per-
    partition summary).  Session numbers are running counts of session
    starts, offset by the starts in earlier partitions, so they are unique
    across the whole input and constant within a session.
    """
    order = [*key_cols, time_col, *tie_cols]
    t = ntz_micros(time_col)
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_t", t))
    ranged = cut_lineage(ranged)
    in_part = Window.partitionBy("_part").orderBy(*order)
    prev = F.struct(*[F.col(k) for k in key_cols], F.col("_t").alias("_t"))
    local = ranged.withColumn("_prev", F.lag(prev).over(in_part))

    last = ranged.groupBy("_part").agg(F.max_by(prev, F.struct(*order)).alias("_last"))
    earlier = Window.orderBy("_part")
    carry = last.select("_part", F.lag("_last").over(earlier).alias("_carry"))  # one row per partition
    joined = local.join(carry, "_part", "left")
    before = F.coalesce(F.col("_prev"), F.col("_carry"))
    same_key = F.lit(True)
    for k in key_cols:
        same_key = same_key & before[k].eqNullSafe(F.col(k))
    starts = (before.isNull() | ~same_key | (F.col("_t") - before["_t"] >= gap_seconds * 1_000_000)).cast("long")
    flagged = joined.withColumn("_start", starts)

    counts = flagged.groupBy("_part").agg(F.sum("_start").alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    running = F.sum("_start").over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    return (flagged.withColumn("_local", running).join(offsets, "_part", "left")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_t", "_prev", "_carry", "_start", "_local", "_offset"))


def running_value(df: DataFrame, key: str, order: list[str | Column], value: str, name: str, latest: bool = False,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` of a key's rows up to this one, or with ``latest`` the last that isn't null.

    Rows are range-partitioned on ``(key, order)``, so a key with a large share of all
    rows is spread over many tasks.  Only a partition's last key can go on in the next
    one, so a single row per partition carries what a key has reached over the edges.
    """
    def so_far(column: str, window: WindowSpec) -> Column:
        window = window.rowsBetween(Window.unboundedPreceding, 0)
        return (F.last(column, ignorenulls=True) if latest else F.max(column)).over(window)

    ranged = cut_lineage(df.repartitionByRange(_partitions(df, num_partitions), key, *order)
                         .sortWithinPartitions(key, *order)
                         .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")))
    local = ranged.withColumn("_own", so_far(value, Window.partitionBy("_part", key).orderBy("_at")))
    ends = local.groupBy("_part").agg(F.max_by(F.struct(F.col(key).alias("key"), F.col("_own").alias("own")), "_at").alias("end"))
    reached = ends.select("_part", "end.key", "end.own").withColumn(
        "reached", so_far("own", Window.partitionBy("key").orderBy("_part")))
    carried = reached.select("_part", F.lag(F.struct("key", "reached")).over(Window.orderBy("_part")).alias("_before"))
    before = F.when(F.col("_before.key") == F.col(key), F.col("_before.reached"))
    return (local.join(carried, "_part", "left")
            .withColumn(name, F.coalesce("_own", before) if latest else F.greatest("_own", before))
            .drop("_part", "_at", "_own", "_before"))
