"""Mix sources towards target weights by capped water-filling.

Each source should give a share of the mix in proportion to its weight, but no
document may be repeated more than ``max_epochs`` times.  The shares are found by
water-filling: sources whose share passes their cap stand at the cap, the rest
share what is left by weight, until no source is above its cap.  Each round is one
aggregation over the table of sources and caps at least one more source, and a few
rounds are enough in practice.

A target of 2.4 times a source's size takes every document twice and, for the
fraction, the documents first in a seeded random order until 0.4 of the source is
reached, to within half a document.  The cut in that order is found from a
histogram of the order and the rows of one of its 4,096 bins, so no task sees a
whole source; the documents themselves are never shuffled or sorted.

Sizes that are null count as 0, and a null source is a source of its own.  Rows
equal in every column share their draw.  Sources without any size take nothing.  Columns of
``docs`` named like the new ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.session import cut_lineage

BIN_BITS = 12
# Up to so many sources, their table (a few dozen bytes each) goes to every executor.
BROADCAST_SOURCES = 100_000


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sources`` (source, source_size, weight) plus ``target``: its part of the sum of all sizes.

    Without enough sources below their caps, all stand at their caps and the mix is smaller.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, clamped = (total / weight if weight else 0.0), 0
    while True:
        full = F.col("weight") * level >= cap
        now = sources.agg(F.count_if(full).alias("clamped"), F.sum(F.when(full, cap)).alias("taken"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if now.clamped == clamped or not now.weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level, clamped = (total - now.taken) / now.weight, now.clamped


def mix_sources(docs: DataFrame, size: Column, weights: DataFrame, source: str = "source",
                max_epochs: float = 3.0, seed: int = 11) -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target`` (its source's) and ``copies``.

    ``weights`` has one row (source, weight) for each source.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    sized = (docs.withColumns({"size": F.coalesce(size, F.lit(0)).cast("long"), "_draw": draw})
             .drop("source_size", "target", "copies"))
    drawn = cut_lineage(sized.select(F.col(source).alias("source"), "size", "_draw"))
    in_bin = F.shiftright("_draw", 64 - BIN_BITS)

    bins = drawn.groupBy("source", in_bin.alias("bin")).agg(F.sum("size").alias("bin_size"))
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    weighted = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    targets = fill_targets(cut_lineage(weighted.select("s.*", F.coalesce("w.weight", F.lit(0)).alias("weight"))),
                           max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # The bin in which the sum of sizes passes the rest, then the last draw in it that is still taken.
    so_far = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin"))
    edges = (bins.withColumn("end", so_far).alias("b")
             .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
             .where((F.col("rest") > 0) & (F.col("end") > F.col("rest")) & (F.col("end") - F.col("bin_size") <= F.col("rest")))
             .select("t.source", "bin", "rest", (F.col("end") - F.col("bin_size")).alias("start")))
    order = Window.partitionBy("e.source", "e.bin").orderBy("_draw")
    middle = F.col("start") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    cuts = (drawn.withColumn("bin", in_bin).alias("d")
            .join(_small(edges, targets).alias("e"),
                  F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.bin") == F.col("e.bin")))
            .select("e.source", "e.bin", "_draw", (middle <= F.col("rest")).alias("taken"))
            .groupBy("source").agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("_draw"))),
                                              F.shiftleft(F.min("bin").cast("long"), 64 - BIN_BITS) - 1).alias("cut")))
    plan = cut_lineage(targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
                       .select(F.col("t.source").alias("_source"), "source_size", "target", "epochs", "cut"))
    extra = F.coalesce((F.col("_draw") <= F.col("cut")).cast("long"), F.lit(0))
    return (sized.join(_small(plan, plan), F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("copies", F.when(F.col("source_size") > 0, F.col("epochs") + extra).otherwise(F.lit(0)))
            .drop("_source", "_draw", "epochs", "cut"))


def _small(table: DataFrame, sources: DataFrame) -> DataFrame:
    """``table`` (one row per source), sent to every executor if there are few enough sources."""
    return F.broadcast(table) if sources.count() <= BROADCAST_SOURCES else table
