"""Connected components of a graph held in a DataFrame of links.

The links are rewritten into stars around the smallest node of each component, by
the large-star and small-star steps in turn.  A step needs the smallest neighbour of
each node, which is combined before the shuffle, and a join with the links, which
Spark can split where a node has very many; no component is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.session import cut_lineage


def _star(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's (larger, or smaller) neighbours to the smallest node around it."""
    ways = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if not only_smaller:
        ways = ways.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = ways.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = ways.join(least, "node")
    if only_smaller:
        nodes = moved.select("other", "least").unionByName(least.select(F.col("node").alias("other"), "least"))
    else:
        nodes = moved.where(F.col("other") > F.col("node")).select("other", "least")
    return nodes.where(F.col("other") > F.col("least")).select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has columns ``a`` and ``b`` of one type; their order, repeats and
    links of a node to itself do not matter.  The component is its smallest node.
    """
    stars = cut_lineage(links.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        mark = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, stars = mark, cut_lineage(_star(_star(stars, only_smaller=False), only_smaller=True))
