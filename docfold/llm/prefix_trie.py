"""The trie of conversation beginnings: which conversations share their first turns, and how much text that saves.

A node stands for one sequence of first turns; conversations that begin with it are its
members.  Nodes go by their smallest member and their depth, which together are unique.

Each turn is reduced to a digest before anything is moved, and a beginning's digest is the
exclusive or of its turns' digests, each mixed with its place, so it grows turn by turn
in one pass.  A count-min sketch of all these digests then screens them: where one of its
lines counted a beginning once, nobody else has it, and the node is written from the
conversation's own rows.  Only beginnings that may be shared are shuffled and grouped.
The sketch has a fixed size; on more data fewer nodes are screened out, with the same result.

Figures of whole subtrees need no walk through the levels: every node's own figure is
booked with its smallest member, summed up along that conversation from the end, and each
member then adds one number to each of its beginnings.

Null roles and texts equal empty ones.  Turns are taken by ``turn``, null first, ties by
content; repeated rows are turns of their own.  Other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfold.session import cut_lineage

SKETCH_CELLS = 1 << 26  # counters in each of the sketch's two lines, one bit each when they are sent around
_BITMAP_BYTES = 4096  # what Spark's bitmap functions put into one bucket


class Trie(NamedTuple):
    """``nodes``: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes.

    ``ends``: conv_id and depth of a node, and ``member``, a conversation that ends there.
    """

    nodes: DataFrame
    ends: DataFrame


def conversation_beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, depth, n_bytes, length`` and the digest (``left``, ``right``) of all turns up to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    hashed = turns.select("conv_id", "turn", content.alias("content"), F.octet_length(text).cast("long").alias("n_bytes"))
    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy(F.asc_nulls_first("turn"), "content")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.select("*", F.row_number().over(in_order).alias("depth"))
    halves = [F.bit_xor(F.xxhash64(F.lit(seed), "depth", "content")).over(so_far).alias(name)
              for seed, name in enumerate(("left", "right"))]
    return placed.select("conv_id", "depth", "n_bytes", F.count(F.lit(1)).over(whole).alias("length"), *halves)


def busy_cells(beginnings: DataFrame, cells: int) -> np.ndarray:
    """The count-min sketch of all beginnings, as one bit per counter: whether it counted more than one."""
    lines = [F.struct(F.lit(line).alias("line"), F.pmod(half, F.lit(cells)).alias("cell"))
             for line, half in enumerate(("left", "right"))]
    busy = (beginnings.select(F.inline(F.array(*lines))).groupBy("line", "cell").count().where("count > 1")
            .withColumn("number", F.col("cell") + 1))  # the bitmap functions count from 1
    bitmaps = busy.groupBy("line", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    sketch = np.zeros((2, -(-cells // (8 * _BITMAP_BYTES)), _BITMAP_BYTES), np.uint8)
    for row in bitmaps.toLocalIterator():
        sketch[row.line, row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return sketch.reshape(2, -1)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = SKETCH_CELLS) -> Trie:
    """The trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` (``conv_id``) adds conversations without turns; they belong to the
    root alone.  Without any conversation there is no node.
    """
    spark = turns.sparkSession
    beginnings = cut_lineage(conversation_beginnings(turns))
    sketch = spark.sparkContext.broadcast(busy_cells(beginnings, cells))

    @F.pandas_udf("boolean")
    def perhaps_shared(left: pd.Series, right: pd.Series) -> pd.Series:
        found = np.ones(len(left), bool)
        for bits, half in zip(sketch.value, (left, right)):
            cell = half.to_numpy() % cells
            found &= (bits[cell >> 3] >> (cell & 7) & 1).astype(bool)
        return pd.Series(found)

    screened = beginnings.withColumn("shared", perhaps_shared("left", "right"))
    shared = screened.where("shared")
    groups = shared.groupBy("left", "right").agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("longest"))
    alone = screened.where("not shared").select("*", F.col("conv_id").alias("owner"), F.lit(1).cast("long").alias("n_convs"),
                                                F.col("length").alias("longest"))
    members = cut_lineage(_subtree_shares(shared.join(groups, ["left", "right"]).unionByName(alone)))

    starts = members.where("depth = 1").select("conv_id", "owns", "leaf", "saved")
    ids = starts.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id")).distinct()
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()
    below = starts.agg(F.sum(F.col("owns").cast("long")).alias("children"), F.sum("leaf").alias("leaves"),
                       F.sum("saved").alias("saved")).first()
    root = [(top.conv_id, 0, None, top.n_convs, below.children or 0, below.leaves or 1, below.saved or 0)]

    parent = F.when(F.col("depth") == 1, F.lit(top.conv_id)).otherwise(F.col("parent")).cast("long")
    grouped = members.where("shared").groupBy("left", "right").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"),
        F.min_by(parent, "conv_id").alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("opens").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    tails = members.where("not shared").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"), "n_convs",
        F.col("opens").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_bytes"))
    nodes = tails.unionByName(grouped.drop("left", "right"))
    ends = members.where("depth = length").select(F.col("owner").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
                                                  F.col("conv_id").alias("member"))
    if top.n_convs:
        nodes = nodes.union(spark.createDataFrame(root, nodes.schema))
        turnless = ids.join(starts, "conv_id", "left_anti")
        ends = ends.union(turnless.select(F.lit(top.conv_id), F.lit(0).cast("long"), "conv_id"))
    return Trie(nodes, ends)


def _subtree_shares(known: DataFrame) -> DataFrame:
    """What each member adds to the node of each of its beginnings: ``opens`` a child, ends in a ``leaf``, ``saved`` bytes."""
    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy("depth")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    owned = known.withColumn("owns", F.col("owner") == F.col("conv_id")).withColumn(
        "own_saving", F.when(F.col("owns"), (F.col("n_convs") - 1) * F.col("n_bytes")).otherwise(0))
    ends_in_leaf = F.col("owns") & (F.col("depth") == F.col("length")) & (F.col("longest") == F.col("depth"))
    return owned.select(
        "left", "right", "shared", "conv_id", "depth", "length", "owner", "n_convs", "owns",
        F.lag("owner").over(in_order).alias("parent"),
        F.coalesce(F.lead("owns").over(in_order), F.lit(False)).cast("long").alias("opens"),
        F.max(ends_in_leaf.cast("long")).over(whole).alias("leaf"),
        (F.sum("own_saving").over(whole) - F.coalesce(F.sum("own_saving").over(before), F.lit(0))).alias("saved"))
