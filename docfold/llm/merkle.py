"""A Merkle manifest of a dataset: one digest that vouches for every row, and proofs for any rows.

Rows are leaves.  The leaves of each group stand in order of their key; every ``RUN``
neighbours are hashed to a node one level up, until one node is left, the group's
subroot.  The subroots, in order of their groups, are the leaves of a last tree with the
same rule, whose top is the root.

Trees are built from aligned chunks of ``CHUNK`` nodes, each by one call, so a chunk rises
several levels at once and a table of any size takes a few rounds.

Proofs are made for whole chunks of leaves.  A chunk first works out which nodes
its wanted leaves can't derive themselves, each named once however many leaves need it
(an octopus multiproof).  Those few are fetched by one join; then the chunk derives the nodes that its
leaves share and writes out each leaf's own proof.

Digests are lowercase hex SHA-256 and enter the next hash as text.  Groups are compared as
text, null first.  Rows with equal keys are ordered by digest and are leaves of their own.
A table without rows has no root.
"""

from __future__ import annotations

import hashlib
from functools import cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.operators.ordering import global_row_number
from docfold.session import cut_lineage

RUN = 8
CHUNK = RUN ** 4
TOP = ""  # the tree over the subroots; groups have longer names
NODES = "tree string, level int, place long, size long, digest string"


class Manifest(NamedTuple):
    """``leaves``: tree, place, chunk, digest and the caller's ``row``; ``nodes``: all levels; ``trees``: one row per group."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame
    root: str | None


def record_digest(columns: list[str]) -> Column:
    """The digest of a row: each column as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _rise(nodes: pd.DataFrame) -> pd.DataFrame:
    """All nodes above one chunk of neighbours, until one is left or the chunk is used up."""
    nodes = nodes.sort_values("place")
    tree, level, size, place = nodes["tree"].iloc[0], nodes["level"].iloc[0], nodes["size"].iloc[0], nodes["place"].iloc[0]
    digests, width, above = list(nodes["digest"]), CHUNK, []
    while size > 1 and width > 1:
        digests = [_hash(digests[at:at + RUN]) for at in range(0, len(digests), RUN)]
        level, size, place, width = level + 1, -(-size // RUN), place // RUN, width // RUN
        above += [(tree, level, place + n, size, digest) for n, digest in enumerate(digests)]
    return pd.DataFrame(above, columns=["tree", "level", "place", "size", "digest"])


def grow_trees(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``NODES`` at level 0), the leaves included."""
    nodes, newest, level = leaves, leaves, 0
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        chunks = newest.where((F.col("level") == level) & (F.col("size") > 1)).groupBy("tree", F.expr(f"place div {CHUNK}"))
        newest = cut_lineage(chunks.applyInPandas(_rise, NODES))
        nodes, largest, level = nodes.unionByName(newest), -(-largest // CHUNK), level + 4
    return nodes


def _by_chunk(trees: DataFrame, size: str) -> DataFrame:
    """``trees`` with a row for each chunk of leaves, so that a join by chunk deals a large tree to many tasks."""
    last = F.expr(f"({size} - 1) div {CHUNK}")
    return trees.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("chunk"))


def build_manifest(rows: DataFrame, key: str, group: str, digest: str = "leaf") -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` holds each one's own digest (see ``record_digest``)."""
    name = F.coalesce(F.concat(F.lit("1"), F.col(f"`{group}`").cast("string")), F.lit("0"))
    named = rows.select(name.alias("tree"), F.col(f"`{key}`").alias("key"), F.col(f"`{digest}`").alias("digest"),
                        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    leaves = global_row_number(named, ["tree"], ["key", "digest"], "number").select(
        "tree", (F.col("number") - 1).alias("place"), "digest", "row")
    leaves = cut_lineage(leaves.withColumn("chunk", F.expr(f"place div {CHUNK}")))
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    nodes = grow_trees(leaves.join(_by_chunk(sizes, "size"), ["tree", "chunk"]).select("tree", F.lit(0).alias("level"), "place", "size", "digest"))
    subroots = nodes.where("size = 1").join(sizes.withColumnRenamed("size", "n_leaves"), "tree")
    trees = cut_lineage(global_row_number(subroots, [], ["tree"], "number").select(
        "tree", "n_leaves", F.col("digest").alias("subroot"), (F.col("number") - 1).alias("tree_place")))
    n_trees = trees.count()
    top = grow_trees(trees.select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("tree_place").alias("place"),
                                  F.lit(n_trees).cast("long").alias("size"), F.col("subroot").alias("digest")))
    root = top.where("size = 1").select("digest").first()
    return Manifest(leaves, nodes.unionByName(top), trees.withColumn("n_trees", F.lit(n_trees).cast("long")),
                    root.digest if root else None)


def _missing(known: set[int], size: int) -> list[tuple[int, int]]:
    """(level, place) of the nodes that the way up from ``known`` needs and that don't follow from them."""
    missing, level = [], 0
    while size > 1:
        runs = {place // RUN for place in known}
        missing += [(level, place) for run in runs for place in range(run * RUN, min(run * RUN + RUN, size))
                    if place not in known]
        known, size, level = runs, -(-size // RUN), level + 1
    return missing


def _missing_of_chunk(leaves: pd.DataFrame) -> pd.DataFrame:
    one = leaves.iloc[0]
    wanted = [(one.tree, *node) for node in _missing(set(leaves["place"]), one.n_leaves)]
    wanted += [(TOP, *node) for node in _missing({one.tree_place}, one.n_trees)]
    return pd.DataFrame([(one.tree, one.chunk, *node) for node in wanted],
                        columns=["for_tree", "chunk", "tree", "level", "place"])


def _steps(nodes: dict[int, str], fetched: dict[int, dict[int, str]], size: int):
    """A function from a place to its steps up: (its place in the run, the others of the run) for each level."""
    levels = []
    while size > 1:
        nodes = nodes | fetched.get(len(levels), {})
        runs = {run: [nodes[place] for place in range(run * RUN, min(run * RUN + RUN, size))]
                for run in {place // RUN for place in nodes}}
        levels.append(runs)
        nodes, size = {run: _hash(digests) for run, digests in runs.items()}, -(-size // RUN)

    @cache
    def up(place: int, level: int = 0) -> tuple[list[int], list[list[str]]]:
        if level == len(levels):
            return [], []
        run, at = levels[level][place // RUN], place % RUN
        places, siblings = up(place // RUN, level + 1)
        return [at, *places], [run[:at] + run[at + 1:], *siblings]

    return up


def _prove_chunk(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Each leaf of a chunk with its own proof."""
    nodes: dict[bool, dict[int, dict[int, str]]] = {True: {}, False: {}}
    for tree, level, place, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest"))):
        nodes[tree == TOP].setdefault(level, {})[place] = digest
    if not len(leaves):
        n_leaves, tree_place, n_trees, subroot = 0, 0, 0, ""
    else:
        n_leaves, tree_place, n_trees, subroot = (leaves[c][0].as_py() for c in ("n_leaves", "tree_place", "n_trees", "subroot"))
    own_places = leaves["place"].to_pylist()
    in_tree = _steps(dict(zip(own_places, leaves["digest"].to_pylist())), nodes[False], n_leaves)
    top_places, top_siblings = _steps({tree_place: subroot}, nodes[True], n_trees)(tree_place)
    proofs = [in_tree(place) for place in own_places]
    return pa.table({"row": leaves["row"], "digest": leaves["digest"], "subroot": leaves["subroot"],
                     "places": pa.array([places + top_places for places, _ in proofs], pa.list_(pa.int32())),
                     "siblings": pa.array([siblings + top_siblings for _, siblings in proofs],
                                          pa.list_(pa.list_(pa.string())))})


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The proof of each of ``leaves``, any rows of the manifest's leaves (all by default).

    ``row, digest, subroot`` and for each level from the leaf to the root ``siblings``, the
    other digests of its run, and ``places``, where in the run its own digest goes.
    """
    wanted = (leaves if leaves is not None else manifest.leaves).join(_by_chunk(manifest.trees, "n_leaves"), ["tree", "chunk"])
    missing = (wanted.select("tree", "chunk", "place", "n_leaves", "tree_place", "n_trees").groupBy("tree", "chunk")
               .applyInPandas(_missing_of_chunk, "for_tree string, chunk long, tree string, level int, place long"))
    fetched = missing.join(manifest.nodes.drop("size"), ["tree", "level", "place"])
    proof = (wanted.select("row", "digest", "subroot").schema.add("places", T.ArrayType(T.IntegerType()))
             .add("siblings", T.ArrayType(T.ArrayType(T.StringType()))))
    return wanted.groupBy("tree", "chunk").cogroup(fetched.groupBy("for_tree", "chunk")).applyInArrow(_prove_chunk, proof)


def fold_proof(leaf: Column, places: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it is the manifest's root if the leaf is right."""
    def up(node: Column, step: Column) -> Column:
        others, place = step["siblings"], step["places"]
        return F.sha2(F.concat_ws("", F.slice(others, 1, place), node, F.slice(others, place + 1, F.lit(RUN))), 256)

    return F.aggregate(F.arrays_zip(places.alias("places"), siblings.alias("siblings")), leaf, up)
