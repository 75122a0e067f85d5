"""A uniform random shuffle of rows into shards of exactly equal size.

The shuffle runs as parallel random permutations do: the rows lie in blocks; a
communication matrix says how many rows of each block go to each cell of the
result; every block is permuted on its own and cut at those counts; the cells
exchange their rows and are permuted once more.  The matrix is drawn before any row
moves, from the hypergeometric law that a uniform permutation of all rows would
give its counts, so every permutation is equally likely while cell sizes, and with
them shard sizes and slots, are fixed numbers.

A shard is a run of neighbouring cells, so neither a shard nor a group of equal rows
ever has to fit into one task; each block and each cell is sorted by one task, which
can spill.  Equal rows are numbered, so that they are shuffled like any others.  All randomness comes from hashes of the seed and the rows, so a lost task
or a second run gives the same shards, whatever the layout of the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.operators.ordering import global_row_number
from docfold.session import cut_lineage

BLOCK_ROWS = 20_000
MAX_BLOCKS = 1_024  # the matrix has so many rows and columns at most, and is drawn by one task


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _uniform(*key: Column) -> Column:
    """A number in (0, 1) that is a hash of the key."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + 0.5) * F.lit(2.0 ** -53)


def _log_factorial(n: Column) -> Column:
    """ln n!: exact up to 20, then Stirling's series, whose error is below 1e-12 from there."""
    x = n.cast("double")
    series = (x * F.ln(x) - x + F.ln(x * (2 * math.pi)) / 2 + 1 / (x * 12) - 1 / (x * x * x * 360)
              + 1 / (x * x * x * x * x * 1260))
    return F.when(n <= 20, F.ln(F.factorial(n.cast("int")))).otherwise(series)


def hypergeometric(good: Column, bad: Column, draws: Column, *key: Column) -> Column:
    """How many good ones are among ``draws`` drawn without replacement: a random number for ``key``.

    Ratio-of-uniforms rejection with Stadlober's hat: its cost does not depend on the counts.
    """
    def log_weight(c: Column, k: Column) -> Column:
        return -(_log_factorial(k) + _log_factorial(c["good"] - k) + _log_factorial(c["draws"] - k)
                 + _log_factorial(c["bad"] - c["draws"] + k))

    def measured(c: Column) -> Column:
        good, bad, draws = (c[name].cast("double") for name in ("good", "bad", "draws"))
        total = F.greatest(good + bad, F.lit(1.0))
        mean = draws * good / total
        variance = mean * bad / total * (total - draws) / F.greatest(total - 1, F.lit(1.0))
        mode = F.floor((draws + 1) * (good + 1) / (total + 2)).cast("long")
        low, high = F.greatest(F.lit(0).cast("long"), c["draws"] - c["bad"]), F.least(c["good"], c["draws"])
        mode = F.greatest(low, F.least(high, mode))
        return F.struct(
            c["good"].alias("good"), c["bad"].alias("bad"), c["draws"].alias("draws"), low.alias("low"),
            high.alias("high"), mode.alias("mode"), log_weight(c, mode).alias("peak"), (mean + 0.5).alias("centre"),
            (F.sqrt(variance + 0.5) * (2 * math.sqrt(2 / math.e)) + 3 - 2 * math.sqrt(3 / math.e)).alias("width"))

    def attempt(c: Column, i: Column) -> Column:
        u, v = _uniform(*key, i, F.lit(0)), _uniform(*key, i, F.lit(1))
        point = F.struct(u.alias("u"), F.floor(c["centre"] + c["width"] * (v - 0.5) / u).alias("k"))
        return _let(point, lambda p: F.when(
            (p["k"] >= c["low"]) & (p["k"] <= c["high"]),
            F.when(F.ln(p["u"]) * 2 <= log_weight(c, p["k"]) - c["peak"], p["k"])))

    # About three in four attempts are accepted; that 100 all fail does not happen.
    counts = F.struct(good.alias("good"), bad.alias("bad"), draws.alias("draws"))
    return _let(counts, lambda c: _let(measured(c), lambda m: F.coalesce(
        F.aggregate(F.sequence(F.lit(1), F.lit(100)), F.lit(None).cast("long"),
                    lambda found, i: F.coalesce(found, attempt(m, i))), m["mode"])))


def communication_matrix(blocks: DataFrame, cells: int, seed: int) -> DataFrame:
    """(block, ends): after how many of its permuted rows the part of each cell ends, for each block.

    ``blocks`` has (block, rows).  Cell j holds the places from ``j * n // cells`` up
    to ``(j + 1) * n // cells`` of all n.  Each block takes a sample of the places left.
    """
    def place(state: Column, block: Column) -> Column:
        def fill(row: Column, cell: Column) -> Column:
            free = state["free"][cell]
            got = hypergeometric(free, row["others"] - free, row["rows"], F.lit(seed), block["block"], cell)
            return _let(got, lambda n: F.struct(
                (row["others"] - free).alias("others"), (row["rows"] - n).alias("rows"),
                F.concat(row["left"], F.array(free - n)).alias("left"),
                F.concat(row["ends"], F.array(block["rows"] - row["rows"] + n)).alias("ends")))

        start = F.struct(state["total"].alias("others"), block["rows"].alias("rows"), none.alias("left"), none.alias("ends"))
        filled = F.aggregate(F.sequence(F.lit(0), F.lit(cells - 1)), start, fill)
        return _let(filled, lambda row: F.struct(
            row["left"].alias("free"), (state["total"] - block["rows"]).alias("total"),
            F.concat(state["matrix"], F.array(F.struct(block["block"].alias("block"), row["ends"].alias("ends")))
                     ).alias("matrix")))

    none = F.array().cast("array<bigint>")
    gathered = blocks.agg(F.sort_array(F.collect_list(F.struct("block", "rows"))).alias("blocks"),
                          F.coalesce(F.sum("rows"), F.lit(0)).alias("total"))
    free = F.transform(F.sequence(F.lit(0), F.lit(cells - 1)),
                       lambda j: _cell_start(F.col("total"), j + 1, cells) - _cell_start(F.col("total"), j, cells))
    start = F.struct(free.alias("free"), F.col("total").alias("total"),
                     F.array().cast("array<struct<block:bigint,ends:array<bigint>>>").alias("matrix"))
    return gathered.select(F.inline(F.aggregate("blocks", start, place)["matrix"]))


def _cell_start(total: Column, cell: Column, cells: int) -> Column:
    """The first place of a cell (exact below 9e12 rows)."""
    return F.floor(total * cell / cells)


def _spread_large_groups(mixed: DataFrame, most: int) -> DataFrame:
    """``mixed`` with a ``_mix`` of its own for each row of a group of more than ``most`` equal ones.

    Such a group would fill a block.  Its rows are numbered over many tasks; as they are equal, it makes no
    difference which of them gets which number.
    """
    large = cut_lineage(mixed.groupBy("_mix").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select("_mix"))
    if large.isEmpty():
        return mixed
    found = mixed.join(F.broadcast(large), "_mix", "left_semi").withColumn("_tie", F.monotonically_increasing_id())
    numbered = global_row_number(found, [], ["_mix", "_tie"], name="_number")
    return (mixed.join(F.broadcast(large), "_mix", "left_anti")
            .unionByName(numbered.withColumn("_mix", F.xxhash64("_mix", "_number")).drop("_tie", "_number")))


def shard_rows(rows: DataFrame, shards: int, seed: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0 on.

    Shard sizes differ by one row at most.  Any column may be null; columns named
    ``shard`` or ``slot`` are replaced.  Columns of map type cannot be hashed and raise.
    """
    rows = rows.drop("shard", "slot")
    mixed = rows.withColumn("_mix", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns]))
    total = rows.count()
    blocks = min(MAX_BLOCKS, math.ceil(total / block_rows) or 1)
    cells = shards * math.ceil(blocks / shards)
    mixed = _spread_large_groups(mixed, max(1, block_rows // 10))
    blocked = mixed.withColumn("_block", F.pmod("_mix", F.lit(blocks)))
    matrix = communication_matrix(blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("rows"))
                                  .withColumnRenamed("_block", "block"), cells, seed)

    # Equal rows are neighbours in this first order of their block; their places in it tell them apart.
    in_block = Window.partitionBy("_block")
    distinct = blocked.withColumn("_mix", F.xxhash64("_mix", F.row_number().over(in_block.orderBy("_mix"))))
    permuted = distinct.withColumn("_rank", F.row_number().over(in_block.orderBy("_mix")) - 1)
    # The cell is the number of parts that end at or before the row's rank: a binary search in the ends.
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(cells.bit_length()))])
    cell = F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get("ends", found + step - 1) <= F.col("_rank"), found + step).otherwise(found))
    per_shard = cells // shards
    sent = (permuted.join(F.broadcast(matrix), permuted["_block"] == matrix["block"])
            .withColumn("_cell", cell).drop("block", "ends", "_rank", "_block"))
    again = Window.partitionBy("_cell").orderBy(F.xxhash64(F.lit(seed), "_mix"), "_mix")
    shard = F.floor(F.col("_cell") / per_shard)
    before = _cell_start(F.lit(total), F.col("_cell"), cells) - _cell_start(F.lit(total), shard * per_shard, cells)
    return (sent.withColumn("slot", before + F.row_number().over(again) - 1)
            .withColumn("shard", shard.cast("int")).drop("_cell", "_mix"))
