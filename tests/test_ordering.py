"""Range-partitioned numbering and prefix maxima against brute force."""

from __future__ import annotations

import datetime as dt
import random

from docfold.operators.ordering import global_row_number, prior_max, running_value, session_numbers


def test_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), f"id{i:04d}", rnd.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id string, k int").repartition(5)
    got = {(r["g"], r["id"]): r["rn"] for r in global_row_number(df, ["g"], ["k", "id"], "rn", 6).collect()}
    for g in "ab":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        assert [got[(g, r[1])] for r in ordered] == list(range(1, len(ordered) + 1))


def test_prior_max(spark):
    rnd = random.Random(3)
    base = dt.datetime(2021, 1, 1)
    rows = [(i, base + dt.timedelta(minutes=rnd.randint(0, 50)), base + dt.timedelta(hours=rnd.randint(0, 99)))
            for i in range(400)]
    df = spark.createDataFrame(rows, "i int, r timestamp_ntz, v timestamp_ntz").repartition(4)
    got = {r["i"]: r["m"] for r in prior_max(df, "r", "v", "m", 5).collect()}
    for i, r, _ in rows:
        earlier = [v for _, r2, v in rows if r2 < r]
        assert got[i] == (max(earlier) if earlier else None)


def test_session_numbers_hot_key_across_partitions(spark):
    base = dt.datetime(2021, 1, 1)
    # One busy key with gaps of 10 and 40 minutes alternating, spread over many partitions.
    times, t = [], base
    for i in range(300):
        times.append(t)
        t += dt.timedelta(minutes=10 if i % 3 else 40)
    rows = [("k", i, ts) for i, ts in enumerate(times)] + [("z", 1000, base)]
    df = spark.createDataFrame(rows, "key string, seq int, t timestamp_ntz")
    from docfold.operators.ordering import session_numbers

    got = session_numbers(df, ["key"], "t", ["seq"], 1800, "s", num_partitions=7).collect()
    expected = 1 + sum(1 for a, b in zip(times, times[1:]) if b - a >= dt.timedelta(minutes=30))
    assert len({r["s"] for r in got if r["key"] == "k"}) == expected
    assert len({r["s"] for r in got}) == expected + 1


def test_running_values_cross_partition_edges(spark):
    """One key holds nearly all rows and spans many partitions."""
    rows = [("busy" if i % 50 else f"k{i % 7}", i, (i * 37) % 101 if i % 9 == 0 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(6)
    for latest in (False, True):
        expected, seen = {}, {}
        for key, at, value in rows:
            if value is not None:
                seen[key] = value if latest else max(value, seen.get(key, value))
            expected[at] = seen.get(key)
        found = running_value(df, "k", ["at"], "v", "so_far", latest, num_partitions=16)
        assert {r["at"]: r["so_far"] for r in found.collect()} == expected
