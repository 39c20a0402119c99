"""Skew-safe per-key sequences and dense ids, against brute force in Python."""

import random

from pyspark.sql import functions as F

from inkwell.operators.merge import dense_ids, missing_ids
from inkwell.operators.sequence import with_last_matching_before, with_previous

STATUSES = ["sent", "delivered", "completed", "declined", None]


def _rows(seed=3, n=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds most rows so it spans several range partitions.
        key = "hot" if rng.random() < 0.6 else f"k{rng.randrange(200)}"
        rows.append((key, rng.randrange(10_000), i, rng.choice(STATUSES)))
    return rows


def _by_key(rows):
    out = {}
    for key, order, tie, status in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out.setdefault(key, []).append((order, tie, status))
    return out


def test_with_previous_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o int, t int, status string")
    got = with_previous(df, "k", ["o", "t"], "status", "prev").collect()
    expected = {}
    for key, seq in _by_key(rows).items():
        for i, (o, t, _) in enumerate(seq):
            expected[(key, o, t)] = (seq[i - 1][2] if i > 0 else None, i > 0)
    assert {(r.k, r.o, r.t): (r.prev, r.has_prev) for r in got} == expected


def test_with_last_matching_before_matches_brute_force(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "k string, o int, t int, status string")
    final = F.col("status").isin("completed", "declined")
    got = with_last_matching_before(df, "k", ["o", "t"], "status", final, "last_final").collect()
    expected = {}
    for key, seq in _by_key(rows).items():
        last = None
        for o, t, status in seq:
            expected[(key, o, t)] = last
            if status in ("completed", "declined"):
                last = status
    assert {(r.k, r.o, r.t): r.last_final for r in got} == expected


def test_dense_ids_follow_order(spark):
    rng = random.Random(11)
    rows = [(f"id{i}", rng.randrange(1_000_000), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "name string, a int, b int").repartition(13)
    got = dense_ids(df, F.struct("a", "b").asc(), 41).collect()
    ids = {r.name: r.id for r in got}
    ordered = [name for name, _, _ in sorted(rows, key=lambda r: (r[1], r[2]))]
    assert [ids[n] for n in ordered] == list(range(42, 42 + len(rows)))


def test_rows_keep_the_ids_they_have(spark):
    rows = [(i, 1000 + i if i % 3 else None) for i in random.Random(5).sample(range(3000), 3000)]
    df = spark.createDataFrame(rows, "place int, id bigint").repartition(7)
    got = {r.place: r.id for r in missing_ids(df, F.col("place").asc(), 41).collect()}
    assert got == {i: 1000 + i if i % 3 else 42 + i // 3 for i in range(3000)}
