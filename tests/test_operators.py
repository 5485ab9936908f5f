"""Operators against brute-force computations on small random inputs (tiny blocks and buckets
force every carry path)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from eventlens.operators.joins import band_join
from eventlens.operators.sequence import with_previous
from eventlens.operators.windows import sliding_agg, sliding_count


def test_sliding_count_plans_agree(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 5000), rnd.choice([None, rnd.randint(0, 5000)]))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, lb BIGINT")
    expand = sliding_count(df, "t", ["k"], 300, 10, lower_bound=F.col("lb"), method="expand")
    delta = sliding_count(df, "t", ["k"], 300, 10, lower_bound=F.col("lb"), method="delta")
    assert expand.exceptAll(delta).count() == 0 and delta.exceptAll(expand).count() == 0
    want = {}
    for k, t, lb in rows:
        for e in range(0, 6000, 10):
            if t < e <= t + 300 and (lb is None or e > lb):
                want[(k, e)] = want.get((k, e), 0) + 1
    assert {(r.k, r.window_end): r["count"] for r in delta.collect()} == want


def test_sliding_min_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b"]), rnd.randint(0, 100), rnd.choice([None, rnd.uniform(-5, 5)])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, v DOUBLE")
    got = {(r.k, r.window_end): r.m for r in sliding_agg(df, "t", ["k"], 20, 5, F.col("v"), "min", "m").collect()}
    want = {}
    for k, t, v in rows:
        if v is None:
            continue
        for e in range(0, 200, 5):
            if t < e <= t + 20:
                want[(k, e)] = min(want.get((k, e), v), v)
    assert got == want


def test_band_join_matches_brute_force(spark):
    rnd = random.Random(7)
    left = [(i, rnd.choice(["x", "y", "z"]), rnd.randint(0, 60)) for i in range(80)]
    right = [(100 + i, rnd.choice(["x", "y", "w"]), rnd.randint(0, 60)) for i in range(80)]
    ldf = spark.createDataFrame(left, "lid BIGINT, key STRING, lt BIGINT")
    rdf = spark.createDataFrame(right, "rid BIGINT, key STRING, rt BIGINT")
    got = sorted((r.lid, r.rid) for r in band_join(ldf, rdf, "key", "lt", "rt", 5, 3).collect())
    want = sorted((a, b) for a, ka, ta in left for b, kb, tb in right if ka == kb and ta - 5 <= tb <= ta + 3)
    assert got == want


def test_previous_row_across_buckets(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice(["a", "b"]), rnd.randint(0, 1000), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq BIGINT, k STRING, t BIGINT, v DOUBLE")
    got = {r.seq: r.prev_v for r in with_previous(df, ["k"], ["t", "seq"], ["v"], F.expr("t div 37")).collect()}
    want, last = {}, {}
    for seq, k, t, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        want[seq] = last.get(k)
        last[k] = v
    assert got == want
