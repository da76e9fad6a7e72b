"""Positions, exact percentiles, quantile buckets and top-k against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.operators.ranking import exact_percentiles, ntile, top_k_per_group, with_position


def skewed(seed: int, n: int = 400):
    """Made-up (group, id, value) rows where one group holds a third of them,
    with a NULL group and NULL values mixed in."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        v = None if rnd.random() < 0.05 else float(rnd.randint(-50, 50))
        rows.append((g, i, v))
    return rows


def test_positions_within_groups(spark):
    rows = skewed(1)
    df = spark.createDataFrame(rows, "g string, id bigint, v double").repartition(5)
    got = with_position(df, ["g"], [F.col("id").asc()]).collect()
    for g in {r[0] for r in rows}:
        ids = sorted(r[1] for r in rows if r[0] == g)
        assert sorted((r["id"], r["_pos"]) for r in got if r["g"] == g) == [(x, i) for i, x in enumerate(ids)]


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_percentiles_interpolate_like_numpy(spark, seed):
    rows = skewed(seed)
    df = spark.createDataFrame(rows, "g string, id bigint, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([r[2] for r in rows if r[0] == g and r[2] is not None])
        assert got[g]["n"] == len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert got[g][name] == pytest.approx(float(np.percentile(vals, q * 100)))


@pytest.mark.parametrize("n", [3, 5, 17, 100])
def test_ntile_sizes_differ_by_at_most_one_larger_first(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    got = sorted((r["id"], r["b"]) for r in ntile(df, [F.col("id").asc()], 5, "b").collect())
    sizes = [sum(1 for _, b in got if b == k) for k in range(1, 6)]
    expect = [n // 5 + (1 if k < n % 5 else 0) for k in range(5)]
    assert sizes == expect
    assert [b for _, b in got] == sorted(b for _, b in got)


def test_top_k_per_group(spark):
    rows = skewed(3)
    df = spark.createDataFrame(rows, "g string, id bigint, v double").where(F.col("v").isNotNull())
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 4, salt_of=["id"], salt_buckets=7).collect()
    for g in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == g and r[2] is not None], key=lambda r: (-r[2], r[1]))[:4]
        assert [(r["id"], r["rank"]) for r in sorted((x for x in got if x["g"] == g), key=lambda x: x["rank"])] == [
            (r[1], i + 1) for i, r in enumerate(ranked)
        ]


def test_neighbor_lookup_matches_lag_and_lead(spark):
    from stratum.operators.ranking import with_neighbor

    rows = skewed(4)
    df = spark.createDataFrame(rows, "g string, id bigint, v double").repartition(6)
    prev = {r["id"]: r["prev_v"] for r in with_neighbor(df, ["g"], [F.col("id").asc()], ["v"]).collect()}
    nxt = {r["id"]: r["next_v"] for r in with_neighbor(df, ["g"], [F.col("id").asc()], ["v"], 1, "next_").collect()}
    for g in {r[0] for r in rows}:
        grp = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        for i, r in enumerate(grp):
            assert prev[r[1]] == (grp[i - 1][2] if i > 0 else None)
            assert nxt[r[1]] == (grp[i + 1][2] if i + 1 < len(grp) else None)
