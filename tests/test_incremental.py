"""Incremental loads: the one-pass replay equals running the loads day by day."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helpers import FEED_DDL, START, canon, day_of, random_feed
from stratum.functions.columns import ts
from stratum.operators.incremental import (
    dropped_by_watermark,
    high_watermark,
    incremental_load,
    replay_daily_loads,
    upsert,
)

FLOOR = START.replace(year=1900, month=1, day=1)


def brute_force_daily(rows, lookback=None):
    """Literal daily loop over landing days: the first run copies what it
    sees; later runs filter by the watermark, keep the latest row per key and
    replace or insert (with the per-key guard when a look-back is used)."""
    days = sorted({day_of(r[3]) for r in rows})
    silver = None
    for d in days:
        seen = [r for r in rows if day_of(r[3]) <= d]
        stamp = d + timedelta(days=1)
        if silver is None:
            silver = [r + (stamp,) for r in seen]
            continue
        known = [r[2] for r in silver if r[2] is not None]
        wm = max(known) if known else FLOOR
        if lookback is None:
            cand = [r for r in seen if r[2] is not None and r[2] > wm]
        else:
            cand = [r for r in seen if r[2] is not None and r[2] >= wm - lookback]
        best = {}
        for r in cand:
            if r[0] is None:
                continue
            if r[0] not in best or (r[2], r[3]) > (best[r[0]][2], best[r[0]][3]):
                best[r[0]] = r
        for k, r in best.items():
            stored = [s for s in silver if s[0] == k]
            if lookback is not None and stored and not all(
                s[2] is None or (r[2], r[3]) > (s[2], s[3]) for s in stored
            ):
                continue
            silver = [s for s in silver if s[0] != k] + [r + (stamp,)]
        silver += [r + (stamp,) for r in cand if r[0] is None and day_of(r[3]) == d]
    return silver


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_replay_matches_daily_loop(spark, seed):
    rows = random_feed(seed)
    feed = spark.createDataFrame(rows, FEED_DDL)
    got = replay_daily_loads(feed, "id").collect()
    assert canon(got) == canon(brute_force_daily(rows))


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_lookback_replay_matches_daily_loop(spark, seed):
    rows = random_feed(seed)
    feed = spark.createDataFrame(rows, FEED_DDL)
    got = replay_daily_loads(feed, "id", inclusive=True, lookback_hours=24).collect()
    assert canon(got) == canon(brute_force_daily(rows, lookback=timedelta(hours=24)))


def test_replay_matches_incremental_operator(spark):
    rows = random_feed(21, rows=30, days=4)
    feed = spark.createDataFrame(rows, FEED_DDL)
    days = sorted({day_of(r[3]) for r in rows})
    target = None
    for d in days:
        nxt = d + timedelta(days=1)
        seen = feed.where(F.col("landed_at") < F.lit(nxt).cast("timestamp_ntz"))
        state = incremental_load(target, seen, "id", F.lit(nxt).cast("timestamp_ntz"))
        target = spark.createDataFrame(state.collect(), state.schema)
    assert canon(target.collect()) == canon(replay_daily_loads(feed, "id").collect())


def test_dropped_rows_are_exactly_those_never_applied(spark):
    rows = random_feed(7)
    feed = spark.createDataFrame(rows, FEED_DDL)
    dropped = dropped_by_watermark(feed).collect()
    days = sorted({day_of(r[3]) for r in rows})
    expect = []
    for r in rows:
        d = day_of(r[3])
        if d == days[0]:
            continue
        earlier = [x[2] for x in rows if day_of(x[3]) < d and x[2] is not None]
        wm = max(earlier) if earlier else FLOOR
        if r[2] is None or r[2] <= wm:
            expect.append(r)
    assert canon(dropped) == canon(expect)


def test_first_run_copies_everything(spark):
    rows = [(1, "a", START, START), (1, "a", START, START + timedelta(seconds=1)), (None, "n", None, START)]
    got = incremental_load(None, spark.createDataFrame(rows, FEED_DDL), "id", ts("2025-03-02 00:00:00")).collect()
    assert len(got) == 3


def test_ties_and_null_timestamps_are_ignored_after_the_first_run(spark):
    at = ts("2025-03-03 00:00:00")
    target = spark.createDataFrame([(1, "old", START, START)], FEED_DDL).withColumn("processed_at", at)
    batch = spark.createDataFrame(
        [
            (1, "tie", START, START + timedelta(hours=1)),
            (2, "new-but-tied", START, START + timedelta(hours=2)),
            (3, "null-ts", None, START + timedelta(hours=3)),
        ],
        FEED_DDL,
    )
    got = incremental_load(target, batch, "id", at).collect()
    assert [r["val"] for r in got] == ["old"]


def test_null_key_rows_are_inserted_and_never_replace(spark):
    at = ts("2025-03-03 00:00:00")
    target = spark.createDataFrame([(None, "x", START, START)], FEED_DDL).withColumn("processed_at", at)
    batch = spark.createDataFrame([(None, "y", START + timedelta(days=1), START + timedelta(days=1))], FEED_DDL)
    got = incremental_load(target, batch, "id", at).collect()
    assert sorted(r["val"] for r in got) == ["x", "y"]


def test_upsert_replaces_all_rows_of_a_key(spark):
    target = spark.createDataFrame([(1, "a", START, START), (1, "b", START, START), (2, "c", START, START)], FEED_DDL)
    changes = spark.createDataFrame([(1, "z", START, START)], FEED_DDL)
    assert sorted(r["val"] for r in upsert(target, changes, "id").collect()) == ["c", "z"]


def test_high_watermark_floor(spark):
    empty = spark.createDataFrame([], FEED_DDL)
    assert high_watermark(empty).first()[0] == FLOOR


def test_watermark_filter_reaches_the_parquet_scan(spark, scratch, capsys):
    from stratum.operators.incremental import newer_than

    path = f"{scratch}/feed"
    spark.createDataFrame(random_feed(3), FEED_DDL).write.parquet(path)
    src = spark.read.parquet(path)
    target = spark.createDataFrame([(1, "a", START, START)], FEED_DDL)
    newer_than(src, target).explain()
    plan = capsys.readouterr().out
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "val" in line][0]
    assert "updated_timestamp" in scan.split("PushedFilters:")[1]
