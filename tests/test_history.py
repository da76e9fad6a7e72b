"""Type 2 history: daily snapshot semantics, the merge step and as-of joins."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import FEED_DDL, START, canon, day_of, random_feed
from stratum.functions.columns import OPEN_END, ts
from stratum.operators.current import latest
from stratum.operators.history import as_of, daily_states, daily_versions, scd2_merge

OPEN = datetime(9999, 12, 31)


def brute_force_versions(rows):
    """Walk landing days; the key's current row (latest updated, then landed)
    among rows landed so far becomes a version when its timestamp grows."""
    days = sorted({day_of(r[3]) for r in rows})
    last = {}
    versions = []
    for d in days:
        seen = [r for r in rows if day_of(r[3]) <= d and r[0] is not None and r[2] is not None]
        cur = {}
        for r in seen:
            if r[0] not in cur or (r[2], r[3]) > (cur[r[0]][2], cur[r[0]][3]):
                cur[r[0]] = r
        for k, r in cur.items():
            if k not in last or r[2] > last[k]:
                versions.append((k, r[1], r[2], d))
                last[k] = r[2]
    out = []
    for k in {v[0] for v in versions}:
        vs = sorted([v for v in versions if v[0] == k], key=lambda v: v[3])
        for i, v in enumerate(vs):
            end = vs[i + 1][2] if i + 1 < len(vs) else OPEN
            out.append((v[0], v[1], v[2], v[2], end))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_daily_versions_match_the_daily_walk(spark, seed):
    rows = random_feed(seed)
    got = daily_versions(spark.createDataFrame(rows, FEED_DDL), "id").select(
        "id", "val", "updated_timestamp", "valid_from", "valid_to"
    )
    assert canon(got.collect()) == canon(brute_force_versions(rows))


def test_daily_versions_equal_merging_daily_snapshots(spark):
    rows = random_feed(5, rows=40, days=5)
    feed = spark.createDataFrame(rows, FEED_DDL)
    history = None
    for d in sorted({day_of(r[3]) for r in rows}):
        seen = feed.where(F.col("landed_at") < F.lit(d + timedelta(days=1)).cast("timestamp_ntz"))
        snapshot = latest(seen, "id").select("id", "val", "updated_timestamp")
        nxt = scd2_merge(history, snapshot, "id", "updated_timestamp")
        history = spark.createDataFrame(nxt.collect(), nxt.schema)
    want = daily_versions(feed, "id").select("id", "val", "updated_timestamp", "valid_from", "valid_to")
    assert canon(history.collect()) == canon(want.collect())


def test_merge_rules(spark):
    ddl = "id bigint, val string, u timestamp_ntz"
    t0, t1 = START, START + timedelta(days=1)
    history = scd2_merge(None, spark.createDataFrame([(1, "a", t0), (2, "b", t0), (3, "c", t0)], ddl), "id", "u")
    source = spark.createDataFrame(
        [
            (1, "a2", t1),      # newer: close and insert
            (2, "b2", t0),      # same timestamp, other value: nothing
            (4, "d", t1),       # new key
            (None, "n", t1),    # NULL key: never inserted
            (5, "e", None),     # NULL timestamp: nothing
        ],
        ddl,
    )
    got = {(r["id"], r["val"]): (r["valid_from"], r["valid_to"]) for r in scd2_merge(history, source, "id", "u").collect()}
    assert got == {
        (1, "a"): (t0, t1),
        (1, "a2"): (t1, OPEN),
        (2, "b"): (t0, OPEN),
        (3, "c"): (t0, OPEN),   # missing from the source: stays open
        (4, "d"): (t1, OPEN),
    }


def test_merge_closes_a_multi_row_key_as_a_group(spark):
    ddl = "id bigint, item bigint, u timestamp_ntz"
    t0, t1 = START, START + timedelta(days=1)
    history = scd2_merge(None, spark.createDataFrame([(1, 10, t0), (1, 11, t0)], ddl), "id", "u")
    nxt = scd2_merge(history, spark.createDataFrame([(1, 10, t1), (1, 11, t1), (1, 12, t1)], ddl), "id", "u")
    rows = nxt.collect()
    assert sum(1 for r in rows if r["valid_to"] == OPEN) == 3
    assert sorted(r["item"] for r in rows if r["valid_to"] == t1) == [10, 11]


def test_open_end_can_be_null(spark):
    ddl = "id bigint, u timestamp_ntz"
    h = scd2_merge(None, spark.createDataFrame([(1, START)], ddl), "id", "u", open_end=None)
    nxt = scd2_merge(h, spark.createDataFrame([(1, START + timedelta(days=1))], ddl), "id", "u", open_end=None)
    assert sorted((r["valid_to"] is None) for r in nxt.collect()) == [False, True]


def test_daily_states_track_ties_by_landing(spark):
    rows = [
        (1, "a", START, START + timedelta(minutes=5)),
        (1, "b", START, START + timedelta(days=1, minutes=5)),   # same updated, later landing: new state
        (1, "c", START - timedelta(days=1), START + timedelta(days=2)),  # older: no change
    ]
    got = daily_states(spark.createDataFrame(rows, FEED_DDL), "id").orderBy("_from_day").collect()
    assert [(r["val"], r["_from_day"].day, r["_to_day"] and r["_to_day"].day) for r in got] == [("a", 1, 2), ("b", 2, None)]


def test_as_of_picks_the_version_valid_at_the_event(spark):
    vers = spark.createDataFrame(
        [(1, "x", START, START + timedelta(days=2)), (1, "y", START + timedelta(days=2), OPEN)],
        "k bigint, city string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    facts = spark.createDataFrame(
        [(10, 1, START + timedelta(days=1)), (11, 1, START + timedelta(days=2)), (12, 1, START - timedelta(days=1)),
         (13, None, START), (14, 1, None)],
        "fid bigint, k bigint, at timestamp_ntz",
    )
    got = {r["fid"]: r["city"] for r in as_of(facts, vers, "k", "at", ["city"]).collect()}
    assert got == {10: "x", 11: "y", 12: None, 13: None, 14: None}
    assert ts(OPEN_END) is not None


def test_integrity_counts_open_overlap_and_gap_failures(spark):
    from stratum.operators.quality import scd2_integrity

    d = [START + timedelta(days=i) for i in range(6)]
    dim = spark.createDataFrame(
        [
            (1, d[0], d[1]), (1, d[1], OPEN),               # clean
            (2, d[0], d[2]), (2, d[1], OPEN),               # overlap
            (3, d[0], d[1]), (3, d[2], OPEN),               # gap
            (4, d[0], OPEN), (4, d[3], OPEN),               # two open (and an overlap)
            (5, d[0], d[4]),                                 # none open
        ],
        "k bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    got = {r["check"]: (r["failures"], r["status"]) for r in scd2_integrity(dim, "k", ts(OPEN_END)).collect()}
    assert got == {"one_open": (2, "error"), "overlap": (2, "error"), "gap": (1, "error")}
