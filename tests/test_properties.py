"""Invariants over generated feeds (Hypothesis; all rows are made up)."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import FEED_DDL, START, canon, random_feed
from stratum.functions.columns import OPEN_END, ts
from stratum.operators.history import daily_versions
from stratum.operators.incremental import incremental_load, replay_daily_loads, upsert
from stratum.operators.quality import scd2_integrity
from stratum.plans import retail
from stratum.schema import SPECS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(seed=st.integers(0, 10_000))
def test_reapplying_a_batch_changes_nothing(spark, seed):
    feed = spark.createDataFrame(random_feed(seed, rows=30), FEED_DDL)
    state = replay_daily_loads(feed, "id")
    state = spark.createDataFrame(state.collect(), state.schema)
    again = incremental_load(state, feed, "id", ts("2030-01-01 00:00:00"))
    assert canon(again.collect()) == canon(state.collect())


@SETTINGS
@given(
    target=st.lists(st.integers(1, 8), unique=True, max_size=8),
    changes=st.lists(st.integers(1, 12), unique=True, max_size=8),
)
def test_upsert_keeps_keys_unique(spark, target, changes):
    t = spark.createDataFrame([(k, "t", START, START) for k in target], FEED_DDL)
    c = spark.createDataFrame([(k, "c", START, START) for k in changes], FEED_DDL)
    got = [r["id"] for r in upsert(t, c, "id").collect()]
    assert sorted(got) == sorted(set(target) | set(changes))
    assert all(r["val"] == "c" for r in upsert(t, c, "id").collect() if r["id"] in changes)


@SETTINGS
@given(seed=st.integers(0, 10_000))
def test_daily_histories_are_contiguous_with_one_open_version(spark, seed):
    feed = spark.createDataFrame(random_feed(seed, rows=40), FEED_DDL)
    hist = daily_versions(feed, "id")
    got = {r["check"]: r["failures"] for r in scd2_integrity(hist, "id", ts(OPEN_END)).collect()}
    assert got == {"one_open": 0, "overlap": 0, "gap": 0}


@SETTINGS
@given(
    lines=st.lists(st.integers(0, 3), min_size=1, max_size=5),
    staff=st.lists(st.integers(0, 3), min_size=1, max_size=3),
)
def test_wide_table_row_count(spark, lines, staff):
    audit = (START, START, "Y", START + timedelta(minutes=1))
    stores = list(range(1, len(staff) + 1))
    orders = [(o, None, stores[o % len(stores)], START, "Cash", "Pending", Decimal("1.00"), *audit) for o in range(len(lines))]
    items = [(o * 10 + i, o, None, 1, Decimal("1.00"), Decimal("1.00"), *audit) for o, n in enumerate(lines) for i in range(n)]
    emps = [(s * 10 + i, s, "E", "F", "e@x", "Clerk", Decimal("1.00"), *audit) for s, n in zip(stores, staff) for i in range(n)]
    ddl = {e: SPECS[e].ddl + ", landed_at timestamp_ntz" for e in SPECS}
    bronze = {
        "orders": spark.createDataFrame(orders, ddl["orders"]),
        "order_items": spark.createDataFrame(items, ddl["order_items"]),
        "employees": spark.createDataFrame(emps, ddl["employees"]),
        "customers": spark.createDataFrame([], ddl["customers"]),
        "products": spark.createDataFrame([], ddl["products"]),
        "stores": spark.createDataFrame([], ddl["stores"]),
    }
    at = ts("2026-10-01 00:00:00")
    wide = retail.wide_table(retail.current(bronze, at), at)
    per_store = Counter(s for s, n in zip(stores, staff) for _ in range(n))
    want = sum(max(1, n) * max(1, per_store[stores[o % len(stores)]]) for o, n in enumerate(lines))
    assert wide.count() == want
