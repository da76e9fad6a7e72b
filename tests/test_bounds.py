"""Approximate jobs stay within their error bounds; silver loads on real
feeds equal a literal day-by-day loop."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stratum.operators.current import current_rows
from stratum.plans import reports, silver
from stratum.sources.tables import read_bronze


def test_approx_distinct_customers_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r["store_id"], r["month"]): r["customers"] for r in reports.approx_distinct_customers_by_store_month(spark, folder).collect()}
    orders = current_rows(read_bronze(spark, folder, "orders"), "order_id").where(F.col("customer_id").isNotNull())
    exact = {
        (r["store_id"], r["month"]): r["n"]
        for r in orders.groupBy("store_id", F.trunc(F.to_date("order_timestamp"), "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["category"]: r for r in reports.approx_line_amount_quantiles_by_category(spark, folder).collect()}
    lines = current_rows(read_bronze(spark, folder, "order_items"), "order_item_id").where(F.col("line_amount").isNotNull())
    products = current_rows(read_bronze(spark, folder, "products"), "product_id").select(
        F.col("product_id").alias("_p"), "category"
    )
    vals = defaultdict(list)
    for r in lines.join(products, F.col("product_id") == F.col("_p"), "left").select("category", "line_amount").collect():
        vals[r["category"]].append(float(r["line_amount"]))
    assert set(got) == set(vals)
    for cat, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["n"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[cat][name]]
            assert ranks, f"{cat} {name} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def literal_daily_loads(rows, key):
    def day(t):
        return datetime(t.year, t.month, t.day)

    days = sorted({day(r["landed_at"]) for r in rows})
    state = None
    for d in days:
        seen = [r for r in rows if day(r["landed_at"]) <= d]
        stamp = d + timedelta(days=1)
        if state is None:
            state = [(r[key], r["updated_timestamp"], r["landed_at"], stamp) for r in seen]
            continue
        ts_ = [s[1] for s in state if s[1] is not None]
        wm = max(ts_) if ts_ else datetime(1900, 1, 1)
        cand = [r for r in seen if r["updated_timestamp"] is not None and r["updated_timestamp"] > wm]
        best = {}
        for r in cand:
            k = r[key]
            if k is not None and (k not in best or (r["updated_timestamp"], r["landed_at"]) > best[k]):
                best[k] = (r["updated_timestamp"], r["landed_at"])
        state = [s for s in state if s[0] not in best or s[0] is None] + [(k, u, l, stamp) for k, (u, l) in best.items()]
        state += [(None, r["updated_timestamp"], r["landed_at"], stamp) for r in cand if r[key] is None]
    return state


@pytest.mark.parametrize("entity,key", [("orders", "order_id"), ("customers", "customer_id"), ("products", "product_id")])
def test_silver_equals_literal_daily_loop_on_real_feed(spark, data_dir, entity, key):
    folder = f"{data_dir}/sf0.001"
    rows = read_bronze(spark, folder, entity).select(key, "updated_timestamp", "landed_at").collect()
    want = literal_daily_loads(rows, key)
    got = getattr(silver, f"silver_{entity}")(spark, folder).select(key, "updated_timestamp", "landed_at", "processed_at")

    def order(r):
        return tuple((v is None, v or 0) for v in r)

    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)
