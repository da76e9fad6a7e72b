"""Checks, gate and the scheduled silver load. Rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.functions.columns import ts
from stratum.operators import quality as Q
from stratum.plans.silver import load_silver, silver_checks
from stratum.schema import SPECS
from stratum.sources.store import TableStore

T0 = datetime(2025, 6, 1, 8, 0, 0)


def products(spark, rows):
    return spark.createDataFrame(rows, SPECS["products"].ddl + ", landed_at timestamp_ntz")


def prod(k, price, h, landed_h=None):
    return (k, "P", "C", "B", None if price is None else Decimal(price), T0, T0 + timedelta(hours=h), "Y",
            T0 + timedelta(hours=landed_h if landed_h is not None else h + 1))


def test_checks_report_each_failure_kind(spark):
    df = products(spark, [prod(1, "0", 0), prod(1, "2", 1), prod(2, "-1", 0), prod(None, "3", 0), prod(None, "3", 0),
                          prod(3, None, 0), prod(4, "1", 0), prod(4, "1", 0), prod(4, "1", 0)])
    got = {r["check"]: r["failures"] for r in silver_checks({"products": df}).collect()}
    assert got == {"not_null": 2, "unique": 2, "price_positive": 2}


def test_gate_raises_on_error_only(spark):
    ok = Q.report([Q.check_row("x", "t", spark.range(0)), Q.check_row("y", "t", spark.range(3), "warn")])
    assert Q.gate(ok) == []
    bad = Q.report([Q.check_row("z", "t", spark.range(2))])
    with pytest.raises(Q.GateError):
        Q.gate(bad)
    empty = Q.not_empty(spark.range(0), "t").first()
    assert (empty["failures"], empty["status"]) == (1, "error")


def test_scheduled_load_merges_and_checks_what_it_wrote(spark, scratch):
    store = TableStore(spark, scratch)
    day1 = products(spark, [prod(1, "5", 0), prod(2, "6", 1)])
    _, report = load_silver(store, "products", day1, ts("2025-06-02 00:00:00"))
    assert all(r["status"] == "pass" for r in report.collect())
    day2 = products(spark, [prod(1, "7", 30), prod(2, "0", 31), prod(3, "1", 0)])
    with pytest.raises(Q.GateError):
        load_silver(store, "products", day1.unionByName(day2), ts("2025-06-03 00:00:00"))
    assert len(store.versions("silver", "products")) == 2
    _, report = load_silver(store, "products", day1.unionByName(day2), ts("2025-06-03 00:00:00"), fail=False)
    status = {r["check"]: r["status"] for r in report.collect()}
    assert status == {"not_null": "pass", "unique": "pass", "price_positive": "error"}
    rows = {r["product_id"]: (r["price"], r["processed_at"].day) for r in store.read("silver", "products").collect()}
    assert rows == {1: (Decimal("7.00"), 3), 2: (Decimal("0.00"), 3)}
    assert len(store.versions("silver", "products")) == 3
    assert store.read("silver", "products").where(F.col("product_id") == 3).count() == 0
