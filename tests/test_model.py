"""Wide table grain and join rules, the refresh gate, and the incremental fact.

Rows are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import START, canon
from stratum.functions.columns import ts
from stratum.plans import lifecycle, model, retail
from stratum.plans.refresh import refresh
from stratum.plans.stored import landing_days
from stratum.schema import SPECS
from stratum.sources.store import TableStore

RUN_AT = "2026-10-01 00:00:00"


def feed(spark, entity, rows):
    ddl = SPECS[entity].ddl + ", landed_at timestamp_ntz"
    return spark.createDataFrame(rows, ddl)


def audit(h=0):
    return (START, START + timedelta(hours=h), "Y", START + timedelta(hours=h, minutes=5))


def bronze(spark, null_key=False):
    orders = [
        (1, 10, 1, START, "Cash", "Pending", Decimal("30.00"), *audit()),   # 2 lines x 3 staff
        (2, 99, 2, START, "Card", "Pending", Decimal("5.00"), *audit()),    # unknown customer, staffless store
        (3, 10, 77, START, "Card", "Pending", Decimal("1.00"), *audit()),   # unknown store, no lines
    ]
    if null_key:
        orders.append((None, 10, 1, START, "Cash", "Pending", Decimal("1.00"), *audit()))
    return {
        "orders": feed(spark, "orders", orders),
        "order_items": feed(spark, "order_items", [
            (100, 1, 500, 1, Decimal("10.00"), Decimal("10.00"), *audit()),
            (101, 1, 501, 2, Decimal("10.00"), Decimal("20.00"), *audit()),   # unknown product
            (102, 2, 500, 1, Decimal("5.00"), Decimal("5.00"), *audit()),
            (103, 42, 500, 1, Decimal("5.00"), Decimal("5.00"), *audit()),    # line of no order
        ]),
        "customers": feed(spark, "customers", [(10, "A", "B", "a@x", "1", "C", "P", "CA", *audit())]),
        "products": feed(spark, "products", [(500, "Widget", "Tools", "Acme", Decimal("10.00"), *audit())]),
        "employees": feed(spark, "employees", [
            (1000 + i, 1, "E", str(i), "e@x", "Clerk", Decimal("100.00"), *audit()) for i in range(3)
        ]),
        "stores": feed(spark, "stores", [
            (1, "One", "C", "P", "CA", *audit()), (2, "Two", "C", "P", "CA", *audit()),
        ]),
    }


def test_wide_table_grain_and_references(spark):
    at = ts(RUN_AT)
    wide = retail.wide_table(retail.current(bronze(spark), at), at)
    rows = wide.collect()
    assert len(wide.columns) == 58
    assert sum(1 for r in rows if r["order_id"] == 1) == 6
    assert sorted(r["product_id"] or 0 for r in rows if r["order_id"] == 1) == [0] * 3 + [500] * 3
    two = [r for r in rows if r["order_id"] == 2]
    assert len(two) == 1 and two[0]["customer_id"] is None and two[0]["employee_id"] is None
    three = [r for r in rows if r["order_id"] == 3]
    assert len(three) == 1 and three[0]["store_id"] == 77 and three[0]["store_name"] is None
    assert three[0]["order_item_id"] is None
    assert all(r["order_item_id"] != 103 for r in rows)


def test_one_product_on_all_lines_leaves_no_task_with_all_rows(spark):
    rows = bronze(spark)
    rows["orders"] = feed(spark, "orders", [
        (i, 10, 1, START, "Cash", "Pending", Decimal("10.00"), *audit()) for i in range(200)
    ])
    rows["order_items"] = feed(spark, "order_items", [
        (i, i, 500, 1, Decimal("10.00"), Decimal("10.00"), *audit()) for i in range(200)
    ])
    at = ts(RUN_AT)
    silver = retail.current(rows, at)
    small = {e: F.broadcast(silver[e]) for e in ("employees", "stores")}  # products are too many for that
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        wide = retail.wide_table({**silver, **small}, at)
        tasks = Counter(r["task"] for r in wide.withColumn("task", F.spark_partition_id()).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks.total() == 600 and max(tasks.values()) < 300


def test_little_input_does_not_gather_the_staff_fan_out_in_few_tasks(spark):
    rows = bronze(spark)
    rows["orders"] = feed(spark, "orders", [
        (i, 10, 1, START, "Cash", "Pending", Decimal("10.00"), *audit()) for i in range(200)
    ])
    at = ts(RUN_AT)
    wide = retail.wide_table(retail.current(rows, at), at)
    tasks = Counter(r["task"] for r in wide.withColumn("task", F.spark_partition_id()).collect())
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_line_fact_has_no_staff_fan_out(spark):
    fact = retail.line_fact_from_bronze(bronze(spark))
    assert sorted((r["order_id"], r["order_item_id"] or 0) for r in fact.collect()) == [
        (1, 100), (1, 101), (2, 102), (3, 0)
    ]


def test_refresh_writes_gold_when_checks_pass_and_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    report = refresh(spark, bronze(spark), store, run_at="2025-03-01 12:00:00")
    rows = {(r["layer"], r["check"], r["table_name"]): r for r in report.collect()}
    assert all(r["status"] != "error" for r in rows.values())
    assert rows[("obt", "obt_null_keys", "obt_biz")]["failures"] > 0
    assert store.read("gold", "fact_orders").count() == 8
    for d in model.DIMENSIONS:
        assert store.exists("gold", f"dim_{d}")
    before = {d: canon(store.read("gold", f"dim_{d}").collect()) for d in model.DIMENSIONS}
    silver_before = canon(store.read("silver", "orders").drop("processed_at").collect())
    refresh(spark, bronze(spark), store, run_at="2025-03-01 12:00:00")
    assert {d: canon(store.read("gold", f"dim_{d}").collect()) for d in model.DIMENSIONS} == before
    assert canon(store.read("silver", "orders").drop("processed_at").collect()) == silver_before


def test_failed_gate_leaves_gold_untouched(spark, scratch):
    store = TableStore(spark, scratch)
    report = refresh(spark, bronze(spark, null_key=True), store, run_at="2025-03-01 12:00:00")
    errors = [r for r in report.collect() if r["status"] == "error"]
    assert [(r["check"], r["table_name"]) for r in errors] == [("not_null", "orders")]
    assert store.exists("silver", "orders")
    assert not store.exists("obt", "obt_biz") and not store.exists("gold", "fact_orders")


def test_incremental_line_fact_equals_full_rebuild(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = lifecycle.fact_order_lines_incremental(spark, folder)
    want = model.fact_order_lines(spark, folder)
    assert canon(got.collect()) == canon(want.collect())


def test_deletions_follow_the_newest_extract(spark):
    day = lambda n: START + timedelta(days=n)
    open_end = datetime(9999, 12, 31)
    history = spark.createDataFrame(
        [(1, day(0), open_end), (2, day(0), day(1)), (2, day(1), open_end), (3, day(25), open_end), (4, day(12), open_end)],
        "customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    ddl = "customer_id bigint, extracted_at timestamp_ntz"
    extracts = [(1, day(10)), (2, day(10)), (None, day(10)), (1, day(20)), (1, day(20)), (1, day(15))]
    gone = lifecycle.missing_customers(history, spark.createDataFrame(extracts, ddl))
    # 2 was last listed on day 10; 4 began after that; 3 began after every extract
    assert sorted(tuple(r) for r in gone.collect()) == [(2, day(15)), (4, day(15))]
    assert lifecycle.missing_customers(history, spark.createDataFrame([], ddl)).count() == 0


def test_incremental_fact_rebuilds_orders_whose_missing_references_arrive(spark):
    b = bronze(spark)
    day2 = START + timedelta(days=1)
    late = {
        "customers": feed(spark, "customers", [(99, "L", "C", "l@x", "2", "C", "P", "CA", START, START, "Y", day2)]),
        "products": feed(spark, "products", [(501, "Late", "Tools", "Acme", Decimal("1.00"), START, START, "Y", day2)]),
    }
    empty = {e: df.limit(0) for e, df in b.items()}
    stored = retail.line_fact_from_bronze(b)
    seen = {e: (df.unionByName(late[e]) if e in late else df) for e, df in b.items()}
    day_rows = {e: (late[e] if e in late else empty[e]) for e in b}
    got = lifecycle.refresh_line_fact(stored, seen, day_rows)
    assert canon(got.collect()) == canon(retail.line_fact_from_bronze(seen).collect())
    rows = {(r["order_id"], r["order_item_id"]): r for r in got.collect()}
    assert rows[(2, 102)]["customer_id"] == 99 and rows[(1, 101)]["product_id"] == 501
    touched = {r["order_id"] for r in lifecycle.touched_orders(stored, seen, day_rows).collect()}
    assert touched == {1, 2}


def test_incremental_fact_resumes_after_a_stop(spark, data_dir, scratch):
    from stratum.sources.tables import read_all_bronze

    folder = f"{data_dir}/sf0.001"
    bronze = {e: df for e, df in read_all_bronze(spark, folder).items() if e in lifecycle.FACT_INPUTS}
    days = landing_days(bronze)
    store = TableStore(spark, scratch)
    lifecycle.keep_line_fact_current(spark, bronze, store, days[-3])
    assert len(store.versions("gold", "fact_order_lines")) == 2  # first day, then one catch-up run
    got = lifecycle.keep_line_fact_current(spark, bronze, store)
    assert len(store.versions("gold", "fact_order_lines")) == 3
    assert canon(got.collect()) == canon(model.fact_order_lines(spark, folder).collect())
    lifecycle.keep_line_fact_current(spark, bronze, store)
    assert len(store.versions("gold", "fact_order_lines")) == 3


def test_incremental_fact_takes_rows_that_land_later_on_the_last_day(spark, data_dir, scratch):
    from stratum.sources.tables import read_all_bronze

    bronze = {e: df for e, df in read_all_bronze(spark, f"{data_dir}/sf0.001").items() if e in lifecycle.FACT_INPUTS}
    day = landing_days({"orders": bronze["orders"]})[-1]
    end = F.to_date("landed_at") <= F.lit(day)
    noon = bronze["orders"].where(end).agg(F.max("landed_at")).first()[0]
    store = TableStore(spark, scratch)
    lifecycle.keep_line_fact_current(spark, {e: df.where(F.col("landed_at") < F.lit(noon)) for e, df in bronze.items()}, store)
    whole = {e: df.where(end) for e, df in bronze.items()}
    got = lifecycle.keep_line_fact_current(spark, whole, store)
    assert canon(got.collect()) == canon(retail.line_fact_from_bronze(whole).collect())


def test_refresh_takes_rows_that_landed_after_its_stamp(spark, scratch):
    store = TableStore(spark, scratch)
    refresh(spark, bronze(spark), store, run_at="2024-01-01 00:00:00")
    assert store.read("silver", "orders").count() == 3


def test_order_lines_of_one_interval_are_one_version(spark):
    end = datetime(9999, 12, 31)
    rows = [(1, 10, START, end), (1, 11, START, end), (2, 20, START, end), (2, 20, START, end), (2, None, START, end)]
    dim = spark.createDataFrame(rows, "order_id bigint, order_item_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert sorted(r["order_id"] for r in model.versions_of(dim, "orders").collect()) == [1, 2, 2]


def test_gold_keys_without_a_dimension_row_are_reported(spark, data_dir):
    rows = {(r["fact_name"], r["key_column"]): r for r in model.gold_relationship_checks(spark, f"{data_dir}/sf0.001").collect()}
    assert len(rows) == 11 and ("fact_order_lines", "employee_id") not in rows
    stores = rows["fact_order_lines", "store_id"]
    # stores 49 and 50 take orders but are in no feed
    assert 0 < stores["missing_keys"] <= 2 and stores["status"] == "error"


def test_relationship_checks_build_each_history_once(spark, data_dir):
    found = model.gold_relationship_checks(spark, f"{data_dir}/sf0.001")
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
