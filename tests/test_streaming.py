"""Streaming ingest: the result equals the batch answer whatever the batch
boundaries, and a replayed batch changes nothing."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import START, canon
from stratum.operators.current import current_rows
from stratum.schema import SPECS
from stratum.sources.store import TableStore
from stratum.streaming.cdc import apply_line_changes, apply_order_changes, cdc_to_silver, current_order_days, daily_revenue_stream

ORDERS_DDL = SPECS["orders"].ddl + ", landed_at timestamp_ntz"
ITEMS_DDL = SPECS["order_items"].ddl + ", landed_at timestamp_ntz"


def order(k, status, upd_h, landed_h, total="10.00"):
    upd = None if upd_h is None else START + timedelta(hours=upd_h)
    return (k, 5, 1, START, "Cash", status, Decimal(total), START, upd, "Y", START + timedelta(hours=landed_h))


# Made-up order changes: late rows, an exact duplicate, a replay, a NULL key
# and a NULL timestamp, landed in four files.
ORDER_FILES = [
    [order(1, "Pending", 0, 1), order(2, "Pending", 0, 1)],
    [order(1, "Shipped", 30, 31), order(None, "Pending", 2, 32), order(2, "Processing", 5, 33)],
    [order(1, "Pending", 0, 60), order(2, "Delivered", 50, 61), order(2, "Delivered", 50, 61)],
    [order(1, "Returned", 20, 90), order(3, "Pending", None, 91), order(2, "Processing", 5, 92)],
]


def land(spark, folder, table, ddl, files):
    for rows in files:
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_cdc_result_is_independent_of_batches_and_replays(spark, scratch):
    land(spark, f"{scratch}/in", "bronze_orders", ORDERS_DDL, ORDER_FILES)
    store = TableStore(spark, f"{scratch}/out")
    q = cdc_to_silver(spark, f"{scratch}/in", store, f"{scratch}/cp", max_files=1)
    q.awaitTermination()
    assert len(store.versions("silver", "orders")) == 2  # superseded batch versions of this run pruned
    got = store.read("silver", "orders").drop("processed_at")
    want = current_rows(spark.read.parquet(f"{scratch}/in/bronze_orders.parquet"), "order_id")
    assert canon(got.collect()) == canon(want.select(*got.columns).collect())
    assert {r["order_id"]: r["order_status"] for r in got.collect()} == {1: "Shipped", 2: "Delivered"}
    held = store.read("silver", "orders_quarantine")
    assert sorted((r["order_id"] or 0, r["batch_id"]) for r in held.collect()) == [(0, 1), (3, 3)]
    apply_order_changes(store, spark.createDataFrame(ORDER_FILES[1], ORDERS_DDL), "silver", "orders", "order_id", 1)
    assert store.read("silver", "orders_quarantine").count() == 2  # a replay adds nothing

    before = store.read("silver", "orders").collect()
    apply_order_changes(store, spark.createDataFrame(ORDER_FILES[2], ORDERS_DDL), "silver", "orders", "order_id")
    assert canon(store.read("silver", "orders").collect()) == canon(before)


def test_restart_resumes_without_reapplying(spark, scratch):
    land(spark, f"{scratch}/in", "bronze_orders", ORDERS_DDL, ORDER_FILES[:2])
    store = TableStore(spark, f"{scratch}/out")
    cdc_to_silver(spark, f"{scratch}/in", store, f"{scratch}/cp").awaitTermination()
    n = len(store.versions("silver", "orders"))
    land(spark, f"{scratch}/in", "bronze_orders", ORDERS_DDL, ORDER_FILES[2:])
    later = TableStore(spark, f"{scratch}/out")  # a new run: earlier versions are not its own
    cdc_to_silver(spark, f"{scratch}/in", later, f"{scratch}/cp").awaitTermination()
    assert len(later.versions("silver", "orders")) == n + 1
    assert {r["order_id"]: r["order_status"] for r in later.read("silver", "orders").collect()} == {1: "Shipped", 2: "Delivered"}


def item(k, order_id, amount, upd_h, landed_h):
    return (k, order_id, 7, 1, Decimal(amount), Decimal(amount), START, START + timedelta(hours=upd_h), "Y",
            START + timedelta(hours=landed_h))


def test_streaming_day_totals_correct_earlier_days(spark, scratch):
    orders = spark.createDataFrame(
        [order(1, "Pending", 0, 1), (2, 5, 1, START + timedelta(days=3), "Cash", "Pending", Decimal("1"), START,
                                      START, "Y", START)],
        ORDERS_DDL,
    )
    files = [
        [item(10, 1, "5.00", 1, 2), item(11, 1, "7.00", 1, 2)],
        [item(12, 2, "3.00", 1, 2)],
        [item(10, 1, "9.00", 40, 80), item(11, 2, "7.00", 41, 81), item(11, 1, "1.00", 2, 82)],  # a move and a late old row
    ]
    land(spark, f"{scratch}/in", "bronze_order_items", ITEMS_DDL, files)
    store = TableStore(spark, f"{scratch}/out")
    daily_revenue_stream(spark, f"{scratch}/in", store, f"{scratch}/cp", current_order_days(orders), max_files=1).awaitTermination()
    got = {r["day"].day: (r["lines"], r["revenue"]) for r in store.read("stream", "daily_revenue").collect()}
    assert got == {1: (1, Decimal("9.00")), 4: (2, Decimal("10.00"))}
    lines = current_rows(spark.read.parquet(f"{scratch}/in/bronze_order_items.parquet"), "order_item_id")
    batch = lines.join(current_order_days(orders), "order_id").groupBy("day").agg(F.count(F.lit(1)), F.sum("line_amount"))
    assert canon([(r[0].day, r[1], r[2]) for r in batch.collect()]) == canon([(d, n, v) for d, (n, v) in got.items()])


def test_streamed_jobs_equal_their_batch_answers_on_a_real_feed(spark, data_dir):
    from stratum.streaming.jobs import cdc_stream_to_silver, streaming_daily_revenue
    from stratum.sources.tables import read_bronze

    folder = f"{data_dir}/sf0.001"
    silver = cdc_stream_to_silver(spark, folder).drop("processed_at")
    want = current_rows(read_bronze(spark, folder, "orders"), "order_id")
    assert canon(silver.collect()) == canon(want.select(*silver.columns).collect())

    days = current_order_days(read_bronze(spark, folder, "orders"))
    lines = current_rows(read_bronze(spark, folder, "order_items"), "order_item_id")
    batch = lines.join(days, "order_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    assert canon(streaming_daily_revenue(spark, folder).collect()) == canon(batch.collect())


def test_day_totals_survive_a_stop_between_state_and_totals(spark, scratch):
    days = spark.createDataFrame([(1, START.date()), (2, START.date() + timedelta(days=3))], "order_id bigint, day date")
    frame = lambda rows: spark.createDataFrame(rows, ITEMS_DDL)
    store = TableStore(spark, scratch)
    apply_line_changes(store, frame([item(10, 1, "5.00", 1, 2), item(11, 1, "7.00", 1, 2)]), days)
    moved = frame([item(10, 2, "5.00", 9, 10)])

    class Stopped(Exception):
        pass

    write = store.write

    def stop_at_totals(df, layer, name, *more):
        if name == "daily_revenue":
            raise Stopped
        return write(df, layer, name, *more)

    store.write = stop_at_totals
    try:
        apply_line_changes(store, moved, days)
    except Stopped:
        pass
    store.write = write
    apply_line_changes(store, moved, days)
    got = sorted((r["day"].day, r["lines"], r["revenue"]) for r in store.read("stream", "daily_revenue").collect())
    assert got == [(1, 1, Decimal("7.00")), (4, 1, Decimal("5.00"))]
