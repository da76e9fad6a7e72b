"""Catalogued jobs of the retail model: wide table, facts, dimensions.

Each job takes the folder holding the bronze feeds. Silver inputs stand in
as each feed's current rows stamped with the run time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MONEY, OPEN_END, ratio, ts
from ..operators import quality as Q
from ..operators.current import current_keys, current_rows
from ..operators.history import as_of
from ..operators.wide import allocation_bridge
from ..schema import LANDED_AT, SPECS
from ..sources.store import TableStore, interim
from ..sources.tables import read_all_bronze, read_bronze
from . import retail
from .silver import RUN_AT
from .stored import built_once, day_end, home, kept_current, landed_state

log = logging.getLogger(__name__)

NULL_KEY_COLUMNS = ["order_id", "order_item_id", "product_id", "store_id", "employee_id", "customer_id"]
DIMENSIONS = ("customers", "employees", "orders", "products", "stores")


def wide(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The wide table, or only ``columns`` of it."""
    at = ts(RUN_AT)
    return retail.wide_table(retail.current(read_all_bronze(spark, folder), at, columns), at, columns=columns)


def obt_biz(spark: SparkSession, folder: str) -> DataFrame:
    """The 58-column wide table at order x line x employee grain."""
    store, state = home(spark, folder), landed_state(read_all_bronze(spark, folder))
    table, written = built_once(store, "obt", "obt_biz", state, lambda: wide(spark, folder))
    if written:
        _warn_of_null_keys(store, Q.any_null(table, NULL_KEY_COLUMNS))
    return table


def _warn_of_null_keys(store: TableStore, rows: DataFrame) -> None:
    """Store the audit's count beside the tables and log it; it blocks nothing."""
    n = rows.count()
    report = [("obt_null_keys", "obt_biz", n, "warn" if n else "pass")]
    store.write(store.spark.createDataFrame(report, "check string, table_name string, failures bigint, status string"),
                "checks", "obt_biz")
    if n:
        log.warning("obt_biz: %d rows with a NULL key", n)


def _fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return retail.fact_orders(wide(spark, folder, retail.FACT_ORDERS_COLUMNS))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and measures of the wide table, at its employee-inflated grain."""
    state = landed_state(read_all_bronze(spark, folder))
    return built_once(home(spark, folder), "gold", "fact_orders", state, lambda: _fact_orders(spark, folder))[0]


def obt_null_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Warn-level audit: the six keys of every wide-table row with a NULL key."""
    store, state = home(spark, folder), landed_state(read_all_bronze(spark, folder))
    missing = lambda: Q.any_null(wide(spark, folder, NULL_KEY_COLUMNS), NULL_KEY_COLUMNS)
    rows, written = built_once(store, "checks", "obt_null_keys", state, missing)
    if written:
        _warn_of_null_keys(store, rows)
    return rows


def _eph(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    return retail.distinct_projection(wide(spark, folder, retail.EPH_COLUMNS[entity][0]), entity, ts(RUN_AT))


def eph_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers reachable from the wide table (snapshot input)."""
    return _eph(spark, folder, "customers")


def eph_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct employees with the order's store, from the wide table."""
    return _eph(spark, folder, "employees")


def eph_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order rows, one per order and line, from the wide table."""
    return _eph(spark, folder, "orders")


def eph_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products reachable from the wide table."""
    return _eph(spark, folder, "products")


def eph_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stores named by orders, from the wide table."""
    return _eph(spark, folder, "stores")


def _dim(spark: SparkSession, folder: str, entity: str, columns: Sequence[str] | None = None) -> DataFrame:
    bronze = {e: read_bronze(spark, folder, e) for e in retail.dimension_feeds(entity)}
    return retail.dimension(bronze, entity, columns)


def stored_dimension(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The lasting history; each day landed since the last run closes and opens versions."""
    bronze = {e: read_bronze(spark, folder, e) for e in retail.dimension_feeds(entity)}

    def snapshot(history: DataFrame, day: date) -> DataFrame:
        seen = {e: df.where(F.col(LANDED_AT) < day_end(day)) for e, df in bronze.items()}
        return retail.next_dimension(history, seen, entity, day_end(day))

    build = lambda feeds: retail.dimension(feeds, entity)
    return kept_current(home(spark, folder), "gold", f"dim_{entity}", bronze, build, snapshot)[0]


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of customers from daily snapshots of the feed."""
    return stored_dimension(spark, folder, "customers")


def dim_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of employees from daily snapshots of the feed."""
    return stored_dimension(spark, folder, "employees")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of products from daily snapshots of the feed."""
    return stored_dimension(spark, folder, "products")


def dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of stores from daily snapshots of the feed."""
    return stored_dimension(spark, folder, "stores")


def dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of orders, one row per line current on each version's day."""
    return stored_dimension(spark, folder, "orders")


AS_OF_CUSTOMERS = "2026-01-01 00:00:00"


def dim_customers_as_of(spark: SparkSession, folder: str, at: str = AS_OF_CUSTOMERS) -> DataFrame:
    """The customer dimension as it stood at one instant, one row per customer."""
    dim = _dim(spark, folder, "customers", ["customer_email", "customer_city", "customer_is_active"])
    t = ts(at)
    return dim.where((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select(
        "customer_id", "customer_email", "customer_city", "customer_is_active", "valid_from"
    )


def dim_products_as_of(spark: SparkSession, folder: str, at: str = AS_OF_CUSTOMERS) -> DataFrame:
    """The product dimension at one instant, one row per product: list prices
    on any past date."""
    t = ts(at)
    return _dim(spark, folder, "products").where((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select(
        "product_id", "product_name", "category", "brand", "price", "product_is_active", "valid_from"
    )


def gold_relationship_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every key of the two fact tables exists in its dimension, in any
    version; one row per fact and key column."""
    homes = {"order_id": "orders", "order_item_id": "orders", "customer_id": "customers",
             "product_id": "products", "store_id": "stores", "employee_id": "employees"}
    # Both facts look keys up in the same dimensions. Facts are stored by column,
    # as each key is counted by itself: a fact has hardly two rows with the same keys.
    keys_of = lambda e: [k for k, home in homes.items() if home == e]
    dims = {e: interim(_dim(spark, folder, e, []).select(*keys_of(e)).distinct()) for e in DIMENSIONS}
    out = None
    for name, fact in (("fact_orders", _fact_orders), ("fact_order_lines", _fact_order_lines)):
        rows = fact(spark, folder)
        keys = [k for k in homes if k in rows.columns]
        rows = interim(rows.select(*keys))
        for key in keys:
            known = dims[homes[key]].select(F.col(key).alias("_key"), F.lit(True).alias("_known")).distinct()
            counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(known, F.col(key) == F.col("_key"), "left")
            missing = F.col(key).isNotNull() & F.col("_known").isNull()
            total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("bigint")
            one = counts.agg(
                total(F.col(key).isNotNull()).alias("checked_rows"), total(F.col(key).isNull()).alias("null_rows"),
                F.count(F.when(missing, 1)).alias("missing_keys"), total(missing).alias("missing_rows"),
            ).select(F.lit(name).alias("fact_name"), F.lit(key).alias("key_column"), "*",
                     F.when(F.col("missing_keys") > 0, "error").otherwise("pass").alias("status"))
            out = one if out is None else out.unionByName(one)
    return out


def orders_with_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order with the customer version valid when it was placed."""
    orders = current_rows(read_bronze(spark, folder, "orders"), "order_id", ["customer_id", "order_timestamp"])
    # Whole versions: rows that tie are then told apart as in the customer dimension.
    versions = _dim(spark, folder, "customers")
    return as_of(
        orders, versions, "customer_id", "order_timestamp",
        ["customer_city", "customer_province", "customer_is_active", "valid_from"],
    )


def versions_of(dim: DataFrame, entity: str) -> DataFrame:
    """One row per version. A version of an order has a row per order line, so
    only a line that comes back in the same interval is another version."""
    if entity != "orders":
        return dim
    interval = ["order_id", "valid_from", "valid_to"]
    per_line = dim.groupBy(*interval, "order_item_id").agg(F.count(F.lit(1)).alias("_n"))
    times = per_line.groupBy(*interval).agg(F.max("_n").alias("_n"))
    return times.select(*interval, F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")).alias("_version")).drop("_version")


def scd2_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """one_open / overlap / gap failures of the five dimension histories,
    checked together in one pass (the histories are unioned by name)."""
    parts = [
        versions_of(_dim(spark, folder, e, []), e).select(
            F.lit(f"dim_{e}").alias("dim_name"), F.col(SPECS[e].key).alias("_key"), "valid_from", "valid_to"
        )
        for e in DIMENSIONS
    ]
    report = Q.scd2_integrity(Q.report(parts), "_key", ts(OPEN_END), by=["dim_name"])
    return report.select("dim_name", "check", "failures", "status")


def _fact_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return retail.line_fact_from_bronze(read_all_bronze(spark, folder))


def fact_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fact at the true order-line grain, without the staff fan-out."""
    state = landed_state(read_all_bronze(spark, folder))
    return built_once(home(spark, folder), "gold", "fact_order_lines", state, lambda: _fact_order_lines(spark, folder))[0]


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each order from its change feed."""
    return current_rows(read_bronze(spark, folder, "orders"), "order_id")


def store_employee_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Stores to current staff with weights summing to one per store."""
    staff = current_rows(read_bronze(spark, folder, "employees"), "employee_id", ["store_id"])
    return allocation_bridge(staff, "store_id", "employee_id")


def grain_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and sums of the line-grain fact against the staff-inflated fact."""
    src = _fact_order_lines(spark, folder)
    tgt = _fact_orders(spark, folder)

    def sums(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast(MONEY).alias("rows"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast(MONEY).alias("quantity"),
            F.coalesce(F.sum("line_amount"), F.lit(0)).cast(MONEY).alias("line_amount"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total_amount"),
        )

    measures = ["rows", "quantity", "line_amount", "total_amount"]
    stack = "stack(4, " + ", ".join(f"'{m}', `{m}`" for m in measures) + ") as (measure, value)"
    s = sums(src).selectExpr(stack).withColumnRenamed("value", "source_value")
    t = sums(tgt).selectExpr(stack).withColumnRenamed("value", "fact_value")
    return s.join(t, "measure").select(
        "measure", "source_value", "fact_value",
        ratio(F.col("fact_value"), F.col("source_value")).alias("ratio"),
    )


def customer_soft_delete_view(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers with ``is_active`` read as a soft-delete flag."""
    cur = current_rows(read_bronze(spark, folder, "customers"), "customer_id", ["email", "is_active"])
    return cur.select(
        "customer_id", "email", "is_active",
        F.when(F.col("is_active") == "N", True).when(F.col("is_active") == "Y", False).alias("is_deleted"),
    )


def referential_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Relationship tests between current rows of the feeds."""
    b = read_all_bronze(spark, folder)
    orders = current_rows(b["orders"], "order_id", ["customer_id", "store_id"])
    lines = current_rows(b["order_items"], "order_item_id", ["order_id", "product_id"])
    checks = [
        ("orders.customer_id", orders, "customer_id", current_keys(b["customers"], "customer_id"), "customer_id"),
        ("orders.store_id", orders, "store_id", current_keys(b["stores"], "store_id"), "store_id"),
        ("order_items.order_id", lines, "order_id", current_keys(b["orders"], "order_id"), "order_id"),
        ("order_items.product_id", lines, "product_id", current_keys(b["products"], "product_id"), "product_id"),
    ]
    return Q.report([
        Q.relationship(child, col, parent, pk).select(F.lit(name).alias("relationship"), "*")
        for name, child, col, parent, pk in checks
    ])


def line_discount_vs_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's unit price against the list price valid when ordered."""
    orders = current_rows(read_bronze(spark, folder, "orders"), "order_id", ["order_timestamp"]).withColumnRenamed("order_id", "_o_id")
    lines = current_rows(read_bronze(spark, folder, "order_items"), "order_item_id", ["order_id", "product_id", "unit_price"])
    placed = lines.join(orders, F.col("order_id") == F.col("_o_id")).select(
        "order_item_id", "product_id", "unit_price", "order_timestamp"
    )
    prices = _dim(spark, folder, "products", ["price"]).select(
        "product_id", F.col("price").alias("list_price"), "valid_from", "valid_to"
    )
    joined = as_of(placed, prices, "product_id", "order_timestamp", ["list_price"])
    return joined.select(
        "order_item_id", "product_id", "unit_price", "list_price",
        F.when(
            F.col("list_price") != 0,
            F.lit(100.0) * (F.lit(1.0) - F.col("unit_price").cast("double") / F.col("list_price").cast("double")),
        ).alias("discount_pct"),
    )
