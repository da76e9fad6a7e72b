"""Keeping derived tables current as the feeds change.

* ``refresh_line_fact`` rebuilds the line-grain fact only for the orders a
  day's changes touch, replacing each such order's rows as a group.
* ``drop_missing`` / ``close_missing`` propagate deletions seen in a full
  source extract to silver and to a type 2 history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import OPEN_END, ts
from ..operators.current import current_keys, current_rows
from ..schema import LANDED_AT
from ..sources.store import TableStore
from ..sources.tables import read_bronze, read_parquet_table
from . import retail
from .model import dim_customers
from .silver import silver_customers
from .stored import built_once, changed_days, content_state, day_end, home, landed_rows, landed_state

#: Layer of the tables without erased customers.
ERASED = "after_erasure"

FACT_INPUTS = ("orders", "order_items", "customers", "products")


def touched_orders(
    stored_fact: DataFrame, seen: dict[str, DataFrame], day_rows: dict[str, DataFrame]
) -> DataFrame:
    """Orders whose fact rows may change after a day's rows land.

    An order is touched when its header changed, one of its lines changed
    (the line's old and new order both count), or it refers to a customer or
    product that was missing from the stored fact and changed that day.
    """
    orders = day_rows["orders"].where(F.col("order_id").isNotNull()).select("order_id")
    line_keys = day_rows["order_items"].where(F.col("order_item_id").isNotNull()).select("order_item_id").distinct()
    # Feeds are cut to the keys in question before their current rows are taken.
    lines_of = lambda keys, column: current_rows(
        seen["order_items"].join(keys, "order_item_id", "left_semi"), "order_item_id", ["order_id", column]
    )
    new_line_orders = lines_of(line_keys, "order_id")
    old_line_orders = stored_fact.join(line_keys, "order_item_id", "left_semi")
    missing_customer = stored_fact.where(F.col("customer_id").isNull()).select("order_id").distinct()
    without_customer = current_rows(
        seen["orders"].join(missing_customer, "order_id", "left_semi"), "order_id", ["customer_id"]
    ).withColumnRenamed("customer_id", "_cust")
    arrived_customers = day_rows["customers"].select(F.col("customer_id").alias("_cust")).distinct()
    by_customer = without_customer.join(arrived_customers, "_cust", "left_semi")
    missing_product = stored_fact.where(F.col("product_id").isNull() & F.col("order_item_id").isNotNull())
    lines_missing_product = lines_of(missing_product.select("order_item_id"), "product_id")
    arrived_products = day_rows["products"].select("product_id").distinct()
    by_product = lines_missing_product.join(arrived_products, "product_id", "left_semi")
    return (
        orders.unionByName(new_line_orders.select("order_id"))
        .unionByName(old_line_orders.select("order_id"))
        .unionByName(by_customer.select("order_id"))
        .unionByName(by_product.select("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )


def refresh_line_fact(
    stored_fact: DataFrame, seen: dict[str, DataFrame], day_rows: dict[str, DataFrame]
) -> DataFrame:
    """Next state of the line-grain fact: touched orders rebuilt from the
    current rows of everything seen, every other order's rows kept. Only rows
    of touched orders, and of lines that were ever in one, are reduced."""
    touched = touched_orders(stored_fact, seen, day_rows).checkpoint()
    lines = seen["order_items"].join(touched, "order_id", "left_semi").select("order_item_id").distinct()
    rebuilt = retail.line_fact(
        current_rows(seen["orders"].join(touched, "order_id", "left_semi"), "order_id", retail.FACT_ORDER_INPUTS),
        current_rows(seen["order_items"].join(lines, "order_item_id", "left_semi"), "order_item_id", retail.FACT_LINE_INPUTS),
        current_keys(seen["customers"], "customer_id"),
        current_keys(seen["products"], "product_id"),
    )
    kept = stored_fact.join(touched, "order_id", "left_anti")
    return kept.unionByName(rebuilt)


PROGRESS = "fact_order_lines_progress"


def keep_line_fact_current(spark: SparkSession, bronze: dict[str, DataFrame], store: TableStore, until_day=None) -> DataFrame:
    """Bring the stored line-grain fact up to ``until_day`` (a date, or all).

    With no stored fact, it is built from the first landing day. All days of which
    other numbers of rows have landed than the progress table records, earlier ones
    too, are then applied together as one incremental run. Progress is recorded
    after the fact version is written, so a stopped job applies the same days
    again. This changes nothing else: touched orders are rebuilt from current rows.
    """
    landed = {d: n for d, n in landed_rows(bronze).items() if until_day is None or d <= until_day}

    def record(taken: dict[date, int]) -> None:
        store.write(spark.createDataFrame(list(taken.items()), "day date, landed long").coalesce(1), "gold", PROGRESS)

    done = store.read("gold", PROGRESS)
    taken = {r["day"]: r["landed"] for r in done.collect()} if done is not None else {}
    before = lambda day: {e: df.where(F.col(LANDED_AT) < day_end(day)) for e, df in bronze.items()}
    if store.read("gold", "fact_order_lines") is None or not taken:
        if not landed:
            return retail.line_fact_from_bronze(bronze)
        first = min(landed)
        taken = {first: landed[first]}
        store.write(retail.line_fact_from_bronze(before(first)), "gold", "fact_order_lines")
        record(taken)
    changed = changed_days(landed, taken)
    if landed and changed:
        seen = before(max(landed))
        new_rows = {e: df.where(F.to_date(LANDED_AT).isin(changed)) for e, df in seen.items()}
        store.write(refresh_line_fact(store.read("gold", "fact_order_lines"), seen, new_rows), "gold", "fact_order_lines")
        record(landed)
    return store.read("gold", "fact_order_lines")


def fact_order_lines_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Line-grain fact kept current by incremental runs.

    The fact is built from the first landing day; a catch-up run then rebuilds
    the orders that all later days touch. The stored result equals the fact
    rebuilt in full from all rows.
    """
    bronze = {e: read_bronze(spark, folder, e) for e in FACT_INPUTS}
    return keep_line_fact_current(spark, bronze, TableStore(spark, f"{home(spark, folder).root}/incremental"))


def missing_customers(history: DataFrame, extracts: DataFrame) -> DataFrame:
    """(customer_id, deleted_at) of customers that the source has erased.

    ``extracts(customer_id, extracted_at)`` holds full extracts. A customer is
    erased if the newest one lacks it although its open version began before;
    it went at the first extract after both that beginning and the last extract
    listing it. Without any extract nobody is erased.
    """
    times = sorted(r[0] for r in extracts.select("extracted_at").distinct().collect())  # one per extract
    open_rows = history.where(F.col("valid_to") == ts(OPEN_END)).select("customer_id", "valid_from")
    if not times:
        return open_rows.select("customer_id", F.col("valid_from").alias("deleted_at")).limit(0)
    taken = F.array(*[ts(t.isoformat(sep=" ")) for t in times])
    listed = extracts.where("customer_id is not null").groupBy("customer_id").agg(F.max("extracted_at").alias("listed"))
    known = F.greatest("valid_from", "listed")  # ignores null
    return (
        open_rows.join(listed, "customer_id", "left")
        .where((F.col("valid_from") < F.array_max(taken)) & (F.col("listed").isNull() | (F.col("listed") < F.array_max(taken))))
        .groupBy("customer_id")
        .agg(F.min(F.array_min(F.filter(taken, lambda t: t > known))).alias("deleted_at"))
    )


def delete_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Carry erasures at the customer source, which the change feed never
    reports, into the customer tables that are kept for use after erasure.

    They are written again when changes or extracts have landed, from the stored
    silver table and history; those stay, as later loads go on from them. Returns
    one row per version of the resulting history and whether silver still holds
    the customer.
    """
    store = home(spark, folder)
    extracts = read_parquet_table(spark, folder, "customer_full_extract")
    state = f"{landed_state({'customers': read_bronze(spark, folder, 'customers')})} {content_state(extracts)}"

    def build_history() -> DataFrame:
        history = dim_customers(spark, folder)
        missing = missing_customers(history, extracts).checkpoint()
        silver = silver_customers(spark, folder)
        store.write(silver.join(missing, "customer_id", "left_anti").select(silver.columns), ERASED, "customers")
        end = F.when(F.col("valid_to") == ts(OPEN_END), F.coalesce("deleted_at", "valid_to")).otherwise(F.col("valid_to"))
        return history.join(missing, "customer_id", "left").withColumn("valid_to", end).select(history.columns)

    history = built_once(store, ERASED, "dim_customers", state, build_history)[0]
    held = store.read(ERASED, "customers").select("customer_id", F.lit(True).alias("held")).distinct()
    return history.join(held, "customer_id", "left").select(
        "customer_id", "valid_from", "valid_to", F.coalesce("held", F.lit(False)).alias("in_silver")
    )
