"""Silver loads, their checks and the source freshness check.

``silver_table`` rebuilds a silver table as the daily strict-watermark loads
leave it at the end of the feed; ``load_silver`` is one scheduled run against
a stored table. Both share the operators in ``operators.incremental``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts
from ..operators import quality as Q
from ..operators.incremental import high_watermark, incremental_load, replay_daily_loads
from ..schema import ENTITIES, LANDED_AT, SPECS
from ..sources.store import TableStore
from ..sources.tables import read_all_bronze, read_bronze, require_declared_schema
from .stored import day_end, day_rows, home, kept_current

# Run time of the catalogued refresh: midnight after the feeds' last day.
RUN_AT = "2026-10-01 00:00:00"
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48
LOOKBACK_HOURS = 24


def silver_table(feed: DataFrame, entity: str) -> DataFrame:
    """Silver after one strict-watermark load per landing day of ``feed``."""
    return replay_daily_loads(feed, SPECS[entity].key)


def load_silver(
    store: TableStore, entity: str, batch: DataFrame, at: Column, layer: str = "silver", fail: bool = True
) -> tuple[str, DataFrame]:
    """One scheduled load: merge ``batch`` into the stored table (resuming from
    its watermark), write the new version, then run the table's checks on what
    was written. With ``fail`` an error in the checks raises ``GateError``
    after the write, so the next layer does not run; the written version stays."""
    target = store.read(layer, entity)
    nxt = incremental_load(target, batch, SPECS[entity].key, at)
    path = store.write(nxt, layer, entity)
    written = store.spark.read.parquet(path)
    report = silver_checks({entity: written})
    if fail:
        Q.gate(report)
    return path, report


def silver_checks(silver: dict[str, DataFrame]) -> DataFrame:
    """not_null and unique on each key, and price_positive on products.

    Each table is read once: a per-key count (combined map-side) carries
    everything the three checks need.
    """
    rows = []
    for entity, df in silver.items():
        key = SPECS[entity].key
        price_bad = F.count(F.when(~(F.col("price") > 0), 1)) if entity == "products" else F.lit(0)
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), price_bad.alias("_bad_price"))
        totals = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("not_null"),
            F.count(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), 1)).alias("unique"),
            F.coalesce(F.sum("_bad_price"), F.lit(0)).alias("price_positive"),
        )
        checks = ["not_null", "unique"] + (["price_positive"] if entity == "products" else [])
        stack = "stack({}, {}) as (check, failures)".format(len(checks), ", ".join(f"'{c}', `{c}`" for c in checks))
        rows.append(
            totals.selectExpr(stack).select(
                "check", F.lit(entity).alias("table_name"), F.col("failures").cast("bigint").alias("failures"),
                F.when(F.col("failures") > 0, "error").otherwise("pass").alias("status"),
            )
        )
    return Q.report(rows)


def freshness_report(
    bronze: dict[str, DataFrame],
    now: Column,
    warn_hours: float = FRESHNESS_WARN_HOURS,
    error_hours: float = FRESHNESS_ERROR_HOURS,
) -> DataFrame:
    return Q.report([
        Q.freshness(df, entity, LANDED_AT, now, warn_hours, error_hours) for entity, df in bronze.items()
    ])


def stored_silver(
    spark: SparkSession, folder: str, entity: str, name: str | None = None, lookback_hours: float = 0
) -> DataFrame:
    """The lasting silver table of a feed after the loads of all landing days.

    Days since the last run are merged one by one. The checks of what was
    written are stored beside it, in the layer ``checks``; unlike a scheduled
    ``load_silver``, a failed one does not keep the rows from the caller. With
    a look-back, late changes within it are taken as well. A feed whose columns
    are not the declared ones stops the load before it writes.
    """
    require_declared_schema(spark, folder, [entity])
    key, name = SPECS[entity].key, name or entity
    late = {"inclusive": True, "lookback_hours": lookback_hours} if lookback_hours else {}
    feed, store = read_bronze(spark, folder, entity), home(spark, folder)

    def load(table: DataFrame, day: date) -> DataFrame:
        return incremental_load(table, day_rows(store, entity, feed, day), key, day_end(day), guard=bool(late), **late)

    table, written = kept_current(
        store, "silver", name, {entity: feed}, lambda feeds: replay_daily_loads(feeds[entity], key, **late), load
    )
    if written:
        store.write(silver_checks({entity: table}), "checks", f"silver_{name}")
    return table


# Catalogued jobs: each takes the folder holding the bronze tables.

def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers silver after the daily loads of the whole feed."""
    return stored_silver(spark, folder, "customers")


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores silver after the daily loads of the whole feed."""
    return stored_silver(spark, folder, "stores")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products silver after the daily loads of the whole feed."""
    return stored_silver(spark, folder, "products")


def silver_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employees silver after the daily loads of the whole feed."""
    return stored_silver(spark, folder, "employees")


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders silver after the daily loads of the whole feed."""
    return stored_silver(spark, folder, "orders")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines silver after the daily loads of the whole feed."""
    return stored_silver(spark, folder, "order_items")


def silver_orders_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Orders silver under an inclusive 24-hour look-back with a per-key guard,
    which recovers late changes the strict watermark drops."""
    return stored_silver(spark, folder, "orders", "orders_lookback", LOOKBACK_HOURS)


def silver_products_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Products silver under a 60-day look-back, so that price corrections which
    land weeks late still arrive."""
    return stored_silver(spark, folder, "products", "products_lookback", 60 * 24)


def each_entity(fn, entities=ENTITIES) -> dict:
    """Run ``fn(entity)`` for every entity as concurrent Spark jobs.

    The six loads are independent; submitting them from a small thread pool
    lets one application keep the cluster busy while a load's smaller
    stages (per-day tables, checkpoints) run.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(entities))) as pool:
        return dict(zip(entities, pool.map(fn, entities)))


def all_silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    bronze = read_all_bronze(spark, folder)
    return each_entity(lambda e: silver_table(bronze[e], e))


def silver_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen silver checks as a report (check, table_name, failures, status)."""
    return silver_checks(all_silver(spark, folder))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of each bronze feed's newest landing against 24 h / 48 h thresholds."""
    return freshness_report(read_all_bronze(spark, folder), ts(RUN_AT))


def table_high_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Newest ``updated_timestamp`` per feed, floored at 1900-01-01: the value
    the next incremental load compares against."""
    rows = [
        high_watermark(read_bronze(spark, folder, e)).select(F.lit(e).alias("table_name"), "high_watermark")
        for e in ENTITIES
    ]
    return Q.report(rows)
