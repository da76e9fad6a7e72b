"""Catalogued streaming jobs: each runs its stream over everything that has landed
in the folder since its last run (``availableNow``) and returns the table.

Tables and the stream's progress lie beside the folder's other lasting tables, so
a later run, or one after a stop, reads new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.stored import home
from ..sources.store import TableStore
from ..sources.tables import read_bronze
from .cdc import cdc_to_silver, current_order_days, daily_revenue_stream, feed_edition, follow_order_days


def _stream_store(spark: SparkSession, folder: str, table: str) -> TableStore:
    return TableStore(spark, f"{home(spark, folder).root}/streams/{feed_edition(spark, folder, table)}")


def cdc_stream_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order change feed into a silver table of the newest version per order."""
    store = _stream_store(spark, folder, "bronze_orders")
    query = cdc_to_silver(spark, folder, store, f"{store.root}/_checkpoints/orders")
    query.awaitTermination()
    return store.read("silver", "orders")


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order-line feed into day totals corrected as late changes of
    lines and of their orders arrive."""
    store = _stream_store(spark, folder, "bronze_order_items")
    order_days = follow_order_days(store, current_order_days(read_bronze(spark, folder, "orders")))
    query = daily_revenue_stream(spark, folder, store, f"{store.root}/_checkpoints/lines", order_days)
    query.awaitTermination()
    return store.read("stream", "daily_revenue")
