"""Rebuilding the whole warehouse from the feeds and publishing it at once.

Rows that would fail the data tests are set aside first. Tables are written
beside the published ones; a list of where they lie is written last, and
readers follow that list. A run that stops half-way therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts
from ..operators import quality as Q
from ..schema import ENTITIES, SPECS, UPDATED_AT
from ..sources.store import TableStore
from ..sources.tables import read_all_bronze, require_declared_schema
from . import retail
from .model import DIMENSIONS
from .silver import RUN_AT, each_entity, silver_checks
from .stored import home

RELEASE = "release"


def failed_test(entity: str) -> Column:
    """The first data test that a feed's row fails; NULL if it passes all."""
    found = F.when(F.col(SPECS[entity].key).isNull(), "not_null_key").when(F.col(UPDATED_AT).isNull(), "not_null_updated")
    return found.when(F.col("price") <= 0, "price_positive") if entity == "products" else found


def published(store: TableStore, layer: str, name: str) -> DataFrame | None:
    """A table as of the last complete rebuild; None before the first."""
    release = store.read("rebuild", RELEASE)
    row = None if release is None else release.where((F.col("layer") == layer) & (F.col("table_name") == name)).first()
    return None if row is None else store.spark.read.parquet(row["path"])


def rebuild_warehouse(spark: SparkSession, bronze: dict[str, DataFrame], store: TableStore, run_at: str = RUN_AT) -> DataFrame:
    """Write and publish silver, the wide table and gold from all rows of the feeds.

    Returns (layer, table_name, written_rows, rejected_rows). Rejected rows are
    kept in the layer ``rejected`` with the test they failed.
    """
    at = ts(run_at)
    paths: dict[tuple[str, str], str] = {}

    def write(df: DataFrame, layer: str, name: str) -> DataFrame:
        paths[layer, name] = store.write(df, f"rebuild_{layer}", name)
        return spark.read.parquet(paths[layer, name])

    def set_aside(entity: str) -> int:
        rows = bronze[entity].withColumn("failed_test", failed_test(entity)).where("failed_test is not null")
        return spark.read.parquet(store.write(rows, "rejected", entity)).count()

    rejected = each_entity(set_aside)
    clean = {e: df.where(failed_test(e).isNull()) for e, df in bronze.items()}
    current = retail.current(clean, at)
    silver = each_entity(lambda e: write(current[e], "silver", e))
    Q.gate(silver_checks(silver))
    wide = write(retail.wide_table(silver, at), "obt", "obt_biz")
    each_entity(lambda e: write(retail.dimension({f: clean[f] for f in retail.dimension_feeds(e)}, e), "gold", f"dim_{e}"), DIMENSIONS)
    write(retail.fact_orders(wide), "gold", "fact_orders")
    write(retail.line_fact(silver["orders"], silver["order_items"], silver["customers"], silver["products"]), "gold", "fact_order_lines")

    written = each_entity(lambda t: spark.read.parquet(paths[t]).count(), list(paths))
    release = [(layer, name, path, written[layer, name]) for (layer, name), path in paths.items()]
    store.write(spark.createDataFrame(release, "layer string, table_name string, path string, written_rows long").coalesce(1), "rebuild", RELEASE)
    return spark.createDataFrame(
        [(layer, name, n, rejected[name] if layer == "silver" else 0) for layer, name, _, n in release],
        "layer string, table_name string, written_rows bigint, rejected_rows bigint",
    )


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every layer from the whole feeds and publish all tables together."""
    require_declared_schema(spark, folder)
    return rebuild_warehouse(spark, read_all_bronze(spark, folder), home(spark, folder))
