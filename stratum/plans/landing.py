"""The landed feeds themselves: their layout by day, their columns, and rows
carried over from the one-off CSV export.

The stored copy of a feed has one part for each landing day, so that a load can
read a new day without the others, and further parts for what came from the
export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts
from ..schema import ENTITIES, LANDED_AT, SPECS, UPDATED_AT, bronze_table
from ..sources.csv_lines import typed_records, with_fields
from ..sources.parts import Parts
from ..sources.store import TableStore
from ..sources.tables import read_parquet_table, schema_differences
from .bootstrap import LINES_TABLE, file_records
from .silver import each_entity
from .stored import home

#: When the export's rows count as landed: after everything in the feeds.
EXPORT_LANDED = "2026-10-01 00:00:00"
EXPORT_PART = "export"
UNDATED = "none"


def lay_out_by_day(feed: DataFrame, parts: Parts) -> None:
    """Store ``feed`` with a part for each landing day.

    Only days whose rows differ from the stored part are written, and replace it.
    They are told by their number and the sum of their hashes, taken in one pass;
    the driver holds one row for each day.
    """
    day = F.coalesce(F.to_date(LANDED_AT).cast("string"), F.lit(UNDATED))
    mark = F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)")).cast("string")
    found = {r["day"]: (r["n"], r["mark"]) for r in feed.groupBy(day.alias("day")).agg(F.count("*").alias("n"), mark.alias("mark")).collect()}
    held = {p: (r["rows"], r["mark"]) for p, r in parts.listed().items() if not p.startswith(EXPORT_PART)}
    changed = {d: found.get(d, (0, "")) for d in found.keys() | held.keys() if found.get(d) != held.get(d)}
    if changed:
        parts.replace(feed.where(day.isin(list(changed))) if held else feed, day, changed)


def bronze_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out every feed by landing day; rows and distinct keys of each part."""
    store = home(spark, folder)

    def report(entity: str) -> DataFrame:
        parts = Parts(store, "bronze", entity)
        lay_out_by_day(read_parquet_table(spark, folder, bronze_table(entity)), parts)
        days = [p for p in parts.listed() if not p.startswith(EXPORT_PART)]
        rows = parts.read(days)
        if rows is None:
            rows = read_parquet_table(spark, folder, bronze_table(entity)).limit(0)
        return rows.where(F.col(LANDED_AT).isNotNull()).groupBy(F.to_date(LANDED_AT).alias("landed_day")).agg(
            F.count("*").alias("row_count"), F.count_distinct(SPECS[entity].key).alias("keys")
        ).select(F.lit(entity).alias("table_name"), "landed_day", "row_count", "keys")

    out = None
    for one in each_entity(report).values():
        out = one if out is None else out.unionByName(one)
    return out


def source_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against stored columns of every feed, read from the tables'
    metadata. Silver loads stop on any difference."""
    rows = [(e, *d) for e in ENTITIES for d in schema_differences(read_parquet_table(spark, folder, bronze_table(e)), e)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, actual_type string, status string"
    )


def carry_over(good: DataFrame, entity: str, parts: Parts, feed: DataFrame) -> tuple[int, int, int]:
    """Append those of the export's ``good`` records to the stored feed that it has
    in no row of the same key and time. Of several such records one is appended.
    Returns how many were (appended, new keys among them, left out for lack of a
    key or time)."""
    key = SPECS[entity].key
    named = good.where(F.col(key).isNotNull() & F.col(UPDATED_AT).isNotNull())
    stored = parts.read()
    held = (feed if stored is None else stored).select(key, UPDATED_AT).distinct()
    new = named.dropDuplicates([key, UPDATED_AT]).join(held, [key, UPDATED_AT], "left_anti").select(*SPECS[entity].names, ts(EXPORT_LANDED).alias(LANDED_AT)).checkpoint()
    unknown = new.select(key).distinct().join(held.select(key).distinct(), key, "left_anti").count()
    appended = new.count()
    if appended:
        part = f"{EXPORT_PART}-{sum(p.startswith(EXPORT_PART) for p in parts.listed()) + 1}"
        parts.replace(new, F.lit(part), {part: (appended, "")})
    return appended, unknown, good.count() - named.count()


def bootstrap_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Append the versions of the CSV export that the stored feeds lack.

    Bad records, and those without a key or time, are set aside in the layer
    ``quarantine``. Feeds are laid out by day first; the appended rows are parts
    of their own beside the days, so a second run finds them and appends nothing.
    """
    store = home(spark, folder)
    records = file_records(read_parquet_table(spark, folder, LINES_TABLE)).checkpoint()
    present = {r["entity"] for r in records.select("entity").distinct().collect()}

    def load(entity: str) -> tuple:
        parts = Parts(store, "bronze", entity)
        feed = read_parquet_table(spark, folder, bronze_table(entity))
        lay_out_by_day(feed, parts)
        own = typed_records(with_fields(records.where(F.col("entity") == entity)), SPECS[entity]).checkpoint()
        good = own.where("reason is null")
        appended, new_keys, unnamed = carry_over(good, entity, parts, feed)
        aside = own.where(F.col("reason").isNotNull() | F.col(SPECS[entity].key).isNull() | F.col(UPDATED_AT).isNull())
        store.write(aside.withColumn("reason", F.coalesce("reason", F.lit("no key or time"))), "quarantine", entity)
        total, bad = own.count(), own.where("reason is not null").count()
        return entity, total, bad + unnamed, appended, total - bad - unnamed - appended, new_keys

    report = each_entity(load, [e for e in ENTITIES if e in present])
    return spark.createDataFrame(
        list(report.values()), "entity string, records bigint, rejected bigint, appended bigint, held bigint, new_keys bigint"
    )
