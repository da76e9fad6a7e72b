"""Health reports on the landed change feeds: volumes, duplicates, conflicts,
lateness, watermark losses, schema bounds and per-entity change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import hours_between
from ..operators.current import latest
from ..operators.incremental import dropped_by_watermark
from ..operators.quality import report
from ..operators.ranking import exact_percentiles, with_neighbor
from ..schema import ENTITIES, LANDED_AT, SPECS, UPDATED_AT
from ..sources.tables import read_bronze

LATE_AFTER_HOURS = 24


def _per_table(spark: SparkSession, folder: str, build) -> DataFrame:
    return report([build(read_bronze(spark, folder, e), e).select(F.lit(e).alias("table_name"), "*") for e in ENTITIES])


def bronze_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULL keys, distinct keys and exact duplicate rows per feed, with
    the not-empty load check."""

    def build(df: DataFrame, entity: str) -> DataFrame:
        key = SPECS[entity].key
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_d")).scalar()
        return df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_rows"),
            F.count_distinct(key).alias("distinct_keys"),
        ).select(
            "row_count", "null_key_rows", "distinct_keys",
            (F.col("row_count") - distinct_rows).alias("duplicate_rows"),
            F.when(F.col("row_count") == 0, "error").otherwise("pass").alias("status"),
        )

    return _per_table(spark, folder, build)


def landing_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lag in hours between a change and its landing, per feed.

    The six feeds' lags are unioned and summarised in one grouped pass, so
    the exact percentiles need one range sort for all tables.
    """
    lags = report([
        read_bronze(spark, folder, e).where(F.col(UPDATED_AT).isNotNull()).select(
            F.lit(e).alias("table_name"), hours_between(F.col(UPDATED_AT), F.col(LANDED_AT)).alias("lag")
        )
        for e in ENTITIES
    ])
    stats = lags.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > LATE_AFTER_HOURS, 1)).alias("late_rows"),
        F.max("lag").alias("max_lag_hours"),
    )
    pct = exact_percentiles(lags, ["table_name"], "lag", {"median_lag_hours": 0.5, "p99_lag_hours": 0.99})
    return stats.join(pct, "table_name").select(
        "table_name", "rows", "late_rows", "median_lag_hours", "p99_lag_hours", "max_lag_hours"
    )


def watermark_dropped_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the strict daily watermark load never applies, per feed."""

    def build(df: DataFrame, entity: str) -> DataFrame:
        key = SPECS[entity].key
        dropped = dropped_by_watermark(df)
        return dropped.agg(
            F.count(F.when(F.col(UPDATED_AT).isNull(), 1)).alias("dropped_null"),
            F.count(F.when(F.col(UPDATED_AT).isNotNull(), 1)).alias("dropped_late"),
            F.count_distinct(key).alias("dropped_keys"),
        )

    return _per_table(spark, folder, build)


def versions_per_key_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of keys by number of distinct change timestamps, per feed."""

    def build(df: DataFrame, entity: str) -> DataFrame:
        key = SPECS[entity].key
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct(UPDATED_AT).alias("versions"))
        return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("keys"))

    return _per_table(spark, folder, build)


def bronze_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows and replays (a change landed again later), per feed."""

    def build(df: DataFrame, entity: str) -> DataFrame:
        change_cols = [c for c in df.columns if c != LANDED_AT]
        distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
        distinct_changes = df.select(*change_cols).distinct().agg(F.count(F.lit(1))).scalar()
        return df.agg(F.count(F.lit(1)).alias("_n")).select(
            (F.col("_n") - distinct_rows).alias("exact_duplicates"),
            (distinct_rows - distinct_changes).alias("replays"),
        )

    return _per_table(spark, folder, build)


def bronze_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with two different rows for one ``updated_timestamp``."""
    parts = []
    for e in ENTITIES:
        df = read_bronze(spark, folder, e)
        key = SPECS[e].key
        change_cols = [c for c in df.columns if c != LANDED_AT]
        variants = (
            df.where(F.col(key).isNotNull() & F.col(UPDATED_AT).isNotNull())
            .select(*change_cols)
            .distinct()
            .groupBy(key, UPDATED_AT)
            .agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1)
        )
        parts.append(variants.select(F.lit(e).alias("table_name"), F.col(key).alias("key"), UPDATED_AT, "variants"))
    return report(parts)


def schema_bound_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze text value longer than its declared bound, one row each."""
    parts = []
    for e in ENTITIES:
        spec = SPECS[e]
        df = read_bronze(spark, folder, e)
        checks = [
            F.when(
                F.char_length(F.col(c)) > spec.text_bound(c),
                F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length")),
            )
            for c in spec.text_columns
        ]
        found = df.select(F.col(spec.key).alias("key"), F.explode(F.array_compact(F.array(*checks))).alias("_v"))
        parts.append(
            found.select(F.lit(e).alias("table_name"), "key", "_v.column_name", F.col("_v.length").cast("int").alias("length"))
        )
    return report(parts)


def _kept_versions(df: DataFrame, key: str, column: str) -> DataFrame:
    """Per (key, updated_timestamp) the value of ``column`` landed last."""
    return latest(df, [key, UPDATED_AT], (LANDED_AT,), [column]).select(key, UPDATED_AT, column)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every product price version with the previous price and the change in percent."""
    kept = _kept_versions(read_bronze(spark, folder, "products"), "product_id", "price")
    paired = with_neighbor(kept, ["product_id"], [F.col(UPDATED_AT).asc()], ["price"])
    return paired.select(
        "product_id", UPDATED_AT, "price", F.col("prev_price").alias("previous_price")
    ).withColumn(
        "change_pct",
        F.when(
            F.col("previous_price") != 0,
            F.lit(100.0) * (F.col("price") - F.col("previous_price")).cast("double") / F.col("previous_price").cast("double"),
        ),
    )


def employee_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded move of an employee between two stores."""
    kept = _kept_versions(read_bronze(spark, folder, "employees"), "employee_id", "store_id")
    paired = with_neighbor(kept, ["employee_id"], [F.col(UPDATED_AT).asc()], ["store_id"])
    moves = paired.select(
        "employee_id", F.col(UPDATED_AT).alias("moved_at"),
        F.col("prev_store_id").alias("from_store_id"), F.col("store_id").alias("to_store_id"),
    )
    return moves.where(
        F.col("from_store_id").isNotNull() & F.col("to_store_id").isNotNull()
        & (F.col("from_store_id") != F.col("to_store_id"))
    )
