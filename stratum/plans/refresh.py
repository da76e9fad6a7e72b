"""The daily refresh, bronze to gold, as one Spark application.

Order: source freshness, the six silver loads, the silver gate, the wide
table and its NULL-key audit, the five dimension histories, the fact.
Every table is written as a new version of a ``TableStore`` table and read
back from there, so readers only ever see complete versions. When freshness
or the silver gate reports an error, nothing after the gate is written and
the previous wide table and gold stay as they were.

``refresh`` is one run over feeds and a store that the caller names: against an
empty store it rebuilds silver and the histories from the whole feed (the state
the daily runs would have left), afterwards it applies one incremental load and
one snapshot merge. ``daily_refresh`` goes on from the lasting tables of a
folder, which the jobs for single tables share: it takes all days that have
landed since its last run, and a run without new rows writes no table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts
from ..operators import quality as Q
from ..operators.incremental import incremental_load
from ..schema import LANDED_AT, SPECS
from ..sources.store import TableStore
from ..sources.tables import read_all_bronze, require_declared_schema
from . import retail
from .model import DIMENSIONS, NULL_KEY_COLUMNS, obt_biz, stored_dimension
from .silver import (
    FRESHNESS_ERROR_HOURS,
    FRESHNESS_WARN_HOURS,
    RUN_AT,
    each_entity,
    freshness_report,
    silver_checks,
    silver_table,
    stored_silver,
)
from .stored import built_once, home, landed_state

REPORT_COLUMNS = ["layer", "check", "table_name", "failures", "status"]


def _landed_before(feed: DataFrame, at: Column) -> DataFrame:
    return feed.where(F.col(LANDED_AT) < at)


def _silver(store: TableStore, feed: DataFrame, entity: str, at: Column) -> DataFrame:
    stored = store.read("silver", entity)
    if stored is None:
        nxt = silver_table(feed, entity)
    else:
        nxt = incremental_load(stored, feed, SPECS[entity].key, at)
    return store.spark.read.parquet(store.write(nxt, "silver", entity))


def _dimension(store: TableStore, bronze: dict[str, DataFrame], entity: str, at: Column) -> None:
    name = f"dim_{entity}"
    history = store.read("gold", name)
    if history is None:
        nxt = retail.dimension(bronze, entity)
    else:
        nxt = retail.next_dimension(history, bronze, entity, at)
    store.write(nxt, "gold", name)


def _null_key_rows(bronze: dict[str, DataFrame], at: Column) -> int:
    """Wide-table rows with a NULL key, counted without the staff fan-out: each
    line stands for as many rows as its store has staff, at least one."""
    silver = retail.current(bronze, at, NULL_KEY_COLUMNS)
    lines = retail.wide_table(silver, at, with_staff=False, columns=NULL_KEY_COLUMNS)
    staff = silver["employees"].groupBy("store_id").agg(F.count(F.lit(1)).alias("_staff"))
    missing = F.lit(False)
    for key in lines.columns:
        missing = missing | F.col(key).isNull()
    rows = F.when(missing | F.col("_staff").isNull(), F.coalesce("_staff", F.lit(1))).otherwise(0)
    return lines.join(staff, "store_id", "left").agg(F.coalesce(F.sum(rows), F.lit(0))).first()[0]


def _guarded(
    seen: dict[str, DataFrame],
    at: Column,
    load: Callable[[str], DataFrame],
    publish: Callable[[], DataFrame],
    warn_hours: float,
    error_hours: float,
) -> DataFrame:
    """Load every silver table and ``publish`` the wide table and gold, unless
    freshness or the silver gate has an error; the report of all checks."""
    fresh = freshness_report(seen, at, warn_hours, error_hours).select(
        F.lit("bronze").alias("layer"), F.lit("freshness").alias("check"), "table_name",
        F.when(F.col("status") == "pass", 0).otherwise(1).cast("bigint").alias("failures"), "status",
    )
    fresh_rows = fresh.collect()
    gate = silver_checks(each_entity(load)).select(F.lit("silver").alias("layer"), *Q.REPORT_SCHEMA_COLUMNS)
    gate_rows = gate.collect()
    if any(r["status"] == "error" for r in fresh_rows + gate_rows):
        # Gold is left as it was; the audit is reported on the wide table
        # this run would have built, without writing it.
        audit_n = _null_key_rows(seen, at)
    else:
        audit_n = Q.any_null(publish(), NULL_KEY_COLUMNS).count()
    audit = ("obt", "obt_null_keys", "obt_biz", audit_n, "warn" if audit_n else "pass")
    rows = [tuple(r[c] for c in REPORT_COLUMNS) for r in fresh_rows + gate_rows] + [audit]
    schema = "layer string, check string, table_name string, failures bigint, status string"
    return fresh.sparkSession.createDataFrame(rows, schema)


def refresh(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    store: TableStore,
    run_at: str = RUN_AT,
    landed_before: str | None = None,
    warn_hours: float = FRESHNESS_WARN_HOURS,
    error_hours: float = FRESHNESS_ERROR_HOURS,
) -> DataFrame:
    """Run one refresh, stamped ``run_at``, and return its check report.

    Everything in bronze is taken, unless ``landed_before`` replays an earlier
    state of it.
    """
    at = ts(run_at)
    seen = bronze if landed_before is None else {e: _landed_before(df, ts(landed_before)) for e, df in bronze.items()}

    def publish() -> DataFrame:
        wide = spark.read.parquet(store.write(retail.wide_table(retail.current(seen, at), at), "obt", "obt_biz"))
        each_entity(lambda e: _dimension(store, seen, e, at), DIMENSIONS)
        store.write(retail.fact_orders(wide), "gold", "fact_orders")
        return wide

    return _guarded(seen, at, lambda e: _silver(store, seen[e], e, at), publish, warn_hours, error_hours)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the lasting tables of ``folder`` up to its last landing day; the check report."""
    require_declared_schema(spark, folder)
    bronze, store = read_all_bronze(spark, folder), home(spark, folder)

    def publish() -> DataFrame:
        wide = obt_biz(spark, folder)
        each_entity(lambda e: stored_dimension(spark, folder, e), DIMENSIONS)
        built_once(store, "gold", "fact_orders", landed_state(bronze), lambda: retail.fact_orders(wide))
        return wide

    load = lambda e: stored_silver(spark, folder, e)
    return _guarded(bronze, ts(RUN_AT), load, publish, FRESHNESS_WARN_HOURS, FRESHNESS_ERROR_HOURS)
