"""The order-line silver table in monthly parts, of which a daily load rewrites
only those it changes, and a log of every rewrite.

The loads are the strict daily ones of ``operators.incremental``. A first run
works out all past loads and their log in one pass; later runs merge one
landing day after the other into the stored parts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start, next_midnight
from ..operators.incremental import PROCESSED_AT, newer_than, with_landing_watermark
from ..schema import LANDED_AT, SPECS, UPDATED_AT
from ..sources.parts import Parts
from ..sources.store import TableStore
from ..sources.tables import read_bronze, require_declared_schema
from .stored import changed_days, day_rows, home, landed_rows

CREATED_AT = "created_timestamp"
LAYER = "silver"
NO_MONTH = "none"
LOG = ["landed_day", "part_month", "rows_before", "removed", "added", "rows_after"]


def _month() -> Column:
    return month_start(F.col(CREATED_AT)).alias("part_month")


def _part() -> Column:
    return F.coalesce(_month().cast("string"), F.lit(NO_MONTH))


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The latest row per key; of tied ones the first created, without a time last."""
    created = F.unix_micros(F.col(CREATED_AT).cast("timestamp"))
    order = [F.col(UPDATED_AT), F.col(LANDED_AT), (-created).alias("_created")]  # NULL is the least
    best = F.max(F.struct(*order, F.struct(*rows.columns).alias("row"))).alias("best")
    return rows.groupBy(*keys).agg(best).select("best.row.*")


def replay(feed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The table after one load for each landing day of ``feed``, and the log."""
    rows = with_landing_watermark(feed).withColumn(PROCESSED_AT, next_midnight(F.col(LANDED_AT)))
    first = rows.where("_first")
    passed = rows.where(~F.col("_first") & (F.col(UPDATED_AT) > F.col("_wm")))
    by_day = Window.partitionBy(key).orderBy("_day")  # one row a day
    winners = _latest(passed.where(F.col(key).isNotNull()), [key, "_day"]).withColumns({
        "_before": F.lag(F.struct(_month())).over(by_day), "_next": F.lead("_day").over(by_day),
    }).checkpoint()
    unnamed = passed.where(F.col(key).isNull())

    starts = winners.where("_before is null").select(key, F.col("_day").alias("_replaced"))
    replaced = first.join(starts, key)
    table = [c for c in feed.columns] + [PROCESSED_AT]
    final = first.join(starts, key, "left_anti").select(table).unionByName(winners.where("_next is null").select(table)).unionByName(unnamed.select(table))

    event = lambda df, day, month, removed, added: df.select(
        F.col(day).alias("landed_day"), month.alias("part_month"), F.lit(removed).alias("removed"), F.lit(added).alias("added")
    )
    events = event(first, "_day", _month(), 0, 1)
    for more in (
        event(winners, "_day", _month(), 0, 1), event(unnamed, "_day", _month(), 0, 1), event(replaced, "_replaced", _month(), 1, 0),
        event(winners.where("_before is not null"), "_day", F.col("_before.part_month"), 1, 0),
    ):
        events = events.unionByName(more)
    runs = events.groupBy("landed_day", "part_month").agg(F.sum("removed").alias("removed"), F.sum("added").alias("added"))
    so_far = Window.partitionBy("part_month").orderBy("landed_day")  # one row a run
    after = F.sum(F.col("added") - F.col("removed")).over(so_far)
    runs = runs.withColumn("rows_after", after).withColumn("rows_before", F.col("rows_after") - F.col("added") + F.col("removed"))
    return final, runs.select(LOG)


def merge_day(parts: Parts, batch: DataFrame, key: str, day: date) -> DataFrame:
    """Merge what landed on ``day`` into the stored parts; returns the run's log."""
    table = parts.read()
    passed = newer_than(batch, table)
    changes = _latest(passed.where(F.col(key).isNotNull()), [key]).unionByName(passed.where(F.col(key).isNull()))
    changes = changes.withColumn(PROCESSED_AT, F.date_add(F.lit(day), 1).cast("timestamp_ntz")).checkpoint()
    keys = changes.where(F.col(key).isNotNull()).select(key)
    counted = lambda df, name: df.groupBy(_month()).agg(F.count("*").alias(name))
    old, new = counted(table.join(keys, key, "left_semi"), "removed"), counted(changes, "added")
    runs = old.join(new, old["part_month"].eqNullSafe(new["part_month"]), "full").select(
        F.coalesce(old["part_month"], new["part_month"]).alias("part_month"), F.coalesce("removed", F.lit(0)).alias("removed"),
        F.coalesce("added", F.lit(0)).alias("added"),
    ).collect()  # one row a month
    listed = parts.listed()
    log = []
    for r in runs:
        name = r["part_month"].isoformat() if r["part_month"] else NO_MONTH
        before = listed[name]["rows"] if name in listed else 0
        log.append((name, (day, r["part_month"], before, r["removed"], r["added"], before - r["removed"] + r["added"])))
    if log:
        touched = parts.read([name for name, _ in log])
        kept = changes.limit(0) if touched is None else touched.join(keys, key, "left_anti").select(changes.columns)
        parts.replace(kept.unionByName(changes), _part(), {name: (row[-1], "") for name, row in log})
    types = "landed_day date, part_month date, rows_before long, removed long, added long, rows_after long"
    return parts.store.spark.createDataFrame([row for _, row in log], types)


def keep_in_parts(store: TableStore, feed: DataFrame, entity: str) -> tuple[DataFrame, Parts]:
    """Bring the table up to the feed's last landing day; its whole log and its parts.

    What was done is recorded last, with the list of parts it left, so a stopped
    run goes on from the last day recorded. If more rows have landed for a day that
    was done, all later loads depend on them and the table is built anew.
    """
    key, name, runs, progress = SPECS[entity].key, f"{entity}_monthly", f"{entity}_monthly_runs", f"{entity}_monthly_days"
    landed = landed_rows({entity: feed})

    def record(taken: dict[date, int], parts: Parts) -> None:
        rows = [(d, n, parts.version) for d, n in taken.items()]
        store.write(store.spark.createDataFrame(rows, "day date, landed long, parts int").coalesce(1), LAYER, progress)

    done = store.read(LAYER, progress)
    rows = done.collect() if done is not None else []
    taken = {r["day"]: r["landed"] for r in rows}
    pending = changed_days(landed, taken)
    parts = Parts(store, LAYER, name, rows[0]["parts"] if rows else None)
    if landed and (not taken or (pending and pending[0] <= max(taken))):
        table, log = replay(feed, key)
        table = table.checkpoint()
        sizes = {r["part"]: (r["n"], "") for r in table.groupBy(_part().alias("part")).agg(F.count("*").alias("n")).collect()}
        gone = {p: (0, "") for p in parts.listed() if p not in sizes}
        parts.replace(table, _part(), sizes | gone)
        store.write(log, LAYER, runs)
        record(landed, parts)
    else:
        for day in pending:
            log = store.read(LAYER, runs).where(F.col("landed_day") < F.lit(day))
            log = log.unionByName(merge_day(parts, day_rows(store, entity, feed, day), key, day))
            store.write(log, LAYER, runs)
            taken[day] = landed[day]
            record(taken, parts)
    log = store.read(LAYER, runs)
    return (store.spark.createDataFrame([], "landed_day date, part_month date, rows_before long, removed long, added long, rows_after long")
            if log is None else log), parts


def silver_merge_by_part(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines into monthly parts; the log of every rewrite of a part."""
    require_declared_schema(spark, folder, ["order_items"])
    return keep_in_parts(home(spark, folder), read_bronze(spark, folder, "order_items"), "order_items")[0]
