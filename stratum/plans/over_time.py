"""Jobs that join facts to what was true at another time: the versions of an
order's time, the staff of its time, and what was known at the end of its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, money_sum
from ..operators.current import current_rows
from ..operators.history import as_of
from ..schema import LANDED_AT, UPDATED_AT
from ..sources.tables import read_bronze
from .model import _dim, _fact_order_lines
from .stored import home, rebuilt

#: The last day that staffing is reported for.
LAST_DAY = "2026-09-30"


def fact_sales_versioned(spark: SparkSession, folder: str) -> DataFrame:
    """The line-grain fact with the customer, product and store version that was
    valid when the order was placed."""
    fact = _fact_order_lines(spark, folder)
    for entity in ("customer", "product", "store"):
        versions = _dim(spark, folder, f"{entity}s", []).withColumn(f"{entity}_valid_from", F.col("valid_from"))
        fact = as_of(fact, versions, f"{entity}_id", "order_timestamp", [f"{entity}_valid_from"])
    fact = fact.select(
        "order_id", "order_item_id", "order_timestamp", "customer_id", "customer_valid_from", "product_id",
        "product_valid_from", "store_id", "store_valid_from", "quantity", "line_amount",
    )
    return rebuilt(home(spark, folder), fact, "gold", "fact_sales_versioned")


def known_by(feed: DataFrame, cutoffs: DataFrame, key: str, column: str) -> DataFrame:
    """``column`` of each key's current row among those that had landed by the end of
    a day, for the (key, day) pairs of ``cutoffs``."""
    rows = feed.where(F.col(UPDATED_AT).isNotNull()).select(key, UPDATED_AT, LANDED_AT, *[c for c in feed.columns if c not in (key, UPDATED_AT, LANDED_AT)])
    seen = rows.join(cutoffs, key).where(F.to_date(LANDED_AT) <= F.col("day"))
    best = F.max(F.struct(*[c for c in rows.columns if c != key])).alias("best")
    return seen.groupBy(key, "day").agg(best).select(key, "day", *[f"best.{c}" for c in column.split()])


def late_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each order day as first known at its end and as known now.

    An order or line is looked at only for the few days that one of its versions
    names, so all days are worked out together, in joins by key.
    """
    orders = read_bronze(spark, folder, "orders").where("order_id is not null").select("order_id", "order_timestamp", UPDATED_AT, LANDED_AT)
    lines = read_bronze(spark, folder, "order_items").where("order_item_id is not null").select(
        "order_item_id", "order_id", "line_amount", UPDATED_AT, LANDED_AT
    )
    named = orders.where("order_timestamp is not null").select("order_id", F.to_date("order_timestamp").alias("day")).distinct()
    placed = known_by(orders, named, "order_id", "order_timestamp").where(F.to_date("order_timestamp") == F.col("day"))
    placed = placed.select("order_id", "day").checkpoint()
    candidates = lines.join(placed, "order_id").select("order_item_id", "day").distinct()
    first = known_by(lines, candidates, "order_item_id", "order_id line_amount").join(placed, ["order_id", "day"])

    now_placed = current_rows(orders, "order_id", ["order_timestamp"]).select("order_id", F.to_date("order_timestamp").alias("day"))
    latest = current_rows(lines, "order_item_id", ["order_id", "line_amount"]).join(now_placed.where("day is not null"), "order_id")

    both = first.select("day", "line_amount", F.lit(True).alias("first")).unionByName(latest.select("day", "line_amount", F.lit(False).alias("first")))
    revenue = lambda which: money_sum(F.when(which, F.col("line_amount")))
    return both.groupBy("day").agg(
        F.count(F.when(F.col("first"), 1)).alias("first_lines"), F.count(F.when(~F.col("first"), 1)).alias("latest_lines"),
        revenue(F.col("first")).alias("first_revenue"), revenue(~F.col("first")).alias("latest_revenue"),
    ).withColumn("restated", (F.col("latest_revenue") - F.col("first_revenue")).cast(MONEY))


def staff_periods(versions: DataFrame) -> DataFrame:
    """(store_id, start, end, staff): the periods in which a store has the same
    employees, from ``versions(employee_id, store_id, valid_from, valid_to)``."""
    changes = versions.select("store_id", F.explode(F.array("valid_from", "valid_to")).alias("start")).distinct()
    end = F.lead("start").over(Window.partitionBy("store_id").orderBy("start"))  # one row for each change of staff
    periods = changes.withColumn("end", end).where("end is not null")
    within = (F.col("v.store_id") == F.col("p.store_id")) & (F.col("valid_from") <= F.col("start")) & (F.col("start") < F.col("valid_to"))
    return periods.alias("p").join(versions.alias("v"), within).groupBy("p.store_id", "start", "end").agg(F.collect_set("employee_id").alias("staff"))


def employee_sales_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's revenue shared equally among its store's active staff at the time.

    Orders are first summed over periods of unchanged staff, so they are never
    multiplied by the staff. A period is spread over its days, which makes finding
    an order's period a join by store and day.
    """
    orders = _fact_order_lines(spark, folder).groupBy("order_id", "store_id", "order_timestamp").agg(money_sum(F.col("line_amount")).alias("revenue"))
    staff = _dim(spark, folder, "employees", ["store_id", "employee_is_active"]).where("employee_is_active = 'Y' and store_id is not null")
    periods = staff_periods(staff).checkpoint()
    until = F.to_date(orders.agg(F.max("order_timestamp")).scalar())
    by_day = periods.where(F.to_date("start") <= until).select(
        F.col("store_id").alias("_store"), "start", "end", F.size("staff").alias("n"),
        F.explode(F.sequence(F.to_date("start"), F.least(F.to_date("end"), until))).alias("_day"),
    )
    at = F.col("order_timestamp")
    fits = (F.col("store_id") == F.col("_store")) & (F.to_date(at) == F.col("_day")) & (F.col("start") <= at) & (at < F.col("end"))
    sums = orders.join(by_day, fits, "left").groupBy("store_id", "start", "n").agg(F.count("*").alias("orders"), F.sum("revenue").cast("double").alias("revenue"))
    shared = sums.where("start is not null").join(periods.select("store_id", "start", F.explode("staff").alias("employee_id")), ["store_id", "start"])
    nobody = sums.where("start is null").select("store_id", F.lit(None).cast("bigint").alias("employee_id"), "orders", "revenue", F.lit(1).alias("n"))
    return shared.select(nobody.columns).unionByName(nobody).groupBy("store_id", "employee_id").agg(
        F.sum("orders").alias("orders"), F.sum(F.col("revenue") / F.col("n")).alias("revenue")
    )


def store_daily_staffing(spark: SparkSession, folder: str, last_day: str = LAST_DAY) -> DataFrame:
    """Employees of every store at the end of every day.

    Versions only count where they begin and end; a running sum over a store's
    days gives the rest.
    """
    versions = _dim(spark, folder, "employees", ["store_id", "employee_is_active"])
    first = F.to_date(versions.agg(F.min("valid_from")).scalar())
    held = versions.where("store_id is not null")
    change = lambda time, by: held.select("store_id", F.to_date(time).alias("day"), F.lit(by).alias("by"), (F.col("employee_is_active") == "Y").alias("active"))
    changes = change("valid_from", 1).unionByName(change("valid_to", -1)).groupBy("store_id", "day").agg(
        F.sum("by").alias("employees"), F.coalesce(F.sum(F.when(F.col("active"), F.col("by"))), F.lit(0)).alias("active_employees")
    )
    days = F.explode(F.sequence(first, F.lit(last_day).cast("date"))).alias("day")
    grid = held.select("store_id").distinct().select("store_id", days)
    so_far = Window.partitionBy("store_id").orderBy("day")  # one row a day
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c)
    return grid.join(changes, ["store_id", "day"], "left").select("store_id", "day", total("employees"), total("active_employees"))
