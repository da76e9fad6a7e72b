"""Weekly demand for each product, forecast from its own recent weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .model import _fact_order_lines

WEEKS = 4
#: The forecasts to choose from: the mean of this many weeks before.
MEMORIES = (1, 2, 4, 8, 13, 26)


def weekly_units(facts: DataFrame) -> DataFrame:
    """(product_id, week_start, units), weeks beginning on Monday."""
    week = F.to_date(F.date_trunc("week", "order_timestamp")).alias("week_start")
    sold = facts.where("product_id is not null and order_timestamp is not null")
    return sold.groupBy("product_id", week).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def _mean(weeks: int, end: date) -> Column:
    """Mean units of the ``weeks`` before ``end``; weeks without sales count as 0."""
    inside = (F.col("week_start") < F.lit(end)) & (F.col("week_start") >= F.lit(end - timedelta(weeks=weeks)))
    return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)) / F.lit(float(weeks))


def best_memory(units: DataFrame, end: date) -> int:
    """The memory that forecast the last weeks before ``end`` with the least
    squared error, seen from before these weeks."""
    start = end - timedelta(weeks=WEEKS)
    actual = [F.coalesce(F.sum(F.when(F.col("week_start") == F.lit(start + timedelta(weeks=i)), F.col("units"))), F.lit(0)) for i in range(WEEKS)]
    each = units.where(F.col("week_start") < F.lit(end)).groupBy("product_id").agg(
        F.array(*actual).alias("actual"), *[_mean(m, start).alias(f"m{m}") for m in MEMORIES]
    )
    missed = lambda m: F.aggregate("actual", F.lit(0.0), lambda s, a: s + (a - F.col(f"m{m}")) ** 2)
    errors = each.agg(*[F.sum(missed(m)).alias(str(m)) for m in MEMORIES]).first()
    return min(MEMORIES, key=lambda m: errors[str(m)] or 0.0)


def forecast_demand(facts: DataFrame) -> DataFrame:
    """Units of each product for the last four full weeks, forecast without
    looking at them, beside what was sold, and for the four weeks that follow.

    The latest week with sales is still going on and is the first to follow. How
    many weeks the forecasts look back is chosen by backtest on earlier weeks.
    """
    units = weekly_units(facts).checkpoint()
    now = units.agg(F.max("week_start")).first()[0]
    schema = "product_id bigint, week_start date, actual_units bigint, forecast_units double"
    if now is None:
        return facts.sparkSession.createDataFrame([], schema)
    before = now - timedelta(weeks=WEEKS)
    weeks = [before + timedelta(weeks=i) for i in range(2 * WEEKS)]
    sold = [F.coalesce(F.sum(F.when(F.col("week_start") == F.lit(w), F.col("units"))), F.lit(0)) for w in weeks[:WEEKS]]
    each = units.groupBy("product_id").agg(
        F.min("week_start").alias("first"), F.array(*sold).alias("sold"),
        _mean(best_memory(units, before), before).alias("past"), _mean(best_memory(units, now), now).alias("next"),
    )
    rows = F.array(*[
        F.struct(
            F.lit(w).alias("week_start"),
            (F.col("sold")[i] if w < now else F.lit(None)).cast("bigint").alias("actual_units"),
            F.greatest(F.col("past" if w < now else "next"), F.lit(0.0)).alias("forecast_units"),
        )
        for i, w in enumerate(weeks)
    ])
    return each.where(F.col("first") < F.lit(before)).select("product_id", F.inline(rows))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly demand per product for replenishment, with a four-week backtest."""
    return forecast_demand(_fact_order_lines(spark, folder))
