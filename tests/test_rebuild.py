"""The rebuilt warehouse is published whole or not at all; the forecast looks only back."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratum.plans import forecast, rebuild, retail
from stratum.sources.store import TableStore
from stratum.sources.tables import read_all_bronze


def test_rebuild_publishes_all_tables_together(spark, data_dir, scratch, monkeypatch):
    bronze, store = read_all_bronze(spark, f"{data_dir}/sf0.001"), TableStore(spark, scratch)
    report = {(r.layer, r.table_name): (r.written_rows, r.rejected_rows) for r in rebuild.rebuild_warehouse(spark, bronze, store).collect()}
    assert len(report) == 14
    for entity in ("orders", "products"):
        rows = bronze[entity]
        bad = F.col(f"{entity[:-1]}_id").isNull() | F.col("updated_timestamp").isNull()
        bad = bad | F.coalesce(F.col("price") <= 0, F.lit(False)) if entity == "products" else bad
        assert report["silver", entity][1] == rows.where(bad).count() == store.read("rejected", entity).count()
    fact = rebuild.published(store, "gold", "fact_orders")
    assert report["gold", "fact_orders"][0] == fact.count() == rebuild.published(store, "obt", "obt_biz").count()

    def stops(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(retail, "line_fact", stops)  # the last table of a second run
    with pytest.raises(RuntimeError, match="stopped"):
        rebuild.rebuild_warehouse(spark, {e: df.limit(1) for e, df in bronze.items()}, store)
    assert rebuild.published(store, "gold", "fact_orders").count() == report["gold", "fact_orders"][0]


def sales(spark, units):
    """Made-up sales: {product: units of each week}, the last week being the current one."""
    monday = dt.datetime(2026, 1, 5)
    rows = [(p, monday + dt.timedelta(weeks=w, days=w % 7), n) for p, own in units.items() for w, n in enumerate(own) if n is not None]
    return spark.createDataFrame(rows, "product_id long, order_timestamp timestamp_ntz, quantity long")


def test_forecast_beats_repeating_the_last_week_and_never_looks_ahead(spark):
    rnd = random.Random(1)
    units = {p: [rnd.randint(0, 2 * p) for _ in range(40)] for p in range(1, 15)}
    units[50] = [None] * 38 + [5, 5]  # too new to have been forecast
    got = forecast.forecast_demand(sales(spark, units)).collect()
    assert len(got) == 14 * 8 and all(r.forecast_units >= 0 for r in got)
    past = [r for r in got if r.actual_units is not None]
    assert len(past) == 14 * 4
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in past)
    assert error <= sum((units[r.product_id][34] - r.actual_units) ** 2 for r in past)
    later = {p: own[:35] + [9 * (n or 0) for n in own[35:]] for p, own in units.items()}
    before = lambda rows: {(r.product_id, r.week_start): r.forecast_units for r in rows if r.actual_units is not None}
    assert before(forecast.forecast_demand(sales(spark, later)).collect()) == before(got)


def test_forecast_without_sales(spark):
    assert forecast.forecast_demand(sales(spark, {})).count() == 0
