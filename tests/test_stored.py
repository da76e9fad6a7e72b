"""Jobs that keep tables: a later run goes on where the last one ended."""

import pytest
from pyspark.sql import functions as F

from stratum.plans import lifecycle, model, reports, silver
from stratum.plans.stored import home
from stratum.sources.tables import read_bronze


@pytest.mark.parametrize("job, layer, table", [
    (silver.silver_customers, "silver", "customers"),
    (silver.silver_products_lookback, "silver", "products_lookback"),
    (model.dim_customers, "gold", "dim_customers"),
])
def test_later_days_are_added_to_the_stored_table(spark, data_dir, scratch, job, layer, table):
    full = f"{data_dir}/sf0.001"
    entity = "products" if "products" in table else "customers"
    feed = read_bronze(spark, full, entity)
    days = [r[0] for r in feed.select(F.to_date("landed_at")).distinct().orderBy(F.desc("to_date(landed_at)")).limit(3).collect()]
    path = f"{scratch}/bronze_{entity}.parquet"
    feed.where(F.to_date("landed_at") < F.lit(days[-1])).write.parquet(path)
    before = job(spark, scratch).count()
    feed.where(F.to_date("landed_at") >= F.lit(days[-1])).write.mode("append").parquet(path)
    got, want = job(spark, scratch), job(spark, full)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert before <= got.count()
    versions = home(spark, scratch).versions(layer, table)
    job(spark, scratch)
    assert home(spark, scratch).versions(layer, table) == versions


@pytest.mark.parametrize("job, entity", [
    (silver.silver_customers, "customers"),
    (silver.silver_products_lookback, "products"),
    (model.dim_customers, "customers"),
])
def test_rows_that_land_later_on_the_last_day_are_taken(spark, data_dir, scratch, job, entity):
    feed = read_bronze(spark, f"{data_dir}/sf0.001", entity)
    days = [r["d"] for r in feed.groupBy(F.to_date("landed_at").alias("d")).agg(F.countDistinct("landed_at").alias("n")).where("n > 1").orderBy(F.desc("d")).limit(2).collect()]
    part, whole = f"{scratch}/part", f"{scratch}/whole"
    path, since = f"{part}/bronze_{entity}.parquet", None
    for day in reversed(days):  # each day in two parts, with a run after each
        noon = feed.where(F.to_date("landed_at") == F.lit(day)).agg(F.max("landed_at")).first()[0]
        for end in (F.col("landed_at") < F.lit(noon), F.to_date("landed_at") <= F.lit(day)):
            feed.where(end if since is None else end & ~since).write.mode("append").parquet(path)
            got, since = job(spark, part), end
    feed.where(since).write.parquet(f"{whole}/bronze_{entity}.parquet")
    want = job(spark, whole)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reports_read_only_the_columns_they_need(spark, data_dir):
    plan = reports.revenue_by_store(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "line_amount" in plan
    assert "payment_method" not in plan and "created_timestamp" not in plan


@pytest.mark.parametrize("job, entities", [
    (silver.silver_customers, ["customers"]),
    (silver.silver_products_lookback, ["products"]),
    (model.dim_employees, ["employees"]),
    (lifecycle.fact_order_lines_incremental, ["orders", "order_items", "customers", "products"]),
])
def test_rows_that_land_for_an_earlier_day_are_taken(spark, data_dir, scratch, job, entities):
    part, whole = f"{scratch}/part", f"{scratch}/whole"
    held_back = F.pmod(F.xxhash64("updated_timestamp"), F.lit(5)) == 0
    feeds = {e: read_bronze(spark, f"{data_dir}/sf0.001", e) for e in entities}
    for e, feed in feeds.items():
        feed.where(~held_back).write.parquet(f"{part}/bronze_{e}.parquet")
        feed.write.parquet(f"{whole}/bronze_{e}.parquet")
    job(spark, part)
    for e, feed in feeds.items():
        feed.where(held_back).write.mode("append").parquet(f"{part}/bronze_{e}.parquet")
    got, want = job(spark, part), job(spark, whole)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
