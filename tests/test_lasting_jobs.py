"""Jobs over several tables go on from what their last run left, and a run
without new rows writes nothing."""

from datetime import timedelta

from pyspark.sql import functions as F

from helpers import START, canon
from stratum.plans import bootstrap, lifecycle, model, refresh, silver
from stratum.plans.stored import built_once, content_state, home
from stratum.schema import ENTITIES
from stratum.sources.store import TableStore
from stratum.sources.tables import read_bronze, read_parquet_table
from stratum.streaming import jobs
from stratum.streaming.cdc import current_order_days
from test_model import bronze


def files_below(spark, folder):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    out = set()
    while found.hasNext():
        out.add(found.next().getPath().toString())
    return out


def test_a_table_is_built_once_for_each_state_of_its_inputs(spark, scratch):
    store = TableStore(spark, scratch)
    frame = lambda *ids: spark.createDataFrame([(i, None) for i in ids], "id long, name string")
    build = lambda df: built_once(store, "gold", "t", content_state(df), lambda: df)
    assert content_state(frame(1, 2)) == content_state(frame(2, 1)) != content_state(frame(1, 1))
    assert [build(frame(1, 2))[1], build(frame(2, 1))[1], build(frame(1, 2, 2))[1]] == [True, False, True]
    store.write(frame(9), "gold", "t")  # a version that no finished run recorded
    assert sorted(r["id"] for r in build(frame(1, 2, 2))[0].collect()) == [1, 2, 2]
    assert build(frame())[0].count() == 0


def test_refresh_publishes_gold_once_and_takes_what_lands_next(spark, scratch):
    fresh = F.lit("2026-09-30 12:00:00").cast("timestamp_ntz")
    for e, df in bronze(spark).items():
        df.withColumn("landed_at", fresh).write.parquet(f"{scratch}/bronze_{e}.parquet")
    report = refresh.daily_refresh(spark, scratch).collect()
    assert not [r for r in report if r["status"] == "error"]
    store = home(spark, scratch)
    names = [("silver", e) for e in ENTITIES] + [("gold", f"dim_{d}") for d in model.DIMENSIONS]
    names += [("obt", "obt_biz"), ("gold", "fact_orders")]
    assert all(store.exists(*n) for n in names)
    before = files_below(spark, store.root)
    assert canon(refresh.daily_refresh(spark, scratch).collect()) == canon(report)
    assert files_below(spark, store.root) == before

    lines = read_bronze(spark, scratch, "order_items")
    more = lines.limit(1).withColumns({
        "order_item_id": F.lit(900).cast("long"), "updated_timestamp": F.lit(START + timedelta(days=9)).cast("timestamp_ntz"),
        "landed_at": F.lit("2026-09-30 20:00:00").cast("timestamp_ntz"),
    })
    more.write.mode("append").parquet(f"{scratch}/bronze_order_items.parquet")
    refresh.daily_refresh(spark, scratch)
    assert store.read("obt", "obt_biz").where("order_item_id = 900").count() > 0
    want = silver.silver_table(read_bronze(spark, scratch, "order_items"), "order_items")
    assert canon(silver.silver_order_items(spark, scratch).drop("processed_at").collect()) == canon(want.drop("processed_at").collect())


def test_an_unchanged_export_is_loaded_once(spark, data_dir, scratch):
    lines = read_parquet_table(spark, f"{data_dir}/sf0.001", bootstrap.LINES_TABLE)
    lines.write.parquet(f"{scratch}/{bootstrap.LINES_TABLE}.parquet")
    report = bootstrap.bootstrap_csv_load(spark, scratch).collect()
    store = home(spark, scratch)
    before = files_below(spark, store.root)
    assert canon(bootstrap.bootstrap_csv_load(spark, scratch).collect()) == canon(report)
    assert files_below(spark, store.root) == before
    assert {r["entity"]: r["loaded"] for r in report if r["status"] == "loaded"} == {
        r["entity"]: store.read("raw", r["entity"]).count() for r in report if r["status"] == "loaded"
    }


def test_erasures_leave_the_tables_that_loads_go_on_from(spark, data_dir, scratch):
    for table in ("bronze_customers", "customer_full_extract"):
        read_parquet_table(spark, f"{data_dir}/sf0.001", table).write.parquet(f"{scratch}/{table}.parquet")
    first = lifecycle.delete_propagation(spark, scratch)
    store = home(spark, scratch)
    loaded, kept = silver.silver_customers(spark, scratch), store.read(lifecycle.ERASED, "customers")
    gone = {r[0] for r in loaded.select("customer_id").exceptAll(kept.select("customer_id")).collect()}
    assert gone.isdisjoint(r["customer_id"] for r in first.where("in_silver").collect())
    before = files_below(spark, store.root)
    assert canon(lifecycle.delete_propagation(spark, scratch).collect()) == canon(first.collect())
    assert files_below(spark, store.root) == before

    # A new extract, made up here, that lists a single customer.
    extract = read_parquet_table(spark, scratch, "customer_full_extract")
    one = first.where("in_silver").agg(F.min("customer_id")).first()[0]
    later = extract.where(F.col("customer_id") == one).limit(1).withColumn("extracted_at", F.lit("2027-01-01").cast("timestamp_ntz"))
    later.select(extract.columns).write.mode("append").parquet(f"{scratch}/customer_full_extract.parquet")
    left = lifecycle.delete_propagation(spark, scratch).where("in_silver and customer_id is not null")
    assert {r["customer_id"] for r in left.collect()} == {one}


def test_streams_go_on_and_follow_orders_to_other_days(spark, data_dir, scratch):
    full = f"{data_dir}/sf0.001"
    later = F.pmod(F.xxhash64("updated_timestamp"), F.lit(4)) == 0
    feeds = {t: read_parquet_table(spark, full, t) for t in ("bronze_orders", "bronze_order_items")}
    for t, df in feeds.items():
        df.where(~later).write.parquet(f"{scratch}/{t}.parquet")
    jobs.cdc_stream_to_silver(spark, scratch), jobs.streaming_daily_revenue(spark, scratch)

    def expected():
        days = current_order_days(read_bronze(spark, scratch, "orders"))
        lines = model.current_rows(read_bronze(spark, scratch, "order_items"), "order_item_id")
        total = F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(38,2)")
        return canon(lines.join(days, "order_id").groupBy("day").agg(F.count("*"), total).collect())

    # Orders alone: no line changes, but their days do.
    moved = feeds["bronze_orders"].where(later).withColumn("order_timestamp", F.col("order_timestamp") + F.expr("interval 400 days"))
    moved.write.mode("append").parquet(f"{scratch}/bronze_orders.parquet")
    assert canon(jobs.streaming_daily_revenue(spark, scratch).collect()) == expected()
    feeds["bronze_order_items"].where(later).write.mode("append").parquet(f"{scratch}/bronze_order_items.parquet")
    assert canon(jobs.streaming_daily_revenue(spark, scratch).collect()) == expected()
    orders = jobs.cdc_stream_to_silver(spark, scratch)
    want = model.current_rows(read_bronze(spark, scratch, "orders"), "order_id")
    assert canon(orders.drop("processed_at").collect()) == canon(want.select(orders.drop("processed_at").columns).collect())

    versions = home(spark, scratch).root
    before = {f for f in files_below(spark, versions) if f.endswith(".parquet")}
    jobs.cdc_stream_to_silver(spark, scratch), jobs.streaming_daily_revenue(spark, scratch)
    assert {f for f in files_below(spark, versions) if f.endswith(".parquet")} == before
