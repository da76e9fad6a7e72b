"""The stored copy of the feeds: parts by day, drift of columns, the export's rows."""

import pytest
from pyspark.sql import functions as F

from stratum.plans import landing, silver
from stratum.plans.stored import day_rows, home
from stratum.schema import SPECS
from stratum.sources.parts import Parts
from stratum.sources.tables import SchemaDrift, read_bronze, require_declared_schema, schema_differences

def store_rows(spark, rows):
    """Made-up stores: (id, name, day landed)."""
    made = spark.createDataFrame(rows, "store_id long, store_name string, day string")
    at = F.col("day").cast("timestamp_ntz")
    return made.select("store_id", "store_name", *[F.lit("x").alias(c) for c in ("city", "province", "country")],
                       at.alias("created_timestamp"), at.alias("updated_timestamp"), F.lit("Y").alias("is_active"), at.alias("landed_at"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_day_is_replaced_and_others_stay(spark, scratch):
    parts = Parts(home(spark, scratch), "bronze", "stores")
    first = store_rows(spark, [(1, "a", "2026-01-01"), (1, "a", "2026-01-01"), (2, "b", "2026-01-02"), (None, None, "2026-01-03")])
    landing.lay_out_by_day(first, parts)
    before = {p: r["path"] for p, r in parts.listed().items()}
    assert sorted(before) == ["2026-01-01", "2026-01-02", "2026-01-03"] and same(parts.read(), first)
    landing.lay_out_by_day(first, parts)
    assert {p: r["path"] for p, r in parts.listed().items()} == before  # nothing was written
    second = store_rows(spark, [(1, "a", "2026-01-01"), (1, "a", "2026-01-01"), (2, "changed", "2026-01-02"), (4, "d", "2026-01-04")])
    landing.lay_out_by_day(second, parts)
    after = {p: r["path"] for p, r in parts.listed().items()}
    assert same(parts.read(), second) and after["2026-01-01"] == before["2026-01-01"] and after["2026-01-02"] != before["2026-01-02"]
    assert "2026-01-03" not in after and parts.read(["2026-01-04"]).first()["store_name"] == "d"


def test_loads_read_a_day_from_its_part(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store, feed = home(spark, folder), read_bronze(spark, folder, "customers")
    landing.lay_out_by_day(feed, Parts(store, "bronze", "customers"))
    day = feed.agg(F.max(F.to_date("landed_at"))).first()[0]
    rows = day_rows(store, "customers", feed, day)
    assert all("_part=" in f for f in rows.inputFiles()) and same(rows, feed.where(F.to_date("landed_at") == F.lit(day)))


def test_drift_is_reported_and_stops_the_loads(spark, scratch):
    good = store_rows(spark, [(1, "a", "2026-01-01")])
    moved = good.select(F.col("landed_at").cast("timestamp"), *[F.col(c).alias(c.upper()) for c in reversed(good.columns[:-1])])
    assert {d[3] for d in schema_differences(moved, "stores")} == {"match"}
    bad = good.drop("city").withColumn("store_id", F.col("store_id").cast("int")).withColumn("region", F.lit(1))
    found = {d[0]: d[1:] for d in schema_differences(bad, "stores") if d[3] != "match"}
    assert found == {"city": ("string", None, "missing"), "store_id": ("bigint", "int", "retyped"), "region": (None, "int", "extra")}
    bad.limit(0).write.parquet(f"{scratch}/bronze_stores.parquet")
    with pytest.raises(SchemaDrift, match="city: missing"):
        silver.silver_stores(spark, scratch)
    assert not home(spark, scratch).exists("silver", "stores")
    with pytest.raises(SchemaDrift):
        require_declared_schema(spark, scratch, ["stores"])


def test_exported_versions_are_appended_once(spark, scratch):
    held = store_rows(spark, [(1, "a", "2026-01-01"), (2, "b", "2026-01-02")])
    for e in SPECS:
        spec = ", ".join(f"{n} {t}" for n, t in SPECS[e].columns) + ", landed_at timestamp_ntz"
        (held if e == "stores" else spark.createDataFrame([], spec)).write.parquet(f"{scratch}/bronze_{e}.parquet")
    # a made-up export: held, newer version twice, new store, no time, no key, bad time
    at = lambda day: f"{day} 00:00:00"
    rows = [("1", at("2026-01-01")), ("1", at("2026-02-01")), ("1", at("2026-02-01")), ("3", at("2026-01-01")), ("3", ""), ("", at("2026-01-01")), ("4", "soon")]
    lines = [",".join(SPECS["stores"].names)] + [f"{k},n,c,p,c,{at('2026-01-01')},{t},Y" for k, t in rows]
    made = [(i, "raw/stores/a.csv", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(made, "line_id long, file_name string, line_no long, line string").write.parquet(f"{scratch}/bootstrap_csv_lines.parquet")
    assert [tuple(r) for r in landing.bootstrap_to_bronze(spark, scratch).collect()] == [("stores", 7, 3, 2, 2, 1)]
    parts = Parts(home(spark, scratch), "bronze", "stores")
    stored = parts.read().count()
    assert [tuple(r) for r in landing.bootstrap_to_bronze(spark, scratch).collect()] == [("stores", 7, 3, 0, 4, 0)]
    assert stored == parts.read().count() == 4
    assert home(spark, scratch).read("quarantine", "stores").count() == 3
    assert landing.bronze_by_landing_day(spark, scratch).count() == 2
