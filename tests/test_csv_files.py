"""CSV files round trip through the typed reader; landing appends to a feed.

Rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from stratum.schema import SPECS
from stratum.sources.csv_files import bound_violations, land_changes, read_csv, write_csv
from stratum.sources.tables import read_bronze

T0 = datetime(2025, 1, 2, 3, 4, 5)
EMPLOYEES = [
    (1, 2, "Ana", "Lima", "ana@x.example", "Clerk, grade 2", Decimal("100.01"), T0, T0, "Y"),
    (2, 2, 'Bo "B"', "Ng", "bo@x.example", "Line\nbreak", Decimal("5.10"), T0, None, "N"),
    (3, None, "Cy", "x" * 120, None, "Clerk", None, T0, T0, "Y"),
]


def test_csv_round_trip_with_quotes_newlines_and_nulls(spark, scratch):
    spec = SPECS["employees"]
    src = spark.createDataFrame(EMPLOYEES, spec.ddl)
    write_csv(src.coalesce(1), f"{scratch}/employees")
    back = read_csv(spark, f"{scratch}/employees", spec)
    assert sorted(back.collect()) == sorted(src.collect())
    assert [(r["key"], r["column_name"], r["length"]) for r in bound_violations(back, spec).collect()] == [
        (3, "last_name", 120)
    ]


def test_failfast_rejects_a_bad_value(spark, scratch):
    spec = SPECS["stores"]
    path = f"{scratch}/stores.csv"
    with open(path, "w") as f:
        f.write(",".join(spec.names) + "\n")
        f.write("1,Main,Town,Prov,CA,not-a-time,2025-01-02 03:04:05,Y\n")
    with pytest.raises(Exception):
        read_csv(spark, path, spec).collect()


def test_landing_appends_to_the_feed(spark, scratch):
    spec = SPECS["employees"]
    batch = spark.createDataFrame(EMPLOYEES, spec.ddl)
    land_changes(batch.limit(2), scratch, "employees")
    land_changes(batch, scratch, "employees")
    feed = read_bronze(spark, scratch, "employees")
    assert feed.count() == 5
    assert feed.columns == spec.bronze_names


def test_load_csv_files_checks_sources_then_loads(spark, scratch):
    from stratum.operators.quality import GateError
    from stratum.plans.bootstrap import load_csv_files, missing_files
    from stratum.sources.store import TableStore

    root = f"{scratch}/export"
    for e, spec in SPECS.items():
        if e == "orders":
            continue
        rows = EMPLOYEES if e == "employees" else []
        write_csv(spark.createDataFrame(rows, spec.ddl).coalesce(1), f"{root}/raw/{e}")
    assert missing_files(spark, root) == ["orders"]
    store = TableStore(spark, f"{scratch}/wh")
    with pytest.raises(GateError):
        load_csv_files(spark, root, store)
    assert not store.exists("raw", "employees")
    write_csv(spark.createDataFrame([], SPECS["orders"].ddl).coalesce(1), f"{root}/raw/orders")
    got = {r["entity"]: (r["rows"], r["status"]) for r in load_csv_files(spark, root, store).collect()}
    assert got["employees"] == (3, "loaded") and got["orders"] == (0, "error")
