"""CSV records from physical lines and typed checks of their fields.

All rows below are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from stratum.plans.bootstrap import bootstrap_load, rejects, source_manifest, typed_entity, file_records
from stratum.schema import SPECS
from stratum.sources.csv_lines import assemble_records, split_fields
from stratum.sources.store import TableStore

HEADER = "employee_id,store_id,first_name,last_name,email,job_title,salary,created_timestamp,updated_timestamp,is_active"
STORES_HEADER = "store_id,store_name,city,province,country,created_timestamp,updated_timestamp,is_active"


def lines_df(spark, files: dict[str, list[str]]):
    rows = []
    n = 0
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            n += 1
            rows.append((n, name, i, line))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


EMPLOYEES = [
    HEADER,
    '1,2,Ana,Lima,ana@x.example,"Clerk, grade 2",100.005,2025-01-01 10:00:00,2025-01-02 10:00:00,Y',
    '2,2,"Bo ""B""",Ng,bo@x.example,Clerk,5.1,2025-01-01 10:00:00,2025-01-02 10:00:00,N',
    '3,"7',
    'unit B",Cy,Do,cy@x.example,Clerk,5,2025-01-01 10:00:00,2025-01-02 10:00:00,Y',
    "4,2,Di,,di@x.example,Clerk,,2025-01-01 10:00:00,,Y",
    "5,2,Ed,Fo,ed@x.example,Clerk,123456789.00,2025-01-01 10:00:00,2025-01-02 10:00:00,Y",
    "6,2,Fa,Go,fa@x.example,Clerk,5,2025-02-30 10:00:00,2025-01-02 10:00:00,Y",
    "7,2,Ga,Ho,ga@x.example,Clerk,5,2025-01-01 10:00:00,2025-01-02 10:00:00,YES",
    "8,2,Ha,Io,ha@x.example,Clerk,5,2025-01-01 10:00:00,2025-01-02 10:00:00",
    " 9,2,Ia,Jo,ia@x.example,Clerk,5,2025-01-01 10:00:00,2025-01-02 10:00:00,Y",
    "10,2,  Ja  ,Ko,ja@x.example,Clerk,5,2025-01-01 10:00:00,2025-01-02 10:00:00,Y",
]


def test_records_join_lines_inside_quotes(spark):
    recs = assemble_records(lines_df(spark, {"raw/employees/employees-000.csv": EMPLOYEES}), block_lines=3)
    got = {r["line_no"]: r["record"] for r in recs.collect()}
    assert got[4] == '3,"7\nunit B",Cy,Do,cy@x.example,Clerk,5,2025-01-01 10:00:00,2025-01-02 10:00:00,Y'
    assert 5 not in got
    assert len(got) == len(EMPLOYEES) - 1


def test_split_unquotes_and_nulls_empty_fields(spark):
    df = spark.createDataFrame([('a,"b,c","d ""q""",,e',)], "r string")
    assert df.select(split_fields(F.col("r"))).first()[0] == ["a", "b,c", 'd "q"', None, "e"]


def test_rejects_name_first_failing_column(spark):
    lines = lines_df(spark, {"raw/employees/employees-000.csv": EMPLOYEES})
    got = {(r["line_no"]): (r["column"], r["reason"]) for r in rejects(lines).collect()}
    assert got == {
        4: ("store_id", "type"),
        7: ("salary", "overflow"),
        8: ("created_timestamp", "type"),
        9: ("is_active", "length"),
        10: (None, "fields"),
        11: ("employee_id", "type"),
    }


def test_numbers_and_times_may_not_end_in_a_line_break(spark):
    from stratum.sources import csv_lines as c

    good = {"12": c.INTEGER_TEXT, "1.50": c.DECIMAL_TEXT, "2025-01-01 10:00:00": c.TIMESTAMP_TEXT}
    for text, pattern in good.items():
        rows = spark.createDataFrame([(text,), (text + "\n",)], "t string")
        assert [r[0] for r in rows.select(F.col("t").rlike(pattern)).collect()] == [True, False]


def test_typed_employees_keep_text_exactly_and_round_half_up(spark):
    lines = lines_df(spark, {"raw/employees/employees-000.csv": EMPLOYEES})
    got = {r["employee_id"]: r for r in typed_entity(file_records(lines), "employees").collect()}
    assert sorted(got) == [1, 2, 4, 10]
    assert got[1]["salary"] == Decimal("100.01") and got[1]["job_title"] == "Clerk, grade 2"
    assert got[2]["first_name"] == 'Bo "B"'
    assert got[4]["last_name"] is None and got[4]["updated_timestamp"] is None
    assert got[10]["first_name"] == "  Ja  "
    assert got[1]["created_timestamp"] == datetime(2025, 1, 1, 10, 0, 0)
    assert got[1]["line_no"] == 2


def test_manifest_reports_missing_and_empty(spark):
    lines = lines_df(spark, {
        "raw/employees/employees-000.csv": EMPLOYEES,
        "raw/stores/stores-000.csv": [STORES_HEADER],
        "other/customers.csv": ["x"],
    })
    got = {r["entity"]: (r["files"], r["data_records"], r["status"]) for r in source_manifest(lines).collect()}
    assert got["employees"] == (1, 10, "present")
    assert got["stores"] == (1, 0, "empty")
    assert got["customers"] == (0, 0, "missing")
    assert len(got) == 6


def test_load_writes_good_entities_and_skips_failed_ones(spark, scratch):
    good_store = "1,Main,Town,Prov,Canada,2025-01-01 10:00:00,2025-01-02 10:00:00,Y"
    files = {f"raw/{e}/{e}-000.csv": [",".join(SPECS[e].names)] for e in SPECS}
    files["raw/stores/stores-000.csv"] = [STORES_HEADER, good_store]
    files["raw/employees/employees-000.csv"] = EMPLOYEES
    store = TableStore(spark, scratch)
    report = {r["entity"]: r for r in bootstrap_load(lines_df(spark, files), store).collect()}
    assert report["stores"]["status"] == "loaded" and report["stores"]["loaded"] == 1
    assert report["employees"]["status"] == "failed" and report["employees"]["loaded"] == 0
    assert report["customers"]["status"] == "empty"
    assert store.read("raw", "stores").count() == 1
    assert store.read("raw", "employees").count() == 0
    assert store.read("raw", "bootstrap_rejects").count() == 6
    again = {r["entity"]: r["status"] for r in bootstrap_load(lines_df(spark, files), store).collect()}
    assert again == {e: r["status"] for e, r in report.items()}
    assert store.read("raw", "stores").count() == 1
