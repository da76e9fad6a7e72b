"""The one-off bootstrap load of the CSV exports into typed raw tables.

Steps of ``bootstrap_load``: report missing sources before anything is
written; create the raw layer's six typed tables if absent; parse every file
against its entity's declared schema; replace the table of each entity whose
records all parse (a rerun writes the same rows again); leave an entity with
a bad record unwritten; check every written table is not empty; write the
bad records to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import GateError
from ..schema import ENTITIES, SPECS
from ..sources.csv_lines import assemble_records, bad_records, entity_of, typed_records, with_fields
from ..sources.store import TableStore
from ..sources.tables import read_parquet_table
from .silver import each_entity
from .stored import built_once, content_state, home

LINES_TABLE = "bootstrap_csv_lines"


def file_records(lines: DataFrame) -> DataFrame:
    """The records of all files, headers included, with the entity of each."""
    recs = assemble_records(lines.select("file_name", "line_no", "line"))
    return recs.withColumn("entity", entity_of(F.col("file_name")))


def source_manifest(lines: DataFrame) -> DataFrame:
    """One row per expected entity: files, data records, and status
    'missing' (no file), 'empty' (no data record) or 'present'."""
    recs = file_records(lines)
    stats = recs.where(F.col("entity").isin(*ENTITIES)).groupBy("entity").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.when(F.col("ordinal") == 1, 1)).alias("data_records"),
    )
    spark = lines.sparkSession
    expected = spark.createDataFrame([(e,) for e in ENTITIES], "entity string")
    # stats has at most one row per expected entity (six), so it is broadcast.
    return expected.join(F.broadcast(stats), "entity", "left").select(
        "entity",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("data_records"), F.lit(0)).cast("bigint").alias("data_records"),
        F.when(F.col("files").isNull(), "missing").when(F.col("data_records") == 0, "empty").otherwise("present").alias("status"),
    )


def _fields(records: DataFrame) -> DataFrame:
    return with_fields(records.where(F.col("entity").isin(*ENTITIES)))


def rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: file, first line, first failing column and reason of every bad record."""
    return bad_records(_fields(file_records(lines)), SPECS, F.col("entity"))


def typed_entity(records: DataFrame, entity: str) -> DataFrame:
    """Good records of one entity, typed, with their file and first line."""
    df = typed_records(with_fields(records.where(F.col("entity") == entity)), SPECS[entity])
    return df.where(F.col("reason").isNull()).select(*SPECS[entity].names, "file_name", "line_no")


def bootstrap_load(lines: DataFrame, store: TableStore, layer: str = "raw") -> DataFrame:
    """Run the bootstrap load into ``store`` and return the per-entity report
    (entity, files, records, rejected, loaded, status)."""
    manifest = source_manifest(lines)
    missing = [r["entity"] for r in manifest.where(F.col("status") == "missing").collect()]
    if missing:
        raise GateError(f"bootstrap sources missing: {', '.join(missing)}")
    for e in ENTITIES:
        store.create_empty(layer, e, SPECS[e].ddl)

    # Records are assembled once and reused by every entity's load.
    records = file_records(lines).checkpoint()
    expected = records.where(F.col("entity").isin(*ENTITIES))
    counts = {
        r["entity"]: (r["files"], r["records"])
        for r in expected.groupBy("entity").agg(
            F.count_distinct("file_name").alias("files"), F.count(F.when(F.col("ordinal") == 1, 1)).alias("records")
        ).collect()
    }
    path = store.write(bad_records(_fields(records), SPECS, F.col("entity"), "entity"), layer, "bootstrap_rejects")
    rejected = {r["entity"]: r["n"] for r in store.spark.read.parquet(path).groupBy("entity").agg(F.count(F.lit(1)).alias("n")).collect()}
    files = {e: c[0] for e, c in counts.items()}

    def load(e: str):
        records_n, rejected_n = counts[e][1], rejected.get(e, 0)
        if rejected_n:
            return (e, files[e], records_n, rejected_n, 0, "failed")
        path = store.write(typed_entity(records, e).select(*SPECS[e].names), layer, e)
        written = store.spark.read.parquet(path).count()
        if written != records_n:
            raise GateError(f"raw.{e}: wrote {written} of {records_n} records")
        return (e, files[e], records_n, rejected_n, records_n, "loaded" if records_n else "empty")

    # The entities' tables are independent, so they are written as concurrent jobs.
    found = [e for e in ENTITIES if e in files]
    report = list(each_entity(load, found).values())
    schema = "entity string, files bigint, records bigint, rejected bigint, loaded bigint, status string"
    return store.spark.createDataFrame(report, schema)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, LINES_TABLE)


def bootstrap_source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Preflight of the bootstrap export: which entities lack files or data."""
    return source_manifest(_lines(spark, folder))


def bootstrap_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap CSV records that fail parsing or the declared schema."""
    return rejects(_lines(spark, folder))


def bootstrap_employees_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Good employee records of the bootstrap export, typed, with their position."""
    return typed_entity(file_records(_lines(spark, folder)), "employees")


def bootstrap_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bootstrap export into the lasting raw layer; the report per entity.

    An export that has not changed since it was loaded is not loaded again."""
    lines, store = _lines(spark, folder), home(spark, folder)
    return built_once(store, "checks", "bootstrap_load", content_state(lines), lambda: bootstrap_load(lines, store))[0]


def missing_files(spark: SparkSession, root: str) -> list[str]:
    """Expected entities with no ``<root>/raw/<entity>/*.csv`` file, found by
    listing file names (``binaryFile`` with its content column pruned)."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)
        .load(f"{root.rstrip('/')}/raw")
        .select(entity_of(F.col("path")).alias("entity"))
        .distinct()
    )
    present = {r["entity"] for r in listing.collect()}
    return [e for e in ENTITIES if e not in present]


def load_csv_files(spark: SparkSession, root: str, store: TableStore, layer: str = "raw") -> DataFrame:
    """Load ``<root>/raw/<entity>/*.csv`` for every entity into typed raw
    tables: fail before writing if a source is missing, replace each table in
    full, and check each written table is not empty. A malformed value fails
    its entity's read (FAILFAST). Returns (entity, rows, status)."""
    from ..sources.csv_files import read_csv

    missing = missing_files(spark, root)
    if missing:
        raise GateError(f"bootstrap sources missing: {', '.join(missing)}")
    report = []
    for e in ENTITIES:
        store.create_empty(layer, e, SPECS[e].ddl)
        df = read_csv(spark, f"{root.rstrip('/')}/raw/{e}/*.csv", SPECS[e])
        path = store.write(df, layer, e)
        n = spark.read.parquet(path).count()
        report.append((e, n, "loaded" if n else "error"))
    return spark.createDataFrame(report, "entity string, rows bigint, status string")
