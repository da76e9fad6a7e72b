"""Typed reading of CSV export files and landing of change batches.

``read_csv`` reads files with one header row using an entity's declared
schema (columns bind by position), quoted fields with doubled quotes and
line breaks, and ``yyyy-MM-dd HH:mm:ss`` timestamps. Multi-line records make
a file unsplittable, so ``multiline`` is an option per table. With
``mode='FAILFAST'`` a malformed value fails the read once the columns are
materialised (a plain ``count()`` parses nothing), so loads check the written
table rather than the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import LANDED_AT, SPECS, TableSpec

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_csv(
    spark: SparkSession, path: str, spec: TableSpec, multiline: bool = True, mode: str = "FAILFAST"
) -> DataFrame:
    """Read CSV files at ``path`` with ``spec``'s schema, skipping one header row."""
    return (
        spark.read.schema(spec.struct)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", mode)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", True)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, quoting fields that need it."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def bound_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a typed table whose text exceeds its declared bound:
    (key, column_name, length), one row per offending value."""
    checks = [
        F.when(F.char_length(F.col(c)) > spec.text_bound(c),
               F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).cast("int").alias("length")))
        for c in spec.text_columns
    ]
    found = df.select(F.col(spec.key).alias("key"), F.explode(F.array_compact(F.array(*checks))).alias("_v"))
    return found.select("key", "_v.column_name", "_v.length")


def land_changes(batch: DataFrame, folder: str, entity: str, landed_at=None) -> None:
    """Append a batch of changes to ``<folder>/bronze_<entity>.parquet`` with
    its audit columns intact and the landing time (now unless given); stream
    readers of the feed pick the new files up."""
    spec = SPECS[entity]
    stamped = batch.select(*spec.names).withColumn(
        LANDED_AT, landed_at if landed_at is not None else F.localtimestamp()
    )
    stamped.write.mode("append").parquet(f"{folder.rstrip('/')}/bronze_{entity}.parquet")
