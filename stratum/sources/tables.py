"""Reading the landed (bronze) change feeds.

A bronze table is an append-only Parquet dataset; each row is one version of
one entity plus the time it landed. Columns are selected by name so that a
drifted source schema fails fast instead of shifting values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import LANDED_AT, SPECS, bronze_table


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Read one bronze change feed with its declared columns, in order."""
    spec = SPECS[entity]
    df = read_parquet_table(spark, folder, bronze_table(entity))
    schema = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in spec.bronze_names if c not in schema]
    if missing:
        raise ValueError(f"bronze_{entity} lacks columns {missing}")
    types = dict(spec.columns)
    cols = []
    for name in spec.bronze_names:
        want = types.get(name, "timestamp_ntz")
        have = schema[name]
        cols.append(F.col(name) if have == want else F.col(name).cast(want).alias(name))
    return df.select(*cols)


def read_all_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {e: read_bronze(spark, folder, e) for e in SPECS}


class SchemaDrift(ValueError):
    """A stored table no longer has its declared columns."""


def schema_differences(table: DataFrame, entity: str) -> list[tuple[str, str | None, str | None, str]]:
    """(column, declared type, actual type, status) for every column that a
    bronze table has or should have. The status is 'missing', 'extra', 'retyped'
    or 'match'. Names are compared without case and the order of columns is free;
    timestamps count as one type with and without a zone."""
    spec = SPECS[entity]
    declared = dict(spec.columns) | {LANDED_AT: "timestamp_ntz"}
    actual = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in table.schema.fields}
    plain = lambda kind: "timestamp" if kind == "timestamp_ntz" else kind
    out = []
    for name, kind in declared.items():
        found = actual.pop(name, (None, None))[1]
        status = "missing" if found is None else "match" if plain(found) == plain(kind) else "retyped"
        out.append((name, kind, found, status))
    return out + [(name, None, kind, "extra") for name, kind in actual.values()]


def require_declared_schema(spark: SparkSession, folder: str, entities: Iterable[str] = SPECS) -> None:
    """Stop a load whose source has drifted, before it reads or writes a row."""
    found = [
        f"{bronze_table(e)}.{name}: {status} (declared {declared}, found {actual})"
        for e in entities
        for name, declared, actual, status in schema_differences(read_parquet_table(spark, folder, bronze_table(e)), e)
        if status != "match"
    ]
    if found:
        raise SchemaDrift("; ".join(found))
