"""Data checks. Each check is a query whose rows are violations; a report
counts them per check and grades them by severity.

Counting happens in Spark (one aggregate per check); only the report, a few
rows, ever reaches the driver, and only when a gate has to decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import hours_between

REPORT_SCHEMA = "check string, table_name string, failures bigint, status string"
REPORT_SCHEMA_COLUMNS = ["check", "table_name", "failures", "status"]


class GateError(RuntimeError):
    """Raised when a blocking check fails."""


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Key values held by more than one row (NULL keys skipped)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    keep = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(keep).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def expression_is_true(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false; NULL passes (three-valued logic)."""
    return df.where(~predicate)


def any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns of every row where any of them is NULL."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond).select(*columns)


def not_empty(df: DataFrame, table_name: str) -> DataFrame:
    """One report row: failure when the table has no rows."""
    n = df.agg(F.count(F.lit(1)).alias("n"))
    return n.select(
        F.lit("not_empty").alias("check"),
        F.lit(table_name).alias("table_name"),
        F.when(F.col("n") == 0, 1).otherwise(0).cast("bigint").alias("failures"),
        F.when(F.col("n") == 0, "error").otherwise("pass").alias("status"),
    )


def check_row(check: str, table_name: str, violations: DataFrame, severity: str = "error") -> DataFrame:
    """Count a check's violations into one report row."""
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(check).alias("check"),
        F.lit(table_name).alias("table_name"),
        "failures",
        F.when(F.col("failures") > 0, severity).otherwise("pass").alias("status"),
    )


def report(rows: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, rows)


def gate(report_df: DataFrame, blocking: Sequence[str] = ("error",)) -> list:
    """Raise ``GateError`` if any report row has a blocking status."""
    bad = report_df.where(F.col("status").isin(*blocking)).collect()
    if bad:
        raise GateError("; ".join(f"{r['check']} on {r['table_name']}: {r['failures']}" for r in bad))
    return bad


def freshness(
    df: DataFrame,
    table_name: str,
    loaded_at: str,
    now: Column,
    warn_after_hours: float,
    error_after_hours: float,
) -> DataFrame:
    """Age of the newest row against thresholds; an empty source is an error."""
    agg = df.agg(F.max(loaded_at).alias("last_landed_at"))
    age = hours_between(F.col("last_landed_at"), now)
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "last_landed_at",
        age.alias("age_hours"),
        F.when(F.col("last_landed_at").isNull() | (age > error_after_hours), "error")
        .when(age > warn_after_hours, "warn")
        .otherwise("pass")
        .alias("status"),
    )


def relationship(child: DataFrame, column: str, parent_keys: DataFrame, parent_key: str) -> DataFrame:
    """One row: checked (non-NULL references), orphans, null_refs."""
    keys = parent_keys.select(F.col(parent_key).alias("_pk")).distinct()
    joined = child.select(column).join(keys, F.col(column) == F.col("_pk"), "left")
    return joined.agg(
        F.count(F.col(column)).alias("checked"),
        F.count(F.when(F.col(column).isNotNull() & F.col("_pk").isNull(), 1)).alias("orphans"),
        F.count(F.when(F.col(column).isNull(), 1)).alias("null_refs"),
    )


def scd2_integrity(
    dim: DataFrame,
    key: str,
    open_end: Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    by: Sequence[str] = (),
) -> DataFrame:
    """Failures of three history invariants: ``one_open`` (keys whose count of
    open rows is not 1), ``overlap`` and ``gap`` (adjacent rows of a key,
    sorted by ``valid_from``, that overlap or leave a hole). ``by`` columns
    (for example a dimension name) split the report, so several histories
    are checked in one pass."""
    from .ranking import with_neighbor

    by = list(by)
    keys = by + [key]
    open_counts = dim.groupBy(*keys).agg(F.count(F.when(F.col(valid_to) == open_end, 1)).alias("_open"))
    one_open = open_counts.groupBy(*by).agg(F.count(F.when(F.col("_open") != 1, 1)).alias("failures"))
    # Rows that tie on (valid_from, valid_to) agree on the looked-up value, so
    # the pairing does not depend on how ties are numbered.
    pairs = with_neighbor(
        dim.select(*keys, valid_from, valid_to), keys, [F.col(valid_from).asc(), F.col(valid_to).asc()],
        [valid_from], offset=1, prefix="_next_",
    ).withColumnRenamed(f"_next_{valid_from}", "_next")
    adj = pairs.groupBy(*by).agg(
        F.count(F.when(F.col("_next") < F.col(valid_to), 1)).alias("overlap"),
        F.count(F.when(F.col("_next") > F.col(valid_to), 1)).alias("gap"),
    )
    rows = [
        one_open.select(*by, F.lit("one_open").alias("check"), F.col("failures").cast("bigint")),
        adj.select(*by, F.lit("overlap").alias("check"), F.col("overlap").cast("bigint").alias("failures")),
        adj.select(*by, F.lit("gap").alias("check"), F.col("gap").cast("bigint").alias("failures")),
    ]
    return report(rows).withColumn(
        "status", F.when(F.col("failures") > 0, "error").otherwise("pass")
    )
