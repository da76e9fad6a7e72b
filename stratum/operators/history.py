"""Slowly changing dimensions, type 2.

``scd2_merge`` is one snapshot run against a stored history: a source row
whose ``updated_at`` is later than its key's open version closes that version
at the incoming timestamp and opens a new one. ``daily_versions`` derives the
history that one such run per landing day would have stored, directly from a
change feed, in one pass: a key gains a version on a day exactly when the
day's latest timestamp for it exceeds every earlier day's. ``as_of`` joins
facts to the version valid at their event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import OPEN_END, ts
from ..schema import LANDED_AT, UPDATED_AT

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _open_end(open_end: str | None) -> Column:
    return ts(open_end) if open_end is not None else F.lit(None).cast("timestamp_ntz")


def _is_open(col: Column, open_end: str | None) -> Column:
    return col.isNull() if open_end is None else col == ts(open_end)


def scd2_merge(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    updated_at: str,
    open_end: str | None = OPEN_END,
    valid_from: str = VALID_FROM,
    valid_to: str = VALID_TO,
) -> DataFrame:
    """Next state of a type 2 history given the current source rows.

    Comparison is per key on the latest ``updated_at`` on both sides, so a
    key with several source rows (an order with several lines) is closed and
    re-opened as a group. Equal, older or NULL timestamps change nothing;
    keys missing from the source stay open; NULL keys are never inserted.
    """
    src = source.where(F.col(key).isNotNull() & F.col(updated_at).isNotNull())
    new_rows = src.withColumn(valid_from, F.col(updated_at)).withColumn(valid_to, _open_end(open_end))
    if history is None:
        return new_rows
    src_ts = src.groupBy(key).agg(F.max(updated_at).alias("_src_ts"))
    open_rows = history.where(_is_open(F.col(valid_to), open_end))
    open_ts = open_rows.groupBy(key).agg(F.max(valid_from).alias("_open_ts"))
    changed = (
        src_ts.join(open_ts, key, "left")
        .where(F.col("_open_ts").isNull() | (F.col("_src_ts") > F.col("_open_ts")))
        .select(key, "_src_ts")
    )
    closing = history.join(changed, key, "left").withColumn(
        valid_to,
        F.when(_is_open(F.col(valid_to), open_end) & F.col("_src_ts").isNotNull(), F.col("_src_ts")).otherwise(
            F.col(valid_to)
        ),
    ).select(*history.columns)
    inserted = new_rows.join(changed.select(key), key, "left_semi").select(*history.columns)
    return closing.unionByName(inserted)


def daily_versions(
    feed: DataFrame,
    key: str,
    updated_at: str = UPDATED_AT,
    landed: str = LANDED_AT,
    open_end: str = OPEN_END,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Versions a daily snapshot of the feed's current rows records.

    For each landing day D the key's current row among rows landed before
    D+1 00:00 is compared with its last version; a later ``updated_at`` makes
    it a new version. Output: the feed's columns (or the key and those of
    ``columns``; no others are read but for the order) plus ``_day`` (the day
    the version was recorded), ``valid_from`` and ``valid_to``.

    Work per key is bounded by its number of landing days: rows are first
    reduced to one per (key, day) with a map-side combined aggregate, and only
    that small per-key sequence is windowed.
    """
    cols = [c for c in feed.columns if columns is None or c == key or c in columns]
    rest = [c for c in cols if c not in (key, updated_at, landed)]
    rows = feed.where(F.col(key).isNotNull() & F.col(updated_at).isNotNull())
    per_day = rows.groupBy(F.col(key), F.to_date(landed).alias("_day")).agg(
        F.max(F.struct(F.col(updated_at), F.col(landed), *[F.col(c) for c in rest])).alias("_best")
    )
    by_day = Window.partitionBy(key).orderBy("_day")
    prior = F.max("_best." + updated_at).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    versions = per_day.withColumn("_prior", prior).where(
        F.col("_prior").isNull() | (F.col("_best." + updated_at) > F.col("_prior"))
    )
    nxt = F.lead(F.col("_best." + updated_at)).over(by_day)
    return versions.select(
        *[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in cols],
        "_day",
        F.col("_best." + updated_at).alias(VALID_FROM),
        F.coalesce(nxt, ts(open_end)).alias(VALID_TO),
    )


def daily_states(
    feed: DataFrame,
    key: str,
    updated_at: str = UPDATED_AT,
    landed: str = LANDED_AT,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Intervals of landing days over which each key's current row is fixed.

    The current row changes on a day when a row lands whose timestamp is not
    below the key's latest so far (later landing breaks ties). Output: the
    feed's columns (or the key and those of ``columns``) plus ``_from_day``
    (inclusive) and ``_to_day`` (exclusive, NULL while current).
    """
    cols = [c for c in feed.columns if columns is None or c == key or c in columns]
    rest = [c for c in cols if c not in (key, updated_at, landed)]
    rows = feed.where(F.col(key).isNotNull() & F.col(updated_at).isNotNull())
    per_day = rows.groupBy(F.col(key), F.to_date(landed).alias("_day")).agg(
        F.max(F.struct(F.col(updated_at), F.col(landed), *[F.col(c) for c in rest])).alias("_best")
    )
    by_day = Window.partitionBy(key).orderBy("_day")
    prior = F.max("_best." + updated_at).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    changes = per_day.withColumn("_prior", prior).where(
        F.col("_prior").isNull() | (F.col("_best." + updated_at) >= F.col("_prior"))
    )
    return changes.select(
        *[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in cols],
        F.col("_day").alias("_from_day"),
        F.lead("_day").over(by_day).alias("_to_day"),
    )


def as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str | Sequence[str],
    at: str,
    columns: Sequence[str],
    valid_from: str = VALID_FROM,
    valid_to: str = VALID_TO,
) -> DataFrame:
    """Left join each fact to the version of its key valid at ``facts[at]``.

    The interval test ``valid_from <= at < valid_to`` is a condition on an
    equi-join by key, so the join is distributed by key; adaptive execution
    splits a key with many facts. ``columns`` are taken from the version.
    """
    keys = [key] if isinstance(key, str) else list(key)
    bounds = {c: (c if c in columns else f"_v_{c}") for c in (valid_from, valid_to)}
    v = versions.select(
        *[F.col(k).alias(f"_v_{k}") for k in keys],
        *columns,
        *[F.col(c).alias(n) for c, n in bounds.items() if n != c],
    )
    cond = (F.col(bounds[valid_from]) <= F.col(at)) & (F.col(at) < F.col(bounds[valid_to]))
    for k in keys:
        cond = (F.col(k) == F.col(f"_v_{k}")) & cond
    out = facts.join(v, cond, "left")
    return out.drop(*[f"_v_{k}" for k in keys], *[n for c, n in bounds.items() if n != c])
