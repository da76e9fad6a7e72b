"""Watermark-driven incremental loads and upserts.

Two forms of the same load:

* ``incremental_load`` is one scheduled run: it filters a batch against the
  target's high watermark, keeps the latest change per key and merges it into
  the target, returning the next state of the table.
* ``replay_daily_loads`` returns the state after one such run per landing day
  over a whole change feed, in a single distributed pass. A row applies on
  its landing day exactly when it beats the watermark left by the earlier
  days, and that watermark is the running maximum of ``updated_timestamp``
  over the days before, so no run has to be executed one after another.
  Backfills and rebuilds use it; tests check it against ``incremental_load``
  applied day by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import WATERMARK_FLOOR, next_midnight, ts
from ..schema import LANDED_AT, UPDATED_AT
from .current import latest

PROCESSED_AT = "processed_at"


def stamp(df: DataFrame, at: Column | None = None, name: str = PROCESSED_AT) -> DataFrame:
    """Add the audit stamp column (``current_timestamp()`` unless ``at`` is given)."""
    return df.withColumn(name, at if at is not None else F.current_timestamp())


def high_watermark(target: DataFrame, column: str = UPDATED_AT, floor: str = WATERMARK_FLOOR) -> DataFrame:
    """One-row frame: the largest ``column`` value, or the floor when there is none."""
    return target.agg(F.coalesce(F.max(column), ts(floor)).alias("high_watermark"))


def newer_than(
    source: DataFrame,
    target: DataFrame,
    column: str = UPDATED_AT,
    inclusive: bool = False,
    lookback_hours: float = 0,
) -> DataFrame:
    """Rows of ``source`` above the target's high watermark.

    The watermark is a scalar subquery, so the comparison stays lazy and is
    pushed into the Parquet scan of the source. NULL timestamps never pass.
    """
    wm = high_watermark(target, column).scalar()
    if lookback_hours:
        wm = wm - F.expr(f"INTERVAL {int(lookback_hours * 3600)} SECONDS")
    cond = F.col(column) >= wm if inclusive else F.col(column) > wm
    return source.where(cond)


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace every target row whose key is in ``changes``; insert the rest.

    Rows with a NULL key never match, so they are kept and inserted as they
    are. Columns are matched by name.
    """
    keys = changes.where(F.col(key).isNotNull()).select(key).distinct()
    return target.join(keys, key, "left_anti").unionByName(changes)


def incremental_load(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    at: Column | None = None,
    column: str = UPDATED_AT,
    landed: str = LANDED_AT,
    inclusive: bool = False,
    lookback_hours: float = 0,
    guard: bool = False,
) -> DataFrame:
    """One incremental run; returns the next state of the target.

    With no target the whole batch is copied. Otherwise rows above the
    watermark are kept, reduced to the latest per key (NULL-key rows all
    pass), stamped and merged. ``guard`` writes a change only when its
    ``(updated, landed)`` pair is later than every stored row of its key, so
    an inclusive or look-back window never lets an older row replace a newer.
    """
    if target is None:
        return stamp(batch, at)
    passed = newer_than(batch, target, column, inclusive, lookback_hours)
    keyed = latest(passed, key, (column, landed))
    if guard:
        stored = target.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.max(F.struct(F.col(column), F.col(landed))).alias("_stored")
        )
        keyed = (
            keyed.join(stored, key, "left")
            .where(F.col("_stored").isNull() | (F.struct(F.col(column), F.col(landed)) > F.col("_stored")))
            .drop("_stored")
        )
    changes = keyed.unionByName(passed.where(F.col(key).isNull()))
    return upsert(target, stamp(changes, at).select(*target.columns), key)


def landing_watermarks(feed: DataFrame, column: str = UPDATED_AT, landed: str = LANDED_AT) -> DataFrame:
    """Per landing day: the watermark a daily load sees before that day's run.

    Columns ``_day`` (date), ``_wm`` (largest ``column`` over all earlier days,
    floored) and ``_first`` (whether it is the feed's first day). The table has
    one row per calendar day of the feed, so its size is bounded by the time
    span, not the data volume; the running maximum over it is a small window.
    """
    per_day = feed.groupBy(F.to_date(landed).alias("_day")).agg(F.max(column).alias("_day_max"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(
        "_day",
        F.coalesce(F.max("_day_max").over(before), ts(WATERMARK_FLOOR)).alias("_wm"),
        (F.row_number().over(Window.orderBy("_day")) == 1).alias("_first"),
    )


def with_landing_watermark(
    feed: DataFrame, column: str = UPDATED_AT, landed: str = LANDED_AT, days: DataFrame | None = None
) -> DataFrame:
    """Each row with its landing day's watermark. The per-day table has one row
    per calendar date (a few hundred per year of feed), so it is broadcast."""
    if days is None:
        days = landing_watermarks(feed, column, landed)
    return feed.withColumn("_day", F.to_date(landed)).join(F.broadcast(days), "_day")


def replay_daily_loads(
    feed: DataFrame,
    key: str,
    column: str = UPDATED_AT,
    landed: str = LANDED_AT,
    inclusive: bool = False,
    lookback_hours: float = 0,
) -> DataFrame:
    """State of a target after one ``incremental_load`` per landing day.

    Run D sees every row landed before D+1 00:00. The first run copies its
    rows; each later run applies the rows landed that day which pass the
    watermark, latest per key, stamped D+1 00:00. With ``inclusive`` and a
    look-back the per-key guard of ``incremental_load`` applies as well.
    """
    cols = feed.columns
    # The per-day table and the per-key decision below each feed several
    # branches of the plan; checkpointing them (to spark.checkpoint.dir)
    # computes each once instead of once per branch.
    days = landing_watermarks(feed, column, landed).checkpoint()
    rows = with_landing_watermark(feed, column, landed, days)
    if lookback_hours:
        threshold = F.col("_wm") - F.expr(f"INTERVAL {int(lookback_hours * 3600)} SECONDS")
    else:
        threshold = F.col("_wm")
    passes = F.col(column) >= threshold if inclusive else F.col(column) > threshold
    stamped = rows.withColumn(PROCESSED_AT, next_midnight(F.col(landed)))

    first = stamped.where(F.col("_first"))
    later = stamped.where(~F.col("_first") & passes)
    out_cols = cols + [PROCESSED_AT]

    # The latest passing change of each key wins if it is later than every
    # first-run row of the key; a strict run always is, since it beats the
    # watermark. One grouped aggregate decides both per key.
    order = [column, landed]
    rest = [c for c in out_cols if c not in order and c != key]
    candidates = stamped.where(F.col(key).isNotNull() & (F.col("_first") | passes))
    decided = candidates.groupBy(key).agg(
        F.max(F.when(~F.col("_first"), F.struct(*[F.col(c) for c in order + rest]))).alias("_best"),
        F.max(F.when(F.col("_first"), F.struct(*[F.col(c) for c in order]))).alias("_fm"),
    ).where(
        F.col("_best").isNotNull()
        & (F.col("_fm").isNull() | (F.struct(*[F.col(f"_best.{c}") for c in order]) > F.col("_fm")))
    ).select(key, "_best").checkpoint()
    winners = decided.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in out_cols])
    kept_first = first.select(*out_cols).join(decided.select(key), key, "left_anti")
    # A row without a key enters with the run of its own landing day only.
    null_keys = later.where(F.col(key).isNull()).select(*out_cols)
    return kept_first.unionByName(winners).unionByName(null_keys)


def dropped_by_watermark(feed: DataFrame, column: str = UPDATED_AT, landed: str = LANDED_AT) -> DataFrame:
    """Rows a strict daily load never applies: landed after the first day with
    a NULL timestamp or one not above the watermark of the earlier days."""
    rows = with_landing_watermark(feed, column, landed)
    dropped = ~F.col("_first") & (F.col(column).isNull() | (F.col(column) <= F.col("_wm")))
    return rows.where(dropped).select(*feed.columns)
