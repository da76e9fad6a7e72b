"""Ranks, exact percentiles, quantile buckets and top-k without funnelling a
group through one task.

A window ``partitionBy(group).orderBy(value)`` sends a whole group to one
task, which stalls or spills when one group holds a large share of the rows.
``with_position`` instead sorts globally with range partitioning (a hot group
is split across many partitions), numbers rows inside each partition with
``monotonically_increasing_id`` (partition index in the upper bits, row index
in the lower 33 bits), checkpoints the numbered rows so every later use sees
the same numbering, and turns those into positions within the group with a
small table of per-partition counts. Only that table, at most one row per
(partition, group), is windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = (1 << 33) - 1


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    name: str = "_pos",
) -> DataFrame:
    """Add the 0-based position of each row within its group.

    ``order_by`` should be a total order (end with a unique column) so that
    positions are reproducible when a task is retried.
    """
    groups = [F.col(c).asc_nulls_first() for c in group_cols]
    sort = groups + list(order_by)
    ranged = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    # Partition ids and row numbers must be the same in both uses below (the
    # per-partition counts and the rows themselves). Two evaluations of the
    # range exchange could sample different bounds, so the tagged rows are
    # materialised once in the checkpoint folder.
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
    ).checkpoint()
    chunks = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    if not group_cols:
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "_pid", *group_cols, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset")
    )
    joined = _null_safe_join(tagged, offsets, ["_pid", *group_cols])
    return joined.withColumn(name, F.col("_offset") + F.col("_row") - F.col("_first")).drop(
        "_pid", "_row", "_first", "_offset"
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Exact percentiles with linear interpolation between closest ranks.

    Per group: ``n`` (non-NULL values) and one column per entry of
    ``quantiles``. Position ``h = q * (n - 1)``; the result interpolates the
    values at ``floor(h)`` and ``ceil(h)``. Only the rows at those positions
    are aggregated.
    """
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).alias("_v"))
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    pos = with_position(vals, group_cols, [F.col("_v").asc()])
    joined = _null_safe_join(pos, counts, list(group_cols))
    picks = None
    aggs = []
    for name, q in quantiles.items():
        h = F.lit(q) * (F.col("n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        hit = (F.col("_pos") == lo) | (F.col("_pos") == hi)
        picks = hit if picks is None else picks | hit
        aggs += [
            F.max(F.when(F.col("_pos") == lo, F.col("_v"))).alias(f"_lo_{name}"),
            F.max(F.when(F.col("_pos") == hi, F.col("_v"))).alias(f"_hi_{name}"),
            F.max(h - lo).alias(f"_fr_{name}"),
        ]
    agg = joined.where(picks).groupBy(*group_cols, "n").agg(*aggs)
    return agg.select(
        *group_cols,
        "n",
        *[
            (F.col(f"_lo_{k}") + F.col(f"_fr_{k}") * (F.col(f"_hi_{k}") - F.col(f"_lo_{k}"))).cast("double").alias(k)
            for k in quantiles
        ],
    )


def ntile(df: DataFrame, order_by: Sequence[Column], buckets: int, name: str) -> DataFrame:
    """Cut rows, in a total order, into ``buckets`` groups whose sizes differ by
    at most one, larger groups first (SQL ``NTILE``), over the whole frame."""
    pos = with_position(df, [], order_by, "_tile_pos")
    n = df.agg(F.count(F.lit(1))).scalar()
    size = F.floor(n / F.lit(buckets))
    extra = n % F.lit(buckets)
    big = extra * (size + 1)
    p = F.col("_tile_pos")
    bucket = F.when(p < big, F.floor(p / (size + 1)) + 1).otherwise(
        extra + F.floor(F.try_divide(p - big, size)) + 1
    )
    return pos.withColumn(name, bucket.cast("int")).drop("_tile_pos")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "rank",
    salt_of: Sequence[str] | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k within each group under a total order.

    Two passes: the top ``k`` of each (group, salt) bucket, then the top ``k``
    of the at most ``k * salt_buckets`` survivors per group. The salt hashes
    ``salt_of`` columns, so a large group is ranked by many tasks.
    """
    salt_cols = list(salt_of) if salt_of else df.columns
    salted = df.withColumn("_salt", F.abs(F.xxhash64(*[F.col(c) for c in salt_cols])) % salt_buckets)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_by)
    first = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_by)
    return first.withColumn(name, F.row_number().over(w2)).where(F.col(name) <= k)


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    cols: Sequence[str],
    offset: int = -1,
    prefix: str = "prev_",
) -> DataFrame:
    """Add the values of ``cols`` from the row ``offset`` places away within
    the same key (``-1`` previous, ``1`` next), like ``lag``/``lead``.

    Rows are numbered per key with ``with_position`` and matched on
    ``(key, position)``, an equi-join that spreads evenly over tasks, so a key
    holding a large share of the rows is not ordered inside one task.
    ``order_by`` should be a total order, or ties must agree on ``cols``.
    """
    pos = with_position(df, keys, order_by, "_npos")
    other = pos.select(
        *[F.col(k).alias(f"_nk_{k}") for k in keys],
        (F.col("_npos") - offset).alias("_nk_pos"),
        *[F.col(c).alias(prefix + c) for c in cols],
    )
    cond = F.col("_npos") == F.col("_nk_pos")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_nk_{k}"))
    return pos.join(other, cond, "left").drop("_npos", "_nk_pos", *[f"_nk_{k}" for k in keys])
