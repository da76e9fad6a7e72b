"""Spec-driven wide joins and projections of a wide table.

A wide table is built from an ordered list of ``JoinSpec``: the first entry is
the base, every later entry is LEFT JOINed with its own condition, and one
final ``select`` picks and renames the columns. Outer joins are not reordered
by the optimizer, so callers list fan-out joins last.

An entry may bring tables of its own, joined to it before it joins the base.
The rows are then spread by the entry's key, not by that of its last table,
where a frequent value would leave one task with most of the fan-out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class JoinSpec:
    """One table of a wide join.

    ``columns`` maps output names to a column of this table (a name resolved
    under ``alias``) or to any Column expression. ``on`` builds the join
    condition from aliased column references; the base entry has none.
    ``own`` lists tables that are LEFT JOINed to this one first.
    ``spread`` names the equal keys of both sides (the base's, then this
    table's): the join then runs in all ``spark.sql.shuffle.partitions``.
    """

    df: DataFrame
    alias: str
    columns: Sequence[tuple[str, str | Column]]
    on: Callable[[], Column] | None = None
    own: Sequence[JoinSpec] = ()
    spread: tuple[str, str] | None = None


def _joined(base: JoinSpec, rest: Sequence[JoinSpec]) -> DataFrame:
    out = base.df.alias(base.alias)
    for s in rest:
        table = _joined(s, s.own)
        if s.spread:
            n = int(out.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            out, table = (df.repartition(n, key) for df, key in zip((out, table), s.spread))
        out = out.join(table, s.on(), "left")
    return out


def wide_join(specs: Sequence[JoinSpec]) -> DataFrame:
    base, *rest = specs
    select = []
    for s in [t for spec in specs for t in (spec, *spec.own)]:
        for dst, src in s.columns:
            expr = F.col(f"{s.alias}.{src}") if isinstance(src, str) else src
            select.append(expr.alias(dst))
    return _joined(base, [*base.own, *rest]).select(*select)


def distinct_entity(
    wide: DataFrame, columns: Sequence[str], stamp: str | None = None, at: Column | None = None
) -> DataFrame:
    """``SELECT DISTINCT`` over the whole column list, plus an optional stamp."""
    out = wide.select(*columns).distinct()
    if stamp:
        out = out.withColumn(stamp, at if at is not None else F.current_timestamp())
    return out


def allocation_bridge(members: DataFrame, group_key: str, member_key: str) -> DataFrame:
    """Bridge rows (group, member, weight) with weights summing to one per group.

    The group sizes come from a map-side combined count joined back on the
    group key, so a large group is never gathered into one window task.
    """
    pairs = members.where(F.col(group_key).isNotNull()).select(group_key, member_key)
    sizes = pairs.groupBy(group_key).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.join(sizes, group_key).select(
        group_key, member_key, (F.lit(1.0) / F.col("_n")).alias("weight")
    )
