"""Reduce an append-only change log to its current rows.

``latest`` keeps, per key, the row with the greatest ordering tuple. It is
written as a grouped ``max`` over a struct whose leading fields are the
ordering columns, not as ``row_number()`` over a window: the aggregate is
combined map-side before the shuffle, so a key holding a large share of the
feed never lands whole in one task. The remaining columns follow in the
struct, which makes the choice among fully tied rows deterministic. The
optimizer can't take columns out of a struct, so callers name those they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LANDED_AT, UPDATED_AT

CURRENT_ORDER = (UPDATED_AT, LANDED_AT)


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str] = CURRENT_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row whose ``order_by`` tuple is greatest.

    Rows with a NULL key or a NULL leading ordering column are excluded.
    Output has the input's columns in the input's order, or only the keys and
    those of ``columns``; no others are then read but for the ordering.
    """
    keys = _as_list(keys)
    order_by = list(order_by)
    cols = [c for c in df.columns if columns is None or c in keys or c in columns]
    rest = [c for c in cols if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_latest")
    keep = F.col(order_by[0]).isNotNull()
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    grouped = df.where(keep).groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return grouped.select(
        *[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in cols]
    )


def current_rows(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of each entity: latest ``updated_timestamp``, then ``landed_at``."""
    return latest(df, key, CURRENT_ORDER, columns)


def current_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that have a current row, without building the rows themselves."""
    return (
        df.where(F.col(key).isNotNull() & F.col(UPDATED_AT).isNotNull())
        .select(key)
        .distinct()
    )
