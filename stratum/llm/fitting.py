"""Gradient steps and labelled samples shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_of


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None
) -> list[tuple[str, int]]:
    """At most ``rows`` labelled texts for each value of ``label``.

    The rows are picked by a hash of ``doc_id`` among those that ``usable``
    (a condition on doc_id) allows, so the choice does not depend on how the
    tables are laid out. Only the picked ids are broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    picked = []
    for (value,) in sorted(known.select("label").distinct().collect()):
        one = known.where(F.col("label") == value).dropDuplicates(["doc_id"])
        picked.append(one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    if not picked:
        return []
    ids = picked[0]
    for more in picked[1:]:
        ids = ids.unionAll(more)
    found = docs.select("doc_id", text_of()).join(F.broadcast(ids), "doc_id")
    return sorted((r.text, r.label) for r in found.select("text", "label").collect())


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float
) -> np.ndarray:
    """Follow ``gradient`` from ``start`` by Adam with a falling step size."""
    at, mean, square = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        g = gradient(at)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        size = rate * (1 - 0.9 * step / steps)
        at = at - size * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
