"""k-means segments: every customer once, reproducible, and a real
improvement in within-segment spread over a single segment."""

from __future__ import annotations

import numpy as np

from stratum.plans.reports import _customer_rfm
from stratum.plans.segments import SEGMENTS, kmeans_segments


def spread(rows, labels):
    x = np.array(rows, dtype=float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    total = 0.0
    for k in set(labels):
        part = x[np.array(labels) == k]
        total += ((part - part.mean(axis=0)) ** 2).sum()
    return total


def test_segments_cover_customers_and_reduce_spread(spark, data_dir):
    base = _customer_rfm(spark, f"{data_dir}/sf0.01").checkpoint()
    first = {r["customer_id"]: r for r in kmeans_segments(base).collect()}
    again = {r["customer_id"]: r["segment"] for r in kmeans_segments(base).collect()}
    assert len(first) == base.count()
    assert {r["segment"] for r in first.values()} <= set(range(SEGMENTS))
    assert again == {k: r["segment"] for k, r in first.items()}
    worst = max(r["recency_days"] for r in first.values() if r["recency_days"] is not None)
    feats = [
        (r["recency_days"] if r["recency_days"] is not None else worst, np.log1p(r["frequency"]),
         np.log1p(max(float(r["monetary"]), 0)))
        for r in first.values()
    ]
    labels = [r["segment"] for r in first.values()]
    assert min(labels.count(k) for k in set(labels)) > 1  # the guest account is no segment
    assert spread(feats, labels) < 0.6 * spread(feats, [0] * len(labels))
