"""Hard negatives against all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def all_pairs(rows, positives=5, negatives=10):
    held = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], l) for i, v, l, _ in rows
            if l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, v, label in {r[0]: r for r in held if r[0] % 10 == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, l) for j, w, l in held if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, k) for n, k, l in scored if l != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out += [(i, j, r, k, -p, -n) for r, (n, k) in enumerate(fit, 1)]
    return sorted(out)


def mined(spark, rows):
    frame = spark.createDataFrame(rows, VECTORS).repartition(3)
    return sorted(map(tuple, hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))


@pytest.fixture(scope="module")
def rows():
    """Clusters, copies, ties and odd rows."""
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((9, 20))
    made = [centres[i % 9] + rnd.choice([0.1, 1.0]) * rnd.standard_normal(20) for i in range(500)]
    out = [(i, v.tolist(), i % 4, "x") for i, v in enumerate(made)]
    out += [(600 + i, out[10][1], i % 4, "x") for i in range(30)]
    out += [(700, None, 1, "x"), (710, [0.0] * 20, 1, "x"), (720, [float("nan")] * 20, 1, "x"), (730, out[0][1], None, "x"),
            (740, [None] * 20, 1, "x"), (750, [float("-inf")] * 20, 1, "x"), (760, [], 1, "x"), (770, [1.0, 2.0], 1, "x"), (771, [1.0, 2.5], 1, "x"), (772, [0.7, 1.0], 2, "x")]
    return out


def test_mining_equals_all_pairs(spark, rows):
    got = mined(spark, rows)
    assert got == all_pairs(rows) and len(got) > 1000


def test_mining_in_small_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    assert mined(spark, rows) == all_pairs(rows)


def test_no_vectors(spark, rows):
    assert mined(spark, []) == mined(spark, rows[1:9]) == []


@pytest.mark.parametrize("size", [1, 3, 64, 100])
def test_intervals_hold_every_score(size):
    rnd = np.random.default_rng(size)
    rows = np.floor(rnd.standard_normal((3000, size)) * 300)
    rows[0] = 0
    codes = hard_negatives.encode(rows)
    for anchor in (rows[1], rows[0], rows[2] * 1000):
        low, high = hard_negatives.AnchorCode(anchor).interval(*codes)
        assert ((low <= rows @ anchor) & (rows @ anchor <= high)).all()


def test_codes_settle_most_pairs_of_clustered_vectors():
    rnd = np.random.default_rng(5)
    centres = rnd.standard_normal((20, 64)) * 300
    rows = np.floor(np.repeat(centres, 100, 0) + 20 * rnd.standard_normal((2000, 64)))
    _, high = hard_negatives.AnchorCode(rows[0]).interval(*hard_negatives.encode(rows))
    assert (high < (rows[:100] @ rows[0]).min()).mean() > 0.9


def test_long_vectors_are_scored_exactly():
    rows = np.array([[2.0**30, 1.0], [2.0**30, 3.0]])
    got = hard_negatives.scores_of(rows, np.array([2.0**30, 1.0]), np.arange(2))
    assert got.tolist() == [2**60 + 1, 2**60 + 3]
