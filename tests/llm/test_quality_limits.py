"""Limits from sketches against exact quartiles, on made-up measures."""

import random

import numpy as np

from stratum.llm import quality_rules as rules

NAMES = ["symbols_per_word", "repeated_lines", "repeated_words", "word_length"]


def made_up(rows, lang, source, scale):
    rnd = random.Random(rows)
    return [(lang, source, *[rnd.choice([0.0, rnd.random(), 1.0]) * scale for _ in NAMES]) for _ in range(rows)]


def found(spark, rows):
    frame = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{n} double" for n in NAMES))
    return {(r.lang, r.source): r.asDict() for r in rules.limits(frame.repartition(4)).collect()}


def test_limits_follow_quartiles_and_blend_by_size(spark):
    rows = made_up(2000, "en", "big", 2.0) + made_up(50, "en", "small", 9.0)
    got = found(spark, rows)
    quartiles = lambda part, n: np.quantile([r[2 + n] for r in part], [0.25, 0.75], method="lower")
    for source in ("big", "small"):
        own = [r for r in rows if r[1] == source]
        weight = len(own) / (len(own) + rules.LEAST_GROUP)
        for i, name in enumerate(NAMES):
            low, high = weight * quartiles(own, i) + (1 - weight) * quartiles(rows, i)
            most = high + rules.REACH * max(high - low, rules.UPPER[name])
            assert abs(got["en", source][f"most_{name}"] - most) < 0.05 * most


def test_limits_are_the_same_on_every_run(spark):
    rows = made_up(3000, "en", "a", 1.0)
    assert found(spark, rows) == found(spark, rows[::-1])
