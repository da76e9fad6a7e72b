"""Graded text quality by ordinal (cumulative-link) regression.

A document's score is one weighted sum over its hashed words; ordered
thresholds on that score separate the grades. The probability of a grade above
the k-th is sigmoid(score - threshold_k), which gives both the expected grade
and the chance of at least a wanted grade.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import slices, text_of
from .fitting import labelled_sample, minimise, sigmoid

#: Hashed weights; power of two.
BUCKETS = 1 << 17
#: Labelled documents that a model is fitted on, for each grade.
SAMPLE_PER_GRADE = 3000
#: Words whose weight a worker keeps before it starts afresh.
KNOWN_WORDS = 600_000

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) & (BUCKETS - 1)


def _word_buckets(word: str) -> tuple[int, int]:
    """A word counts as itself and by its shape (letters a, digits 0)."""
    shape = _DIGITS.sub("0", _LETTERS.sub("a", word[:64]))
    return _bucket("w" + word), _bucket("s" + shape)


def _text_buckets(text: str, words: list[str]) -> list[int]:
    """Length and repetition, as steps of a scale."""
    lines = text.split("\n")
    parts = (
        ("n", len(words).bit_length()),
        ("l", 8 * len(set(lines)) // len(lines)),
        ("u", 8 * len(set(words)) // max(1, len(words))),
    )
    return [_bucket(f"{kind}{step}") for kind, step in parts]


@dataclass
class GradeModel:
    """Grades in ascending order, the hashed weights and the thresholds."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade above the k-th), one column per threshold."""
        return sigmoid(scores[:, None] - self.thresholds[None, :])


def fit_grades(texts: list[tuple[str, int]], steps: int = 250, penalty: float = 1e-5) -> GradeModel:
    """Fit on (text, grade) pairs. Without two grades the model knows nothing
    and gives every text the only grade (or 0)."""
    grades = sorted({g for _, g in texts}) or [0]
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(BUCKETS, np.float32), np.zeros(0))
    doc, col, val = array("i"), array("i"), array("d")
    for i, (text, _) in enumerate(texts):
        words = text.split()
        for word, n in Counter(words).items():
            for b in _word_buckets(word):
                doc.append(i), col.append(b), val.append(n / len(words))
        for b in _text_buckets(text, words):
            doc.append(i), col.append(b), val.append(0.2)
    doc, val = np.array(doc), np.array(val)
    used, col = np.unique(np.array(col), return_inverse=True)
    y = np.searchsorted(grades, [g for _, g in texts])
    share = np.bincount(y)
    balance = len(y) / (len(grades) * share[y])
    k = len(grades) - 1
    rows = np.arange(len(y))

    def thresholds(at: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([at[:1], np.exp(at[1:k])]))

    def gradient(at: np.ndarray) -> np.ndarray:
        w, cuts = at[k:], thresholds(at)
        s = np.bincount(doc, val * w[col], minlength=len(y))
        tail = np.concatenate([np.ones((len(y), 1)), sigmoid(s[:, None] - cuts), np.zeros((len(y), 1))], 1)
        over, under = tail[rows, y], tail[rows, y + 1]  # P(>= y) and P(> y)
        chance = np.maximum(over - under, 1e-12)
        d_over, d_under = over * (1 - over) / chance, under * (1 - under) / chance
        d_s = -balance * (d_over - d_under) / len(y)
        d_cut = np.zeros(k + 2)
        np.add.at(d_cut, y, balance * d_over / len(y))
        np.add.at(d_cut, y + 1, -balance * d_under / len(y))
        d_cut = d_cut[1 : k + 1]
        after = np.cumsum(d_cut[::-1])[::-1]  # a gap moves all thresholds from it on
        d_gap = after * np.concatenate([[1.0], np.exp(at[1:k])])
        return np.concatenate([d_gap, np.bincount(col, val * d_s[doc], minlength=len(used)) + penalty * w])

    at = minimise(gradient, np.concatenate([np.zeros(k), np.zeros(len(used))]), steps, 0.5)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = at[k:]
    return GradeModel(grades, weights, thresholds(at))


class Scorer:
    """Scores texts, keeping the summed weight of words it has met."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._known: dict[str, float] = {}

    def score(self, text: str) -> float:
        words = text.split()
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = float(sum(self._weights[b] for b in _word_buckets(word)))
        mean = sum(map(known.__getitem__, words)) / max(1, len(words))
        return mean + 0.2 * float(sum(self._weights[b] for b in _text_buckets(text, words)))


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int, least_chance: float = 0.5) -> DataFrame:
    """Grade every whole text of ``docs(doc_id, text, ...)``.

    Returns (doc_id, expected_grade, chance, kept): ``chance`` is the
    probability of grade ``wanted`` or better and ``kept`` whether it reaches
    ``least_chance``. Null and empty texts are graded as texts without words;
    repeated rows give repeated rows.
    """
    grades = np.array(model.grades, float)
    above = int(np.searchsorted(model.grades, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model.weights)
        for part in slices(batches):
            scores = np.array([scorer.score(t) for t in part.column("text").to_pylist()])
            tails = model.tails(scores)
            padded = np.concatenate([np.ones((len(scores), 1)), tails, np.zeros((len(scores), 1))], 1)
            expected = (padded[:, :-1] - padded[:, 1:]) @ grades
            chance = padded[:, min(above, len(grades))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(expected), pa.array(chance), pa.array(chance >= least_chance)],
                ["doc_id", "expected_grade", "chance", "kept"],
            )

    return docs.select("doc_id", text_of()).mapInArrow(
        run, "doc_id long, expected_grade double, chance double, kept boolean"
    )


def fit_from_labels(docs: DataFrame, labels: DataFrame, column: str = "quality", rows: int = SAMPLE_PER_GRADE) -> GradeModel:
    """Fit on at most ``rows`` rated documents for each grade in ``column``."""
    return fit_grades(labelled_sample(docs, labels, column, rows))
