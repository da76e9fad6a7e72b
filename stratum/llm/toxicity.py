"""Toxicity by multiple-instance learning.

Labels exist for documents, but what makes a document toxic are single
sentences. Each sentence gets a probability from its words, and the document
is toxic unless every sentence is clean (noisy-or). Fitting the document labels
through that rule teaches the sentence scores, which then point at the
offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from .common import slices, text_of
from .fitting import labelled_sample, minimise, sigmoid

#: Labelled documents that a model is fitted on, for each label.
SAMPLE_PER_LABEL = 3000
#: How much likelier the labels must be if a word matters than if it doesn't (as
#: a log-likelihood ratio, beyond what the best of so many words has by chance).
LEAST_EVIDENCE = 4.0
#: Log-odds of a sentence without telling words. It is fixed: fitted, it would
#: rise to explain toxic documents whose words are unknown, and long clean
#: documents would gather it up sentence by sentence.
BASE = -10.0
#: Words that a model may hold, the heaviest first.
VOCABULARY = 1 << 16

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``base`` plus the weights of its words."""

    base: float
    weights: dict[str, float]


def lowered(text: str) -> str:
    """The text in lower case, character by character where one would become two,
    so that places in it stay the same."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _telling_words(texts: list[tuple[str, int]]) -> list[str]:
    """Words that occur more or less often in toxic documents than by chance."""
    toxic, seen = Counter(), Counter()
    for text, y in texts:
        found = set(WORD.findall(lowered(text)))
        seen.update(found)
        if y:
            toxic.update(found)
    words, labels = sorted(seen), [y for _, y in texts]
    n, share = len(labels), sum(labels) / len(labels)
    inside = np.array([seen[w] for w in words], float)
    bad = np.array([toxic[w] for w in words], float)

    def gain(k: np.ndarray, of: np.ndarray) -> np.ndarray:
        found = np.clip(k / np.maximum(of, 1), 1e-12, 1 - 1e-12)
        return k * np.log(found / share) + (of - k) * np.log((1 - found) / (1 - share))

    evidence = gain(bad, inside) + gain(sum(labels) - bad, n - inside)
    return [words[i] for i in np.flatnonzero(evidence > np.log(len(words) + 1) + LEAST_EVIDENCE)]


def fit_toxicity(texts: list[tuple[str, int]], steps: int = 200, penalty: float = 0.002) -> ToxicityModel:
    """Fit on (text, 0 or 1) pairs. Without both labels every text is clean."""
    if len({y for _, y in texts}) < 2:
        return ToxicityModel(BASE, {})
    vocabulary = {w: i for i, w in enumerate(_telling_words(texts))}
    # Only telling words are held: (sentence, word) pairs and each sentence's text.
    row, col, doc_of = array("i"), array("i"), array("i")
    for i, (text, _) in enumerate(texts):
        for sentence in SENTENCE.findall(lowered(text)) or [""]:
            for w in set(WORD.findall(sentence)).intersection(vocabulary):
                row.append(len(doc_of)), col.append(vocabulary[w])
            doc_of.append(i)
    row, col, doc_of = (np.array(x, np.int64) for x in (row, col, doc_of))
    y = np.array([y for _, y in texts], float)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)

    def gradient(at: np.ndarray) -> np.ndarray:
        s = BASE + np.bincount(row, at[col], minlength=len(doc_of))
        p = sigmoid(s)
        clean = np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(y))
        toxic = np.maximum(-np.expm1(clean), 0.01)
        # of the log-likelihood by a sentence's log-odds
        push = np.where(y == 1, np.exp(clean) / toxic, -1.0)
        d = -(balance * push)[doc_of] * p
        return np.bincount(col, d[row], minlength=len(vocabulary)) + penalty * at / y.sum()

    at = minimise(gradient, np.full(len(vocabulary), 0.5 * abs(BASE)), steps, 0.2)
    heavy = sorted(((w, float(at[i])) for w, i in vocabulary.items()), key=lambda x: -abs(x[1]))
    return ToxicityModel(BASE, dict(heavy[:VOCABULARY]))


def score_text(text: str, model: ToxicityModel, offending: float = 0.5) -> tuple[float, list[dict]]:
    """The document's probability and its sentences of ``offending`` or more."""
    clean, found, get = 0.0, [], model.weights.get
    for m in SENTENCE.finditer(lowered(text)):
        odds = model.base + sum(get(w, 0.0) for w in set(WORD.findall(m[0])))
        p = 1 / (1 + np.exp(-min(odds, 30.0))) if odds > -30 else 0.0
        clean += np.log1p(-min(p, 1 - 1e-12))
        if p >= offending:
            found.append({"start": m.start(), "end": m.end(), "score": float(p)})
    return float(-np.expm1(clean)), found


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs(doc_id, text, ...)``.

    Returns (doc_id, score, sentences), the sentences being the spans, in
    characters, that offend by themselves. Null and empty texts have no
    sentence and score 0; repeated rows give repeated rows.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scored = [score_text(t, model) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()), pa.array([x for _, x in scored], spans)],
                ["doc_id", "score", "sentences"],
            )

    return docs.select("doc_id", text_of()).mapInArrow(
        run, "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>"
    )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_PER_LABEL
) -> ToxicityModel:
    """Fit on at most ``rows`` documents for each value of ``labels.toxic``,
    among those whose doc_id meets ``usable``."""
    return fit_toxicity(labelled_sample(docs, labels, "toxic", rows, usable))
