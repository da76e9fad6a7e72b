"""Near-duplicate documents by order MinHash.

A text is the sequence of its five-word shingles, each labelled with how often
it has occurred before. A sketch takes the few labelled shingles with the
smallest hashes and keeps them in text order, so two texts share a sketch the
likelier, the more alike their shingles and their order are. Texts that share a
sketch are compared within their bucket; what looks alike is verified by a
banded alignment of the two shingle sequences.

The similarity is aligned / (n + m - aligned), where n and m are the numbers
of shingles and aligned counts those matched in order; without moved passages
this is the Jaccard similarity of the labelled shingles.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, stored, text_of
from .components import Forest, components, tiles

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches of a document, and labelled shingles in each. Texts of similarity
#: 0.8 share none of them in about 2 of 10,000 cases, more similar ones in fewer.
SKETCHES = 12
PER_SKETCH = 3
#: Members of a block; a task compares two blocks at a time.
BLOCK = 512
#: Words that a task remembers before it starts afresh.
KNOWN_WORDS = 150_000

WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SALTS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words:
    """Words as 64-bit numbers, remembered within a task."""

    def __init__(self):
        self._known: dict[str, int] = {}

    def numbers(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = int.from_bytes(hashlib.blake2b(w.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the shingles, each mixed with its count of earlier ones. A
    text of fewer than five words is one shingle, one without words has none."""
    n = len(words)
    if not n:
        return words
    size = min(SHINGLE, n)
    out = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        out = _scramble(out + words[i : n - size + 1 + i])
    order = np.argsort(out, kind="stable")
    first = np.concatenate([[True], out[order][1:] != out[order][:-1]])
    at = np.arange(len(out))
    label = np.empty(len(out), np.uint64)
    label[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return _scramble(out + label)


def sketches(shingles: np.ndarray) -> list[int]:
    """One number for each sketch: its smallest shingles in text order."""
    if not len(shingles):
        return []
    ranks = shingles[None, :] * _SALTS[:, None]
    ranks ^= ranks >> np.uint64(32)
    take = min(PER_SKETCH, len(shingles))
    if len(shingles) > take:
        least = np.sort(np.argpartition(ranks, take - 1, axis=1)[:, :take], axis=1)
    else:
        least = np.broadcast_to(np.arange(take), (SKETCHES, take))
    out = np.arange(SKETCHES, dtype=np.uint64)
    for i in range(take):
        out = _scramble(out + shingles[least[:, i]])
    return out.view(np.int64).tolist()


def aligned(a: np.ndarray, b: np.ndarray, least: float) -> int:
    """Shingles matched in order, if that makes a similarity of ``least``;
    otherwise a number too small for it.

    Labelled shingles occur once in a text, so a match is a pair of places and
    only those off the common order need the alignment. Its band is as wide as
    the gaps that ``least`` leaves room for.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    places = at_b[np.argsort(at_a)]
    if len(places) < needed(len(a), len(b), least) or (np.diff(places) > 0).all():
        return len(places)
    band = len(a) + len(b) - 2 * needed(len(a), len(b), least)
    inside = np.abs(np.sort(at_a) - places) <= band
    tails: list[int] = []  # last place of the best matched run of each length
    from bisect import bisect_left

    for place in places[inside].tolist():
        i = bisect_left(tails, place)
        tails[i : i + 1] = [place]
    return len(tails)


def needed(n: int, m: int, least: float) -> int:
    """Matches that texts of ``n`` and ``m`` shingles need."""
    return int(np.ceil(least * (n + m) / (1 + least) - 1e-9))


def _sketch_documents(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for part in slices(batches):
            numbers = [words.numbers(t) for t in part.column("text").to_pylist()]
            prints = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in numbers]
            keys = [sketches(labelled_shingles(x)) for x in numbers]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "print", "keys"],
            )

    return docs.select("doc_id", text_of()).mapInArrow(run, "doc_id long, print binary, keys array<long>")


def _compare(least: float):
    """Link what is alike in a tile; enough links to connect it, not all."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        texts = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        size = np.array([len(x) for x in texts])
        block, ids = rows["block"].to_numpy(), rows["id"].to_numpy()
        two = block.min() != block.max() or rows["i"].iloc[0] != rows["j"].iloc[0]
        values = np.concatenate(texts)
        owner = np.repeat(np.arange(len(texts)), size)
        _, column, times = np.unique(values, return_inverse=True, return_counts=True)
        common = times[column] > 1
        owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
        shared = np.zeros((len(texts), len(texts)), np.float32)
        width = 4096  # shingles multiplied at once
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            lo, hi = np.searchsorted(column, [start, start + width])
            held = np.zeros((len(texts), width), np.float32)
            held[owner[lo:hi], column[lo:hi] - start] = 1
            shared += held @ held.T
        need = least * (size[:, None] + size[None, :]) / (1 + least) - 1e-3
        like = np.triu(shared >= need, 1)
        if two:
            like &= block[:, None] != block[None, :]
        forest, out = Forest(len(texts)), []
        for i, j in zip(*np.nonzero(like)):
            if forest.top(i) != forest.top(j):
                if aligned(texts[i], texts[j], least) >= needed(size[i], size[j], least):
                    forest.link(i, j)
                    out.append((ids[i], ids[j]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate documents in ``docs(doc_id, text, ...)``.

    Returns (doc_id, class_id, kept), one row per row: class_id is the smallest
    doc_id that can be reached over pairs of at least ``similarity`` and the
    document with that id is kept. Case and what is not a word do not count.
    Texts without words, null ones included, are in classes of their own.
    Rows that repeat a doc_id are one document.
    """
    sketched = stored(_sketch_documents(docs))
    first = sketched.where("print is not null").groupBy("print").agg(
        F.min("doc_id").alias("id"), F.any_value("keys").alias("keys")
    )
    first = stored(first)
    buckets = first.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    # Buckets that hold the same documents are compared once.
    shared = buckets.groupBy("key").agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64("id")).alias("x"), F.sum(F.xxhash64("id", F.lit(1)).cast("decimal(38,0)")).alias("s")
    ).where("rows > 1")
    distinct = stored(shared.groupBy("rows", "x", "s").agg(F.min("key").alias("key")).select("key"))
    members = stored(buckets.join(distinct, "key"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for part in slices(batches):
            held = [labelled_shingles(words.numbers(t)).tobytes() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(held, pa.binary())], ["id", "shingles"])

    # One plan at every size: texts meet the candidates by a shuffle.
    wanted = members.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    texts = docs.select("doc_id", text_of()).join(wanted, "doc_id").dropDuplicates(["doc_id"])
    texts = texts.mapInArrow(shingle, "id long, shingles binary")
    placed = tiles(members, "key", "id", BLOCK).select("id", "block", "tile")
    links = (
        placed.join(texts, "id")
        .select("tile", "id", "block", "shingles", "tile.i", "tile.j")
        .groupBy("tile")
        .applyInPandas(_compare(similarity), "a long, b long")
    )
    found = components(links).withColumnRenamed("component", "class_id")
    classes = first.select("print", "id").join(found, "id", "left").select("print", F.coalesce("class_id", "id").alias("class_id"))
    return (
        sketched.select("doc_id", "print")
        .join(classes, "print", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )
