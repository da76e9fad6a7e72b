"""Hard negatives for training on embeddings: rows of another label that score
almost as high for an anchor as its positives do.

Scores are inner products of integer components, so they are exact. All rows
are compared with a stated set of anchors, which go out in blocks; most pairs
are settled by one-bit codes. A vector is rotated at random and only the signs
are kept, together with how far the vector reaches along its own code and how
long the rest is. For an anchor, a few popcounts give the part of the score along
the code, and by Cauchy-Schwarz the rest can't add more than the product of
both rests. Only pairs whose interval reaches a result are scored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import bounded_batches, stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Anchors that are compared with all rows in one pass, and their bytes.
ANCHORS = 4096
ANCHOR_BYTES = 1 << 25
#: Rows that are compared with an anchor at once.
CHUNK = 1 << 14
#: Bits that an anchor's components are rounded to for the popcounts.
PLANES = 6
#: Squared length beyond which scores might not fit into 64 bits.
LONGEST = 2.0**62


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same on every worker."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _integers(vectors: pa.Array, size: int) -> np.ndarray:
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(vectors), size)


def _words(signs: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((len(signs), 8 * max(1, -(-signs.shape[1] // 64))), np.uint8)
    packed = np.packbits(signs, axis=1, bitorder="little")
    padded[:, : packed.shape[1]] = packed
    return padded.view("<u8")


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, reach along the code and length of the rest, for rows of integers."""
    turned = vectors @ rotation(vectors.shape[1])
    reach = np.abs(turned).sum(1) / math.sqrt(max(1, vectors.shape[1]))
    return _words(turned >= 0), reach, np.sqrt(np.maximum((vectors**2).sum(1) - reach**2, 0))


class AnchorCode:
    """An anchor's rotated components, rounded and cut into planes of bits."""

    def __init__(self, vector: np.ndarray):
        size = len(vector)
        turned = vector @ rotation(size)
        self.root = math.sqrt(max(1, size))
        self.low = turned.min(initial=0)
        self.step = (turned.max(initial=0) - self.low) / (2**PLANES - 1) or 1.0
        steps = np.rint((turned - self.low) / self.step).astype(np.int64)
        rounded = self.low + self.step * steps
        self.sum = rounded.sum()
        self.error = np.abs(turned - rounded).sum() / self.root
        self.square = (vector**2).sum()
        self.planes = _words((steps >> np.arange(PLANES)[:, None] & 1).astype(bool))

    def interval(self, codes: np.ndarray, reach: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the scores of rows with these codes."""
        ones = self.low * np.bitwise_count(codes).sum(1, dtype=np.int64)
        for bit, plane in enumerate(self.planes):
            ones = ones + self.step * 2**bit * np.bitwise_count(codes & plane).sum(1, dtype=np.int64)
        along = (2 * ones - self.sum) / self.root
        across = np.sqrt(np.maximum(self.square - np.maximum(np.abs(along) - self.error, 0) ** 2, 0))
        slack = reach * self.error + rest * across
        slack += 1e-9 * (slack + np.abs(reach * along)) + 1e-3  # rounding of doubles
        return reach * along - slack, reach * along + slack


@dataclass
class Range:
    """The best ``k`` rows found so far whose scores lie in a range."""

    low: float
    high: float
    k: int
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def least(self) -> float:
        return max(self.low, self.scores[-1]) if len(self.ids) == self.k else self.low

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores <= self.high) & (scores >= self.least)
        ids, scores = np.r_[self.ids, ids[fits]], np.r_[self.scores, scores[fits]]
        if len(scores) > self.k:
            high = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[high], scores[high]
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


@dataclass
class Anchor:
    vec_id: int
    label: int
    vector: np.ndarray  # integers
    #: (lowest, highest) scores looked for
    ranges: list[tuple[float, float]] = field(default_factory=lambda: [(-math.inf, math.inf)])


def scores_of(rows: np.ndarray, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``at``, as 64-bit integers."""
    bound = rows.shape[1] * np.abs(rows).max(initial=0) * np.abs(anchor).max(initial=0)
    if bound >= 2**53:  # doubles would round
        return rows[at].astype(np.int64) @ anchor.astype(np.int64)
    found = (rows @ anchor)[at] if 4 * len(at) > len(rows) else rows[at] @ anchor
    return found.astype(np.int64)


def _scan(table: DataFrame, anchors: list[Anchor], k: int, same_label: bool) -> DataFrame:
    """(anchor, range, rank, vec_id, score): the best ``k`` rows in every range
    of the anchors, among those with the anchor's label or those without."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_size = defaultdict(list)
        for n, anchor in enumerate(anchors):
            by_size[len(anchor.vector)].append((n, anchor, AnchorCode(anchor.vector), [Range(*r, k) for r in anchor.ranges]))
        waiting: dict[int, list[pa.RecordBatch]] = defaultdict(list)

        def compare(size: int) -> None:
            part = pa.Table.from_batches(waiting.pop(size)).combine_chunks()
            column = lambda name: part.column(name).to_numpy()
            ids, labels, reach, rest = map(column, ("vec_id", "label", "reach", "rest"))
            codes = np.frombuffer(b"".join(part.column("code").to_pylist()), "<u8").reshape(len(ids), -1)
            rows = _integers(part.column("embedding").combine_chunks(), size)
            for _, anchor, code, ranges in by_size[size]:
                low, high = code.interval(codes, reach, rest)
                open_ = np.zeros(len(ids), bool)
                for r in ranges:
                    open_ |= (low <= r.high) & (high >= r.least)
                at = np.flatnonzero(open_ & ((labels == anchor.label) == same_label) & (ids != anchor.vec_id))
                found = scores_of(rows, anchor.vector, at)
                for r in ranges:
                    r.add(ids[at], found)

        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                if size in by_size:
                    waiting[size].append(batch.filter(pa.array(sizes == size)))
                    if sum(b.num_rows for b in waiting[size]) >= CHUNK:
                        compare(size)
        for size in list(waiting):
            compare(size)
        for n, _, _, ranges in (a for own in by_size.values() for a in own):
            for i, r in enumerate(ranges):
                if len(r.ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(r.ids), n, np.int32)), pa.array(np.full(len(r.ids), i, np.int32)), pa.array(r.ids), pa.array(r.scores)],
                        ["anchor", "range", "vec_id", "score"],
                    )

    found = table.select("vec_id", "label", "size", "embedding", "code", "reach", "rest").mapInArrow(
        run, "anchor int, range int, vec_id long, score long"
    )
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _encoded(vectors: DataFrame, anchors: Column) -> DataFrame:
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        F.size("embedding").alias("size"),
    ).where("vec_id is not null and label is not null and embedding is not null").where(~odd)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                rows = _integers(part.column("embedding"), size)
                fits = (rows**2).sum(1) < LONGEST
                part = part.filter(pa.array(fits))
                codes, reach, rest = encode(rows[fits])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(reach), pa.array(rest)],
                    [*part.schema.names, "code", "reach", "rest"],
                )

    kind = usable.schema["embedding"].dataType.simpleString()
    return stored(usable.mapInArrow(
        run, f"vec_id long, label long, embedding {kind}, is_anchor boolean, size int, code binary, reach double, rest double"
    ))


def _mined(table: DataFrame, anchors: list[Anchor], positives: int, negatives: int, share: Sequence[int]) -> DataFrame:
    """The negatives of one block of anchors."""
    found = _scan(table, anchors, positives, same_label=True).orderBy("anchor", "rank").collect()  # a few for each anchor
    for anchor in anchors:
        anchor.ranges = []
    pairs = []
    for r in found:
        anchor = anchors[r.anchor]
        pairs.append((r.anchor, len(anchor.ranges), anchor.vec_id, r.vec_id, r.score))
        anchor.ranges.append((-(-share[0] * r.score // 100), share[1] * r.score // 100))
    names = table.sparkSession.createDataFrame(pairs, "anchor int, range int, anchor_id long, positive_id long, positive_score long")
    mined = _scan(table, anchors, negatives, same_label=False)
    return stored(mined.join(F.broadcast(names), ["anchor", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    ))


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, share: Sequence[int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels that score between ``share[0]``
    and ``share[1]`` per cent of the positive.

    ``vectors(vec_id, label, embedding)``; ``anchors`` says which rows are
    anchors. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Equal scores are ranked by vec_id. Rows with a null id, label
    or vector, or with a null or non-finite component, take no part, nor do
    vectors whose scores wouldn't fit into 64 bits. Only vectors of one length
    are compared. A row is never compared with rows of its own vec_id; of anchors
    that repeat a vec_id the smallest row is taken, other repeated rows each count.
    An empty table gives no rows, and other columns are ignored.

    The anchors pass through the driver ``ANCHORS`` at a time; each such block
    takes two passes over the codes.
    """
    spark = vectors.sparkSession
    bounded_batches(spark)
    table = _encoded(vectors, anchors)
    chosen = table.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).orderBy("vec_id")
    out, block, size = None, [], 0

    def mined(so_far: DataFrame | None) -> DataFrame:
        own = _mined(table, block, positives, negatives, share)
        return own if so_far is None else so_far.unionByName(own)

    for r in chosen.select("vec_id", "row.label", "row.embedding").toLocalIterator():
        vector = np.floor(SCALE * np.array(r.embedding, np.float64))
        block.append(Anchor(r.vec_id, r.label, vector))
        size += vector.nbytes
        if len(block) == ANCHORS or size > ANCHOR_BYTES:
            out, block, size = mined(out), [], 0
    return mined(out) if block or out is None else out
