"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors at the median of a random projection, again and
again. Vectors close to a split go down both sides, so neighbours seldom part
in one tree and hardly ever in all. Vectors of one label that meet in a leaf
are compared exactly, and the links are joined into components. Trees are
fitted on a bounded sample; every vector is sent down all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .components import Forest, components, tiles

#: Vectors that the trees are fitted on.
SAMPLE = 20_000
TREES = 8
#: Vectors that a leaf should hold, all labels together.
LEAF = 3000
#: Sampled vectors that a part needs for a median of its own.
LEAST_SIDE = 20
#: Splits beyond those that equal halves would need.
SPARE_LEVELS = 8
#: Members of a block; a task compares two blocks at a time.
BLOCK = 512


@dataclass
class Tree:
    """Inner nodes as rows: split, depth and the children's numbers. A negative
    child is the leaf of that number. The nodes of one depth share a direction."""

    directions: np.ndarray
    splits: np.ndarray
    depths: np.ndarray
    children: np.ndarray

    def leaves(self, unit: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs of all leaves that the rows of ``unit`` reach. Rows
        may be shorter or longer than the directions; what they share counts."""
        width = min(unit.shape[1], self.directions.shape[1])
        place = unit[:, :width] @ self.directions[:, :width].T
        rows, out = [], []
        todo = [(0 if len(self.splits) else -1, np.arange(len(unit)))]
        while todo:
            node, held = todo.pop()
            if not len(held):
                continue
            if node < 0:
                rows.append(held), out.append(np.full(len(held), -node))
                continue
            side = place[held, self.depths[node]] - self.splits[node]
            todo.append((self.children[node, 0], held[side <= spill]))
            todo.append((self.children[node, 1], held[side >= -spill]))
        empty = np.zeros(0, np.int64)
        return (np.concatenate(rows), np.concatenate(out)) if rows else (empty, empty)


def grow_tree(sample: np.ndarray, leaf: float, random: np.random.Generator) -> Tree:
    """Split ``sample`` (unit vectors) until a leaf holds ``leaf`` of them or fewer.

    ``leaf`` may be far below 1 if the sample stands for many more vectors. A part
    with too few sampled ones to tell its median is split at that of the last
    part around it that had enough, so the number of leaves follows the vectors.
    """
    levels = max(1, int(np.ceil(np.log2(max(len(sample) / leaf, 1)))) + SPARE_LEVELS)
    directions = random.standard_normal((levels, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    place = sample @ directions.T
    splits, depths, children = [], [], []
    leaves = 0
    # What a part holds, its expected size, and where the last part around it that
    # was large enough has its medians and its ends.
    todo = [(np.arange(len(sample)), float(len(sample)), np.median(place, 0), place.max(0), 0, -1, 0)]
    while todo:
        held, size, middle, end, depth, parent, side = todo.pop()
        if len(held) >= LEAST_SIDE:
            size, middle, end = float(len(held)), np.median(place[held], 0), place[held].max(0)
        if size <= leaf or depth == levels or end[depth] <= middle[depth]:  # equal vectors can't be parted
            leaves += 1
            node = -leaves
        else:
            split = float(middle[depth])
            node, low = len(splits), place[held, depth] <= split
            splits.append(split), depths.append(depth), children.append([0, 0])
            todo += [(part, size / 2, middle, end, depth + 1, node, side) for side, part in enumerate((held[low], held[~low]))]
        if parent >= 0:
            children[parent][side] = node
    return Tree(directions, np.array(splits), np.array(depths, np.int64), np.array(children, np.int64).reshape(-1, 2))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers would be lost
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _met_before(leaves: list[np.ndarray], here: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows whether both are in a leaf before ``here``, too."""
    used, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    early = [x[x < here] for x in (leaves[r] for r in used)]
    owner, leaf = np.repeat(np.arange(len(used)), [len(x) for x in early]), np.concatenate([*early, np.zeros(0, np.int64)])
    _, column, times = np.unique(leaf, return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    met, width = np.zeros((len(used), len(used)), bool), 4096  # leaves multiplied at once
    for start in range(0, int(column.max()) + 1 if len(column) else 0, width):
        inside = (column >= start) & (column < start + width)
        held = np.zeros((len(used), min(width, int(column.max()) + 1 - start)), np.float32)
        held[owner[inside], column[inside] - start] = 1
        met |= held @ held.T > 0
    return met[places[: len(a)], places[len(a) :]]


def _compare(least: float):
    """Count each vector's links in a tile and connect what is linked.

    A pair that meets in several leaves counts in the first one only.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        unit = _unit(np.array(rows["vector"].tolist(), np.float64))
        ids, block, copies = (rows[c].to_numpy() for c in ("id", "block", "copies"))
        here = int(rows["leaf"].iloc[0])
        like = np.triu(unit @ unit.T >= least, 1)
        if rows["i"].iloc[0] != rows["j"].iloc[0]:
            like &= block[:, None] != block[None, :]
        a, b = np.nonzero(like)
        met = _met_before(rows["leaves"].tolist(), here, a, b)
        a, b = a[~met], b[~met]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        forest = Forest(len(ids))
        for i, j in zip(a.tolist(), b.tolist()):
            forest.link(i, j)
        tops = ids[[forest.top(i) for i in range(len(ids))]]
        out = pd.DataFrame({"id": ids, "links": links.astype("int64"), "top": tops})
        return out[out["links"] > 0]

    return run


def embedding_links(vectors: DataFrame, least: float, trees: int = TREES, seed: int = 11) -> DataFrame:
    """Link vectors of ``vectors(vec_id, embedding, label, ...)`` with equal
    labels and a cosine of ``least`` or more.

    Returns (vec_id, n_links, component_id, kept), one row per row:
    component_id is the smallest vec_id reachable over links. Null labels and
    vectors that are null, of length zero or not finite throughout link with
    nothing. Only vectors with equally many components are compared.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.when(usable, vector.cast("array<double>")).alias("vector"))
    lengths = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths.n if lengths else 0
    # Equal vectors are compared once and count as often as they occur.
    mark = F.struct("label", F.size("vector").alias("n"), F.xxhash64("vector").alias("x"), F.xxhash64(F.reverse("vector"), F.lit(1)).alias("y"))
    rows = rows.withColumn("mark", F.when(F.col("vector").isNotNull(), mark))
    distinct = stored(
        rows.where("mark is not null").groupBy("mark")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    )
    count = distinct.count()
    # The trees are fitted on vectors of the most frequent length and serve all.
    sample = distinct.where(F.col("mark.n") == length).orderBy(F.xxhash64("id", F.lit(seed))).limit(SAMPLE)
    sample = sample.select("vector").toPandas()["vector"]
    forest: list[Tree] = []
    firsts = [0]
    if count:
        unit = _unit(np.array(sample.tolist(), np.float64))
        random = np.random.default_rng(seed)
        for _ in range(trees):
            forest.append(grow_tree(unit, LEAF * len(unit) / count, random))
            firsts.append(firsts[-1] + len(forest[-1].splits) + 2)
    # Half the usual distance, along one direction, between vectors that just link.
    spill = 0.45 * np.sqrt(max(2 - 2 * least, 0.0) / max(length, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            row, leaf = [], []
            for size in np.unique(sizes):
                these = np.flatnonzero(sizes == size)
                unit = _unit(_matrix(vectors.take(pa.array(these))))
                for tree, first in zip(forest, firsts):
                    r, x = tree.leaves(unit, spill)
                    row.append(these[r]), leaf.append(x + first)
            row, leaf = np.concatenate(row), np.concatenate(leaf)
            order = np.lexsort((leaf, row))
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(sizes)))]).astype(np.int32)
            leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order], pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["id", "copies", "label", "vector", "leaves"])

    placed = distinct.select("id", "copies", F.struct("mark.label", "mark.n").cast("struct<label: string, n: int>").alias("label"), "vector").mapInArrow(
        place, "id long, copies long, label struct<label: string, n: int>, vector array<double>, leaves array<long>"
    )
    members = placed.withColumn("leaf", F.explode("leaves")).withColumn("group", F.struct("label", "leaf"))
    compared = stored(
        tiles(members, "group", "id", BLOCK)
        .select("tile", "tile.i", "tile.j", "id", "copies", "vector", "leaves", "leaf", "block")
        .groupBy("tile")
        .applyInPandas(_compare(least), "id long, links long, top long")
    )
    groups = components(compared.select(F.col("id").alias("a"), F.col("top").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    result = (
        distinct.select("mark", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
        .select(
            "mark",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    own = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "mark").join(result, "mark", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept")
    )
