"""Connected components and all-against-all comparison, spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph ``links(a, b)``.

    Returns (id, component) for every id that occurs, component being the
    smallest id that can be reached. Each round hangs every node on its
    smallest neighbour, follows the chains to their ends by doubling, and goes
    on with the links between what is left; rounds grow with the logarithm of
    the graph. Links of null or of a node to itself are ignored.
    """
    both = lambda df: df.unionAll(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(links.select("a", "b").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    while not links.isEmpty():
        parents = both(links).groupBy("a").agg(F.min("b").alias("b"))
        parents = stored(parents.select(F.col("a").alias("id"), F.least("a", "b").alias("up"), F.lit(True).alias("moved")))
        while not parents.where("moved").isEmpty():
            above = parents.select(F.col("id").alias("up"), F.col("up").alias("top"))
            parents = stored(parents.join(above, "up").select("id", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")))
        parents = parents.select("id", "up")
        if found is None:
            found = parents
        else:
            hung = parents.select(F.col("id").alias("component"), "up")
            found = stored(found.join(hung, "component", "left").select("id", F.coalesce("up", "component").alias("up")))
        found = found.withColumnRenamed("up", "component")
        a, b = (parents.select(F.col("id").alias(c), F.col("up").alias(f"{c}_up")) for c in ("a", "b"))
        links = stored(
            links.join(a, "a").join(b, "b").where("a_up <> b_up")
            .select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b")).distinct()
        )
    return found if found is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def tiles(members: DataFrame, key: str, unique: str, size: int) -> DataFrame:
    """Lay out all-against-all comparisons within groups as bounded tiles.

    ``members`` has a group ``key`` and an id ``unique`` within it. A group is
    cut into blocks of about ``size`` members, and every two blocks (and every
    block with itself) meet in one tile, so each pair of a group meets in
    exactly one. Returns the members' rows with ``tile`` (struct of key and
    the two blocks) and ``block``; groups of one member are left out.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / size)
    block = F.pmod(F.xxhash64(unique, F.lit(7)), blocks)
    pair = lambda other: F.struct(F.col(key).alias("key"), F.least("block", other).alias("i"), F.greatest("block", other).alias("j"))
    return (
        members.join(sizes, key)
        .withColumn("block", block)
        .withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), pair)))
        .drop("_rows")
    )


class Forest:
    """Union-find over positions, with what has been linked so far."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def top(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def link(self, i: int, j: int) -> bool:
        """Join two sets; whether they were apart."""
        i, j = self.top(i), self.top(j)
        self.up[max(i, j)] = min(i, j)
        return i != j
