"""Ranked search for words: the best documents for each of a set of texts.

Documents are indexed in shards. For each word that is searched for, a shard
holds the documents with it in blocks of neighbouring documents, packed to
small integers, and beside each block its highest count and shortest document,
which bound any score in it. A search (Block-Max MaxScore) begins with the
blocks of the highest bounds. Once it has enough results, the words whose
bounds together can't reach the worst of them are no longer essential: only
documents with an essential word are candidates, and a candidate is dropped as
soon as the bounds of its own block show that it can't get in, before that
block is unpacked. The best of all shards are then merged.

Scores are integers, so they don't depend on the order of addition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import slices, stored, text_of

#: Documents and postings after which a shard is closed.
SHARD_DOCS = 1 << 16
SHARD_POSTINGS = 8_000_000
#: Neighbouring documents that share a bound.
BLOCK_DOCS = 256
#: Blocks that a search looks at before the first bound is known.
FIRST_BLOCKS = 4
#: Texts and their bytes that are searched for in one pass over the documents.
QUERIES = 4096
QUERY_BYTES = 1 << 23
#: The row of a shard that holds its documents instead of a word's postings.
DOCS = -1

# Words are runs of ASCII letters and digits and of all characters beyond
# ASCII, so bytes can be mapped one by one; only A-Z are lower-cased.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in (bytes([b]).lower()[0] for b in range(256))
)
_INDEX = "shard long, term int, n_docs long, n_terms long, block binary, size binary, max_tf binary, shortest binary, doc binary, tf binary"


def words(text: str | None) -> list[bytes]:
    """The words of a text, in order and as UTF-8; none for null."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _packed(counts: np.ndarray) -> bytes:
    """Counts as bytes, or as 32-bit integers where one needs more."""
    return counts.astype("u1" if counts.max(initial=0) < 256 else "<u4").tobytes()


class _Shard:
    """Collects the postings of one shard and writes them word by word."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.docs = self.size = 0

    def add(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, docs: np.ndarray, tf: np.ndarray) -> None:
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.postings.append((terms, docs + self.docs, tf))
        self.docs += len(ids)
        self.size += len(terms)

    def rows(self, shard: int) -> Iterator[tuple]:
        lengths = np.concatenate(self.lengths)
        yield (shard, DOCS, int((lengths > 0).sum()), int(lengths.sum()), None, None, None, None,
               np.concatenate(self.ids).astype("<i8").tobytes(), lengths.astype("<i8").tobytes())
        terms, docs, tf = (np.concatenate(x) for x in zip(*self.postings))
        order = np.argsort(terms, kind="stable")  # documents stay in order
        terms, docs, tf = terms[order], docs[order], tf[order]
        starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, int)
        for lo, hi in zip(starts.tolist(), [*starts[1:].tolist(), len(terms)]):
            own, counts = docs[lo:hi], tf[lo:hi]
            block = own // BLOCK_DOCS
            first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            yield (
                shard, int(terms[lo]), hi - lo, int(counts.sum()),
                block[first].astype("<u2").tobytes(),
                np.diff(np.r_[first, hi - lo]).astype("<u2").tobytes(),
                np.maximum.reduceat(counts, first).astype("<i8").tobytes(),
                np.minimum.reduceat(lengths[own], first).astype("<i8").tobytes(),
                (own % BLOCK_DOCS).astype("u1").tobytes(),
                _packed(counts),
            )


def index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Shards of postings of the ``vocabulary``'s words in all whole texts."""
    schema = pa.schema(
        [("shard", pa.int64()), ("term", pa.int32()), ("n_docs", pa.int64()), ("n_terms", pa.int64())]
        + [(c, pa.binary()) for c in ("block", "size", "max_tf", "shortest", "doc", "tf")]
    )

    def written(shard: _Shard, number: int) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in shard.rows((TaskContext.get().partitionId() << 32) + number):
            rows.append(row)
            if len(rows) == 256:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = _Shard(), 0
        for part in slices(batches, BLOCK_DOCS):
            held = [words(t) for t in part.column("text").to_pylist()]
            lengths = np.array([len(w) for w in held], np.int64)
            # (document, word) as one number, so that one sort counts them all
            found = np.concatenate([np.fromiter(map(vocabulary.get, w, repeat(-1)), np.int64, len(w)) for w in held])
            doc = np.repeat(np.arange(len(held)), lengths)[found >= 0]
            pairs, tf = np.unique(doc * len(vocabulary) + found[found >= 0], return_counts=True)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            shard.add(ids, lengths, pairs % max(len(vocabulary), 1), pairs // max(len(vocabulary), 1), tf)
            if shard.docs + BLOCK_DOCS > SHARD_DOCS or shard.size > SHARD_POSTINGS:
                yield from written(shard, number)
                shard, number = _Shard(), number + 1
        if shard.docs:
            yield from written(shard, number)

    named = docs.where(F.col("doc_id").isNotNull())
    return named.select(F.col("doc_id").cast("long"), text_of()).mapInArrow(run, _INDEX)


@dataclass
class Statistics:
    """What scores take from the whole corpus."""

    docs: int  # with at least one word
    terms: int  # of all documents, repeats included
    weights: dict[int, int]

    @classmethod
    def of(cls, postings: DataFrame) -> Statistics:
        """One row per word searched for comes to the driver."""
        rows = postings.groupBy("term").agg(F.sum("n_docs").alias("d"), F.sum("n_terms").alias("t")).collect()
        total = next((r for r in rows if r.term == DOCS), None)
        n = total.d if total else 0
        weights = {r.term: math.floor(1000 * math.log((2 * n + 2) / (2 * r.d + 1))) for r in rows if r.term != DOCS}
        return cls(n, total.t if total else 0, {t: w for t, w in weights.items() if w > 0})

    def part(self, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """A count's part of the score: it levels off, the later the longer the text."""
        m = 10 + (90 * length * self.docs) // self.terms
        return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


class _Postings:
    """One word in one shard; blocks are unpacked only when asked for."""

    def __init__(self, row: dict, stats: Statistics):
        self.weight = stats.weights[row["term"]]
        self.blocks = np.frombuffer(row["block"], "<u2").astype(np.int64)
        self.sizes = np.frombuffer(row["size"], "<u2").astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        most, shortest = (np.frombuffer(row[c], "<i8") for c in ("max_tf", "shortest"))
        self.bounds = self.weight * stats.part(most, shortest)
        self.doc, self.tf, self.n = row["doc"], row["tf"], row["n_docs"]

    def unpack(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and counts in the blocks that ``wanted`` marks."""
        take = np.flatnonzero(wanted[self.blocks])
        sizes = self.sizes[take]
        at = np.repeat(self.starts[take] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        wide = "u1" if len(self.tf) == self.n else "<u4"
        doc = np.frombuffer(self.doc, "u1")[at] + np.repeat(self.blocks[take] * BLOCK_DOCS, sizes)
        return doc, np.frombuffer(self.tf, wide)[at].astype(np.int64)


def search_shard(
    ids: np.ndarray, lengths: np.ndarray, lists: list[_Postings], stats: Statistics, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the ``k`` best documents of a shard, for one text's words."""
    n_blocks = -(-len(ids) // BLOCK_DOCS)
    bounds = np.zeros((len(lists), n_blocks), np.int64)
    for row, own in zip(bounds, lists):
        row[own.blocks] = own.bounds
    reach = bounds.sum(0)
    order = np.argsort(-reach, kind="stable")
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, at, step = 1, 0, FIRST_BLOCKS
    while at < n_blocks and reach[order[at]] >= least:
        chunk = order[at : at + step]
        chunk = chunk[reach[chunk] >= least]
        at, step = at + step, step * 4
        live = np.zeros(n_blocks, bool)
        live[chunk] = True
        score = np.zeros(n_blocks * BLOCK_DOCS, np.int64)

        def add(own: _Postings, blocks: np.ndarray) -> None:
            doc, tf = own.unpack(blocks)
            score[doc] += own.weight * stats.part(tf, lengths[doc])

        top = bounds[:, chunk].max(1)
        rising = np.argsort(top, kind="stable")
        # Together the first of these stay below the worst result so far.
        spare = int(np.searchsorted(np.cumsum(top[rising]), least))
        for t in rising[spare:]:
            add(lists[t], live)
        found = np.flatnonzero(score)
        rest = bounds[rising[:spare]].sum(0)
        for t in rising[:spare][::-1]:
            found = found[score[found] + rest[found // BLOCK_DOCS] >= least]
            needed = np.zeros(n_blocks, bool)
            needed[found // BLOCK_DOCS] = True
            add(lists[t], needed)
            rest = rest - bounds[t]
        found = found[score[found] >= least]
        best_ids, best = np.r_[best_ids, ids[found]], np.r_[best, score[found]]
        keep = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[keep], best[keep]
        if len(best) == k:
            least = int(best[-1])
    return best_ids, best


def _search_block(docs: DataFrame, items: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    wanted = [(item, [vocabulary.setdefault(w, len(vocabulary)) for w in dict.fromkeys(words(text))]) for item, text in items]
    postings = stored(index(docs, vocabulary))
    stats = Statistics.of(postings)
    result = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(shard: pa.Table) -> pa.Table:
        lists, ids, lengths = {}, None, None
        for batch in shard.to_batches():
            for row in batch.to_pylist():
                if row["term"] == DOCS:
                    ids, lengths = np.frombuffer(row["doc"], "<i8"), np.frombuffer(row["tf"], "<i8")
                elif row["term"] in stats.weights:
                    lists[row["term"]] = _Postings(row, stats)
        out = []
        for query, (_, terms) in enumerate(wanted):
            own = [lists[t] for t in terms if t in lists]
            if own:
                found, score = search_shard(ids, lengths, own, stats, k)
                out.append((np.full(len(found), query, np.int32), found, score))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, result.types)], schema=result)

    found = postings.groupBy("shard").applyInArrow(run, "query int, doc_id long, score long")
    # Spark keeps each task's best before it brings those of a text together.
    ranks = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame([(q, item) for q, (item, _) in enumerate(wanted)], "query int, item_id long")
    best = found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs(doc_id, text)`` for each text of
    ``queries(item_id, text)``: item_id, rank (from 1), doc_id and score.

    Equal scores are ranked by doc_id. Null and empty texts hold no words: as a
    document they are never found, as a query they find nothing. Documents that
    occur twice are found twice, rows of ``queries`` that occur twice are asked
    once. Documents without an id are left out. Either table may be empty, and
    other columns are ignored.

    The queries pass through the driver ``QUERIES`` at a time; each such block
    takes a pass over the documents.
    """
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().orderBy("item_id", "text")
    out, block, size = None, [], 0

    def answered(so_far: DataFrame | None) -> DataFrame:
        own = _search_block(docs, block, k)
        return own if so_far is None else so_far.unionByName(own)

    for row in asked.toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if len(block) == QUERIES or size > QUERY_BYTES:
            out, block, size = answered(out), [], 0
    return answered(out) if block or out is None else out
