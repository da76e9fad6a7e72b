"""Removing passages that an earlier document holds already.

A passage repeats if a string of ``LENGTH`` bytes also starts in a document with
a smaller id. Such strings are found by merging sorted suffixes:

1. Suffixes start at anchors, the places where a hash of the next bytes is
   smallest among its neighbours. Every string of ``LENGTH`` bytes has one, and
   equal strings have the same, so no match can be missed.
2. Anchors whose hash occurs once in the corpus can't match and are left out.
3. Each task sorts its remaining suffixes into runs and sends them front-coded:
   what a suffix shares with the one before it is sent as a number.
4. Runs are merged by a loser tree that knows how much each suffix shares with
   the last winner and compares only what follows.
5. Equal neighbours in the merged order, with what precedes their anchors, tell
   which strings repeat and which document has them first.

Whole copies of an earlier text are found by their digest and sort no suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, stored, text_of

LENGTH = 50
#: Bytes that an anchor's hash covers; an anchor is the smallest of REACH.
KEY = 20
REACH = LENGTH - KEY + 1
#: Bytes kept before an anchor, where a string that it stands for may start.
BEFORE = REACH - 1
#: Starts that are hashed at once, which fit a processor's cache.
STEP = 1 << 18
#: Bytes of text behind one run of anchors or suffixes.
RUN_BYTES = 1 << 24

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _sliding_hash(data: np.ndarray) -> np.ndarray:
    """Hashes of all ``KEY`` bytes in a row, by doubling."""
    known = {1: (data.astype(np.uint64) + np.uint64(1)) * _MIX}
    size = 1
    while size * 2 <= KEY:
        half = known[size]
        joined = half[:-size] * np.uint64(0xBF58476D1CE4E5B9) + (half[size:] ^ (half[size:] >> np.uint64(29)))
        joined *= _MIX
        size *= 2
        known[size] = joined
    out, done = known[size], size
    while done < KEY:
        part = max(s for s in known if s <= KEY - done)
        tail = known[part][done:]
        n = min(len(out), len(tail))
        out = out[:n] * np.uint64(0x94D049BB133111EB) + (tail[:n] ^ (tail[:n] >> np.uint64(31)))
        done += part
    return out ^ (out >> np.uint64(32))


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` values in a row."""
    span = 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (size - span)], values[size - span :]) if span < size else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of every anchor in ``data``, the smallest hash of each
    ``REACH`` in a row, the first one of equals."""
    places, hashes = [], []
    for start in range(0, max(0, len(data) - LENGTH + 1), STEP):
        part = data[start : start + STEP + LENGTH - 1]
        own = _sliding_hash(part)
        # 40 bits of hash, then the place
        rank = (own & ~np.uint64(0xFFFFFF)) | np.arange(len(own), dtype=np.uint64)
        least = _sliding(rank, REACH, np.minimum)
        chosen = least[np.concatenate([[True], least[1:] != least[:-1]])] & np.uint64(0xFFFFFF)
        chosen = chosen.astype(np.int64)
        places.append(chosen + start), hashes.append(own[chosen])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def _runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[list[tuple]]:
    """Rows, gathered to about RUN_BYTES of text."""
    held, size = [], 0
    for part in slices(batches, 256):
        for row in zip(*(part.column(c).to_pylist() for c in columns)):
            held.append(row)
            size += len(row[1])
            if size >= RUN_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _planes(values: np.ndarray) -> bytes:
    """All first bytes of ``values``, then all second ones and so on. High bytes
    are mostly zero, and side by side the shuffle compresses them away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(column: pd.Series, kind) -> np.ndarray:
    """The values behind a column of ``_planes``, one after the other."""
    width = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(b, np.uint8).reshape(width, -1).T.copy().view(kind).ravel() for b in column])


def _anchor_hashes(parts: int):
    """Send the anchors of each run to where their hashes are compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, ["doc_id", "text"]):
            found = [anchors(np.frombuffer(text.encode(), np.uint8)) for _, text in rows]
            count = [len(p) for p, _ in found]
            doc = np.repeat(np.array([d for d, _ in rows], np.int64), count)
            place = np.concatenate([p for p, _ in found])
            hashed = np.concatenate([h for _, h in found])
            part = ((hashed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            doc, place, hashed, part = doc[order], place[order], hashed[order], part[order]
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else [0]
            out = []
            for lo, hi in zip(edges[:-1], edges[1:]):
                ids = doc[lo:hi]
                first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
                out.append(
                    (
                        int(part[lo]),
                        _planes(ids[first]),
                        _planes(np.diff(first, append=hi - lo).astype(np.uint32)),
                        _planes(place[lo:hi].astype(np.uint32)),
                        hashed[lo:hi].astype(np.uint32).tobytes(),
                    )
                )
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] + [pa.binary()] * 4)],
                    ["part", "docs", "counts", "places", "hashes"],
                )

    return run


def _joined(column: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _shared_anchors(buckets: int):
    """Places of the anchors whose hash occurs more than once."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        doc, place = _more_than_once(rows)
        return _by_bucket(doc, place, buckets)

    return run


def _more_than_once(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    hashed = _joined(rows["hashes"], np.uint32)
    order = np.argsort(hashed, kind="stable")
    same = hashed[order][1:] == hashed[order][:-1]
    twice = np.zeros(len(hashed), bool)
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    doc = np.repeat(_from_planes(rows["docs"], np.int64), _from_planes(rows["counts"], np.uint32))[twice]
    place = _from_planes(rows["places"], np.uint32)[twice]
    return doc, place


def _by_bucket(doc: np.ndarray, values: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row per bucket of documents, so that rows don't grow with matches."""
    mixed = doc.astype(np.uint64) * _MIX
    bucket = ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, doc, values = bucket[order], doc[order], values[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(first[1:], len(doc))
    return pd.DataFrame(
        {
            "bucket": bucket[first],
            "docs": pd.Series([doc[a:b].tobytes() for a, b in zip(first, ends)], dtype=object),
            "values": pd.Series([values[a:b].tobytes() for a, b in zip(first, ends)], dtype=object),
        }
    )


_BUCKETS = "bucket long, docs binary, values binary"


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per document from the rows of a bucket."""
    doc = _joined(rows["docs"], np.int64)
    values = _joined(rows["values"], np.uint8).reshape(len(doc), -1)
    order = np.argsort(doc, kind="stable")
    doc, values = doc[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    blobs = [values[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(doc)))]
    return pd.DataFrame({"doc_id": doc[first], "found": pd.Series(blobs, dtype=object)})


def shared_before(suffixes: np.ndarray) -> np.ndarray:
    """How many bytes each row of a sorted matrix shares with the one above."""
    out = np.zeros(len(suffixes), np.uint8)
    if len(suffixes) > 1:
        differ = suffixes[1:] != suffixes[:-1]
        out[1:] = np.where(differ.any(1), differ.argmax(1), suffixes.shape[1])
    return out


def front_code(suffixes: np.ndarray, shared: np.ndarray) -> bytes:
    """The bytes of each row after those that it shares with the one above."""
    return suffixes[np.arange(suffixes.shape[1]) >= shared[:, None]].tobytes()


def front_decode(coded: bytes, shared: np.ndarray) -> np.ndarray:
    """The matrix behind ``front_code``."""
    own = np.arange(LENGTH) >= shared[:, None]
    out = np.zeros((len(shared), LENGTH), np.uint8)
    out[own] = np.frombuffer(coded, np.uint8)
    last = np.maximum.accumulate(np.where(own, np.arange(len(shared))[:, None], 0), axis=0)
    return np.take_along_axis(out, last, axis=0)


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of (suffixes, bytes shared with the one before).

    Returns the merged order, as positions in the concatenated runs, and what
    each suffix shares with the one before it there. ``known`` holds for each
    run's head how much it shares with the last winner: the larger value wins
    unseen, and only equal ones are compared, from there on.
    """
    k, total = len(runs), sum(len(s) for s, _ in runs)
    order, shared = np.zeros(total, np.int64), np.zeros(total, np.uint8)
    if not total:
        return order, shared
    end = b"\xff" * (LENGTH + 1)  # after every text, as UTF-8 has no such byte
    texts = [[*s, end] for s, _ in runs]
    steps = [[*n, 0] for _, n in runs]
    firsts = np.concatenate([[0], np.cumsum([len(s) for s, _ in runs])]).tolist()
    at, known = [0] * k, [0] * k
    heads = [t[0] for t in texts]
    losers = [-1] * k

    def play(run: int, node: int, filling: bool) -> int:
        while node:
            other = losers[node]
            if other < 0 and filling:
                losers[node] = run
                return -1
            mine, its = known[run], known[other]
            if mine == its:
                a, b, n = heads[run], heads[other], mine
                stop = min(len(a), len(b))
                while n < stop and a[n] == b[n]:
                    n += 1
                if n < stop and a[n] > b[n] or n == stop and len(a) > len(b):
                    known[run] = n
                    losers[node], run = run, other
                else:
                    known[other] = n
            elif mine < its:
                losers[node], run = run, other
            node >>= 1
        return run

    winner = -1
    for run in range(k):
        winner = play(run, (run + k) >> 1, True)
    for i in range(total):
        place = at[winner]
        order[i], shared[i] = firsts[winner] + place, known[winner]
        at[winner] = place = place + 1
        heads[winner], known[winner] = texts[winner][place], steps[winner][place]
        winner = play(winner, (winner + k) >> 1, False)
    return order, shared


def repeats(
    doc: np.ndarray, before: np.ndarray, left: np.ndarray, right: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings around sorted suffixes start in an earlier document too.

    ``before`` holds the bytes before each anchor, the nearest first; ``left``
    and ``right`` say how many bytes the document has on either side. For each
    suffix: the first and the last string that repeats, as bytes between its
    start and the anchor (or -1), and whether none is left that doesn't.
    """
    far, near = np.full(len(doc), -1, np.int16), np.full(len(doc), -1, np.int16)
    whole = np.ones(len(doc), bool)
    context = np.zeros(len(doc), np.uint64)
    for back in range(BEFORE + 1):
        if back:
            context = (context ^ before[:, back - 1]) * _MIX
            context ^= context >> np.uint64(29)
        inside = (left >= back) & (right >= LENGTH - back)
        group = np.cumsum(shared < LENGTH - back)
        rows = np.flatnonzero(inside)
        if not len(rows):
            continue
        key = (context[rows] + group[rows].astype(np.uint64)) * _MIX
        key ^= key >> np.uint64(32)
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        least = np.repeat(np.minimum.reduceat(doc[rows[order]], first), np.diff(first, append=len(key)))
        again = np.zeros(len(doc), bool)
        again[rows[order]] = doc[rows[order]] > least
        far[again] = back
        near[again & (near < 0)] = back
        whole &= again | ~inside
    return far, near, whole


def _spans(doc: np.ndarray, place: np.ndarray, far: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeated bytes as (start, end) pairs in order of documents. All strings
    around an anchor hold it, so together they are one span."""
    found = far >= 0
    doc, place = doc[found], place[found].astype(np.int64)
    pairs = np.stack([place - far[found], place - near[found] + LENGTH], 1)
    order = np.lexsort((pairs[:, 0], doc))
    return doc[order], pairs[order]


_PIECES = (("doc", "<i8", 1), ("place", "<u4", 1), ("left", "u1", 1), ("right", "u1", 1), ("shared", "u1", 1), ("before", "u1", BEFORE))


def _pack(columns: dict[str, np.ndarray], coded: bytes) -> bytes:
    return pa.compress(b"".join(columns[n].astype(t).tobytes() for n, t, _ in _PIECES) + coded, "zstd", asbytes=True)


def _unpack(blob: bytes, rows: int, size: int) -> dict[str, np.ndarray]:
    data, at, out = pa.decompress(blob, size, "zstd", asbytes=True), 0, {}
    for name, kind, width in _PIECES:
        end = at + rows * width * np.dtype(kind).itemsize
        out[name] = np.frombuffer(data[at:end], kind)
        at = end
    out["before"] = out["before"].reshape(rows, BEFORE)
    out["suffixes"] = front_decode(data[at:], out["shared"])
    return out


def _suffix_runs(parts: int):
    """Sort the suffixes at shared anchors, settle what repeats within the run,
    and send on what other runs must know or tell."""
    around = np.arange(-BEFORE, LENGTH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = (b.filter(b.column("found").is_valid()) for b in batches)
        for rows in _runs(wanted, ["doc_id", "text", "found"]):
            doc, place, left, right, bytes_ = [], [], [], [], []
            for doc_id, text, found in rows:
                data = np.frombuffer(text.encode(), np.uint8)
                at = np.unique(np.frombuffer(found, np.uint32)).astype(np.int64)
                at = at[at + KEY <= len(data)]
                padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                bytes_.append(padded[at[:, None] + around + BEFORE])
                doc.append(np.full(len(at), doc_id, np.int64)), place.append(at)
                left.append(np.minimum(at, BEFORE)), right.append(np.minimum(len(data) - at, LENGTH))
            near = np.concatenate(bytes_)
            if not len(near):
                continue
            suffixes = np.ascontiguousarray(near[:, BEFORE:])
            order = np.argsort(suffixes.view(f"S{LENGTH}").ravel(), kind="stable")
            suffixes = suffixes[order]
            held = {n: np.concatenate(x)[order] for n, x in (("doc", doc), ("place", place), ("left", left), ("right", right))}
            held["before"] = near[order, BEFORE - 1 :: -1]
            far, close, settled = repeats(held["doc"], held["before"], held["left"], held["right"], shared_before(suffixes))
            ids, pairs = _spans(held["doc"], held["place"], far, close)
            out = [(int(order[0]) % parts, -1, len(ids), ids.tobytes() + pairs.astype("<i8").tobytes())] if len(ids) else []
            open_ = np.flatnonzero(~settled)
            key = np.zeros(len(open_), np.uint64)
            for i in range(KEY):
                key = (key ^ suffixes[open_, i]) * _MIX
                key ^= key >> np.uint64(32)
            part = (key % np.uint64(parts)).astype(np.int64)
            by_part = np.argsort(part, kind="stable")
            open_, part = open_[by_part], part[by_part]
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            for lo, hi in zip(edges[:-1], edges[1:]):
                take = open_[lo:hi]
                own = {n: x[take] for n, x in held.items()}
                own["shared"] = shared_before(suffixes[take])
                coded = front_code(suffixes[take], own["shared"])
                size = sum(w * np.dtype(t).itemsize for _, t, w in _PIECES) * len(take) + len(coded)
                out.append((int(part[lo]), len(take), size, _pack(own, coded)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()])],
                    ["part", "rows", "size", "run"],
                )

    return run


def _merge_part(buckets: int):
    """Merge the runs of one part and return the spans that repeat."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        doc, pairs = _merged_spans(rows)
        return _by_bucket(doc, pairs.astype("<i8"), buckets)

    return run


def _merged_spans(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    doc, pairs = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
    runs = []
    for n, size, blob in zip(rows["rows"], rows["size"], rows["run"]):
        if n < 0:  # settled within a run
            doc.append(np.frombuffer(blob[: 8 * size], np.int64))
            pairs.append(np.frombuffer(blob[8 * size :], np.int64).reshape(-1, 2))
        else:
            runs.append(_unpack(blob, n, size))
    if runs:
        texts = [[row.tobytes() for row in r["suffixes"]] for r in runs]
        order, shared = merge_runs([(t, r["shared"].tolist()) for t, r in zip(texts, runs)])
        held = {n: np.concatenate([r[n] for r in runs])[order] for n in ("doc", "place", "left", "right", "before")}
        far, close, _ = repeats(held["doc"], held["before"], held["left"], held["right"], shared)
        ids, found = _spans(held["doc"], held["place"], far, close)
        doc.append(ids), pairs.append(found)
    return np.concatenate(doc), np.concatenate(pairs)


def union(pairs: np.ndarray) -> np.ndarray:
    """Overlapping and touching (start, end) pairs as one, in order."""
    if not len(pairs):
        return pairs
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(pairs[:, 1])
    first = np.flatnonzero(np.concatenate([[True], pairs[1:, 0] > reach[:-1]]))
    return np.stack([pairs[first, 0], reach[np.append(first[1:], len(pairs)) - 1]], 1)


def _cut(as_text: bool):
    """Cut the spans found out of each text."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 256):
            kept, spans = [], []
            for text, found in zip(part.column("text").to_pylist(), part.column("found").to_pylist()):
                data = text.encode()
                cut = union(np.frombuffer(found or b"", np.int64).reshape(-1, 2))
                cut = np.minimum(cut, len(data)).tolist()
                edges = [0, *(x for pair in cut for x in pair), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                spans.append([{"start": a, "end": b} for a, b in cut])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(spans, spans_type)],
                ["doc_id", "kept", "removed"],
            )

    return run


def _copies(texts: DataFrame) -> DataFrame:
    """Ids of texts that equal one with a smaller id and are long enough to
    repeat at all."""
    long = texts.where(F.octet_length("text") >= LENGTH).select("doc_id", F.sha2("text", 256).alias("digest"))
    first = stored(long.groupBy("digest").agg(F.min("doc_id").alias("first")))
    return stored(long.join(first, "digest").where(F.col("doc_id") > F.col("first")).select("doc_id").distinct())


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Remove from every whole text of ``docs(doc_id, text, ...)`` each byte of a
    50-byte string that also starts in a document with a smaller doc_id.

    Returns (doc_id, kept, removed), one row per row: the UTF-8 bytes left and
    the removed spans, in bytes. Strings are judged on the texts as given and
    do not reach from one document into another. Null texts are empty; a null
    doc_id keeps its text and takes nothing from others. Rows that repeat a
    doc_id should repeat its text; what one of them loses, all of them lose.

    With ``as_text``, ``kept`` is a string, without what is left of characters
    cut in two. Decoding it in a step of its own would take a second Python
    worker for each task.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    texts = docs.select("doc_id", text_of())
    by_document = lambda df: df.groupBy("bucket").applyInPandas(_by_document, "doc_id long, found binary")
    copies = _copies(texts)
    shared = (
        texts.where("doc_id is not null")
        .mapInArrow(_anchor_hashes(parts), "part long, docs binary, counts binary, places binary, hashes binary")
        .groupBy("part")
        .applyInPandas(_shared_anchors(parts), _BUCKETS)
    )
    spans = (
        # A left join, as below, so that the texts are shuffled once for both.
        texts.join(by_document(shared).join(copies, "doc_id", "left_anti"), "doc_id", "left")
        .mapInArrow(_suffix_runs(parts), "part long, rows long, size long, run binary")
        .groupBy("part")
        .applyInPandas(_merge_part(parts), _BUCKETS)
    )
    whole = np.array([0, 1 << 40], np.int64).tobytes()
    removed = by_document(spans).unionAll(copies.select("doc_id", F.lit(whole).alias("found")))
    return texts.join(removed, "doc_id", "left").mapInArrow(
        _cut(as_text),
        f"doc_id long, kept {'string' if as_text else 'binary'}, removed array<struct<start: long, end: long>>",
    )
