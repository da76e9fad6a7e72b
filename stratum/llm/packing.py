"""Packing documents into training sequences with a fixed mixture of sources.

Sources are queues served by deficit round robin. In each round a source may
send its share of one window; what it could not send stays with it as a
deficit. The round in which a token leaves its queue therefore depends only
on its place in the queue and on the source's share, so no scheduler has to
walk the queues: places are prefix sums, and deficits carry over windows and
partitions by themselves. The pieces, ordered by round, are laid end to end
and cut at the window, which leaves padding in the last sequence only.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import slices, stored, text_of

WINDOW = 4096
#: A source whose share of a window is smaller saves it up for several rounds.
LEAST_PIECE = 64
#: Blocks that prefix sums are split into.
BLOCKS = 1024
#: Words whose ids a worker keeps.
KNOWN_WORDS = 600_000
#: Punctuation that is a token of its own after letters; an apostrophe may not be.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
MARK_RUN = re.compile(r"[,.] (?<=[^\w\s]..|_..)")


class LetterIds:
    """Ids of many words of lower-case letters at once.

    The same merges as in the tokenizer's file, but for words joined by ``END``,
    which stands for the end of a word in the vocabulary. As each entry of a
    trained vocabulary comes about in one way only, the order of its merges is all
    that is needed.
    """

    END = "\x01"

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        suffix, end = model["end_of_word_suffix"], self.END.encode()
        # Vocabularies write bytes as letters: printable ones as themselves, the others from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}

        def as_bytes(piece: str) -> bytes:
            whole = piece.removesuffix(suffix)
            return bytes(letters[c] for c in whole) + (end if whole != piece else b"")

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pieces = [*letters, *(c + suffix for c in letters), *("".join(m) for m in merges)]
        ranks = {as_bytes(p): i for i, p in enumerate(pieces)}
        self._encoding = tiktoken.Encoding("words", pat_str=f"[^{self.END}]+{self.END}", mergeable_ranks=ranks, special_tokens={})
        self._ids = np.array([model["vocab"][p] for p in pieces], "<u2")
        self._ends = np.array([p.endswith(suffix) for p in pieces])

    def encode(self, words: list[str]) -> Iterator[bytes]:
        """Each word's ids, as little-endian 16-bit integers."""
        if not words:
            return iter(())
        found = np.array(self._encoding.encode_ordinary(self.END.join(words) + self.END), np.int64)
        ends = (2 * np.flatnonzero(self._ends[found]) + 2).tolist()
        return map(self._ids[found].tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends))


class WordIds:
    """Ids of texts for a vocabulary that never merges across white space.

    Words come back often, so each worker keeps the ids of those it has met.
    When it holds too many, those not met lately go. Letters and punctuation are
    never joined, so they are kept apart, which leaves fewer words to meet; most
    are lower-case letters only and need no further steps before encoding.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._any = Tokenizer.from_file(path)
        self._any.encode_special_tokens = True
        self._letters = LetterIds(path)
        self._end = np.array([end_id], "<u2").tobytes()
        if self._any.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this vocabulary need more than 16 bits")
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _learn_all(self, new: set[str]) -> None:
        known = self._known
        whole = set(filter(str.isalpha, new))
        mixed = new.difference(whole)
        marked = [(w, core, w[len(core) :]) for w in mixed if "İ" not in w and (core := w.rstrip(MARKS)).isalpha()]
        whole |= mixed.difference([w for w, _, _ in marked])
        whole.update([part for _, *parts in marked for part in parts if part not in known])
        plain = list(filter(str.islower, filter(str.isalpha, whole)))
        if not is_normalized("NFC", " ".join(plain)):
            plain = [w for w in plain if is_normalized("NFC", w)]
        known.update(zip(plain, self._letters.encode(plain), strict=True))
        others = list(whole.difference(plain))
        for word, found in zip(others, self._any.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = array("H", found.ids).tobytes()
        for word, core, marks in marked:
            known[word] = known[core] + known[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids and the end id, as little-endian 16-bit integers."""
        if len(self._known) > KNOWN_WORDS // 2:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        split = [_split(t) for t in texts]
        missing = set().union(*split).difference(known)
        # One look-up for each missing word; ``intersection`` would go through all of ``older``.
        back = {w: older[w] for w in missing if w in older}
        known.update(back)
        self._learn_all(missing.difference(back))
        return [b"".join(map(known.__getitem__, words)) + self._end for words in split]


def _split(text: str) -> list[str]:
    """Words of a text, in lower case and apart from commas and full stops, as
    long as this is sure to leave their ids as they are."""
    text = text.replace("\n", " ")
    # A mark before a comma may form one token with it; the tokenizer lower-cases
    # these two letters in its own way.
    if "Σ" not in text and "İ" not in text and MARK_RUN.search(text) is None and is_normalized("NFC", text):
        text = text.lower().replace(", ", " , ").replace(". ", " . ")
    return text.split(" ")


@lru_cache(maxsize=2)
def _word_ids(path: str, end_id: int) -> WordIds:
    return WordIds(path, end_id)


def tokenize_words(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Ids of every whole text: (doc_id, source, n_tokens, ids), each document
    closed by ``end_id``. Null text is empty, null source is a queue of its own.

    The tokenizer file must exist on every worker, hold a vocabulary whose
    pieces never span white space, and have ids below 65,536.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path, end_id)
        for part in slices(batches):
            ids = words.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("source"),
                    pa.array([len(x) // 2 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "source", "n_tokens", "ids"],
            )

    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    return docs.select("doc_id", source, text_of()).mapInArrow(
        run, "doc_id long, source string, n_tokens long, ids binary"
    )


def _queue_places(sizes: DataFrame) -> DataFrame:
    """Add ``place``, the tokens before a document in its source's queue, and
    ``source_tokens``. A queue is in order of a hash, so its documents mix."""
    sizes = sizes.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(BLOCKS)))
    queue = Window.partitionBy("source")
    blocks = sizes.groupBy("source", "block").agg(F.sum("n_tokens").alias("in_block"))
    blocks = blocks.select(
        "source",
        "block",
        (F.sum("in_block").over(queue.orderBy("block")) - F.col("in_block")).alias("before"),
        F.sum("in_block").over(queue).alias("source_tokens"),
    )
    inside = Window.partitionBy("source", "block").orderBy("row")
    return (
        sizes.withColumn("place", F.sum("n_tokens").over(inside) - F.col("n_tokens"))
        .join(blocks, ["source", "block"])
        .withColumn("place", F.col("place") + F.col("before"))
        .drop("block", "before")
    )


def schedule(sizes: DataFrame, window: int = WINDOW, weights: dict[str, float] | None = None) -> DataFrame:
    """Where each token goes, from ``sizes(row, source, n_tokens)``.

    Returns pieces (row, start, length, sequence_id, offset). ``weights`` are
    the target shares of the sources (those left out share nothing beyond
    the least piece per round); without it every source gets its share of all
    tokens, so that all queues run dry together.
    """
    total = sizes.agg(F.sum("n_tokens")).first()[0] or 0
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        share = F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0)) / sum(weights.values())
    else:
        share = F.col("source_tokens") / F.lit(float(max(total, 1)))
    quantum = F.greatest(share * window, F.lit(1e-6 if not weights else 1.0))
    queued = (
        _queue_places(sizes)
        .withColumn("quantum", quantum)
        .withColumn("every", F.greatest(F.ceil(F.lit(LEAST_PIECE) / F.col("quantum")), F.lit(1)))
        .withColumn("turn_size", F.col("quantum") * F.col("every"))
    )
    end = F.col("place") + F.col("n_tokens")
    first = F.greatest(F.floor(F.col("place") / F.col("turn_size")) - 1, F.lit(0))
    last = F.floor(end / F.col("turn_size")) + 1
    sent = lambda turn: F.floor(turn * F.col("turn_size"))
    pieces = (
        queued.withColumn("turn", F.explode(F.sequence(first, last)))
        .withColumn("from", F.greatest(F.col("place"), sent(F.col("turn"))))
        .withColumn("to", F.least(end, sent(F.col("turn") + 1)))
        .where(F.col("from") < F.col("to"))
        # sources that save up take turns in different rounds
        .withColumn("round", F.col("turn") * F.col("every") + F.pmod(F.xxhash64("source"), F.col("every")))
        .select("row", "source", "round", F.col("from").alias("place"),
                (F.col("from") - F.col("place")).alias("start"), (F.col("to") - F.col("from")).alias("length"))
    )
    per_block = max(1, math.ceil(total / window / BLOCKS))
    pieces = pieces.withColumn("block", F.floor(F.col("round") / per_block))
    totals = pieces.groupBy("block").agg(F.sum("length").alias("in_block"))
    totals = totals.select(
        "block", (F.sum("in_block").over(Window.orderBy("block")) - F.col("in_block")).alias("before")
    )
    inside = Window.partitionBy("block").orderBy("round", "source", "place")
    at = F.col("at")
    laid = (
        pieces.withColumn("at", F.sum("length").over(inside) - F.col("length"))
        .join(totals, "block")
        .withColumn("at", at + F.col("before"))
    )
    sequence = F.col("sequence_id")
    left = F.greatest(at, sequence * window)
    right = F.least(at + F.col("length"), (sequence + 1) * window)
    return laid.withColumn(
        "sequence_id", F.explode(F.sequence(F.floor(at / window), F.floor((at + F.col("length") - 1) / window)))
    ).select(
        "row",
        (F.col("start") + left - at).alias("start"),
        (right - left).alias("length"),
        "sequence_id",
        (left - sequence * window).alias("offset"),
    )


def pack(tokens: DataFrame, window: int = WINDOW, weights: dict[str, float] | None = None) -> DataFrame:
    """Pack ``tokens(doc_id, source, n_tokens, ids)``, as ``tokenize_words``
    returns them, into sequences of at most ``window`` ids.

    Returns one row per piece: doc_id, start, length, doc_tokens, sequence_id,
    offset and ids (little-endian unsigned 32-bit). Every id is in one piece;
    rows that repeat a document are packed as often as they occur. Documents
    without ids have no piece; an empty table gives no rows.
    """
    tokens = stored(tokens.withColumn("row", F.monotonically_increasing_id()))
    pieces = schedule(tokens.select("row", "source", "n_tokens"), window, weights)
    fields = ["start", "length", "sequence_id", "offset"]
    by_row = pieces.groupBy("row").agg(F.collect_list(F.struct(*fields)).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 256):
            lists = part.column("pieces")
            flat = lists.flatten()
            start, length = (flat.field(i).to_numpy() for i in (0, 1))
            owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            ids = [np.frombuffer(x, "<u2").astype("<u4") for x in part.column("ids").to_pylist()]
            cuts = [ids[o][s : s + n].tobytes() for o, s, n in zip(owner.tolist(), start.tolist(), length.tolist())]
            own = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(own),
                    flat.field(0),
                    flat.field(1),
                    part.column("n_tokens").take(own),
                    flat.field(2),
                    flat.field(3),
                    pa.array(cuts, pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return (
        tokens.select("row", "doc_id", "n_tokens", "ids")
        .join(by_row, "row")
        .select("doc_id", "n_tokens", "ids", "pieces")
        .mapInArrow(
            cut,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )
