"""Byte-level BPE encoding and decoding as a reduction over halves of a text.

A text longer than a leaf is halved, both halves are encoded by themselves,
and the halves are joined by encoding a window around the seam anew. The
window grows until both its ends lie at safe cuts: places where the split
pattern starts a new match whatever surrounds them, so no token outside the
window can change. Joining is associative, with the empty text as its unit.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from .common import slices, text_of

#: How the vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: A match of the pattern never goes on from a letter or digit to another kind
#: of character, nor from anything visible to white space.
SAFE_CUT = regex.compile(
    r"(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}])|(?<=\P{White_Space})(?=\p{White_Space})"
)

LEAF_CHARS = 1 << 15
FIRST_REACH = 64
#: White space of this length in a long text is encoded by itself: there is no
#: safe cut inside, and the split pattern would try every way to end it.
LONG_SPACE = 1 << 12


class ByteBPE:
    """Encoder and decoder for one file of ranks (base64 token, space, rank)."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS, long_space: int = LONG_SPACE):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in f if line.strip())}
        self.leaf_chars = leaf_chars
        self._codec = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._space_codec = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self._long_space = regex.compile(rf"\p{{White_Space}}{{{long_space},}}+")
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._widths = np.array([len(t) for t in self._tokens], dtype=np.int64)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` (unsigned 32-bit)."""
        if len(text) <= self.leaf_chars:
            return self._codec.encode_to_numpy(text, disallowed_special=())
        parts, at = [], 0
        for space in self._long_space.finditer(text):
            # The last white space before a word belongs to what follows.
            end = space.end() - (space.end() < len(text))
            parts.append(self._halved(text[at : space.start()]))
            parts.append(self._space_codec.encode_to_numpy(text[space.start() : end], disallowed_special=()))
            at = end
        return np.concatenate([*parts, self._halved(text[at:])])

    def _halved(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return self._codec.encode_to_numpy(text, disallowed_special=())
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self._halved(left), right, self._halved(right))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Ids of ``left + right`` from the ids of both parts."""
        reach = FIRST_REACH
        while True:
            start = self._last_cut(left, reach)
            end = self._first_cut(right, reach)
            if start is not None and end is not None:
                break
            reach *= 4
        seam = self._codec.encode_to_numpy(left[start:] + right[:end], disallowed_special=())
        keep = self._tokens_within(left_ids[::-1], len(left[start:].encode()))
        drop = self._tokens_within(right_ids, len(right[:end].encode()))
        return np.concatenate([left_ids[: len(left_ids) - keep], seam, right_ids[drop:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, concatenated half by half."""
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _tokens_within(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many leading ids make up exactly ``n_bytes`` bytes."""
        head = ids[:n_bytes]
        return int(np.searchsorted(np.cumsum(self._widths[head]), n_bytes)) + 1 if n_bytes else 0

    @staticmethod
    def _last_cut(text: str, reach: int) -> int | None:
        if reach >= len(text):
            return 0
        last = None
        for last in SAFE_CUT.finditer(text, len(text) - reach):
            pass
        return last.start() if last else None

    @staticmethod
    def _first_cut(text: str, reach: int) -> int | None:
        if reach >= len(text):
            return len(text)
        # a cut needs the character before it, so the search starts at 1
        found = SAFE_CUT.search(text, 1, reach)
        return found.start() if found and found.start() < reach else None


@lru_cache(maxsize=2)
def _codec(ranks_path: str, pattern: str) -> ByteBPE:
    return ByteBPE(ranks_path, pattern)


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole ``text`` of ``docs(doc_id, text, ...)``.

    Returns (doc_id, n_tokens, ids) with ids as little-endian unsigned 32-bit
    integers. Null and empty texts give no ids; repeated rows give repeated
    rows; other columns are ignored. ``ranks_path`` must exist on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path, pattern)
        for part in slices(batches):
            ids = [codec.encode(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                ],
                ["doc_id", "n_tokens", "ids"],
            )

    return docs.select("doc_id", text_of()).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded`` (binary), the bytes behind ``ids``, to encoded documents.

    Takes and returns the columns of ``encode_documents``; null ids decode to
    no bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path, pattern)
        for part in slices(batches):
            out = [codec.decode(np.frombuffer(x or b"", "<u4")) for x in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(out, pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"]
            )

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary"
    )
