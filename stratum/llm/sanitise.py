"""Finding personal data and the terms that give it away.

Patterns find the data itself: e-mail and IP addresses, card and phone numbers.
Words around them can disclose a person as well. How strongly a term reveals a
protected value is its pointwise mutual information with it over the whole
corpus, as a share of the value's own information: 1 means that who reads the
term knows the value. Terms above a threshold are treated as personal data too,
wherever they stand.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, stored, text_of

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

#: An e-mail address is what stands before its @ and a domain.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: An address begins with the first of its digits, so no others are tried.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

#: Share of a protected value's information that a term may disclose.
DISCLOSURE = 0.8
#: Different surroundings in which a term must accompany a value.
LEAST_CONTEXTS = 3
#: Words on each side of a value that count as its surroundings.
NEAR = 6
NEAR_CHARS = 120
WORD = re.compile(r"[^\W\d_]{3,}")
#: Cells that tell which words may be among the terms looked for.
CELLS = 1 << 20
#: Terms that a task counts before it hands on their counts and starts afresh.
KNOWN_TERMS = 150_000

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def personal_spans(text: str) -> list[Span]:
    """(kind, start, end) by kind and place, in characters."""
    out: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    if not _DIGITS.search(text):
        return out
    for m in IP.finditer(text):
        if all(int(part) <= 255 for part in m[0].split(".") if len(part.lstrip("0")) <= 3) and all(
            len(part.lstrip("0")) <= 3 for part in m[0].split(".")
        ):
            out.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(_DIGITS.findall(m[0])) <= 15:
                out.append(("phone", m.start(), m.end()))
    return out


def _number(text: str) -> int:
    """A signed 64-bit number for a text."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _key(doc_id: int | None, text: str) -> bytes:
    """Stands for a row when its text is read again."""
    return hashlib.blake2b(f"{doc_id} {text}".encode("utf-8", "replace"), digest_size=16).digest()


def _surroundings(text: str, spans: list[Span]) -> list[dict]:
    """Words near each value, outside of any personal data."""
    out = []
    taken = sorted((s, e) for _, s, e in spans)
    for kind, start, end in spans:
        before = list(WORD.finditer(text, max(0, start - NEAR_CHARS), start))[-NEAR:]
        after = list(WORD.finditer(text, end, end + NEAR_CHARS))[:NEAR]
        words = [m for m in before + after if not any(s < m.end() and m.start() < e for s, e in taken)]
        context = _number(" ".join(m[0].lower() for m in words))
        value = _number(kind + text[start:end].lower())
        out += [{"value": value, "context": context, "term": m[0].lower()} for m in words]
    return out


_NEAR_TYPE = "array<struct<value: long, context: long, term: string>>"
_SPAN_TYPE = "array<struct<kind: string, start: long, end: long>>"


def _find(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its spans and what surrounds them."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    near = pa.list_(pa.struct([("value", pa.int64()), ("context", pa.int64()), ("term", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            found = [personal_spans(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(map(_key, part.column("doc_id").to_pylist(), texts), pa.binary()),
                    part.column("doc_id"),
                    pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in found], span),
                    pa.array([_surroundings(t, x) if x else [] for t, x in zip(texts, found)], near),
                ],
                ["key", "doc_id", "spans", "near"],
            )

    return docs.select("doc_id", text_of()).mapInArrow(run, f"key binary, doc_id long, spans {_SPAN_TYPE}, near {_NEAR_TYPE}")


def _cell(term: str) -> int:
    return zlib.crc32(term.encode("utf-8", "replace")) & (CELLS - 1)


def _cells(terms: DataFrame) -> bytes:
    """For each cell whether it holds one of ``terms(term)``: most other words
    can be passed over by it, and a join on the term settles the rest."""
    cell = F.crc32(F.encode("term", "UTF-8")).bitwiseAND(F.lit(CELLS - 1))
    held = np.zeros(CELLS, np.uint8)
    held[terms.select(cell.alias("cell")).distinct().toArrow().column("cell").to_numpy()] = 1
    return held.tobytes()


def term_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, documents): in how many texts each of ``terms(term)`` occurs."""
    held = _cells(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["term", "documents"])

        for part in slices(batches):
            for text in part.column("text").to_pylist():
                words = {w.lower() for w in set(WORD.findall(text))}
                counts.update(w for w in words if held[_cell(w)])
            if len(counts) > KNOWN_TERMS:
                yield counted()
                counts.clear()
        yield counted()

    found = docs.select(text_of()).mapInArrow(run, "term string, documents long")
    return found.join(terms, "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("documents"))


def _open_parts(text: str) -> list[tuple[int, int]]:
    """The parts of a text between its personal data."""
    out, done = [], 0
    for start, end in [*sorted((s, e) for _, s, e in personal_spans(text)), (len(text), len(text))]:
        if start > done:
            out.append((done, start))
        done = max(done, end)
    return out


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, start, end): where ``terms(term)`` stand in the whole texts, outside
    of personal data."""
    held = _cells(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                parts = _open_parts(text)
                words = {w for s, e in parts for w in WORD.findall(text, s, e)}
                words = {w: w.lower() for w in words if held[_cell(w.lower())]}
                if words:
                    key = _key(doc_id, text)
                    places = (m for s, e in parts for m in WORD.finditer(text, s, e) if m[0] in words)
                    rows += [(key, words[m[0]], m.start(), m.end()) for m in places]
            keys, names, starts, ends = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(names, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["key", "term", "start", "end"],
            )

    places = docs.select("doc_id", text_of()).mapInArrow(run, "key binary, term string, start long, end long")
    return places.join(terms, "term", "left_semi").select("key", "start", "end")


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """Spans to sanitise in every whole text of ``docs(doc_id, text, ...)``.

    Returns (doc_id, base, terms), one row per row, both arrays of (kind,
    start, end) in characters: the personal data by kind and place, and the
    terms that disclose any in the corpus, by place. A term counts once per different
    surroundings, so copies of a document prove nothing. Null and empty
    texts have no spans.
    """
    found = stored(_find(docs))
    near = found.select(F.explode("near").alias("n")).select("n.*")
    pairs = near.select("value", "term", "context").distinct()
    together = pairs.groupBy("value", "term").agg(F.count("*").alias("both")).where(F.col("both") >= least_contexts)
    alone = near.select("value", "context").distinct().groupBy("value").agg(F.count("*").alias("contexts"))
    rows = found.count()
    together = stored(together.join(alone, "value"))
    terms = found.select("key", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end")).limit(0)
    if not together.isEmpty():
        information = F.log(F.lit(float(rows)) / F.col("contexts"))
        mutual = F.log(F.col("both") * F.lit(float(rows)) / (F.col("contexts") * F.greatest("documents", "both")))
        telling = (
            together.join(term_frequencies(docs, together.select("term").distinct()), "term", "left")
            .where((information > 0) & (mutual >= disclosure * information))
            .select("term")
            .distinct()
        )
        terms = occurrences(docs, stored(telling))
    terms = terms.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("terms"))
    named = F.transform("terms", lambda t: F.struct(F.lit(TERM).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return found.select("key", "doc_id", F.col("spans").alias("base")).join(terms, "key", "left").select(
        "doc_id", "base", F.coalesce(named, F.array().cast(_SPAN_TYPE)).alias("terms")
    )


def redact(text: str, spans: list[Span]) -> str:
    """Put the kind in brackets for each span; overlapping ones become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with personal data and disclosing terms generalised to their
    kind in ``text``. Rows, order of columns and other columns stay as they
    are; a null text stays null. ``doc_id`` must be unique and not null for a
    text to change.
    """
    spans = find_personal_data(docs, disclosure)
    spans = spans.select(F.col("doc_id").alias("_id"), F.concat("base", "terms").alias("_spans")).where(F.size("_spans") > 0)
    spans = spans.dropDuplicates(["_id"])

    @F.pandas_udf("string")
    def clean(texts, found):
        return texts.combine(found, lambda t, s: t if t is None or s is None else redact(t, [(x["kind"], x["start"], x["end"]) for x in s]))

    joined = docs.join(spans, docs["doc_id"] == spans["_id"], "left")
    text = F.when(F.col("_spans").isNotNull(), clean(docs["text"], F.col("_spans"))).otherwise(docs["text"])
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
