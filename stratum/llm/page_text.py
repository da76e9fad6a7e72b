"""The main text of web pages: what a page has of its own.

Pages of one host are put in order of their paths, the lines of each and the
next are aligned by longest common subsequence, and lines that they share belong
to the site and not to the page.

A page's markup often tells its parts apart as well. Menus, footers, forms,
adverts and comments that are marked as such never count, and if articles are
marked, the page's text lies in them. Their pages may rightly share a licence
line or a quotation, so an article that has a line of its own is kept whole; one
that its neighbours repeat from end to end, like a teaser shown on every page,
is deleted. Pages with marked articles are compared with each other, and so are
those without.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import with_position
from .common import bounded_batches, slices, stored
from .link_trust import host_of, path_of

#: Share of both pages' characters that, if shared, makes them copies of each
#: other, which tell nothing about their site.
COPY = 0.8
#: Size of an alignment's table in bits beyond which it is halved.
TABLE_BITS = 1 << 29

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
#: Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
FURNITURE = frozenset("nav aside footer form button select dialog template svg object canvas menu noscript audio video".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
#: Words in the class or id of an element that is no part of the text.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices "
    "newsletter subscribe signup menu nav navbar navigation breadcrumb breadcrumbs sidebar widget related share sharing "
    "social comment comments respond disqus".split()
)
_DROPPED, _ARTICLE = 1, 2
#: Bits of an element's state below the number of the marked article it is in.
_FLAGS = 2


def _state(name: str, attributes: str, outer: int) -> int:
    """What an element's text is, given what surrounds it."""
    if outer & _DROPPED:
        return outer
    found = {}
    for key, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        found.setdefault(key.lower(), "".join(values))
    role = found.get("role", "").lower()
    names = {p.lower() for c in (found.get("class", "") + " " + found.get("id", "")).split()
             if not c.startswith(("has-", "no-", "with-")) for p in _NAME_PART.findall(c)}
    if name == "main" or name == "article" or role == "main" or found.get("itemprop", "").lower() == "articlebody":
        return outer | (_DROPPED if names & {"comment", "comments"} else _ARTICLE)
    if name in ("html", "body"):
        return outer
    page_header = not outer & _ARTICLE and (name == "header" or "header" in names)
    if name in FURNITURE or page_header or role in FURNITURE_ROLES or "hidden" in found or names & FURNITURE_NAMES:
        return outer | _DROPPED
    return outer


def _pieces(html: str) -> Iterator[tuple[str, int, bool]]:
    """(text, what it is, whether a new block begins) through the page."""
    stack: list[tuple[str, int]] = []
    open_names: Counter[str] = Counter()
    at, end, articles = 0, len(html), 0

    def close(name: str) -> None:
        while True:
            top, _ = stack.pop()
            open_names[top] -= 1
            if top == name:
                return

    while at < end:
        state = stack[-1][1] if stack else 0
        start = html.find("<", at)
        if start < 0:
            yield html[at:], state, False
            return
        if start > at:
            yield html[at:start], state, False
        if html.startswith("<!--", start):
            at = html.find("-->", start + 4) + 3
            if at < 3:
                return
            continue
        tag = _TAG.match(html, start)
        if tag is None:
            after = html[start + 1 : start + 3]
            if after[:1] in ("!", "?") or after[:1].isalpha() or (after[:1] == "/" and after[1:].isalpha()):
                at = html.find(">", start) + 1  # a declaration, or a tag with a stray quote
                if at < 1:
                    return  # cut off within a tag
                continue
            yield "<", state, False
            at = start + 1
            continue
        at = tag.end()
        closing, name, attributes = tag.groups()
        name = name.lower()
        if name in BLOCK:
            yield "", state, True
            if open_names["p"] and not closing:
                close("p")  # a block ends a paragraph that was left open
        elif name in ("br", "td", "th"):
            yield " ", state, False
        if closing:
            if open_names[name]:
                close(name)
        elif name in RAW:
            shut = re.compile(f"</{name}", re.I).search(html, at)
            if shut is None:
                return
            at = shut.start()
        elif name not in VOID:
            if name == "li" and stack and stack[-1][0] == "li":
                close("li")
            outer = stack[-1][1] if stack else 0
            inner = _state(name, attributes, outer)
            if inner & _ARTICLE and not outer & _ARTICLE:
                articles += 1
                inner |= articles << _FLAGS
            stack.append((name, inner))
            open_names[name] += 1


def read_lines(html: str | None) -> tuple[list[str], list[int]]:
    """The lines of a page, one for each block of text, and for each the number of
    the marked article it is in; if none is marked, all lines and zeros. Character
    references are decoded and white space is one space."""
    lines: list[tuple[str, int]] = []
    block: list[str] = []
    kind = 0

    def finish() -> None:
        line = " ".join(unescape("".join(block)).split())
        if line:
            lines.append((line, kind))
        block.clear()

    for text, state, new in _pieces(html or ""):
        if new:
            finish()
            kind = 0
        elif not state & _DROPPED:
            block.append(text)
            kind = kind or state >> _FLAGS
    finish()
    article = [x for x in lines if x[1]] or lines
    return [x for x, _ in article], [n for _, n in article]


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """For every i, the length of the longest common subsequence of a[:i] and b."""
    row = _rows(a, b)[-1]
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(a)]
    return np.r_[0, np.cumsum(bits == 0)]


def _rows(a: list[int], b: list[int], keep: bool = False) -> list[int]:
    """The alignment's table, a number for each row: bit i is 0 where the common
    subsequence grows with a[i]. Only the last row, unless ``keep``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, rows = full, [full]
    for x in b:
        met = row & places.get(x, 0)
        row = ((row + met) | (row - met)) & full
        if keep:
            rows.append(row)
    return rows if keep else [row]


def common_subsequence(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places (in a, in b) of a longest common subsequence, in order."""
    if not a or not b:
        return []
    if len(a) * len(b) > TABLE_BITS and len(b) > 1:
        half = len(b) // 2
        before, after = _lengths(a, b[:half]), _lengths(a[::-1], b[half:][::-1])[::-1]
        cut = int(np.argmax(before + after))
        rest = common_subsequence(a[cut:], b[half:])
        return common_subsequence(a[:cut], b[:half]) + [(i + cut, j + half) for i, j in rest]
    rows = _rows(a, b, keep=True)
    i, j, out = len(a), len(b), []
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
        elif not rows[j - 1] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.append((i, j))
    return out[::-1]


def shared_lines(a: list, b: list, sizes: Sequence[list[int]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which lines of two pages belong to their site; none if they are copies.
    Lines may be given by hashes, together with the ``sizes`` of both pages' lines."""
    marks = np.zeros(len(a), bool), np.zeros(len(b), bool)
    both = {x: i for i, x in enumerate(set(a) & set(b))}
    own = [[(i, both[x]) for i, x in enumerate(lines) if x in both] for lines in (a, b)]
    for i, j in common_subsequence([x for _, x in own[0]], [x for _, x in own[1]]):
        marks[0][own[0][i][0]] = marks[1][own[1][j][0]] = True
    lengths = [np.array(n, np.int64) for n in sizes or [[len(x) for x in lines] for lines in (a, b)]]
    if all((size * mark).sum() >= COPY * size.sum() for size, mark in zip(lengths, marks)):
        return np.zeros(len(a), bool), np.zeros(len(b), bool)
    return marks


def site_lines(shared: np.ndarray, articles: np.ndarray) -> np.ndarray:
    """Which lines to delete, given those shared with neighbours and the marked
    article of each. Articles with a line of their own stay whole, and all do if
    none has one."""
    if not articles.any():
        return shared
    own = articles[~shared]
    return ~np.isin(articles, own) if len(own) else np.zeros(len(shared), bool)


CONTENT = ["host", "marked", "digest"]


def _digest(lines: list[str], articles: list[int]) -> bytes:
    return blake2b("\n".join([*lines, *map(str, articles)]).encode("utf-8", "replace"), digest_size=32).digest()


def _differences(pages: DataFrame) -> DataFrame:
    """(host, marked, digest, site): for each content of a host that repeats text
    of its site, which lines to delete, as bytes 0 or 1. Lines are compared by hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            found = [read_lines(h) for h in part.column("html").to_pylist()]
            hashes = [[int.from_bytes(blake2b(x.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) for x in lines] for lines, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("host"), part.column("path"), pa.array([any(n) for _, n in found], pa.bool_()),
                    pa.array([_digest(*x) for x in found], pa.binary()), pa.array(hashes, pa.list_(pa.int64())),
                    pa.array([[len(x) for x in lines] for lines, _ in found], pa.list_(pa.int32())),
                    pa.array([n for _, n in found], pa.list_(pa.int32())),
                ],
                ["host", "path", "marked", "digest", "lines", "sizes", "articles"],
            )

    read_as = "host string, path string, marked boolean, digest binary, lines array<long>, sizes array<int>, articles array<int>"
    found = pages.where("host <> ''").select("host", "path", "html").mapInArrow(read, read_as).where(F.size("lines") > 0)
    contents = found.groupBy(*CONTENT).agg(F.min(F.struct("path", "lines", "sizes", "articles")).alias("first"))
    order = [F.col("first.path").asc(), F.col("digest").asc()]
    placed = stored(with_position(contents, ["host", "marked"], order, "place").select(*CONTENT, "place", "first.lines", "first.sizes", "first.articles"))
    following = placed.select("host", "marked", (F.col("place") - 1).alias("place"), *[F.col(c).alias(f"next_{c}") for c in ("digest", "lines", "sizes", "articles")])
    pairs = placed.join(following, ["host", "marked", "place"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            rows = []
            for row in part.to_pylist():
                marks = shared_lines(row["lines"], row["next_lines"], (row["sizes"], row["next_sizes"]))
                rows += [(row["host"], row["marked"], row[f"{n}digest"], m.tobytes(), row[f"{n}articles"]) for n, m in zip(("", "next_"), marks) if m.any()]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.string(), pa.bool_(), pa.binary(), pa.binary(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*CONTENT, "shared", "articles"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            site = []
            for shared, articles in zip(part.column("shared").to_pylist(), part.column("articles").to_pylist()):
                either = np.any([np.frombuffer(marks, bool) for marks in shared], axis=0)
                drop = site_lines(either, np.array(articles))
                site.append(drop.tobytes() if drop.any() else None)
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in CONTENT], pa.array(site, pa.binary())], [*CONTENT, "site"])

    aligned = pairs.mapInArrow(align, "host string, marked boolean, digest binary, shared binary, articles array<int>")
    both = aligned.groupBy(*CONTENT).agg(F.collect_list("shared").alias("shared"), F.min("articles").alias("articles"))  # two at most
    return both.mapInArrow(decide, "host string, marked boolean, digest binary, site binary").where("site is not null")


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages(page_id, url, html)``: page_id, url
    and text, its lines joined by line breaks.

    A page without html or without text of its own has an empty text. Pages
    without a host in their url have no neighbours, so only their markup counts.
    Rows that occur twice come out twice, with the same text; pages of one host
    with the same lines count as one neighbour. Other columns are ignored.
    """
    bounded_batches(pages.sparkSession)
    named = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    named = named.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    # Stored, so that its size is known: as a rule few contents lose lines, and
    # the texts then need not be shuffled to meet them.
    site = stored(_differences(named))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            found = [read_lines(h) for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("page_id"), part.column("url"), part.column("host"), pa.array([any(n) for _, n in found], pa.bool_()),
                    pa.array([_digest(*x) for x in found], pa.binary()), pa.array([lines for lines, _ in found], pa.list_(pa.string())),
                ],
                ["page_id", "url", *CONTENT, "lines"],
            )

    lines = named.select("page_id", "url", "host", "html").mapInArrow(
        read, "page_id long, url string, host string, marked boolean, digest binary, lines array<string>"
    )
    kept = F.filter("lines", lambda x, i: F.col("site").isNull() | (F.substring("site", i + 1, 1) == F.lit(b"\0")))
    return lines.join(site, CONTENT, "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
