"""Ranked search against a score of every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from stratum.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, rank int, score string"
ITEMS = "item_id long, text string, doc_id long"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return WORD.findall(lowered)


def ranked(docs, items, k=10):
    """Every document scored for every text."""
    held = [(d, Counter(words(t))) for d, t in docs if d is not None]
    n_docs = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in set(items):
        scores = []
        for d, c in held:
            length = sum(c.values())
            score = 0
            for w in set(words(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                m = 100 - 90 + (90 * length * n_docs) // total
                score += weight * ((1000000000 * c[w]) // (1000 * c[w] + 8 * m))
            if score > 0:
                scores.append((-score, d))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    """Words of very uneven frequency, copies, ties, one long text and odd rows."""
    rnd = random.Random(11)
    known = [f"w{i}" for i in range(300)] + ["École", "漢字", "ÀB", "x1"]
    pick = lambda n: " ".join(known[min(int(rnd.paretovariate(0.5)), len(known) - 1)] for _ in range(n))
    docs = [(i, pick(rnd.randint(1, 60))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(15)]  # ties
    docs += [(3000, pick(20000)), (3001, None), (3002, ""), (3003, "!?"), (3004, "W5,w5;W5_w6"), (3005, docs[3][1]), (3005, docs[3][1]), (None, "w9 w9")]
    items = [(i, pick(12)) for i in range(12)] + [(50, docs[7][1]), (51, None), (52, "-"), (53, "unheard"), (54, "W5 ÉCOLE école"), (0, "w250"), (None, "w5")]
    return docs, items + items[:2]


def search(spark, docs, items):
    frame = spark.createDataFrame([(d, t, 1, "") for d, t in docs], DOCS).repartition(3)
    found = lexical_search.search(frame, spark.createDataFrame([(i, t, 5) for i, t in items], ITEMS))
    return sorted(map(tuple, found.collect()), key=str)


def test_search_equals_scoring_every_document(spark, texts):
    assert search(spark, *texts) == ranked(*texts)


def test_search_in_small_shards_and_blocks_of_queries(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(lexical_search, "QUERIES", 7)
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", 512)
    assert search(spark, docs, items) == ranked(docs, items)


def test_blocks_that_cannot_win_stay_packed(spark, texts, monkeypatch):
    docs, _ = texts
    # one document holds the rare word, and every document the common ones
    docs = [(i, "common plain " + "pad " * (i % 9)) for i in range(8000)]
    docs += [(9000 + i, "common plain rare") for i in range(10)]
    stats = lexical_search.Statistics(len(docs), 5 * len(docs), {0: 10, 1: 9, 2: 8000})
    rows = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    held = {r.term: r.asDict() for r in lexical_search.index(rows, {b"common": 0, b"plain": 1, b"rare": 2}).collect()}
    unpacked = []
    unpack = lexical_search._Postings.unpack

    def watched(self, blocks):
        doc, tf = unpack(self, blocks)
        unpacked.append(len(doc))
        return doc, tf

    monkeypatch.setattr(lexical_search._Postings, "unpack", watched)
    import numpy as np

    ids, lengths = (np.frombuffer(held[lexical_search.DOCS][c], "<i8") for c in ("doc", "tf"))
    found, _ = lexical_search.search_shard(ids, lengths, [lexical_search._Postings(held[t], stats) for t in range(3)], stats, 10)
    assert found.tolist() == [9000 + i for i in range(10)]
    assert sum(unpacked) < 4000  # of 16,030 postings


def test_search_of_empty_tables(spark):
    docs, items = [(1, "a b")], [(1, "a")]
    assert search(spark, [], items) == search(spark, docs, []) == []
    assert search(spark, docs, items) == ranked(docs, items)
