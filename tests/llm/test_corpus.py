"""The corpus operators against brute force on small rows made up here."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import (
    byte_bpe,
    components,
    embedding_links,
    link_trust,
    near_duplicates,
    packing,
    quality_grades,
    quality_rules,
    repeated_passages,
    sanitise,
    toxicity,
)

DDL = "doc_id long, text string, lang string, source string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(n))


def made_up_texts():
    """Invented prose with copies, near copies, a shared passage and odd rows."""
    rnd = random.Random(3)
    texts = [words(rnd, rnd.randint(60, 150)) for _ in range(20)]
    passage = words(rnd, 30)
    texts += [texts[0], texts[1] + " end", texts[2].replace(" ", "  ", 3)]
    texts += [f"{words(rnd, 40)} {passage} {words(rnd, 40)}" for _ in range(4)]
    texts += [None, "", " \n\t", "a", "é" * 70, "x é" * 40, "!" * 200, "ab " * 300, words(rnd, 3000)]
    texts.append(" ".join([texts[3], *texts[3].split()[-8:]]))  # the last words doubled
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", None)[i % 7 == 0], ("s1", "s2", None)[i % 3]) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DDL).withColumn("found", F.lit(1)).repartition(3).cache()


def test_bpe_halves_equal_whole_texts():
    whole = byte_bpe.ByteBPE(RANKS)
    rnd = random.Random(1)
    alphabet = "aab  \n'st9!.éß漢字́ "
    for size in (0, 1, 7, 60, 500):
        halved = byte_bpe.ByteBPE(RANKS, leaf_chars=5)
        for _ in range(15):
            text = "".join(rnd.choice(alphabet) for _ in range(size))
            ids = whole.encode(text)
            assert halved.encode(text).tolist() == ids.tolist()
            assert halved.decode(ids) == text.encode()


def test_bpe_documents_round_trip(docs):
    out = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in out} == {i: t or "" for i, t in enumerate(made_up_texts())}


def test_packing_places_every_id_once_in_the_target_mixture(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    tokens = packing.tokenize_words(docs, WORDS)
    window = 512
    pieces = packing.pack(tokens, window).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        want = tokenizer.encode(made_up_texts()[doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    assert pieces["doc_id"].nunique() == len(made_up_texts())
    laid = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, own in laid:
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    assert (laid["length"].sum() == window).sum() >= len(laid) - 1
    source = {r.doc_id: r.source for r in docs.collect()}
    pieces["source"] = pieces["doc_id"].map(lambda d: source[d] or "")
    share = pieces.groupby("source")["length"].sum() / pieces["length"].sum()
    for _, own in list(laid)[:-1]:
        held = own.assign(source=pieces.loc[own.index, "source"]).groupby("source")["length"].sum() / window
        assert (held.reindex(share.index, fill_value=0) - share).abs().max() < 0.25


def test_quality_measures(docs):
    got = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", text or "") if x]
        runs = defaultdict(list)
        for at in range(len(w) - 2):
            runs[tuple(w[at : at + 3])].append(at)
        repeated = {at + k for places in runs.values() if len(places) > 1 for at in places for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))


def test_quality_limits_follow_the_group(spark):
    rnd = random.Random(4)
    rows = [(i, words(rnd, 80), "en", "plain") for i in range(60)] + [(100 + i, words(rnd, 80).replace(" ", "# "), "xx", "marked") for i in range(60)]
    rows.append((999, words(rnd, 80).replace(" ", "# "), "en", "plain"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(quality_rules.measure(spark.createDataFrame(rows, DDL)), F.col("n_words") < 5).collect()}
    assert [d for d, k in kept.items() if not k] == [999]


def test_grades_rank_held_out_texts(spark):
    rnd = random.Random(5)
    # three made-up grades: the better, the more often "fine" occurs
    make = lambda g: " ".join(rnd.choice(["fine"] * (1 + 3 * g) + ["bad"] * (7 - 3 * g)) for _ in range(60))
    model = quality_grades.fit_grades([(make(g), g) for g in (0, 1, 2) for _ in range(60)])
    assert (np.diff(model.thresholds) > 0).all()
    rows = [(i, make(i % 3), "en", "s") for i in range(90)] + [(90, None, None, None)]
    got = quality_grades.grade_documents(spark.createDataFrame(rows, DDL), model, wanted=2).toPandas().set_index("doc_id")
    right = [round(got["expected_grade"][i]) == i % 3 for i in range(90)]
    assert np.mean(right) > 0.85 and 0 <= got["expected_grade"][90] <= 2


def test_toxicity_finds_the_sentence(spark):
    rnd = random.Random(6)
    # "zog" is the made-up insult
    make = lambda bad: ". ".join([words(rnd, 8) for _ in range(5)] + [f"you {'zog' if bad else 'fog'} there"])
    model = toxicity.fit_toxicity([(make(i % 2), i % 2) for i in range(200)])
    text = make(1)
    rows = [(0, text, "", ""), (1, make(0), "", ""), (2, None, "", ""), (3, "", "", "")]
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, DDL), model).collect()}
    assert got[0].score > 0.7 and max(got[i].score for i in (1, 2, 3)) < 0.1
    assert ["zog" in text[s.start : s.end] for s in got[0].sentences] == [True]


def shingles_of(text):
    """(five words, how often they came before) of a text."""
    w, seen, out = re.findall(r"\w+", text.lower()), defaultdict(int), set()
    for at in range(max(len(w) - 4, min(len(w), 1))):
        five = tuple(w[at : at + 5])
        out.add((five, seen[five]))
        seen[five] += 1
    return out


def test_near_duplicates_equal_all_pairs(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    held = {i: shingles_of(t or "") for i, t in enumerate(made_up_texts())}
    want = {i: i for i in held}
    for i in held:
        for j in range(i):
            both = len(held[i] & held[j])
            if both and both / (len(held[i]) + len(held[j]) - both) >= 0.8:
                want[i] = min(want[i], want[j])
    assert got == want


def test_alignment_needs_the_same_order():
    a = np.arange(100, dtype=np.uint64)
    assert near_duplicates.aligned(a, np.concatenate([a[:40], a[60:]]), 0.5) == 80
    assert near_duplicates.aligned(a, np.concatenate([a[50:], a[:50]]), 0.3) == 50


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in components.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}}


def test_embedding_links_equal_all_pairs(spark):
    rnd = np.random.default_rng(7)
    base = rnd.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.08 * rnd.standard_normal((20, 16)), base[:5], base[:5]])
    rows = [(i, [float(x) for x in v], i % 20 % 3) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None)]
    got = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93)
    got = {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(unit)]])
    like = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert [got[i][0] for i in range(len(unit))] == (like.sum(1) - 1).tolist()
    assert all(got[i] == (0, i) for i in (900, 901, 902, 903))


def test_url_rules_and_distrust(spark):
    rules = {"org/": "allow", "bad.com/": "block", "com/x/": "allow", "part.com/bad/": "block"}
    link = lambda host: f'<a href="http://{host}/p">'
    rows = [
        (1, "http://A.org/q?x", link("friend.net")), (2, "http://bad.com/", None), (3, "https://sub.bad.com/x/1", ""),
        (4, "http://farm.net/1", link("bad.com") * 3), (5, "http://friend.net", ""), (6, None, None), (7, "no-url", ""), (8, "http://w.com/x/#f", ""),
        (9, "http://w.com/y", ""), (10, "http://part.com/bad/1", ""), (11, "http://part.com/good", ""), (12, "http://part.com/", ""),
    ]
    got = {r.page_id: r for r in link_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {i: r.verdict for i, r in got.items()} == {1: "allow", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "allow", 10: "block", 11: "allow", 12: "allow"}
    assert (got[1].host, got[1].path, got[1].rule, got[6].host, got[5].path) == ("a.org", "/q", "org/", "", "")


def test_personal_data_and_disclosing_terms(spark):
    rnd = random.Random(8)
    # made-up people and numbers
    rows = [(i, f"{words(rnd, 9)} Zorblatt wrote {words(rnd, 2)} zb@mail.example {words(rnd, 9)}", "", "") for i in range(6)]
    rows += [(10 + i, words(rnd, 20) + " wrote", "", "") for i in range(60)]
    rows += [(90, "ip 10.0.0.1 not 10.0.0.999, card 4111 1111 1111 1111, call +1 (555) 010-9999 now", "", ""), (91, None, "", "")]
    frame = spark.createDataFrame(rows, DDL)
    got = {r.doc_id: r for r in sanitise.find_personal_data(frame).collect()}
    assert [s.kind for s in got[90].base] == ["ip", "card", "phone"]
    assert [[rows[i][1][s.start : s.end] for s in got[i].terms] for i in range(6)] == [["Zorblatt"]] * 6
    clean = {r.doc_id: r.text for r in sanitise.sanitise(frame).collect()}
    assert "[term] wrote" in clean[0] and "[email]" in clean[0] and clean[10] == rows[6][1] and clean[91] is None


def test_disclosing_terms_are_found_away_from_the_value(spark):
    rnd = random.Random(10)
    # made-up people; the last word of the first texts and the last text are far from the value
    rows = [(i, f"{words(rnd, 9)} Zorblatt wrote {words(rnd, 2)} zb@mail.example {words(rnd, 40)} ZORBLATT", "", "") for i in range(6)]
    rows += [(10 + i, words(rnd, 20) + " wrote", "", "") for i in range(60)]
    rows += [(100, "then zorblatt left, not Zorblatts or zorblatt@mail.example", "", "")] * 2
    got = [(r.doc_id, [rows[min(r.doc_id, 66)][1][s.start : s.end] for s in r.terms]) for r in sanitise.find_personal_data(spark.createDataFrame(rows, DDL)).collect() if r.terms]
    assert sorted(got) == [(i, ["Zorblatt", "ZORBLATT"]) for i in range(6)] + [(100, ["zorblatt"])] * 2


def test_frequencies_of_terms_are_their_own(spark):
    # "plumless" and "buckeroo" have the same CRC-32; the texts are made up
    rows = [(0, "Plumless plumless", "", ""), (1, "a plumless day", "", "")] + [(i, "buckeroo", "", "") for i in range(2, 9)]
    terms = spark.createDataFrame([("plumless",), ("absent",)], "term string")
    got = sanitise.term_frequencies(spark.createDataFrame(rows, DDL), terms).collect()
    assert [tuple(r) for r in got] == [("plumless", 2)]


def test_repeated_passages_equal_brute_force(docs):
    seen, want = set(), {}
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        strings = [data[s : s + 50] for s in range(len(data) - 49)]
        cut = {s + k for s, x in enumerate(strings) if x in seen for k in range(50)}
        seen.update(strings)
        want[i] = bytes(b for k, b in enumerate(data) if k not in cut)
    got = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want


def test_passages_are_cut_and_decoded_by_one_python_step(spark):
    """Each further Python step of a stage holds another worker for every task."""
    passage = "made up for this test, forty-nine letters in all."
    rows = [(1, passage + "\u00e9 first", "en", "a"), (2, passage + "\u00e8 second", "en", "a"), (3, None, "en", "a")]
    left = corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(rows, DDL), "")
    assert {r.doc_id: r.text for r in left.collect()} == {1: rows[0][1], 2: " second", 3: None}
    assert "ArrowEvalPython" not in left._jdf.queryExecution().executedPlan().toString()


def test_merge_of_suffix_runs_is_sorted():
    rnd = random.Random(9)
    runs = []
    for size in (0, 1, 40, 17):
        texts = sorted(bytes(rnd.choice(b"ab") for _ in range(50)) if rnd.random() < 0.7 else b"a" * 50 for _ in range(size))
        shared = repeated_passages.shared_before(np.frombuffer(b"".join(texts), np.uint8).reshape(-1, 50))
        runs.append((texts, shared.tolist()))
    order, shared = repeated_passages.merge_runs(runs)
    flat = [t for texts, _ in runs for t in texts]
    assert [flat[i] for i in order] == sorted(flat)
    assert shared[1:].tolist() == [len(os.path.commonprefix([flat[a], flat[b]])) for a, b in zip(order, order[1:])]


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], DDL)
    assert byte_bpe.encode_documents(none, RANKS).count() == 0
    assert packing.pack(packing.tokenize_words(none, WORDS)).count() == 0
    assert quality_rules.judge(quality_rules.measure(none), F.lit(False)).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert sanitise.find_personal_data(none).count() == 0
    assert embedding_links.embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.9).count() == 0
    assert link_trust.judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), {"org/": "allow"}).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity([])).count() == 0
    assert quality_grades.grade_documents(none, quality_grades.fit_grades([]), 1).count() == 0


def test_words_met_before_are_looked_up_one_by_one():
    """The cost of a batch must not grow with the words that a worker remembers."""

    class OnlyLookedUp(dict):
        def __iter__(self):
            raise AssertionError("went through all remembered words")

    from tokenizers import Tokenizer

    known = packing.WordIds(WORDS, 2)
    known.encode(["some words of an earlier text"])
    known._known, known._older = {}, OnlyLookedUp(known._known)
    # The Greek word begins with a letter that normalization replaces.
    texts = ["earlier words, and newer ones.", "\u1f71λφα Words abc123 naïve", ""]
    whole = Tokenizer.from_file(WORDS)
    for text, ids in zip(texts, known.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]
