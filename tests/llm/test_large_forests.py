"""Trees that split often, vectors of several lengths, and trust that travels far."""

import numpy as np

from stratum.llm import embedding_links, link_trust


def test_links_found_across_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "LEAF", 30)
    monkeypatch.setattr(embedding_links, "SAMPLE", 200)  # leaves finer than the sample resolves
    random = np.random.default_rng(2)
    wide, short = random.standard_normal((900, 32)), random.standard_normal((60, 8))
    vectors = [*wide, *(wide[:300] + 0.2 * random.standard_normal((300, 32))), *short, *(short[:30] * 3.0 + 0.01), *wide[:20]]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    found = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    links = np.zeros(len(rows), int)
    for size in (32, 8):
        at = np.array([i for i, v in enumerate(vectors) if len(v) == size])
        unit = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in at])
        links[at] = (unit @ unit.T >= 0.93).sum(1) - 1
    counted = np.array([got[i][0] for i in range(len(rows))])
    assert (counted <= links).all() and counted.sum() >= 0.97 * links.sum() > 600


def test_leaves_grow_with_the_vectors_a_sample_stands_for():
    unit = np.random.default_rng(4).standard_normal((500, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    tree = embedding_links.grow_tree(unit, 500 * 30 / 100_000, np.random.default_rng(1))
    assert len(tree.splits) > 2000
    row, leaf = tree.leaves(unit, 0.0)
    assert len(set(row.tolist())) == 500 and np.bincount(leaf).max() < 25
    equal = embedding_links.grow_tree(np.repeat(unit[:1], 100, 0), 1.0, np.random.default_rng(1))
    assert len(equal.splits) == 0


def test_trust_reaches_the_end_of_a_long_chain(spark):
    hosts = [f"h{i:02}" for i in range(20)]
    edges = spark.createDataFrame([(a, b, 1.0, 1.0) for a, b in zip(hosts, hosts[1:])], "a string, b string, share double, back double")
    seeds = spark.createDataFrame([(h, float(h == "h00"), float(h == "h19")) for h in hosts], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in link_trust.propagate(edges, seeds).collect()}
    for i, h in enumerate(hosts):
        assert np.allclose(got[h], (0.15 * 0.85**i, 0.15 * 0.85 ** (19 - i)), atol=1e-3) and min(got[h]) > 0
