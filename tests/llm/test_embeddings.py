"""Embedding links against brute force on vectors made up for these tests."""

import numpy as np

from waitlens.llm import embedding_links
from waitlens.llm.embedding_links import link_embeddings


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for group in range(60):
        centre = rng.standard_normal(16)
        for _ in range(1 if group % 3 else 1 + group):
            rows.append((centre + 0.04 * rng.standard_normal(16), group % 4))
    rows += [(rows[0][0], rows[0][1])] * 3 + [(rows[0][0] * 5, rows[0][1]), (rows[0][0], None), (np.zeros(16), 1)]
    data = [(i * 2, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    data += [(1001, None, 1), (1003, [1.0, None], 1), (1005, [1.0, float("nan")], 1), (1007, [float("inf")] * 16, 1), (1009, [], 1)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in data
              if v and label is not None and None not in v and np.isfinite(v).all() and np.linalg.norm(v)}
    links = {i: {j for j, (b, m) in usable.items() if i != j and label == m and a @ b >= 0.98} for i, (a, label) in usable.items()}
    component = {i: i for i, _, _ in data}
    for _ in range(20):
        for i, near in links.items():
            component[i] = min([component[i], *(component[j] for j in near)])
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component) for r in link_embeddings(frame).collect()}
    assert got == {i: (len(links.get(i, ())), component[i]) for i, _, _ in data}
    assert link_embeddings(frame.limit(0)).count() == 0


def test_missed_pairs_weigh_as_much_as_a_large_group_in_the_audit(spark):
    rng = np.random.default_rng(2)
    hot = rng.standard_normal(16)
    rows = [hot + 0.01 * rng.standard_normal(16) for _ in range(300)]
    for _ in range(40):
        centre = rng.standard_normal(16)
        rows += [centre, centre + 0.01 * rng.standard_normal(16)]
    vectors = spark.createDataFrame([(i, 0, x.tobytes(), 1) for i, x in enumerate(rows)], "id long, cell long, vector binary, copies long")
    large = vectors.where("id < 300")
    links = large.selectExpr("id", "299L as others")
    components = large.selectExpr("id as node", "0L as component")
    assert embedding_links._audit(vectors, links, components, 0.98) < 0.1


def test_pairs_are_found_among_vectors_that_share_a_direction(spark):
    rng = np.random.default_rng(3)
    common = 2 * np.ones(32)
    rows = []
    for _ in range(1500):
        centre = common + rng.standard_normal(32)
        rows += [centre, centre + 0.2 * rng.standard_normal(32)]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = np.argwhere(np.triu(unit @ unit.T >= 0.985, 1))
    vectors = spark.createDataFrame([(i, 0, x.tobytes()) for i, x in enumerate(rows)], "id long, cell long, vector binary")
    slim = embedding_links._with_means(vectors)
    # More neighbours than one order compares: all of them are listed.
    graph = embedding_links._neighbours_in_order(slim, 0, 7, 96)
    for order in range(1, embedding_links.ORDERS):
        graph = graph.union(embedding_links._neighbours_in_order(slim, order, 7, 6))
    graph = embedding_links._settle(embedding_links._best(graph, 6), vectors, 6)
    found = {(x.a, x.b) for x in graph.collect()}
    assert np.mean([(a, b) in found or (b, a) in found for a, b in pairs.tolist()]) >= 0.98


def test_large_groups_are_counted_by_their_angles(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(12)
    # A tight core, a looser ring and a long chain that leads away from them, all in one component.
    rows = [centre + 0.02 * rng.standard_normal(12) for _ in range(200)] + [centre + 0.2 * rng.standard_normal(12) for _ in range(150)]
    aside = rng.standard_normal(12)
    rows += [centre + step * 0.05 * aside for step in range(60)]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    copies = np.array([1 + i % 3 for i in range(len(rows))])
    data = [(7, i, int(copies[i]), x.tobytes()) for i, x in enumerate(rows)]
    members = spark.createDataFrame(data, "component long, id long, copies long, vector binary")
    links = unit @ unit.T >= 0.98
    np.fill_diagonal(links, False)
    assert {x.id: x.others for x in embedding_links._count_links(members, 0.98).collect()} == dict(enumerate((links @ copies).tolist()))


def test_planted_copies_tell_what_a_search_misses(spark):
    rng = np.random.default_rng(6)
    rows = spark.createDataFrame([(i, 0, rng.standard_normal(24).tobytes()) for i in range(300)], "id long, cell long, vector binary")
    planted = embedding_links._planted(rows, 0.98)
    back = {x.id: x.origin for x in planted.collect()}
    assert set(back) == set(range(300, 600)) and set(back.values()) == set(range(300))
    half = spark.createDataFrame([(a, b if a % 2 else (b + 1) % 300, 0.982) for a, b in back.items()], embedding_links.EDGES)
    assert embedding_links._planted_recall(half, planted, 0.98, 6) == 0.5
    assert embedding_links._planted_recall(half, planted, 0.98, 1) == 1.0  # full lists of links are enlarged later


def test_rare_links_are_found(spark):
    rng = np.random.default_rng(7)
    rows = rng.standard_normal((4000, 32)) + 1.5
    for i in range(5):
        rows[3000 + i] = rows[i] + 0.15 * rng.standard_normal(32)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = {(int(a), int(b)) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.98, 1))}
    assert len(pairs) == 5
    frame = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    assert {(x.component, x.id) for x in link_embeddings(frame).where("n_links > 0 and component <> id").collect()} == pairs
