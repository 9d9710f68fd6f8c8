"""Links between embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from tillroll.llm import near_vectors


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 60)
    random = np.random.default_rng(3)
    centres = random.standard_normal((300, 32))
    copies = centres[random.integers(0, 40, 200)] + 0.12 * random.standard_normal((200, 32))
    vectors = np.vstack([centres, copies, centres[:5], centres[:1]]).astype(np.float32)
    odd = [None, [], [0.0] * 32, [1.0] * 31 + [None], [1.0] * 31 + [float("nan")], [float("inf")] * 32, [1.0] * 8]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies int")
    got = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in range(20):
        group = np.where(linked, group[None, :], len(unit)).min(axis=1)
    count = linked.sum(axis=1) - 1
    found = sum(got[i].n_links for i in range(len(unit)))
    assert 0.98 * count.sum() <= found <= count.sum()
    assert np.mean([got[i].component_id == group[i] for i in range(len(unit))]) > 0.98
    assert all((got[1000 + i].n_links, got[1000 + i].kept) == (0, True) for i in range(len(odd)))
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_links_of_a_region_larger_than_all_leaves(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 60)
    random = np.random.default_rng(4)
    copies = random.standard_normal(32) + 0.1 * random.standard_normal((1_200, 32))
    vectors = np.vstack([random.standard_normal((2_400, 32)), copies])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    count = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert count.max() > 1_000 and all(got[i] <= n for i, n in enumerate(count))
    assert sum(got.values()) >= 0.98 * count.sum()


def test_every_length_is_searched(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 60)
    random = np.random.default_rng(6)
    vectors = [v for size, n in ((24, 400), (16, 300), (2, 1)) for v in random.standard_normal((n, size)) for _ in range(2)]
    near = [(v * (1 + 0.05 * (i % 2) * random.standard_normal(len(v)))).tolist() for i, v in enumerate(vectors)]
    table = spark.createDataFrame(list(enumerate(near)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in near_vectors.near_vectors(table).collect()}
    assert np.mean([got[i] == i - i % 2 for i in range(len(near))]) > 0.99
    assert got[1401] == 1400


def test_a_deep_forest_finds_links_at_the_threshold():
    """With 17 levels, as for 100 million vectors, few links just above the threshold are missed."""
    random = np.random.default_rng(7)

    def unit(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    sample, a, aside = (unit(random.standard_normal((n, 64))) for n in (20_000, 3_000, 3_000))
    aside = unit(aside - (aside * a).sum(axis=1, keepdims=True) * a)
    b = 0.951 * a + (1 - 0.951**2) ** 0.5 * aside
    found, size = np.zeros(len(a), bool), 0
    for seed in range(near_vectors.trees_needed(17, 0.95)):
        tree = near_vectors.grow(sample, 17, seed, 0.95)
        row, leaf, own = near_vectors.leaves(a, tree)
        home = leaf[own][np.argsort(row[own])]
        found |= near_vectors.reaches(b @ tree.directions.T, home, tree)
        size += sum(part.nbytes for part in tree)
    assert found.mean() >= 0.98
    assert size < 4_000_000


def test_codes_miss_no_link():
    random = np.random.default_rng(5)
    some = random.standard_normal((200, 16))
    vectors = np.vstack([some, some + 0.3 * random.standard_normal((200, 16)), random.standard_normal((400, 16))])
    own = random.random(len(vectors)) < 0.5
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & own[:, None] & ~np.eye(len(unit), dtype=bool)
    wanted = linked.any(axis=0) | linked.any(axis=1)
    found = near_vectors.may_link(near_vectors._codes(vectors), own, 0.95)
    assert wanted.any() and found[wanted].all() and found.mean() < 0.8
