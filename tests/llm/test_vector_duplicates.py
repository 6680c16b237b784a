"""Links between vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from meterlens.llm.small_world import SmallWorld
from meterlens.llm.vector_duplicates import vector_duplicates


def test_links_match_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(7)
    centers = draw.normal(size=(40, 16))
    near = centers[draw.integers(0, 40, 900)] + draw.normal(size=(900, 16)) * draw.choice([0.05, 0.2, 0.3], (900, 1))
    vectors = np.concatenate([near, centers[:1] + draw.normal(size=(500, 16)) * 0.05, draw.normal(size=(200, 16))]).astype(np.float32)
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vector_duplicates(df, shards=3).collect()}
    assert len(found) == len(vectors)
    total = sum(r.n_links for r in found.values())
    assert 0.99 * links.sum() <= total <= links.sum()
    label = np.arange(len(vectors))
    while (new := np.minimum(label, np.where(links, label, len(label)).min(axis=1))).tolist() != label.tolist():
        label = new
    same = [found[i].component_id == label[i] for i in range(len(label))]
    assert np.mean(same) > 0.99
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values())


def test_large_groups_of_equal_and_nearly_equal_vectors(spark):
    draw = np.random.default_rng(3)
    same = np.repeat(draw.normal(size=(1, 24)), 3000, axis=0)
    near = draw.normal(size=(1, 24)) + draw.normal(size=(1000, 24)) * 1e-4
    vectors = np.concatenate([same, near, draw.normal(size=(2000, 24))]).astype(np.float32).tolist()
    df = spark.createDataFrame([(5999 - i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(df, shards=2).collect()}
    assert {found[5999 - i] for i in range(3000)} == {(2999, 3000)}
    assert {found[5999 - i] for i in range(3000, 4000)} == {(999, 2000)}
    assert len(found) == 6000


def test_search_ends_among_equal_vectors():
    draw = np.random.default_rng(5)
    vectors = np.concatenate([np.repeat(draw.normal(size=(1, 16)), 400, axis=0), draw.normal(size=(1500, 16))])
    graph = SmallWorld(draw.permutation(vectors).astype(np.float32))
    found = sum(len(query) for query, _ in graph.pairs(graph.unit, 0.95, graph.audited_beam(0.95)))
    true = (graph.unit @ graph.unit.T >= 0.95).sum()
    assert 0.99 * true <= found <= true


def test_odd_vectors(spark):
    rows = [
        (4, [1.0, 0.0]), (3, [2.0, 0.1]), (3, [2.0, 0.1]), (None, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (5, [float("nan"), 1.0]),
        (6, [float("inf"), 1.0]), (7, [None, 1.0]), (8, [1.0]), (9, []), (10, [0.0, -1.0]),
        (11, [3.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "0 AS shard", "1 AS component")
    found = sorted(((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in vector_duplicates(df).collect()), key=str)
    alone = [(str(i), 0, i, True) for i in (1, 2, 5, 6, 7, 9, 10)]
    assert found == sorted([*alone, ("8", 1, 8, True), ("11", 1, 8, False), ("4", 1, 3, False), ("3", 1, 3, True), ("3", 1, 3, True), ("None", 0, None, True)], key=str)
    assert vector_duplicates(df.limit(0)).count() == 0
