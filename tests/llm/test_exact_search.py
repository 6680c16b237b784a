"""Greatest products against a comparison of all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from meterlens.llm import exact_search
from meterlens.llm.exact_search import quantised, statistics, top_products


def brute(vectors: dict[int, list[int]], queries: list[int], k: int) -> list[tuple]:
    found = []
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_matches_comparison_of_all(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_NUMBERS", 4000)  # many shards and slices
    monkeypatch.setattr(exact_search, "SLICE_NUMBERS", 1000)
    draw = np.random.default_rng(2)
    near = draw.integers(-90, 90, (12, 40))[draw.integers(0, 12, 900)] + draw.integers(-9, 9, (900, 40))
    same = np.repeat(draw.integers(-90, 90, (1, 40)), 300, axis=0)  # ties
    vectors = {3 * i - 500: v for i, v in enumerate(np.concatenate([near, same]).tolist())}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(3)
    assert rows(top_products(df, F.col("vec_id") % 20 == 0)) == sorted(brute(vectors, [i for i in vectors if i % 20 == 0], 5))


def test_bounds_are_never_below_the_product():
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=(200, 37)), draw.normal(size=(200, 37)) + 1
    b[:50] = a[:50]
    products = a @ b.T
    for segments in (1, 4, 16, 50):
        assert (statistics(a, segments) @ statistics(b, segments).T >= products - 1e-9).all()


def test_odd_vectors(spark):
    odd = [(1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (None, [9.0, 9.0]), (5, [])]
    good = [(0, [1.0, 0.5]), (6, [-0.001, 0.0]), (7, [1.0, 0.25]), (7, [1.0, 0.25]), (8, [2.0, 2.0]), (9, [1.0]), (10, [0.0, 0.0])]
    df = spark.createDataFrame(odd + good, "vec_id long, embedding array<double>").selectExpr("*", "1 AS shard", "2 AS score")
    vectors = df.withColumn("vector", quantised("embedding"))
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in good}
    assert rows(top_products(vectors, F.lit(True), 3)) == sorted(brute(whole, list(whole), 3))
    assert top_products(vectors.limit(0), F.lit(True)).count() == 0
    huge = {0: [2**62, 5], 1: [1, 1], 2: [1, 2], 3: [-1, 1]}
    large = spark.createDataFrame(list(huge.items()), "vec_id long, vector array<long>")
    assert rows(top_products(large, F.col("vec_id") == 0)) == brute(huge, [0], 5)
