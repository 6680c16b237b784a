"""Exact search for the vectors with the greatest inner products.

The squared distance of two vectors is the sum of their squared lengths less
twice their product, so a lower bound of the distance is an upper bound of the
product. The bound comes from the means and deviations of a vector's segments:
a few long ones first, then more and shorter ones for what is left. Products
are only worked out for vectors that may still be among a query's best.

All vectors are dealt into shards and the queries into slices. A task gets one
of each, and the best of all shards are put together for every query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

SEGMENTS = (4, 16)
SHARD_NUMBERS, SLICE_NUMBERS = 1 << 22, 1 << 19  # components of the vectors that a task gets at a time
CHUNK, SLAB = 4096, 256  # vectors and queries compared at a time
EXACT = 2.0**53  # whole numbers up to this are exact in double precision
FOUND = "query_id long, vec_id long, score long"


def quantised(embedding: str, scale: int = 256) -> Column:
    """Each component as floor(scale * x); null for a vector that is null or holds a null or non-finite component."""
    numbers = F.col(embedding).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(scale * x)))


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, times the root of their length.

    The product of two such rows is never below that of the vectors.
    """
    starts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    lengths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / np.sqrt(lengths)
    squares = np.add.reduceat(vectors * vectors, starts, axis=1)
    return np.hstack([means, np.sqrt(np.maximum(squares - means * means, 0))])


def matrix(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(ids, vectors) of rows (vec_id, vector) in ascending order of id."""
    group = group.sort_by("vec_id")
    vectors = group.column("vector").combine_chunks().flatten().to_numpy()
    return group.column("vec_id").to_numpy(), vectors.reshape(len(group), -1)


def best_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of each query's k best vectors, the smaller id first where scores are equal; minus infinity: no more."""
    rough, rough_queries = vectors.astype(np.float64), queries.astype(np.float64)
    longest = np.linalg.norm(rough, axis=1).max() * np.linalg.norm(rough_queries, axis=1).max()
    exact = np.float64 if longest < EXACT else object  # Python's whole numbers have no bound
    exact_vectors, exact_queries = vectors.astype(exact), queries.astype(exact)
    slack = 1e-9 * longest  # far more than the rounding of the bounds
    bounds = [(statistics(rough, n), statistics(rough_queries, n)) for n in SEGMENTS if 2 * n < vectors.shape[1]]
    found = np.zeros((len(queries), k), dtype=np.int64)
    scores = np.full((len(queries), k), -np.inf, dtype=exact)
    for first in range(0, len(vectors), CHUNK):
        for start in range(0, len(queries), SLAB):
            rows = slice(start, start + SLAB)
            worst, left = scores[rows, -1:], np.arange(first, min(first + CHUNK, len(vectors)))
            for of_vectors, of_queries in bounds:  # later vectors have greater ids, so an equal score is not enough
                left = left[(of_queries[rows] @ of_vectors[left].T + slack > worst).any(axis=0)]
            new = exact_queries[rows] @ exact_vectors[left].T
            new[query_ids[rows, None] == ids[None, left]] = -np.inf
            better = (new > worst).any(axis=0)
            all_scores = np.hstack([scores[rows], new[:, better]])
            all_ids = np.hstack([found[rows], np.broadcast_to(ids[left[better]], (len(new), better.sum()))])
            order = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
            scores[rows], found[rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
    return found, scores


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of ``vectors(vec_id, vector)`` with the greatest products with each query.

    ``vector`` holds whole numbers and ``is_query``, a condition on vec_id, says which
    rows are queries; they are searched among all rows but their own. Equal
    scores are ranked by vec_id. A query with fewer others gets them all.
    Rows whose vector is null or holds nulls, and rows without an id, take no
    part; of rows repeating an id the greatest vector counts. Vectors are only
    compared with those of the same width. Scores beyond the range of a long
    are given as its end.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    usable = own.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    usable = usable.groupBy("vec_id").agg(F.max("vector").alias("vector")).withColumn("width", F.size("vector"))
    queries = usable.where(is_query)
    numbers = lambda rows: rows.agg(F.coalesce(F.sum("width"), F.lit(0))).first()[0]
    shards = max(2 * spark.sparkContext.defaultParallelism, -(-numbers(usable) // SHARD_NUMBERS))
    slices = max(1, -(-numbers(queries) // SLICE_NUMBERS))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = usable.select("*", dealt(shards).alias("shard"), every(slices).alias("slice"))
    right = queries.select("*", every(shards).alias("shard"), dealt(slices).alias("slice"))

    def search(shard: pa.Table, part: pa.Table) -> pa.Table:
        if not len(shard) or not len(part):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        query_ids, wanted = matrix(part)
        found, scores = best_in_shard(*matrix(shard), query_ids, wanted, k)
        real = scores > -np.inf
        ends = np.iinfo(np.int64)
        values = [min(max(int(s), ends.min), ends.max) for s in scores[real]]
        return pa.table({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": found[real], "score": pa.array(values, pa.int64())})

    cell = ["width", "shard", "slice"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
