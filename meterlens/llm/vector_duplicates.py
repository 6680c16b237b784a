"""Groups of embeddings that point the same way.

Equal vectors are put together first. The different ones are dealt into shards
by their id and each shard gets a small-world graph. Every vector is then
searched for in every shard: a task gets one graph and a slice of the vectors,
and returns how many links each has there and a spanning forest of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from meterlens.llm.components import connected_components
from meterlens.llm.small_world import SmallWorld
from meterlens.llm.stored import stored
from meterlens.workspace import run_folder

COSINE = 0.95
SHARDS, SHARD_VECTORS = 8, 200_000
SLICES, SLICE_VECTORS = 4, 65_536
PENDING = 4_000_000  # links held before they are reduced to a forest
COMMON = 1000  # a vector is common if it makes up more than one in so many rows, so fewer than that are
GRAPH = "width int, shard int, ids binary, vectors binary, copies binary, layers array<binary>, beam long"


def pack(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, vectors, copies) of a group's rows."""
    vectors = group.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return group.column("id").to_numpy(), vectors.astype(np.float32).reshape(len(group), -1), group.column("copies").to_numpy()


def build_graph(group: pa.Table) -> pa.Table:
    """The shard's graph as one row."""
    group = group.take(pa.array(np.random.default_rng(0).permutation(len(group))))  # levels are drawn at random
    ids, vectors, copies = pack(group)
    graph = SmallWorld(vectors)
    return pa.table({
        "width": group.column("width")[:1], "shard": group.column("shard")[:1],
        "ids": [ids.tobytes()], "vectors": [vectors.tobytes()], "copies": [copies.tobytes()],
        "layers": pa.array([[layer.tobytes() for layer in graph.layers]]), "beam": [graph.audited_beam(COSINE)],
    })


def spanning_labels(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, least id reached) for the ids of the links a[i]-b[i]."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, labels = ends[: len(a)], ends[len(a) :], np.arange(len(ids))
    while True:
        before = labels.copy()
        least = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, left, least)
        np.minimum.at(labels, right, least)
        labels = labels[labels]
        if (labels == before).all():
            return ids, ids[labels]


def search_shard(graphs: pa.Table, group: pa.Table) -> pa.Table:
    """A shard's graph and a slice of vectors to (a, b, n): n links of a, which reaches b."""
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    query_ids, n = group.column("id").to_numpy(), np.zeros(len(group), dtype=np.int64)
    if len(graphs) and len(group):
        queries = pack(group)[1].astype(np.float64)
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        row = graphs.to_pylist()[0]
        ids, copies = np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["copies"], dtype=np.int64)
        vectors = np.frombuffer(row["vectors"], dtype=np.float32).reshape(len(ids), -1)
        layers = [np.frombuffer(x, dtype=np.int32).reshape(-1, 32 if k == 0 else 16) for k, x in enumerate(row["layers"])]
        for query, node in SmallWorld(vectors, layers).pairs(queries, COSINE, row["beam"]):
            other = query_ids[query] != ids[node]
            query, node = query[other], node[other]
            np.add.at(n, query, copies[node])
            a.append(query_ids[query])
            b.append(ids[node])
            if sum(map(len, a)) > PENDING:
                a, b = ([x] for x in spanning_labels(np.concatenate(a), np.concatenate(b)))
    own, reached = spanning_labels(np.concatenate(a), np.concatenate(b))
    linked = n > 0
    ids, ends = np.append(query_ids[linked], own), np.append(query_ids[linked], reached)
    return pa.table({"a": ids, "b": ends, "n": np.append(n[linked], 0 * own)})


def vector_duplicates(vectors: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding)``: vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine in double precision is COSINE or
    more. n_links counts the others found for a vector; component_id is the
    least id reachable over links, kept says whether that is the vector itself.
    Vectors that are null, zero, or hold null or non-finite numbers are linked
    with nothing; others only with vectors of their own width. Of rows repeating
    an id the greatest vector counts. Rows without an id are kept and have no
    component; other columns don't matter. Links between equal vectors are all
    found; for the others beams are widened until samples of each shard find 99 of 100.
    """
    folder = run_folder(vectors.sparkSession, "vector_duplicates")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    key = ["hash", "hash_2"]  # 128 bits that stand for the vector
    usable = stored(usable.select("*", F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("hash_2")), f"{folder}/usable")
    groups = usable.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("embedding").alias("embedding"))
    groups = stored(groups.withColumn("width", F.size("embedding")), f"{folder}/groups")
    count = groups.count()
    shards, slices = max(shards, -(-count // SHARD_VECTORS)), max(SLICES, -(-count // SLICE_VECTORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = groups.select("id", "embedding", "copies", "width", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    graphs = stored(dealt.groupBy("width", "shard").applyInArrow(build_graph, GRAPH), f"{folder}/graphs")
    queries = dealt.drop("shard").select("*", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slices)).cast("int").alias("slice"), every(shards).alias("shard"))
    cell = ["width", "shard", "slice"]
    visits = graphs.select("*", every(slices).alias("slice")).groupBy(*cell).cogroup(queries.groupBy(*cell))
    found = stored(visits.applyInArrow(search_shard, "a long, b long, n long"), f"{folder}/links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    linked = groups.select(*key, "id", "copies").join(links, "id", "left").join(components, "id", "left").select(
        *key, "copies", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    linked = stored(linked, f"{folder}/linked")
    members, is_common = usable.select("vec_id", *key), F.col("copies") > usable.count() / COMMON
    common = F.broadcast(linked.where(is_common))
    found = members.join(common, key).unionByName(members.join(common, key, "left_anti").join(linked.where(~is_common), key))
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
