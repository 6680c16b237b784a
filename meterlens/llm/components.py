"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meterlens.workspace import shared_folder


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``: the least node that it reaches.

    Alternating star steps: first every node hands its greater neighbours to
    its least one, then its lesser neighbours. Links shrink to one star per
    component within a logarithmic number of rounds, also on long chains. A
    node with very many links is reduced by a partial aggregate; its rows are
    only joined, never gathered. Null ends and links of a node with itself
    don't count. Each round is checkpointed to the shared folder.
    """
    shared_folder(links.sparkSession)  # names the checkpoint folder if the session has none yet
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    before = None
    for _ in range(max_rounds):
        after = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = after
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = small.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
    raise RuntimeError(f"components still changing after {max_rounds} rounds")
