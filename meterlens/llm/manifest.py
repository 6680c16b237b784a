"""A Merkle tree over the documents of a dataset, with a proof for each of them.

Documents are leaves, ordered by id within their language. Two neighbours are
hashed together, level by level, until one digest is left for the language, and
the languages' digests likewise give that of the dataset. A document can then be
checked against this one digest with the siblings on its way up.

Only every STEP-th level is stored, as blocks of 2 ** STEP neighbours. Proofs
are extracted from the top down: each block's levels in between are computed
again from its stored nodes, the siblings are taken from them, and the levels
are dropped. No task holds more than one block at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from meterlens.llm.columns import let
from meterlens.llm.stored import stored

STEP = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [F.col(f).cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _numbered(nodes: DataFrame, folder: str) -> DataFrame:
    """``nodes(tree, item, digest)`` with their place in the tree from 0, by item and digest, and the tree's size.

    Nodes are sorted over all partitions at once, so a tree may be of any size.
    """
    order = ["tree", "item", "digest", "row"]  # equal rows are told apart, so that they can be dealt to several tasks
    rows = nodes.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(rows.select("tree", "item", "digest", F.monotonically_increasing_id().alias("at")), f"{folder}/sorted")
    part = F.shiftright("at", 33)  # the partition's number
    runs = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select(F.col("tree").alias("run_tree"), "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    joined = placed.join(runs, F.col("tree").eqNullSafe(F.col("run_tree")) & (part == F.col("part")))
    return joined.select("tree", "item", "digest", (F.col("at") + F.col("shift")).alias("at"), "size")


def _levels(digests: Column, size: Column) -> Column:
    """The block's nodes and all levels above them, up to STEP or to the top of a tree that has only this block."""
    steps = F.filter(F.array(*(F.lit(2**k) for k in range(STEP))), lambda nodes: nodes < size)

    def above(level: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: digest(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))))

    return F.aggregate(steps, F.array(digests), lambda found, _: F.concat(found, F.array(above(F.element_at(found, -1)))))


def _siblings(levels: Column, at: Column) -> Column:
    """What stands beside the node at ``at`` and those above it: (digest or null, whether it is on the left)."""
    below = F.slice(levels, 1, F.size(levels) - 1)

    def beside(level: Column, k: Column) -> Column:
        own = F.call_function("shiftright", at, k)
        return F.struct(F.get(level, own.bitwiseXOR(F.lit(1))).alias("digest"), (own % 2 == 1).alias("left"))

    return F.transform(below, beside)


def _grow(nodes: DataFrame, folder: str) -> DataFrame:
    """Store every STEP-th level over ``nodes(tree, item, digest)``; the top of each tree as (tree, digest)."""
    level, nodes = 0, _numbered(nodes, folder)
    while True:
        members = F.sort_array(F.collect_list(F.struct("at", "digest", "item"))).alias("members")
        blocks = nodes.groupBy("tree", F.shiftright("at", STEP).alias("block"), "size").agg(members)
        blocks = stored(blocks, f"{folder}/levels/level={level}")
        top = F.get(F.element_at(_levels(F.col("members.digest"), F.col("size")), -1), 0)
        tops = blocks.select("*", top.alias("digest"))  # on its own: in a lambda, "size" would mean the alias below
        none = F.lit(None).cast(nodes.schema["item"].dataType).alias("item")
        nodes = tops.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / 2**STEP).alias("size"), "digest", none)
        if (blocks.agg(F.max("size")).first()[0] or 0) <= 2**STEP:
            return nodes.select("tree", "digest")
        level += 1


def _extract(spark: SparkSession, folder: str, above: DataFrame) -> DataFrame:
    """(tree, item, digest, siblings, subroot, root) of all nodes, given (tree, siblings, subroot, root) of the trees' tops."""
    levels, above = spark.read.parquet(f"{folder}/levels"), above.withColumn("at", F.lit(0).cast("long"))
    for level in range(levels.agg(F.max("level")).first()[0] or 0, -1, -1):
        tops = above.select(F.col("tree").alias("top_tree"), F.col("at").alias("top"), "siblings", "subroot", "root")
        under = F.col("tree").eqNullSafe(F.col("top_tree")) & (F.col("block") == F.col("top"))
        blocks = levels.where(F.col("level") == level).join(tops, under)
        members = let(
            _levels(F.col("members.digest"), F.col("size")),
            lambda levels: F.transform("members", lambda m, i: F.struct(m.alias("node"), _siblings(levels, i).alias("own"))),
        )
        found = blocks.select("tree", "siblings", "subroot", "root", F.explode(members).alias("m"))
        above = found.select("tree", "m.node.*", F.concat("m.own", "siblings").alias("siblings"), "subroot", "root")
    return above


def write_manifest(documents: DataFrame, folder: str) -> None:
    """Store the tree over ``documents(doc_id, text, lang, source, n_chars)`` in the new folder ``folder``.

    Nulls are hashed as such: documents without a language form one of their
    own, the first, and those without an id come first in it. Repeated rows are
    leaves of their own, other columns don't count. Without documents there is
    no digest of the dataset.
    """
    leaves = documents.select(F.col("lang").alias("tree"), F.col("doc_id").alias("item"), leaf_digest().alias("digest"))
    subroots = stored(_grow(leaves, f"{folder}/documents"), f"{folder}/subroots")
    root = _grow(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("item"), "digest"), f"{folder}/languages")
    root.select("digest").write.parquet(f"{folder}/root")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a stored manifest: doc_id, lang, leaf, subroot, root and siblings.

    ``siblings`` are the digests next to the document's way to the root, from
    the leaf up, each with the side it stands on; null where a node is alone.
    """
    root = spark.read.parquet(f"{folder}/root").select(
        F.lit(0).alias("tree"), F.array().cast("array<struct<digest:string,left:boolean>>").alias("siblings"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
    )
    languages = _extract(spark, f"{folder}/languages", root)
    tops = languages.select(F.col("item").alias("tree"), "siblings", F.col("digest").alias("subroot"), "root")
    found = _extract(spark, f"{folder}/documents", tops)
    return found.select(F.col("item").alias("doc_id"), F.col("tree").alias("lang"), F.col("digest").alias("leaf"), "subroot", "root", "siblings")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with these siblings."""

    def step(node: Column, sibling: Column) -> Column:
        other = F.coalesce(sibling["digest"], F.lit(""))
        return F.when(sibling["left"], digest(other, node)).otherwise(digest(node, other))

    return F.aggregate(siblings, leaf, step)


def siblings_digest(siblings: Column) -> Column:
    """Digest of a proof: all its siblings from the leaf up."""
    return F.sha2(F.array_join(siblings["digest"], ""), 256)
