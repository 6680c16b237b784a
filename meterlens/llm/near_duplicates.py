"""Groups of documents that share most of their word shingles.

Every document is reduced to a fast similarity sketch, and documents that
agree in a band of it meet in a bucket. Each bucket then compares its members
on their full shingle sets, so every link is exact:

1. Documents with the same set are one class, whatever their number.
2. Buckets with the same members count once. A bucket is compared inside one
   task. A large one is dealt into blocks, each with the bucket's first member.
3. Where a large bucket's members are still of several components afterwards,
   those outside its largest component meet all others, block by block.
4. Links become connected components, each named by its least id.

Tasks return a spanning forest of the links they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from meterlens.llm.components import connected_components
from meterlens.llm.shingles import mix, shingle_sets, slices
from meterlens.llm.similarity_sketch import band_keys, sketches
from meterlens.llm.stored import stored
from meterlens.workspace import run_folder

PERCENT = 75
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 500, 1_000_000  # what a task compares at once, about
COLUMNS = 4096  # shingles counted at once


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, n_shingles, set_key, bands); set_key is equal for equal sets only."""
    for batch in batches:
        first = 0
        for texts in slices(batch.column(1).to_pylist()):
            values, offsets = shingle_sets(texts)
            keys = band_keys(sketches(values, offsets))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt)))])[offsets] for salt in (1, 2)]
            set_keys = np.column_stack([np.diff(s) for s in sums])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)),
                    pa.array(np.diff(offsets)),
                    pa.array([k.tobytes() for k in set_keys], pa.binary()),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), keys.shape[1]).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )
            first += len(texts)


def linked(values: np.ndarray, offsets: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Matrix telling which of the sets have a Jaccard similarity of at least ``percent``."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sizes), len(sizes)))
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    return (100 * common >= percent * union) & (common > 0)


def forest(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it reaches."""
    labels = np.arange(len(links))
    while True:
        reached = np.minimum(labels, np.where(links, labels[None, :], len(links)).min(axis=1, initial=len(links)))
        if (reached == labels).all():
            return labels
        labels = reached


def compare_group(group: pa.Table) -> pa.Table:
    """Links (a, b) between the documents (doc_id, text) of one block of a bucket."""
    ids = group.column("doc_id").to_numpy()
    texts = [t for part in slices(group.column("text").to_pylist()) for t in part]
    first = forest(linked(*shingle_sets(texts)))
    return pa.table({"a": ids, "b": ids[first]}).filter(pa.array(ids != ids[first]))


def _compared(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links found within the groups (key, block) of ``members``."""
    rows = members.join(texts, "doc_id").select("key", "block", "doc_id", "text")
    return rows.groupBy("key", "block").applyInArrow(compare_group, "a long, b long")


def near_duplicates(
    documents: DataFrame, block_documents: int = BLOCK_DOCUMENTS, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of distinct 5-word shingles have a
    Jaccard similarity of 0.75 or more. A text of fewer words is one shingle;
    one without words (or a null) has none and is linked with nothing.
    component_id is the least id reachable over links, kept says whether that
    is the document itself. Rows that repeat an id are one document having the
    links of all of them. Rows without an id are kept and have no component.
    Other columns don't matter. The block sizes bound what one task holds, not
    what is compared.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(
        texts.mapInArrow(sketch_batches, "doc_id long, n_shingles long, set_key binary, bands array<long>"),
        f"{folder}/sketches",
    )
    classes = (
        sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands"))
    )
    banded = stored(classes.select("doc_id", "n", F.explode("bands").alias("key")), f"{folder}/bands")
    buckets = (
        banded.groupBy("key")
        .agg(
            F.count("n").alias("members"),
            F.min("doc_id").alias("first"),
            F.sum("n").alias("size"),
            F.bit_xor(F.xxhash64("doc_id")).alias("content"),
        )
        .where("members > 1")
        .groupBy("members", "first", "size", "content")
        .agg(F.min("key").alias("key"))
        .withColumn(
            "blocks",
            F.ceil(F.greatest(F.col("members") / block_documents, F.col("size") / block_shingles)).cast("int"),
        )
    )
    members = stored(banded.join(buckets, "key").select("key", "doc_id", "first", "blocks"), f"{folder}/members")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    everywhere = F.when(F.col("doc_id") == F.col("first"), F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.select("key", "doc_id", F.explode(F.coalesce(everywhere, F.array(block))).alias("block"))
    links = stored(_compared(dealt, texts), f"{folder}/links")
    same_set = (
        sketched.where("n_shingles > 0").join(classes.select("set_key", F.col("doc_id").alias("b")), "set_key")
        .select(F.col("doc_id").alias("a"), "b")
    )
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(_across_blocks(large, links, texts, folder))
    components = connected_components(links.union(same_set.where("a <> b")))
    return sketched.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _across_blocks(members: DataFrame, links: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Links between members of different blocks of the same bucket, as far as they join components.

    Of two members of different components at least one is outside the
    bucket's largest component. Those outside form the rows of a grid of
    blocks and all members its columns.
    """
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    labelled = stored(
        members.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")),
        f"{folder}/labelled",
    )
    counted = labelled.groupBy("key", "component").agg(F.count("doc_id").alias("n"))
    main = counted.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
    open_buckets = main.where("most < n")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rows = labelled.join(open_buckets, "key").withColumn("own", block)
    outside = F.col("component") != F.col("main")
    strips = F.ceil((F.col("n") - F.col("most")) / (F.col("n") / F.col("blocks"))).cast("int")
    strip = F.pmod(F.xxhash64("doc_id"), strips).cast("int")
    all_strips = F.transform(F.sequence(F.lit(0), strips - 1), lambda s: s * F.col("blocks") + F.col("own"))
    all_blocks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: strip * F.col("blocks") + b)
    cells = F.when(outside, F.array_union(all_strips, all_blocks)).otherwise(all_strips)
    grid = rows.select("key", "doc_id", F.explode(cells).alias("block"))
    return stored(_compared(grid, texts), f"{folder}/links_across")
