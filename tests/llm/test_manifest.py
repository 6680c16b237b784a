"""The tree over a dataset against one built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from meterlens.llm.manifest import FIELDS, folded, leaf_digest, read_proofs, siblings_digest, write_manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """(root, siblings of each leaf)."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(place):
            siblings[leaf] += nodes[k ^ 1 : (k ^ 1) + 1]
        nodes = [digest("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]
        place = [k // 2 for k in place]
    return nodes[0], siblings


def expected(rows: list[dict]) -> list[tuple]:
    """(doc_id, lang, leaf, subroot, root, digest of the proof) of each row."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for row in rows:
        leaves.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, digest("".join(value(row[f]) for f in FIELDS))))
    langs = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf for _, _, leaf in sorted(leaves[lang])]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    found = []
    for lang, upper in zip(langs, above, strict=True):
        for (known, doc_id, leaf), own in zip(sorted(leaves[lang]), trees[lang][1], strict=True):
            found.append((doc_id if known else None, lang, leaf, trees[lang][0], root, digest("".join(own + upper))))
    return found


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, level int, tree string"


def check(spark, rows: list[dict], folder: str) -> None:
    documents = spark.createDataFrame([(*(r[f] for f in FIELDS), 1, "x") for r in rows], SCHEMA).repartition(5)
    write_manifest(documents, folder)
    proofs = read_proofs(spark, folder)
    proofs = proofs.withColumn("proof", siblings_digest(F.col("siblings"))).withColumn("folded", folded(F.col("leaf"), F.col("siblings")))
    found = proofs.collect()
    key = lambda row: str(tuple(row))
    assert sorted([(r.doc_id, r.lang, r.leaf, r.subroot, r.root, r.proof) for r in found], key=key) == sorted(expected(rows), key=key)
    assert all(r.folded == r.root for r in found)


def test_trees_of_several_levels(spark, scratch):
    row = lambda i, lang: {"doc_id": i * 7 % 1009, "source": "web", "lang": lang, "n_chars": i, "text": f"text é {i}"}
    sizes = {"en": 700, "é": 256, "de": 257, "zz": 1, None: 3}
    check(spark, [row(i, lang) for lang, size in sizes.items() for i in range(size)], f"{scratch}/manifest")


def test_odd_documents(spark, scratch):
    row = lambda doc_id, text, lang="en": {"doc_id": doc_id, "source": None, "lang": lang, "n_chars": None, "text": text}
    rows = [row(None, None), row(None, None), row(None, ""), row(1, "x" * 300_000), row(1, "x"), row(1, "x"), row(2, "", ""), row(3, "a", None)]
    check(spark, rows, f"{scratch}/odd")
    check(spark, rows[:1], f"{scratch}/one")


def test_no_documents(spark, scratch):
    write_manifest(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_proofs(spark, f"{scratch}/none").count() == 0


def test_changed_documents_do_not_lead_to_the_root(spark, scratch):
    documents = spark.range(600).selectExpr("id AS doc_id", "'web' AS source", "'en' AS lang", "id AS n_chars", "string(id) AS text")
    write_manifest(documents, f"{scratch}/manifest")
    for column, value in (("text", F.concat("text", F.lit(" "))), ("lang", F.lit("de")), ("n_chars", F.col("n_chars") + 1)):
        changed = documents.where("doc_id % 50 = 0").withColumn(column, value).select("doc_id", leaf_digest().alias("changed"))
        proofs = read_proofs(spark, f"{scratch}/manifest").join(changed, "doc_id")
        assert proofs.count() == 12
        assert proofs.where(folded(F.col("changed"), F.col("siblings")) == F.col("root")).count() == 0
