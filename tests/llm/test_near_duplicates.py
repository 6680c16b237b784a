"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from meterlens.llm.near_duplicates import near_duplicates


def brute(rows):
    """{doc_id: (n_shingles, component_id)} by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        runs = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets[doc_id] = runs
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {d: (len(sets[d]), root(d)) for d in ids}


def made_up_documents(seed: int = 3):
    """Texts of invented words: copies, edited copies in two families, shared passages, short and empty texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeßé") for _ in range(draw.randint(1, 7)))
    rows = []
    for _ in range(6):
        base = [word() for _ in range(draw.randint(60, 150))]
        for _ in range(25):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    passage = " ".join(word() for _ in range(30))
    rows += [f"{' '.join(word() for _ in range(30))} {passage}" for _ in range(20)]
    rows += ["", None, "  \n\t", "One two", "one TWO", "one two three", "É x", "é x", " a b c d e ", "a b\x0bc\nd e", "a\xa0b c d e"]
    return [(7 * i + 3, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("blocks", [{}, {"block_documents": 4}])
def test_groups_match_comparison_of_all_pairs(spark, blocks):
    rows = made_up_documents()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), **blocks).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_odd_rows(spark):
    text = "p q r s t u v w x y z"
    rows = [(5, text, 1), (5, text, 2), (9, text, 3), (None, text, 4), (2, None, None), (7, "z " * 90_000, 5), (8, "z " * 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key long").selectExpr("*", "1 AS component", "2 AS n_shingles")
    found = sorted((str(r.doc_id), r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == sorted([
        ("5", 7, 5, True), ("5", 7, 5, True), ("9", 7, 5, False), ("None", 7, None, True), ("2", 0, 2, True), ("7", 1, 7, True), ("8", 1, 7, False)
    ])
    assert near_duplicates(docs.limit(0)).count() == 0
