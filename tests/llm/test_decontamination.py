"""Benchmark items found inside documents; all words are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from meterlens.llm.decontamination import RADIUS, STRIDE, Items, benchmark_passages, fingerprints, word_bits
from meterlens.llm.shingles import word_hashes


def words(seed: int, n: int) -> list[str]:
    own = random.Random(seed)
    return ["".join(own.choices("abcdefghij", k=6)) for _ in range(n)]


def test_items_inside_documents(spark):
    item, near = words(1, 40), words(1, 40)
    near[0] = "changed"
    texts = {
        1: words(2, 300) + item + words(3, 300),
        2: words(4, 50) + near,
        3: words(5, 400),
        4: item[:10] + words(6, 100),
    }
    rows = [(i, " ".join(t), "x") for i, t in texts.items()] + [(5, None, "x"), (6, "", None), (None, "odd", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_passages(documents, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7] == 1.0 and 0.75 <= found[2, 7] < 1
    assert benchmark_passages(documents.limit(0), benchmark).count() == 0
    assert benchmark_passages(documents, benchmark.limit(0)).count() == 0


def test_all_fingerprints_within_the_radius_are_found():
    own, size = random.Random(1), 96
    items = [words(k, 99) for k in range(100, 140)]
    copies = [[own.choice(words(k, 9)) if own.random() < 0.1 else word for word in item] for k, item in enumerate(items * 10)]
    index = Items([(k, " ".join(item)) for k, item in enumerate(items)])
    bits = word_bits(word_hashes([" ".join(sum(copies, [])).encode()])[0], STRIDE)
    item, place, prints, *_ = index.by_size[size]
    apart = np.bitwise_count(fingerprints(bits, size // STRIDE, size)[:, None] ^ prints).sum(axis=2)
    window, entry = np.nonzero(apart <= RADIUS)
    assert index.near(bits, size) == set(zip(item[entry].tolist(), (window * STRIDE - place[entry]).tolist(), strict=True))
    assert (apart[window, entry] > 15).any()


def test_short_items_are_found_word_for_word(spark):
    texts = ["well then What is  a meter made of", "what is a", "is a meter what is", "what is a meter", "of what"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is a meter"), (2, "a meter made of"), (3, "what")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in benchmark_passages(documents, benchmark).collect()}
    assert found == {(0, 1, 2), (0, 2, 4), (0, 3, 2), (1, 3, 0), (2, 3, 3), (3, 1, 0), (3, 3, 0), (4, 3, 1)}
