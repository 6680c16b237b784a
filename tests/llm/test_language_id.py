"""Languages told apart by their characters; all are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from meterlens.llm import language_id
from meterlens.llm.language_id import identify_languages, train


def text(letters: str, seed: int) -> str:
    own = random.Random(seed)
    return " ".join("".join(own.choices(letters, k=5)) for _ in range(60))


def test_unseen_texts_get_their_language(spark):
    schema = "doc_id long, text string, lang string"
    known = [(k, text("abcde" if k % 2 else "vwxyz", k), "aa" if k % 2 else "vv") for k in range(60)]
    models = train(spark.createDataFrame(known, schema))
    unseen = [(100, text("abcde", 100), "vv"), (101, text("vwxyz", 101), None), (102, None, "aa"), (103, "12 !", "aa"), (104, "", None), (105, "😀 👍🏽", "aa")]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(unseen, schema), models).collect()}
    assert {k: r.lang_pred for k, r in found.items()} == {100: "aa", 101: "vv", 102: "und", 103: "und", 104: "und", 105: "und"}
    assert all(0 <= r.score <= 1 for r in found.values())


def signs(own: np.random.Generator, n: int) -> str:
    return "".join(map(chr, own.integers(0x4E00, 0x4E00 + 3000, n)))


def test_language_of_thousands_of_letters(spark):
    own = np.random.default_rng(1)
    known = [(signs(own, 10_000), "zz") for _ in range(150)] + [(text("abcde", k), "aa") for k in range(20)]
    models = train(spark.createDataFrame(known, "text string, lang string"))
    unseen = spark.createDataFrame([(signs(own, 500),) for _ in range(50)], "text string")
    assert {(r.lang_pred, r.rejected) for r in identify_languages(unseen, models).collect()} == {("zz", False)}


def test_several_tables_give_what_one_gives(spark, monkeypatch):
    known = spark.createDataFrame([(text("abcdefgh" if k % 2 else "efghijkl", k), "aa" if k % 2 else "ee") for k in range(40)], "text string, lang string")
    unseen = spark.createDataFrame([(k, text(letters, k)) for k, letters in enumerate(["abcdefgh", "efghijkl", "efgh", "xyz"], 100)] + [(1, None), (2, "é")], "doc_id long, text string")
    found = []
    for cells in (10**9, 5000):
        monkeypatch.setattr(language_id, "TABLE_CELLS", cells)
        models = train(known)
        rows = sorted(identify_languages(unseen, models).collect(), key=lambda r: r.doc_id)
        found.append((len(models.tables), [(r.doc_id, r.lang_pred, round(r.score, 6), r.rejected) for r in rows]))
    assert found[0][0] == 1 < found[1][0]
    assert found[0][1] == found[1][1]
