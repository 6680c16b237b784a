"""Line deduplication against a comparison of all lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from meterlens.llm.line_dedup import EDITS, LEAST_CHARS, dedup_lines, near, signature


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(draw: random.Random, text: str, edits: int, letters: str) -> str:
    chars = list(text)
    for _ in range(edits):
        place = draw.randrange(len(chars) + 1)
        kind = draw.choice(["insert", "change", "delete"])
        if kind == "insert":
            chars.insert(place, draw.choice(letters))
        elif place < len(chars):
            chars[place : place + 1] = [draw.choice(letters)] if kind == "change" else []
    return "".join(chars)


def test_edit_distance_within_the_band(spark):
    draw = random.Random(1)
    bases = ["".join(draw.choice("abé") for _ in range(draw.randint(1, 12))) for _ in range(1500)]
    pairs = [(a, b) for a in bases if (b := edited(draw, a, draw.randint(0, 4), "abé"))]
    df = spark.createDataFrame(pairs, "a string, b string")
    for row in df.withColumn("near", near(F.col("a"), F.col("b"))).collect():
        assert row.near == (distance(row.a, row.b) <= EDITS), (row.a, row.b)


def test_signatures_of_near_lines_are_close(spark):
    draw = random.Random(2)
    bases = ["".join(draw.choice("abé ") for _ in range(draw.randint(3, 30))) for _ in range(1500)]
    df = spark.createDataFrame([(a, edited(draw, a, EDITS, "abé ")) for a in bases], "a string, b string")
    apart = F.bit_count(signature(F.col("a")).bitwiseXOR(signature(F.col("b"))))
    assert df.select(F.max(apart)).first()[0] <= 4 * EDITS


def test_lines_match_comparison_of_all_lines(spark):
    draw = random.Random(4)
    letters = "abcdé "
    bases = ["".join(draw.choice(letters) for _ in range(draw.randint(LEAST_CHARS - 3, 45))) for _ in range(40)]
    docs = []
    for doc_id in range(60):
        lines = [edited(draw, draw.choice(bases), draw.choice([0, 0, 1, 2, 3, 4]), letters) for _ in range(draw.randint(1, 6))]
        docs.append((doc_id, "\n".join(lines)))
    docs += [(60, "short\n\n \nshort"), (61, "\n \nshort\nshorter")]
    earlier, expected = [], {}
    for doc_id, text in docs:
        kept = []
        for line in text.split("\n"):
            near = len(line) >= LEAST_CHARS and any(len(e) >= LEAST_CHARS and distance(line, e) <= EDITS for e in earlier)
            if not line.strip() or not (near or line in earlier):
                kept.append(line)
            earlier.append(line)
        expected[doc_id] = "\n".join(kept)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.text for r in dedup_lines(df).collect()}
    assert found == expected


def check_against_all(spark, lines: list[str]) -> None:
    """Compare the lines, one document each, with a comparison of all of them."""
    expected = {i: any(distance(line, e) <= EDITS for e in lines[:i]) for i, line in enumerate(lines)}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.n_removed == 1 for r in dedup_lines(docs).collect()} == expected
    assert len(set(expected.values())) == 2


def test_crowds_of_lines_with_common_segments(spark, monkeypatch):
    draw = random.Random(6)
    text = lambda size, letters="abcdefgh ": "".join(draw.choice(letters) for _ in range(size))
    before, after, whole = text(20), text(20), text(50)
    common = [before + text(draw.randint(6, 8), "abcd") + after for _ in range(40)]  # differ in one place only
    copies = [edited(draw, whole, draw.randint(1, 5), "abcdefgh ") for _ in range(30)]  # differ anywhere
    lines = common + copies
    draw.shuffle(lines)
    monkeypatch.setattr("meterlens.llm.line_dedup.CROWD", 8)
    check_against_all(spark, lines)


def test_odd_rows(spark):
    line, other = "the same line in every document", "another line that stands alone"
    rows = [(2, f"{line}\n{other}\nshort\nshort"), (None, line), (1, None), (3, ""), (4, f"{line}\n"), (5, other), (5, other), (6, "x" * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("1 AS row", "doc_id", "text", "'a' AS no", "2 AS n_lines")
    found = dedup_lines(docs)
    assert found.columns == ["row", "doc_id", "text", "no", "n_lines", "n_removed"]
    texts = sorted(((r.doc_id or 0, r.text, r.n_lines, r.n_removed) for r in found.collect()), key=str)
    assert texts == sorted([
        (0, line, 1, 0), (1, None, 0, 0), (2, f"{other}\nshort", 4, 2), (3, "", 1, 0), (4, "", 2, 1),
        (5, "", 1, 1), (5, "", 1, 1), (6, "x" * 40_000, 1, 0),
    ], key=str)
    assert dedup_lines(docs.limit(0)).count() == 0
