"""Token ids, counts and files against the public tokenizers library and a plain greedy split."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlens.llm import bpe, queries, token_blocks
from meterlens.llm.piece_counts import PieceCounter, piece_counts
from meterlens.llm.token_blocks import Coder, read_token_blocks, slots, write_token_blocks
from meterlens.llm.vocabulary import WORDS, tokenizer_file

ODD = [None, "", " ", "a  b", "a \n b", "x\n \ny ", " \n ", "<|endoftext|> a<|endoftext|>", "It's 漢字 ÀÉ\x1cz\x85", "x" * 50_000, "é" * 301]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def mixed_texts(n=300, seed=5):
    """Made-up strings of letters, marks, white space and special tokens."""
    draw = random.Random(seed)
    parts = ["a", "the", "ing", " ", " ", "  ", "\n", "\t", "\xa0", "'s", "'", "12", "é", "漢", ".", "!!", "<|endoftext|>", "\x1c"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(spark):
    texts, own = ODD + mixed_texts(), library("byte_bpe_50k.json")
    content = tokenizer_file("byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(texts)), "ids long, text string").withColumnRenamed("ids", "doc_id")
    rows = bpe.decode(bpe.encode(docs, content), content, text="decoded").collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected and row.text == texts[row.doc_id]
        assert row.decoded == own.decode(expected, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), content).count() == 0


def test_broken_bytes_decode_as_in_the_library():
    content, own, draw = tokenizer_file("byte_bpe_50k.json"), library("byte_bpe_50k.json"), random.Random(2)
    for _ in range(500):
        ids = [draw.randrange(300) for _ in range(8)]
        assert bpe.coder(content).decode(ids) == own.decode(ids, skip_special_tokens=False)


def test_rows_decode_each_for_itself(spark):
    # made-up ids: the bytes of é lie in two rows, so neither has the whole character
    content, own = tokenizer_file("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    first, second = (bpe.coder(content).bytes[b] for b in "é".encode())
    rows = [[first], [second], None, [], [first, second], [second, first]]
    encoded = spark.createDataFrame(list(enumerate(rows)), "doc_id long, ids array<int>").coalesce(1)
    found = {r.doc_id: r.text for r in bpe.decode(encoded, content).collect()}
    assert found == {k: own.decode(ids or [], skip_special_tokens=False) for k, ids in enumerate(rows)}
    assert found[4] == "é" and found[2] == ""
    replaced = bpe.decode(encoded, content, text="ids")
    assert replaced.columns == ["doc_id", "ids"] and {r.doc_id: r.ids for r in replaced.collect()} == found


def test_each_text_is_sent_to_python_once(spark):
    # made-up texts, more than are encoded at a time
    docs = spark.range(1200).selectExpr("id AS doc_id", "concat('text ', id) AS text").coalesce(1)
    content, own = tokenizer_file("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    encoded = bpe.encode(docs, content)
    assert all(r.ids == own.encode(r.text).ids and r.text == f"text {r.doc_id}" for r in encoded.collect())
    plan = encoded._jdf.queryExecution().analyzed().toString()
    assert " AS source#" not in plan


def test_piece_counts_equal_a_greedy_split(spark):
    counter = PieceCounter(tokenizer_file("byte_bpe_50k.json"))
    known = set(counter.tokens)

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word, n = word[next(k for k in range(min(len(word), 200), 0, -1) if word[:k] in known) :], n + 1
        return n

    texts = ODD + mixed_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_pieces for r in piece_counts(docs, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert found == {i: sum(greedy(w.encode()) for w in WORDS.findall(t or "")) for i, t in enumerate(texts)}


@pytest.mark.parametrize("n", [1, 511, 512, 513, 200_000])
def test_blocks_round_trip_from_every_checkpoint(n):
    draw = np.random.default_rng(n)
    ids = (draw.zipf(1.3, n) % 49_408).astype(np.uint32)
    coder = Coder(slots(np.bincount(ids, minlength=49_408)).astype(np.uint64).tobytes())
    words, states, places = coder.compress(ids)
    for k, (state, place) in enumerate(zip(states, places, strict=True)):
        rows = min(128, -(-n // 512) - 128 * k)
        part = ids[k * 128 * 512 :][: rows * 512]
        assert (coder.expand(words, state.copy(), place, rows)[: len(part)] == part).all()


def test_token_files_hold_all_documents_in_order(spark, scratch):
    texts, own = ODD + mixed_texts(), library("word_bpe_49k.json")
    rows = [(1000 - 3 * i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (1000, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part long").repartition(5)
    write_token_blocks(docs, tokenizer_file("word_bpe_49k.json"), f"{scratch}/tokens")
    read = {r.start: r.ids for r in read_token_blocks(spark, f"{scratch}/tokens").collect()}
    found = sorted(read_token_blocks(spark, f"{scratch}/tokens", checksums=True).collect(), key=lambda r: r.start)
    place = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")), strict=True):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, place, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes()) and read[place] == ids
        place += len(ids)


def test_token_files_of_no_documents(spark, scratch):
    write_token_blocks(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"), f"{scratch}/tokens")
    assert read_token_blocks(spark, f"{scratch}/tokens").count() == 0


def test_digests_of_all_documents(spark, sf0001):
    own = library("byte_bpe_50k.json")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = queries.encoded_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(own.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_words_encoded_together_have_the_ids_that_they_have_alone(monkeypatch):
    monkeypatch.setattr(token_blocks, "KEPT_WORDS", 20)  # so stretches are set aside and come back
    texts = [
        "İstanbul, x", "\u0958\u0958 ab", "½²a ab²", "it's o'neil's, 'tis", "a<|endoftext|>b <|endoftext|>", "e\u0301a, \u0301x", "ΑΣ, ΑΣ Σ",
        "가각 \u1100\u1161", "ﬁn, ǅ ab_c a_ a-b", "l'été's. don't.", "x" * 3000 + "!!", "", *(f"word{chr(97 + k)} other{chr(97 + k)}." for k in range(26)),
    ]
    own = token_blocks.Encoder(tokenizer_file("word_bpe_49k.json"), "I")
    for _ in range(2):
        found = [np.frombuffer(own.encode([t])[0], dtype=np.uint32).tolist() for t in texts]
        assert found == [own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_frequent_stretches_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_blocks, "KEPT_WORDS", 20)
    own = token_blocks.Encoder(tokenizer_file("word_bpe_49k.json"), "I")
    first = own.encode(["often, " * 50])[0]
    for start in "ab":  # made-up words, more than are kept
        own.encode([" ".join(f"{start}{chr(97 + k)}x" for k in range(26))])
    monkeypatch.setattr(own, "tokenizer", None)  # so nothing can be encoded any more
    assert own.encode(["\noften,  often,", None, ""]) == [first[: len(first) // 25], b"", b""]


def test_portions_hold_all_rows_in_order():
    batches = [pa.record_batch({"n": list(range(start, start + size))}) for start, size in ((0, 100), (100, 0), (100, 7), (107, 500))]
    found = list(token_blocks.portions(iter(batches), 1000))
    assert [n for part in found for n in part.column(0).to_pylist()] == list(range(607))
    assert all(1000 <= part.nbytes < 1300 for part in found[:-1]) and not list(token_blocks.portions(iter([]), 1000))
