"""Compressed token files: all documents' token ids in order of their ids.

A file set is a folder of Parquet tables:

* ``blocks``: one row per block of whole documents with its part and first
  token there, the documents' ids and token counts, the compressed ids, their
  checksum and the checkpoints
* ``frequencies``: how often each token id stands in 2^20 slots, the one table
  with which all blocks are compressed

Ids are compressed by a range asymmetric numeral system. A block is cut into
rows of LANES ids and each column has a coder of its own, all writing to one
stream of 32-bit words. A checkpoint holds the coders' states and the place in
the stream before every CHECK_ROWS-th row, so decoding can begin there.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from meterlens.llm.stored import stored

END_ID = 1
SCALE = 20  # frequencies sum to 2^SCALE
LANES, CHECK_ROWS = 512, 128
BLOCK_TOKENS = 262_144
KEPT_WORDS, KEPT_LENGTH = 600_000, 60  # stretches that a Python worker remembers, and their bytes at most
PORTION = 8_000_000  # bytes of text encoded at once
NOTHING = pa.scalar(b"", pa.large_binary())
LEAST = np.uint64(2**31)  # states stay from here to 2^63
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII punctuation but for the apostrophe, which also begins endings

BLOCKS = (
    "part int, first long, doc_ids array<long>, counts array<int>, n_tokens long, words binary, "
    "check_states binary, check_places array<int>, crc32 long"
)


class Encoder:
    """Ids of whole texts from a tokenizer that drops white space and treats each stretch between it alone.

    The stretches met so far are kept as one Arrow array with their ids and
    uses beside it, so Python handles a stretch only when it is new.
    """

    def __init__(self, content: str, kind: str):
        self.kind = kind
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are the parallelism
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.stretches = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        self.uses = np.zeros(0, dtype=np.int64)
        self.apart: dict[str, bool] = {}
        suffix = json.loads(content)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that end a word
        if suffix and '"ByteLevel"' in content:  # so that each word has an id that ends it
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as numbers of the array type ``kind``; each stretch is encoded when it first occurs."""
        found = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()).fill_null(""))
        held = len(self.stretches)
        coded = pa.concat_arrays([self.stretches, found.flatten()]).dictionary_encode()  # those held keep their places
        places, fresh = coded.indices[held:], self._learn(coded.dictionary[held:].to_pylist())
        self.stretches, self.ids = coded.dictionary, pa.concat_arrays([self.ids, pa.array(fresh, pa.large_binary())])
        joined = pc.binary_join(pa.ListArray.from_arrays(found.offsets, self.ids.take(places)), NOTHING).to_pylist()
        self.uses = np.bincount(places, minlength=len(self.ids)) + np.pad(self.uses, (0, len(fresh)))
        self._forget()
        return joined

    def _forget(self) -> None:
        """Drop long stretches and, if there are too many, all but the most used; older uses count for less."""
        keep = np.flatnonzero(pc.binary_length(self.stretches).to_numpy() <= KEPT_LENGTH)
        if len(keep) > KEPT_WORDS:
            keep = np.sort(keep[np.argsort(-self.uses[keep], kind="stable")[: KEPT_WORDS // 2]])
            self.uses //= 2
        if len(keep) < len(self.uses):
            self.stretches, self.ids, self.uses = self.stretches.take(pa.array(keep)), self.ids.take(pa.array(keep)), self.uses[keep]

    def _learn(self, fresh: list[str]) -> list[bytes]:
        """Encode stretches; a word and the marks after it each for themselves if the tokenizer parts them."""
        parts = []
        for stretch in fresh:
            word = stretch.rstrip(MARKS)
            marks = stretch[len(word) :]
            parts.append((word, marks) if word.isalpha() and (not marks or self._parts(marks)) else ("", stretch))
        known = {"": b""}
        words = list({word for word, _ in parts if word})
        for start in range(0, len(words), 1000):
            self._learn_words(words[start : start + 1000], known)
        self._learn_each(list({other for _, other in parts}.difference(known)), known)
        return [known[word] + known[other] for word, other in parts]

    def _parts(self, marks: str) -> bool:
        """Whether the tokenizer parts these marks from the letters before them."""
        if marks not in self.apart:
            cut = self.tokenizer.pre_tokenizer
            self.apart[marks] = cut is not None and [p for p, _ in cut.pre_tokenize_str("ab" + marks)] == ["ab"] + [
                p for p, _ in cut.pre_tokenize_str(marks)
            ]
        return self.apart[marks]

    def _learn_words(self, words: list[str], known: dict[str, bytes]) -> None:
        """Encode words as one text and cut its ids where words end; halve the list if there are more ends than words."""
        if len(words) == 1 or not self.ends.any():
            return self._learn_each(words, known)
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype=self.kind)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words):
            self._learn_words(words[: len(words) // 2], known)
            return self._learn_words(words[len(words) // 2 :], known)
        data, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
        known.update(zip(words, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))

    def _learn_each(self, stretches: list[str], known: dict[str, bytes]) -> None:
        for start in range(0, len(stretches), 10_000):
            part = stretches[start : start + 10_000]
            for stretch, made in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                known[stretch] = array(self.kind, made.ids).tobytes()


@lru_cache(maxsize=2)
def encoder(content: str, kind: str) -> Encoder:
    """Made once and kept by the Python worker from task to task."""
    return Encoder(content, kind)


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes."""
    held, total = [], 0
    for part in (b.slice(k, 32) for b in batches for k in range(0, len(b), 32)):
        held.append(part)
        total += part.nbytes
        if total >= size:
            yield pa.concat_batches(held)
            held, total = [], 0
    if held:
        yield pa.concat_batches(held)


def slots(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that sum to 2^SCALE, near to the share of each count."""
    room = 2**SCALE - len(counts)
    if room < 0:
        raise ValueError(f"more than 2^{SCALE} token ids")
    share = np.cumsum(counts, dtype=np.float64) / max(1, counts.sum())
    return np.diff(np.floor(share * room), prepend=0).astype(np.int64) + 1 + (np.arange(len(counts)) == 0) * int(
        room - np.floor(share[-1] * room)
    )


class Coder:
    """Compresses blocks with one frequency table."""

    def __init__(self, frequencies: bytes):
        self.size = np.frombuffer(frequencies, dtype=np.uint64)
        self.start = np.cumsum(self.size) - self.size
        self.symbol = np.repeat(np.arange(len(self.size), dtype=np.uint32), self.size.astype(np.int64))

    def compress(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words, checkpoint states, checkpoint places) of at least one id."""
        rows = -(-len(ids) // LANES)
        table = np.zeros(rows * LANES, dtype=np.int64)
        table[: len(ids)] = ids
        table = table.reshape(rows, LANES)
        state = np.full(LANES, LEAST, dtype=np.uint64)
        words, written, states, places = [], 0, [], []
        scale = np.uint64(SCALE)
        for row in range(rows - 1, -1, -1):  # backwards, as decoding takes off what came last
            size, start = self.size[table[row]], self.start[table[row]]
            full = state >= size << np.uint64(63 - SCALE)
            words.append(state[full].astype("<u4")[::-1])
            written += len(words[-1])
            state = np.where(full, state >> np.uint64(32), state)
            whole = state // size
            state = (whole << scale) + (state - whole * size) + start
            if row % CHECK_ROWS == 0:
                states.append(state)
                places.append(written)
        return np.concatenate(words)[::-1], np.array(states[::-1]), written - np.array(places[::-1])

    def expand(self, words: np.ndarray, state: np.ndarray, place: int, rows: int) -> np.ndarray:
        """The ids of ``rows`` rows from a checkpoint on."""
        found = np.empty((rows, LANES), dtype="<u4")
        mask, scale = np.uint64(2**SCALE - 1), np.uint64(SCALE)
        for row in range(rows):
            slot = state & mask
            found[row] = symbol = self.symbol[slot]
            state = self.size[symbol] * (state >> scale) + slot - self.start[symbol]
            low = np.flatnonzero(state < LEAST)
            state[low] = state[low] << np.uint64(32) | words[place : place + len(low)]
            place += len(low)
        return found.reshape(-1)


@lru_cache(maxsize=2)
def coder(frequencies: bytes) -> Coder:
    """Made once and kept by the Python worker from task to task."""
    return Coder(frequencies)


def write_token_blocks(documents: DataFrame, content: str, path: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``documents(doc_id, text)`` to a new file set at ``path``.

    ``content`` is a tokenizer file whose tokenizer drops white space. Whole
    texts are encoded without added special tokens and end with ``end_id``, so
    a null or empty text has one id. Documents are in ascending order of
    doc_id; rows without one come first and rows that repeat one stand
    together. Other columns don't matter. Texts are encoded where they are
    read; only their ids are put in order.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(content)  # one tokenizer file
    size = max(Tokenizer.from_str(content).get_vocab_size(), end_id + 1)
    kind = "H" if size <= 2**16 else "I"  # ids take two bytes where they fit
    width = array(kind).itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(shared.value, kind), array(kind, [end_id]).tobytes()
        for rows in portions(batches, PORTION):
            found = [ids + end for ids in own.encode(rows.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.binary())], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, dtype=np.int64)
        for batch in batches:
            totals += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=kind), minlength=size)
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals[ids])], ["id", "n"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = stored(texts.mapInArrow(encode, "doc_id long, ids binary"), f"{path}/encoded")
    counts = np.zeros(size, dtype=np.int64)
    counted = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for row in counted.toLocalIterator():  # at most one row for each token id
        counts[row.id] = row.n
    frequencies = slots(counts)
    table = spark.createDataFrame([(list(map(int, frequencies)),)], "slots array<int>")
    table.coalesce(1).write.parquet(f"{path}/frequencies")
    sizes = spark.sparkContext.broadcast(frequencies.astype(np.uint64).tobytes())

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, doc_ids, found, n = 0, 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), dtype=kind)
            words, states, places = coder(sizes.value).compress(ids)
            made = {
                "part": part, "first": first, "doc_ids": doc_ids, "counts": [len(f) // width for f in found],
                "n_tokens": len(ids), "words": words.tobytes(), "check_states": states.astype("<u8").tobytes(),
                "check_places": places.tolist(), "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
            }
            return pa.RecordBatch.from_pylist([made], schema=schema)

        for rows in (b.slice(k, 256).to_pydict() for b in batches for k in range(0, len(b), 256)):
            for part, doc_id, ids in zip(rows["part"], rows["doc_id"], rows["ids"], strict=True):
                doc_ids.append(doc_id)
                found.append(ids)
                n += len(ids) // width
                if n >= BLOCK_TOKENS:
                    yield block()
                    first, doc_ids, found, n = first + n, [], [], 0
        if found:
            yield block()

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in BLOCKS.split(", "))])
    ordered = encoded.repartitionByRange("doc_id").select(F.spark_partition_id().alias("part"), "doc_id", "ids")
    ordered.sortWithinPartitions("doc_id", "ids").mapInArrow(compress, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_blocks(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """One row per document of the file set: doc_id, start, n_tokens and its ids.

    With ``checksums`` there is ids_crc32 in place of the ids, the checksum of
    them as little-endian 32-bit integers. start counts the tokens of all documents before it. A block whose ids
    don't have the checksum written with them raises an error.
    """
    name = "ids_crc32" if checksums else "ids"
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    frequencies = spark.read.parquet(f"{path}/frequencies").first()["slots"]
    sizes = spark.sparkContext.broadcast(np.array(frequencies, dtype=np.uint64).tobytes())

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, states = np.frombuffer(row["words"], dtype="<u4"), np.frombuffer(row["check_states"], dtype="<u8")
                rows = -(-row["n_tokens"] // LANES)
                found = [
                    coder(sizes.value).expand(words, state.copy(), place, min(CHECK_ROWS, rows - k * CHECK_ROWS))
                    for k, (state, place) in enumerate(zip(states.reshape(-1, LANES), row["check_places"], strict=True))
                ]
                ids = np.concatenate(found)[: row["n_tokens"]]
                if zlib.crc32(ids.tobytes()) != row["crc32"]:
                    raise ValueError(f"damaged block at token {row['first']} of part {row['part']}")
                ends = np.cumsum(row["counts"], dtype=np.int64)
                if checksums:
                    content = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - row["counts"], ends, strict=True)], pa.int64())
                else:
                    content = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["first"] + ends - row["counts"]),
                        pa.array(row["counts"], pa.int64()),
                        content,
                    ],
                    ["part", "doc_id", "start", "n_tokens", name],
                )

    documents = blocks.mapInArrow(expand, f"part int, doc_id long, start long, n_tokens long, {name} {'long' if checksums else 'array<int>'}")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each task that wrote
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return documents.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", name
    )

