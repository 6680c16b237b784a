"""Byte pair encoding of texts into token ids, and back.

The symbols of a word form a doubly linked list. A priority queue holds the
merges that its neighbours allow, the one of lowest rank and leftmost position
first; an entry whose symbols have changed meanwhile is skipped. Decoding
joins the vocabulary's byte strings.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from meterlens.llm.vocabulary import WORDS, Kept, Vocabulary, pieces


class Coder(Vocabulary):
    """Encodes texts as byte-level BPE does, with special tokens recognised in the text."""

    def __init__(self, content: str):
        super().__init__(content)
        vocab = self.file["model"]["vocab"]
        parts = [m.split(" ") if isinstance(m, str) else m for m in self.file["model"]["merges"]]
        self.merged = [vocab[a + b] for a, b in parts]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(parts)}
        self.bytes = [vocab[c] for c, _ in sorted(self.byte_of.items(), key=lambda x: x[1])]
        self.words = Kept(self.encode_piece)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to the symbols of one word.

        rank_at has the rank of each symbol's merge with its successor, -1 for
        none; entries of the queue are a rank above 32 bits of position.
        """
        rank_of, merged_to, n = self.ranks.get, self.merged, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        rank_at = [rank_of(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:], strict=False)] + [-1]
        queue = [rank << 32 | i for i, rank in enumerate(rank_at) if rank >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            if rank_at[i] != entry >> 32:
                continue
            j = after[i]
            symbols[i] = merged = merged_to[entry >> 32]
            symbols[j] = rank_at[j] = rank = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = rank_of(merged << 32 | symbols[k], -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | i)
            rank_at[i] = rank
            h = before[i]
            if h >= 0:
                rank_at[h] = rank = rank_of(symbols[h] << 32 | merged, -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a part of a text as native 32-bit integers."""
        words = WORDS.findall(piece)
        if len(words) > 1:
            return b"".join(map(self.words.__getitem__, words))
        data = piece.encode("utf-8", "surrogatepass")
        return array("i", self.merge([self.bytes[b] for b in data])).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as native 32-bit integers."""
        if not self.special_pattern or not self.special_pattern.search(text):
            return self.encode_plain(text)
        parts = enumerate(self.special_pattern.split(text))
        return b"".join(array("i", [self.special[p]]).tobytes() if k % 2 else self.encode_plain(p) for k, p in parts)

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text in which special tokens are ordinary text."""
        return b"".join(map(self.words.__getitem__, pieces(text)))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(content: str) -> Coder:
    """Made once and kept by the Python worker from task to task."""
    return Coder(content)


@lru_cache(maxsize=2)
def token_bytes(content: str) -> pa.Array:
    """The bytes of each id, which is all that decoding needs to keep."""
    return pa.array(Vocabulary(content).tokens, pa.large_binary())


def _appended(df: DataFrame, name: str, kind: T.DataType, source: str, convert: Callable, content: str) -> DataFrame:
    """``df`` with the column ``name`` that ``convert(content, source column)`` gives for each batch."""
    shared = df.sparkSession.sparkContext.broadcast(content)  # one tokenizer file
    kept = [c for c in df.columns if c != name]
    rows = df.select(F.struct(*(df[c] for c in kept)).alias("row"), *([] if source in kept else [df[source].alias("source")]))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                given = part.column(0).field(source) if source in kept else part.column(1)  # long texts are sent once only
                yield pa.RecordBatch.from_arrays([part.column(0), convert(shared.value, given)], ["row", "made"])

    schema = rows.select("row").schema.add("made", kind)
    return rows.mapInArrow(convert_batches, schema).select("row.*", F.col("made").alias(name))


def _encoded(content: str, texts: pa.Array) -> pa.Array:
    own = coder(content)
    found = [own.encode(text or "") for text in texts.to_pylist()]
    offsets = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def _decoded(content: str, ids: pa.Array) -> pa.Array:
    """The bytes of all rows' ids are looked up at once and then cut where rows end."""
    flat = ids.flatten().to_numpy()  # an error if an id is null
    if not len(flat):
        return pa.array([""] * len(ids), pa.string())
    _, places, data = token_bytes(content).take(pa.array(flat)).buffers()
    ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
    cuts = np.frombuffer(places, dtype=np.int64)[ends].tolist()
    return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)], pa.string())


def encode(documents: DataFrame, content: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``documents`` with their token ids in the array column ``ids``, which replaces one of that name.

    ``content`` is a tokenizer file. Whole texts are encoded; a null or empty
    text has no ids. Rows and other columns stay as they are.
    """
    return _appended(documents, ids, T.ArrayType(T.IntegerType()), text, _encoded, content)


def decode(encoded: DataFrame, content: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text of its token ids in the column ``text``; null ids give an empty text."""
    return _appended(encoded, text, T.StringType(), ids, _decoded, content)
