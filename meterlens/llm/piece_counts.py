"""How many word pieces a text has under greedy longest-match splitting.

A trie of the vocabulary gets a failure link for each node: where matching
goes on after the longest tokens have been taken off the front of what was
read, and how many tokens those are. Each byte is then read once, and pieces
are counted without being built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from meterlens.llm.vocabulary import WORDS, Kept, Vocabulary, pieces


class PieceCounter(Vocabulary):
    """Counts pieces of words; every single byte must be a token, so each word can be split."""

    def __init__(self, content: str):
        super().__init__(content)
        self.steps: list[dict[int, int]] = [{}]  # by node: the next node for each byte
        whole = [False]
        for token in (bytes(self.byte_of[c] for c in t) for t in self.file["model"]["vocab"]):
            node = 0
            for byte in token:
                if byte not in self.steps[node]:
                    self.steps[node][byte] = len(self.steps)
                    self.steps.append({})
                    whole.append(False)
                node = self.steps[node][byte]
            whole[node] = True
        if not all(b in self.steps[0] and whole[self.steps[0][b]] for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.fail, self.popped = [0] * len(self.steps), [0] * len(self.steps)
        level = [0]
        while level:  # breadth first: links lead to nodes nearer to the root
            below = []
            for parent in level:
                for byte, node in self.steps[parent].items():
                    if whole[node]:
                        self.popped[node] = 1
                    else:
                        link, count = self.fail[parent], self.popped[parent]
                        while byte not in self.steps[link]:
                            link, count = self.fail[link], count + self.popped[link]
                        self.fail[node], self.popped[node] = self.steps[link][byte], count
                    below.append(node)
            level = below
        self.words = Kept(self.count_piece)

    def count_word(self, word: bytes) -> int:
        """Pieces of one word."""
        steps, fail, popped = self.steps, self.fail, self.popped
        node = count = 0
        for byte in word:
            while byte not in steps[node]:
                count += popped[node]
                node = fail[node]
            node = steps[node][byte]
        while node:
            count += popped[node]
            node = fail[node]
        return count

    def count_piece(self, piece: str) -> int:
        words = WORDS.findall(piece)
        if len(words) > 1:
            return sum(map(self.words.__getitem__, words))
        return self.count_word(piece.encode("utf-8", "surrogatepass"))

    def count(self, text: str) -> int:
        """Pieces of a whole text."""
        return sum(map(self.words.__getitem__, pieces(text)))


@lru_cache(maxsize=2)
def counter(content: str) -> PieceCounter:
    """Made once and kept by the Python worker from task to task."""
    return PieceCounter(content)


def piece_counts(documents: DataFrame, content: str) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: doc_id and n_pieces of the whole text.

    ``content`` is a tokenizer file. A null or empty text has no pieces; null
    and repeated ids stay as they are, other columns don't matter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(content)  # one tokenizer file

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = counter(shared.value)
            counts = pa.array([own.count(text.as_py() or "") for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["doc_id", "n_pieces"])

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(count_batches, "doc_id long, n_pieces long")
