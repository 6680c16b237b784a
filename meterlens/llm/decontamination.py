"""Passages of benchmark items inside documents.

Documents and items are compared by 128-bit SimHash fingerprints of windows of
words. A document's windows begin at every STRIDE-th word; an item's at every
word, so one window of a copy always has exactly the words of one of the
item's. Window sizes follow the items' lengths. A fingerprint is indexed by
eight blocks of 16 bits, and each block is also looked up with one or two bits
changed: five blocks with up to two and three with one. Fingerprints that
differ by more in every block are 5 * 3 + 3 * 2 = 21 bits apart at least, so all
within RADIUS are found. What is near enough is compared on its shingles. Items of
fewer than LEAST_WORDS words are found by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlens.llm.shingles import mix, shingle_hashes, slices, word_hashes
from meterlens.llm.windows import entries, passage_groups

STRIDE = 4
SIZES = (4, 8, 12, 16, 24, 32, 48, 64, 96, 128, 256, 512)  # multiples of STRIDE
LEAST_WORDS = SIZES[0] + STRIDE - 1
RADIUS = 20  # of 128 bits; one other word in 24 changes about 12, other words throughout about half
SIMILARITY = 0.75
SLICE_BYTES = 500_000
COMPARED = 4_000_000  # about as many fingerprints are compared at once
BLOCKS = 8
CHANGED = [(RADIUS + 1 - BLOCKS + k) // BLOCKS for k in range(BLOCKS)]  # bits by which a block may differ


def word_bits(words: np.ndarray, step: int) -> np.ndarray:
    """How many of each ``step`` words have each of 128 bits set; the last words are filled up with zeros."""
    padded = np.concatenate([words, np.zeros(-len(words) % step, dtype=np.uint64)])
    bits = np.unpackbits(np.column_stack([padded, mix(padded + np.uint64(1))]).view(np.uint8), axis=1)
    return bits.reshape(-1, step, 128).sum(axis=1, dtype=np.uint16)


def fingerprints(bits: np.ndarray, steps: int, size: int) -> np.ndarray:
    """Two 64-bit halves for each run of ``steps`` rows of ``word_bits``, which are ``size`` words."""
    count = len(bits) - steps + 1
    total, done, doubled, width = np.zeros((max(count, 0), 128), dtype=np.uint16), 0, bits, 1
    while done < steps and count > 0:  # sums of 1, 2, 4, ... rows make up any number of them
        if steps & width:
            total += doubled[done : done + count]
            done += width
        doubled, width = doubled[:-width] + doubled[width:], 2 * width
    return np.packbits(total > size // 2, axis=1).view(np.uint64)


def alike(used: np.ndarray, changed: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, ends): for each 16-bit value v the ``used`` ones at most ``changed`` bits from it, values[ends[v]:ends[v + 1]]."""
    numbers = np.arange(2**16)
    near = (used[:, None] ^ numbers[np.bitwise_count(numbers) <= changed]).astype(np.uint16)
    order = np.argsort(near, axis=None, kind="stable")
    values = used.astype(np.uint16)[order // near.shape[1]]
    return values, np.append(0, np.cumsum(np.bincount(near.ravel(), minlength=2**16)))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    values, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(inverse[: len(a)], minlength=len(values))
    y = np.bincount(inverse[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum()))


class Items:
    """Fingerprints of all windows of the items, by window size."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        words, offsets, _, _ = word_hashes([t.encode("utf-8", "surrogatepass") for _, t in items])
        self.words = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        found: dict[int, list] = {}
        for k, own in enumerate(self.words):
            if len(own) >= LEAST_WORDS:
                size = max(s for s in SIZES if s <= len(own) - STRIDE + 1)
                prints = fingerprints(word_bits(own, 1), size, size)
                found.setdefault(size, []).append((np.full(len(prints), k), np.arange(len(prints)), prints))
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by number of words: sorted hashes and their items
        for size in range(1, LEAST_WORDS):
            if short := [k for k, own in enumerate(self.words) if len(own) == size]:
                hashes = np.array([shingle_hashes(self.words[k], np.array([0, size]), size)[0][0] for k in short])
                order = np.argsort(hashes)
                self.short[size] = hashes[order], np.array(short)[order]
        self.by_size, self.alike = {}, {}
        for size, parts in found.items():
            item, place, prints = (np.concatenate(c) for c in zip(*parts, strict=True))
            orders = [np.argsort(block, kind="stable") for block in prints.view(np.uint16).T]
            counts = [np.bincount(block, minlength=2**16) for block in prints.view(np.uint16).T]
            self.by_size[size] = item, place, prints, orders, [np.append(0, np.cumsum(c)) for c in counts]
            self.alike[size] = [alike(np.flatnonzero(c), changed) for c, changed in zip(counts, CHANGED, strict=True)]

    def near(self, bits: np.ndarray, size: int) -> set[tuple[int, int]]:
        """(item, first word) of the stretches whose fingerprints are near to one of the item's."""
        item, place, prints, orders, ends = self.by_size[size]
        own = fingerprints(bits, size // STRIDE, size)
        left, left_prints = own[:, 0].copy(), prints[:, 0].copy()
        found = set()
        step = COMPARED // (137 * (1 + len(item) // 2**16)) + 1  # 137 values are at most two bits from a block
        for first in range(0, len(own), step):
            for k, block in enumerate(own[first : first + step].view(np.uint16).T.astype(np.int64)):
                values, bounds = self.alike[size][k]
                window, value = entries(np.arange(first, first + len(block)), bounds[block], bounds[block + 1])
                value = values[value].astype(np.int64)
                window, entry = entries(window, ends[k][value], ends[k][value + 1])
                entry = orders[k][entry]
                half = np.bitwise_count(left[window] ^ left_prints[entry]) <= RADIUS  # leaves few to compare as a whole
                window, entry = window[half], entry[half]
                apart = np.bitwise_count(own[window] ^ prints[entry]).sum(axis=1)
                window, entry = window[apart <= RADIUS], entry[apart <= RADIUS]
                found.update(zip(item[entry].tolist(), (window * STRIDE - place[entry]).tolist(), strict=True))
        return found


    def exact(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word in the text) of all copies of short items."""
        for size, (hashes, items) in self.short.items():
            runs, ends = shingle_hashes(words, offsets, size)
            place, entry = entries(np.arange(len(runs)), np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, side="right"))
            text = np.searchsorted(ends, place, side="right") - 1
            yield from zip(text.tolist(), items[entry].tolist(), (place - ends[text]).tolist(), strict=True)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, similarity and first_word for each item of ``benchmark(item_id, text)`` found in a document.

    An item is found if some stretch of the document with as many words as the
    item has a weighted similarity of ``least`` or more on 5-word shingles; the
    most similar stretch is returned. Items of fewer than seven words are only
    found where all their words are the same. Null texts hold nothing, rows that
    repeat an id are looked at one by one, other columns don't matter.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, similarity double, first_word long"
    texts = documents.select(documents["doc_id"].cast("long"), "text")
    results = []
    for group in passage_groups(benchmark, "item_id"):
        shared = spark.sparkContext.broadcast(group)  # at most one group of passages
        results.append(texts.mapInArrow(_search(shared, least), schema))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _search(shared, least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(shared.value)
        shingles = [shingle_hashes(w, np.array([0, len(w)]))[0] for w in items.words]
        for batch in batches:
            first = 0
            for texts in slices(batch.column(1).to_pylist(), SLICE_BYTES):
                words, offsets, _, _ = word_hashes(texts)
                bits = word_bits(words, STRIDE)
                runs, _ = shingle_hashes(words, np.array([0, len(words)]))
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for k, start in set().union(*(items.near(bits, size) for size in items.by_size)):
                    a = max(start, 0)
                    doc = int(np.searchsorted(offsets, min(a + len(items.words[k]) // 2, len(words) - 1), side="right")) - 1
                    a, b = max(a, offsets[doc]), min(start + len(items.words[k]), offsets[doc + 1])
                    share = similarity(shingles[k], runs[a : max(a, b - 4)])
                    if share >= least:
                        best[doc, k] = max(best.get((doc, k), (0.0, 0)), (share, int(offsets[doc] - a)))
                for doc, k, a in items.exact(words, offsets):
                    best[doc, k] = max(best.get((doc, k), (0.0, 0)), (1.0, -a))
                rows = [(first + d, items.ids[k], s, -a) for (d, k), (s, a) in best.items()]
                ids = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
                rest = [pa.array([r[c] for r in rows], t) for c, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.int64()))]
                yield pa.RecordBatch.from_arrays([ids, *rest], ["doc_id", "item_id", "similarity", "first_word"])
                first += len(texts)

    return search
