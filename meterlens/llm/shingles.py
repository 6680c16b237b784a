"""Hashed words and word shingles of many texts at once.

A word is a run of bytes that are no ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return); ``A``-``Z`` count as ``a``-``z``.
Everything works on the UTF-8 bytes in numpy, a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SLICE_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 2**64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    steps = np.full(max(n, 1), base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)[:n]


def slices(texts: Iterable[str | None], limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8, in lists of about ``limit`` bytes; null is empty."""
    found: list[bytes] = []
    size = 0
    for text in texts:
        found.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(found[-1])
        if size >= limit or len(found) >= 20_000:
            yield found
            found, size = [], 0
    if found:
        yield found


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, offsets, starts, ends) of the words of all texts.

    Text i has the words offsets[i]:offsets[i+1]; starts and ends are byte
    positions within the texts joined by one line feed each.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data]))  # text begins and ends with white space, so edges come in pairs
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, bounds), starts - 1, ends - 1


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of the runs of ``size`` words of each text; a shorter text is one run, an empty one none."""
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    found = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(offsets[:-1] - found[:-1], runs) + np.arange(found[-1])  # first word of each run
    last = np.repeat(offsets[1:], runs)
    total = np.zeros(len(first), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for k, factor in enumerate(powers(INVERSE, size + 1)[1:]):
        total += np.where(first + k < last, padded[first + k] * factor, np.uint64(k))
    return mix(total), found


def shingle_sets(texts: list[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the sorted distinct shingles of each text."""
    words, offsets, _, _ = word_hashes(texts)
    shingles, offsets = shingle_hashes(words, offsets, size)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        shingles[a:b].sort()
    fresh = np.ones(len(shingles), dtype=bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    return shingles[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]
