"""Fast similarity sketches of shingle sets and the band keys made from them.

Each round throws every element of a set into one of the sketch's bins and a
bin keeps the least value it ever gets, earlier rounds counting as less. Large
sets fill all bins within a round or two. After as many rounds as there are
bins, each further round throws all elements into one given bin, so every bin
of a non-empty set is filled in the end. Two sets agree in a bin with a
probability equal to their Jaccard similarity, and the number of agreeing bins
is as concentrated as for independent hash functions.
"""

from __future__ import annotations

import numpy as np

from meterlens.llm.shingles import mix, powers

BANDS, ROWS = 32, 4  # at similarity 0.75 a pair misses all bands once in 190,000 times
ROUND_SHIFT = np.uint64(54)  # bits left for the hash below the number of the round
EMPTY = np.uint64(2**64 - 1)


def sketches(elements: np.ndarray, offsets: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``bins`` values for each set elements[offsets[i]:offsets[i+1]]; empty sets keep EMPTY."""
    if bins & (bins - 1) or bins > 256:
        raise ValueError("the number of bins must be a power of two, at most 256")
    counts = np.diff(offsets)
    table = np.full((len(counts), bins), EMPTY, dtype=np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    seeds = powers(0xD1342543DE82EF95, 2 * bins + 1)[1:]
    for step in range(2 * bins):
        if not len(owner):
            break
        hashed = mix(elements + seeds[step])
        chosen = (hashed & np.uint64(bins - 1)).astype(np.int64) if step < bins else step - bins
        values = (np.uint64(step) << ROUND_SHIFT) | (hashed >> np.uint64(10))
        np.minimum.at(table.reshape(-1), owner * bins + chosen, values)
        open_sets = (table == EMPTY).any(axis=1)
        if not open_sets[owner].all():
            still = open_sets[owner]
            elements, owner = elements[still], owner[still]
    return table


def band_keys(table: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key for each band of neighbouring bins; bands with other numbers never share a key but by chance."""
    rows = table.reshape(len(table), bands, -1)
    total = (mix(rows) * powers(0xD1342543DE82EF95, rows.shape[2] + 1)[1:]).sum(axis=2, dtype=np.uint64)
    return mix(total + np.arange(bands, dtype=np.uint64)).view(np.int64)
