"""Small helpers for reference passages: read to the driver in groups of bounded size, searched for in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

GROUP_BYTES = 64_000_000  # text of the reference passages that a task holds at once


def passage_groups(passages: DataFrame, key: str) -> Iterator[list[tuple]]:
    """(key, text) pairs of all passages in groups of about GROUP_BYTES; one pass over the documents is made for each."""
    rows = passages.select(key, "text").where(F.col("text").isNotNull()).distinct()
    groups = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES) + 1
    for group in range(groups):
        found = rows.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).collect()
        yield sorted(((r[0], r[1]) for r in found), key=lambda r: (str(r[0]), r[1]))


def entries(keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, entry) for each key and each of its entries first:last."""
    counts = last - first
    return np.repeat(keys, counts), np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
