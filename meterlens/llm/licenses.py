"""License notices inside documents.

Texts are cut into windows of shingles that overlap by half. The window size
follows the length of the notice, so a notice always lies within one window and
makes up a fourth of it or more. Windows and notices that agree in one of
HASHES minimum hashes are compared: a fourth of common shingles suffices in all
but one of 10,000 cases, and a half practically always. The notice's share of
shingles found in the window then decides. Punctuation doesn't count. Licenses
share much of their wording, so each stretch counts for the one it fits best.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlens.llm.shingles import mix, powers, shingle_hashes, slices, word_hashes
from meterlens.llm.windows import passage_groups

HASHES = 32
CONTAINED = 0.75
SLICE_BYTES = 500_000

PUNCTUATION = string.punctuation.encode()
QUOTES = [quote.encode() for quote in "\u2018\u2019\u201c\u201d"]
TEXTS = Path(__file__).parent / "license_texts"

# Wording by which documents state their license, after the public license texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
]
GNU = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
GNU_NOTICES = [
    "This work is licensed under the GNU {kind} Public License, version {version}.",
    "licensed under the GNU {kind} Public License, version {version}",
    "under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License",
    "under the terms of the GNU {kind} Public License version {version} as published by the Free Software Foundation",
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_NOTICES = [  # the last one is in the license itself
    "Licensed under CC {short} 4.0.",
    "This work is licensed under a Creative Commons {name} 4.0 International License.",
    "Creative Commons {name} 4.0 International License",
    "Creative Commons {name} 4.0 International Public License",
]


def known_notices() -> list[tuple[str, str]]:
    """(license, text) of all built-in notices and whole license texts."""
    found = NOTICES + [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    for short, kind, version in GNU:
        name = f"{short}-{version if '.' in version else version + '.0'}"
        found += [(name, notice.format(kind=kind, version=version)) for notice in GNU_NOTICES]
    for short, name in CREATIVE_COMMONS.items():
        found += [(f"CC-{short}-4.0", notice.format(short=short, name=name)) for notice in CREATIVE_COMMONS_NOTICES]
    # The Affero license has the text of GPL-3.0 under its own name, but for one section and the preamble.
    affero = re.sub("GNU General", "GNU Affero General", (TEXTS / "GPL-3.0.txt").read_text("utf-8"), flags=re.IGNORECASE)
    return [*found, ("AGPL-3.0", affero)]


def plain(text: bytes) -> bytes:
    """The text without punctuation, which also takes out the marks before lines of a comment."""
    for quote in QUOTES:
        text = text.replace(quote, b"")
    return text.translate(None, PUNCTUATION)


class Notices:
    """Shingles and minimum hashes of notices, by window size."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        words, offsets, _, _ = word_hashes([plain(t.encode("utf-8", "surrogatepass")) for _, t in notices])
        shingles, ends = shingle_hashes(words, offsets)
        self.shingles = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.seeds = powers(0xD1342543DE82EF95, HASHES + 1)[1:]
        self.by_step: dict[int, list[int]] = {}
        for k, (own, count) in enumerate(zip(self.shingles, np.diff(ends), strict=True)):
            if len(own):
                self.by_step.setdefault(1 << (int(count) - 1).bit_length(), []).append(k)

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(notice, first shingle, end) of windows that share a minimum hash with a notice."""
        found = set()
        for seed in self.seeds:
            hashed = mix(shingles + seed)
            for step, notices in self.by_step.items():
                least = np.minimum.reduceat(hashed, np.arange(0, len(hashed), step))
                least = np.minimum(least, np.append(least[1:], least[-1:]))  # windows of two neighbouring steps
                for k in notices:
                    for window in np.flatnonzero(least == mix(self.shingles[k] + seed).min()).tolist():
                        found.add((k, window * step, (window + 2) * step))
        return found


def license_notices(documents: DataFrame, notices: DataFrame | None = None, least: float = CONTAINED) -> DataFrame:
    """doc_id, license, contained and first_word for each license stated in a document.

    A license is found where a stretch of the text contains ``least`` or more
    of the distinct 5-word shingles of one of its notices; the fullest such
    stretch is returned, of equal ones the first. Words that fit one license
    better don't count for another. ``notices(license, text)`` replaces the
    built-in wording. Null and empty texts state none, rows that
    repeat an id are looked at one by one, other columns don't matter.
    """
    spark = documents.sparkSession
    notices = spark.createDataFrame(known_notices(), "license string, text string") if notices is None else notices
    texts = documents.select(documents["doc_id"].cast("long"), "text")
    schema = "doc_id long, license string, contained double, first_word long"
    results = []
    for group in passage_groups(notices, "license"):
        shared = spark.sparkContext.broadcast(group)  # at most one group of passages
        results.append(texts.mapInArrow(_search(shared, least), schema))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _place(text: bytes, word: int) -> int:
    """Number of the word in the text, where words of punctuation alone count too."""
    return [k for k, own in enumerate(text.split()) if plain(own)][word]


def _search(shared, least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = Notices(shared.value)
        for batch in batches:
            first = 0
            for texts in slices(batch.column(1).to_pylist(), SLICE_BYTES):
                words, offsets, _, _ = word_hashes([plain(t) for t in texts])
                shingles, ends = shingle_hashes(words, offsets)
                stretches = []
                for k, a, b in notices.candidates(shingles) if len(shingles) else ():
                    hits = a + np.flatnonzero(np.isin(shingles[a:b], notices.shingles[k]))
                    if not len(hits):
                        continue
                    for doc in np.unique(np.searchsorted(ends, hits, side="right") - 1).tolist():
                        own = hits[(hits >= ends[doc]) & (hits < ends[doc + 1])]
                        share = len(np.unique(shingles[own])) / len(notices.shingles[k])
                        if share >= least:
                            stretches.append((-share, -len(notices.shingles[k]), k, doc, int(own[0]), own))
                best: dict[tuple[int, str], tuple[float, int]] = {}
                taken = np.full(len(shingles), "", dtype=object)  # license that a shingle counts for
                for *_, k, doc, _, own in sorted(stretches, key=lambda s: s[:5]):
                    name = notices.names[k]
                    own = own[(taken[own] == "") | (taken[own] == name)]
                    share = len(np.unique(shingles[own])) / len(notices.shingles[k])
                    if share >= least:
                        taken[own] = name
                        best[doc, name] = max(best.get((doc, name), (0.0, 0)), (share, int(ends[doc] - own[0])))
                rows = sorted((first + d, name, s, _place(texts[d], -a)) for (d, name), (s, a) in best.items())
                ids = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
                rest = [pa.array([r[c] for r in rows], t) for c, t in ((1, pa.string()), (2, pa.float64()), (3, pa.int64()))]
                yield pa.RecordBatch.from_arrays([ids, *rest], ["doc_id", "license", "contained", "first_word"])
                first += len(texts)

    return search
