"""License notices and whole license texts inside documents; the words around them are made up for the test."""

from __future__ import annotations

from meterlens.llm.licenses import TEXTS, license_notices

GNU = "This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation; either version {} of the License, or"
STATED = {
    "Released under the MIT License, which is short": {"MIT"},
    "Licensed under the Apache License, Version 2.0": {"Apache-2.0"},
    GNU.format("General Public License", "2"): {"GPL-2.0"},
    GNU.format("General Public License", "3"): {"GPL-3.0"},
    GNU.format("Lesser General Public License", "2.1"): {"LGPL-2.1"},
    "Permission to use, copy, modify, and distribute this software for any\n * purpose with or without fee is hereby granted, provided": {"ISC"},
    "subject to the terms of the Mozilla Public\n// License, v. 2.0. This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.": {"MPL-2.0"},
    "under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
    "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"},
    "Released under pressure, the steam of the MIT engine has no license": set(),
}


def test_notices_and_whole_texts(spark):
    expected = [(f"# Some words -- before\n# {text} and some after", names) for text, names in STATED.items()]
    expected += [(f"before {path.read_text('utf-8')} after", {path.stem}) for path in sorted(TEXTS.glob("*.txt"))]
    documents = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(expected)], "doc_id long, text string")
    rows = license_notices(documents).collect()
    assert [{r.license for r in rows if r.doc_id == k} for k in range(len(expected))] == [names for _, names in expected]
    assert next(r.first_word for r in rows if r.doc_id == 0) == 6  # words of punctuation alone count
