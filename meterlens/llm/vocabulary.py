"""Public tokenizer files with a byte-level vocabulary, and the words they cut a text into.

The file is read where the job is planned and its content handed to the tasks,
so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import regex

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
LONGER_SPACE = re.compile(r"\s (?!\S)")  # white space that reaches beyond one blank on both sides
KEPT_WORDS, KEPT_LENGTH = 600_000, 60


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pieces(text: str) -> list[str]:
    """Parts of the text, in order, that can be cut into words each for itself."""
    if LONGER_SPACE.search(text):
        return WORDS.findall(text)
    first, *rest = text.split(" ")
    return [first, *(" " + r for r in rest)]


class Vocabulary:
    """Token bytes, merges and special tokens of a tokenizers file with byte-level BPE."""

    def __init__(self, content: str):
        self.file = json.loads(content)
        self.special = {t["content"]: t["id"] for t in self.file["added_tokens"]}

    @cached_property
    def byte_of(self) -> dict[str, int]:
        """The byte that each character of the file stands for: printable ones themselves, others moved up by 256."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(printable)]
        return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each id."""
        found = {i: bytes(self.byte_of[c] for c in t) for t, i in self.file["model"]["vocab"].items()}
        found |= {i: t.encode() for t, i in self.special.items()}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def special_pattern(self) -> re.Pattern | None:
        """Finds special tokens written out in a text, the longest first."""
        names = sorted(self.special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, names))})") if names else None


class Kept(dict):
    """What a function gives for a short string, kept for the next time.

    When it is full, all is set aside and only what is used again comes back,
    so frequent strings stay and memory is bounded.
    """

    def __init__(self, function):
        super().__init__()
        self.function = function
        self.aside: dict = {}

    def __missing__(self, key: str):
        value = self.aside[key] if key in self.aside else self.function(key)
        if len(key) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.aside = dict(self)
                self.clear()
            self[key] = value
        return value
