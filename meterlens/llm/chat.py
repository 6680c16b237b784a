"""Conversations as token sequences with a loss mask, and back.

The template of a turn is ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Both control strings have reserved ids, which
are spliced between the separately encoded segments, so no text can produce
them. Where a role or text contains a control string itself, an underscore is
put into it, and taken out again when read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from meterlens.llm.bpe import Coder

START, END = "<|im_start|>", "<|im_end|>"
ESCAPED = re.compile(r"<\|(_*)(im_start|im_end)\|>")
LEARNED = "assistant"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: str) -> str:
    """The text with an underscore more in each control string."""
    return ESCAPED.sub(r"<|_\1\2|>", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(lambda m: f"<|{m[1][1:]}{m[2]}|>", text)


class ChatFormat:
    """Assembles conversations from segments of ids and takes them apart."""

    def __init__(self, content: str):
        self.coder = Coder(content)
        self.start, self.end = len(self.coder.tokens), len(self.coder.tokens) + 1

    def segment(self, text: str) -> list[int]:
        return np.frombuffer(self.coder.encode_plain(text), dtype=np.int32).tolist()

    def assemble(self, turns: list[dict]) -> tuple[list[int], np.ndarray]:
        """(ids, loss mask) of the turns; the mask covers the texts of the assistant's."""
        segments, learned = [], []
        for turn in turns:
            role = (turn["role"] or "").replace("\\", "\\\\").replace("\n", "\\n")  # the first line feed ends the role
            segments += [[self.start], self.segment(escape(role) + "\n"), self.segment(escape(turn["text"] or ""))]
            segments += [[self.end], self.segment("\n")]
            learned += [0, 0, int(turn["role"] == LEARNED), 0, 0]
        edges = np.cumsum([0, *map(len, segments)])
        changes = np.zeros(edges[-1] + 1, dtype=np.int32)
        np.add.at(changes, edges[:-1], learned)
        np.subtract.at(changes, edges[1:], learned)
        return [i for s in segments for i in s], np.cumsum(changes)[:-1].astype(bool)

    def text(self, ids: np.ndarray) -> str:
        """The formatted text of a sequence."""
        cuts = np.flatnonzero(ids >= self.start)
        found, last = [], 0
        for cut in cuts:
            found += [self.coder.decode(ids[last:cut].tolist()), START if ids[cut] == self.start else END]
            last = cut + 1
        return "".join(found) + self.coder.decode(ids[last:].tolist())

    def turns(self, ids: np.ndarray) -> list[dict]:
        """Roles and texts of a sequence."""
        found = []
        for first in np.flatnonzero(ids == self.start):
            last = first + int(np.argmax(ids[first:] == self.end))
            role, text = self.coder.decode(ids[first + 1 : last].tolist()).split("\n", 1)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
            found.append({"role": role, "text": unescape(text)})
        return found

    def learned(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """The texts under the loss mask, one after the other."""
        edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        return "".join(unescape(self.coder.decode(ids[a:b].tolist())) for a, b in zip(edges[::2], edges[1::2], strict=True))


@lru_cache(maxsize=2)
def chat_format(content: str) -> ChatFormat:
    """Made once and kept by the Python worker from task to task."""
    return ChatFormat(content)


def format_conversations(turns: DataFrame, content: str) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: conv_id, ids and loss_mask.

    Turns stand in the order of turn, then role and text; repeated rows are
    repeated turns. A null role or text is an empty one, rows without conv_id
    form one conversation, other columns don't matter. ``content`` is a
    tokenizer file; the two ids after its last one are the control strings. A
    conversation must fit in a task's memory, as its sequence does.
    """
    shared = turns.sparkSession.sparkContext.broadcast(content)  # one tokenizer file
    turn = F.struct("turn", "role", "text")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chat_format(shared.value).assemble(t) for t in batch.column(1).to_pylist()]
            ids, masks = pa.array([i for i, _ in found], pa.list_(pa.int32())), pa.array([m for _, m in found], pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, masks], ["conv_id", "ids", "loss_mask"])

    rows = grouped.select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    return rows.mapInArrow(assemble, "conv_id long, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, content: str) -> DataFrame:
    """Take sequences apart again: conv_id, turns, formatted text and the texts that are learned."""
    shared = formatted.sparkSession.sparkContext.broadcast(content)  # one tokenizer file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = chat_format(shared.value)
        for batch in batches:
            rows = [(np.array(i, dtype=np.int32), np.array(m, dtype=bool)) for i, m in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            turns = pa.array([own.turns(i) for i, _ in rows], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            texts = pa.array([own.text(i) for i, _ in rows], pa.string())
            learned = pa.array([own.learned(i, m) for i, m in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), turns, texts, learned], ["conv_id", "turns", "formatted", "learned"])

    return formatted.select("conv_id", "ids", "loss_mask").mapInArrow(
        read, f"conv_id long, turns {TURNS}, formatted string, learned string"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of conversations read back, one row for each."""
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
