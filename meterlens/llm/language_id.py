"""The language of a text by character models with interpolated Kneser-Ney smoothing.

Each language of the labelled texts gets a model of runs of four letters. All
models share sorted arrays of the packed runs, one for each length, with a
column of log-probabilities for each language. A text gets the language under
which its letters are least surprising on average.

Spark counts the runs of all labelled texts, and all of them are kept. What is
looked up for a run has the same last letter but one, so the models are dealt
by that letter into tables of about TABLE_CELLS entries. A task holds one table
at a time, and a text's log-probabilities are added up over the tables.

About one in UNSEEN labelled texts is not learned. Those show how surprising
new text of a language usually is, and so what to reject.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from meterlens.llm.stored import stored
from meterlens.workspace import run_folder

ORDER, DISCOUNT = 4, 0.75
TABLE_CELLS = 16_000_000  # runs times languages
UNSEEN = 10
SLICE_CHARS = 1_000_000
BITS = np.uint64(16)
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For each 16-bit character its lower case if it is a letter, else a blank."""
    return np.array([ord(chr(c).lower()[0]) & 0xFFFF if chr(c).isalpha() else 32 for c in range(2**16)], dtype=np.uint16)


LETTERS = letter_table()


def letter_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(codes, offsets) of the texts' letters, words set apart by one blank; each text has a blank before and after.

    Letters beyond 16 bits are folded into the range for private use.
    """
    joined = "\0".join(["", *(t or "" for t in texts), ""]).encode("utf-32-le", "surrogatepass")
    wide = np.frombuffer(joined, dtype=np.uint32)
    codes, far = LETTERS[wide & 0xFFFF], np.flatnonzero(wide >= 2**16)
    codes[far] = [0xE000 + c % 6400 if chr(c).isalpha() else 32 for c in wide[far].tolist()]
    starts = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
    blank = codes == 32
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    place = np.cumsum(keep) - 1
    return codes[keep], place[starts]


def packed(codes: np.ndarray, size: int = ORDER) -> np.ndarray:
    """Each run of ``size`` codes as one number."""
    found = np.zeros(max(0, len(codes) - size + 1), dtype=np.uint64)
    for k in range(size):
        found = found << BITS | codes[k : k + len(found)]
    return found


def parts(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """(first row, texts) in slices of about SLICE_CHARS."""
    first = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= SLICE_CHARS or end == len(texts):
            yield first, texts[first:end]
            first, size = end, 0


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, unseen, text) to (lang, unseen, run, n), added up within a few batches' slices."""
    for batch in batches:
        kinds, texts = list(zip(*(batch.column(k).to_pylist() for k in (0, 1)), strict=True)), batch.column(2).to_pylist()
        for kind in dict.fromkeys(kinds):
            for _, part in parts([t for own, t in zip(kinds, texts, strict=True) if own == kind]):
                runs, counts = np.unique(packed(letter_codes(part)[0]), return_counts=True)
                names = [pa.array([k] * len(runs), t) for k, t in zip(kind, (pa.string(), pa.bool_()), strict=True)]
                yield pa.RecordBatch.from_arrays([*names, pa.array(runs.view(np.int64)), pa.array(counts)], ["lang", "unseen", "run", "n"])


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, sums of values, number of entries)."""
    found, inverse, entries = np.unique(keys, return_inverse=True, return_counts=True)
    return found, np.bincount(inverse, weights=values, minlength=len(found)), entries


def _at(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the sorted table, whether it is there)."""
    place = np.minimum(np.searchsorted(table, keys), max(0, len(table) - 1))
    return place, table[place] == keys if len(table) else np.zeros(len(keys), dtype=bool)


class RunTable:
    """Log-probabilities for all languages of the runs whose last letter but one is dealt to this table.

    ``counts`` has the table's runs and ``letters`` all letters by the number
    of distinct letters before them, both with a pair of arrays for each language.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], letters: list[tuple[np.ndarray, np.ndarray]], number: int, tables: int):
        self.number, self.tables, self.languages = number, tables, len(letters)
        self.runs: list[np.ndarray] = []  # by length - 1: sorted runs of any language
        self.log_p: list[np.ndarray] = []  # a row for each run, a column for each language
        self.contexts: list[np.ndarray] = []
        self.log_rest: list[np.ndarray] = []  # share that a context leaves to shorter runs
        levels = [self._levels(*own) for own in counts]
        self._add(1, letters)
        for size in range(2, ORDER + 1):
            self._add(size, [own[size - 2] for own in levels])

    @staticmethod
    def _levels(runs: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(runs, counts) by length from 2; shorter runs count the distinct letters before them."""
        found = [(runs, n.astype(np.float64))]
        for size in range(ORDER - 1, 1, -1):
            shorter, _, before = _grouped(found[0][0] & np.uint64(2 ** (16 * size) - 1), found[0][1])
            found.insert(0, (shorter, before.astype(np.float64)))
        return found

    def _add(self, size: int, own: list[tuple[np.ndarray, np.ndarray]]) -> None:
        runs = np.unique(np.concatenate([r for r, _ in own]))
        contexts = np.unique(runs >> BITS)
        rest = np.ones((len(contexts), len(own)))
        p = np.zeros((len(runs), len(own)))
        for k, (known, n) in enumerate(own):
            context, total, kinds = _grouped(known >> BITS, n)
            rest[np.searchsorted(contexts, context), k] = DISCOUNT * kinds / total
            p[np.searchsorted(runs, known), k] = (n - DISCOUNT) / total[np.searchsorted(context, known >> BITS)]
        shorter = np.exp(self.surprises(runs & np.uint64(2 ** (16 * (size - 1)) - 1), size - 1))
        p += rest[np.searchsorted(contexts, runs >> BITS)] * shorter
        self.runs.append(runs)
        self.log_p.append(np.log(p).astype(np.float32))
        self.contexts.append(contexts)
        self.log_rest.append(np.log(rest).astype(np.float32))

    def surprises(self, runs: np.ndarray, size: int = ORDER) -> np.ndarray:
        """Log-probability of each run's last letter after the others, for each language."""
        if size == 0:
            return np.full((len(runs), self.languages), -16 * np.log(2), dtype=np.float32)
        place, known = _at(self.runs[size - 1], runs)
        found = np.empty((len(runs), self.languages), dtype=np.float32)
        found[known] = self.log_p[size - 1][place[known]]
        if not known.all():
            new = runs[~known]
            place, seen = _at(self.contexts[size - 1], new >> BITS)
            shorter = self.surprises(new & np.uint64(2 ** (16 * (size - 1)) - 1), size - 1)
            shorter[seen] += self.log_rest[size - 1][place[seen]]
            found[~known] = shorter
        return found

    def sums(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(log-probability that this table adds for each language, number of runs, 0 without a letter) of each text."""
        codes, offsets = letter_codes(texts)
        runs = packed(np.append(codes, np.full(ORDER, 32, dtype=np.uint16)))
        own = (runs >> BITS & np.uint64(0xFFFF)) % np.uint64(self.tables) == self.number
        sums = np.zeros((len(runs) + 1, self.languages))
        sums[1:][own] = self.surprises(runs[own])
        np.cumsum(sums, axis=0, out=sums)
        last = np.maximum(offsets[1:] - ORDER + 2, offsets[:-1] + 1)  # a text shorter than a run has one run
        return sums[last] - sums[offsets[:-1]], np.where(np.diff(offsets) > 1, last - offsets[:-1], 0)


@dataclass
class LanguageModels:
    """Models of ``languages``: their tables, and mean and spread of the surprise at a letter of new text."""

    languages: list[str]
    tables: list[Broadcast]
    usual: np.ndarray
    spread: np.ndarray

    def decide(self, sums: np.ndarray, size: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, score, whether it is too surprising for any language) of each text."""
        has_letter, size = size > 0, np.maximum(size, 1)
        mean = sums / size[:, None]
        best = mean.argmax(axis=1)
        weight = np.exp((mean - mean.max(axis=1, keepdims=True)) * np.minimum(size, 100)[:, None])
        score = 1 / weight.sum(axis=1)
        limit = self.usual[best] + self.spread[best] * (1 + 4 / np.sqrt(size))
        odd = ~has_letter | (-mean[np.arange(len(size)), best] > limit)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)]
        return names, np.where(has_letter, score, 0.0), odd


def _run_counts(labelled: DataFrame) -> DataFrame:
    """(lang, run, n, unseen): how often learned and other texts have each run.

    Equal texts are on the same side, and a language with two distinct texts or
    more has some on both.
    """
    rows = labelled.select("lang", "text", F.xxhash64("text").alias("hash")).where("lang IS NOT NULL AND text IS NOT NULL")
    ends = rows.groupBy("lang").agg(F.min("hash").alias("least"), F.max("hash").alias("most"))  # a row per language
    unseen = ((F.col("hash") % UNSEEN == 0) | (F.col("hash") == F.col("least"))) & (F.col("hash") != F.col("most"))
    dealt = rows.join(F.broadcast(ends), "lang").select("lang", unseen.alias("unseen"), "text")
    counted = dealt.mapInArrow(count_runs, "lang string, unseen boolean, run long, n long")
    total = lambda kind: F.sum(F.when(kind, F.col("n")).otherwise(0))
    return counted.groupBy("lang", "run").agg(total(~F.col("unseen")).alias("n"), total(F.col("unseen")).alias("unseen"))


def _by_language(found: pa.Table, languages: list[str], key: str) -> list[pa.Table]:
    """The rows of each language in the order of their unsigned keys."""
    own = [found.filter(pc.equal(found.column("lang"), lang)) for lang in languages]
    return [t.take(np.argsort(t.column(key).to_numpy().view(np.uint64))) for t in own]


def train(labelled: DataFrame) -> LanguageModels | None:
    """Models of the languages in ``labelled(lang, text)``; rows without a language or text don't count."""
    counted, context = _run_counts(labelled).persist(), labelled.sparkSession.sparkContext
    pairs = counted.where("n > 0").select("lang", F.expr("run & 4294967295").alias("pair")).distinct()
    found = pairs.groupBy("lang", F.expr("pair & 65535").alias("letter")).agg(F.count("*").alias("n")).toArrow()
    languages = sorted(found.column("lang").unique().to_pylist())
    letters = [(t.column("letter").to_numpy().view(np.uint64), t.column("n").to_numpy()) for t in _by_language(found, languages, "letter")]
    number = counted.count() * len(languages) // TABLE_CELLS + 1
    tables, moments = [], np.zeros((2, 3, len(languages)))  # of surprises at letters of learned and of other texts
    for k in range(number if languages else 0):
        own = counted.where(F.expr("shiftrightunsigned(run, 16) & 65535") % number == k).toArrow()
        runs = [[t.column(c).to_numpy() for c in ("run", "n", "unseen")] for t in _by_language(own, languages, "run")]
        table = RunTable([(r.view(np.uint64)[n > 0], n[n > 0]) for r, n, _ in runs], letters, k, number)
        for lang, (r, *weights) in enumerate(runs):
            surprise = -table.surprises(r.view(np.uint64))[:, lang].astype(np.float64)
            moments[:, :, lang] += [[w @ surprise**power for power in range(3)] for w in weights]
        tables.append(context.broadcast(table))
    counted.unpersist()
    total, first, second = np.where(moments[1, 0] > 0, moments[1], moments[0])  # a single text is both learned and measured
    usual = first / total
    return LanguageModels(languages, tables, usual, np.sqrt(np.maximum(second / total - usual**2, 0))) if languages else None


def identify_languages(documents: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``documents`` with lang_pred, score and rejected, which replace columns of those names.

    lang_pred is one of the models' languages, or ``und`` for a text that is
    null or has no letter. score, from 0 to 1, is how much likelier the
    language is than the others. rejected marks texts that have no letter or
    surprise even the best model by more than the spread that new text of its
    language shows, with more allowance for short texts. Without models all is
    ``und``. If the models have several tables, the documents are stored with
    their sums after each but the last.
    """
    made = ["lang_pred", "score", "rejected"]
    own = F.struct(*(c for c in documents.columns if c not in made)).alias("row")
    if models is None:
        return documents.select(own).select("row.*", F.lit(UNKNOWN).alias(made[0]), F.lit(0.0).alias(made[1]), F.lit(True).alias(made[2]))
    rows = documents.select(own, "text", F.lit(None).cast("array<double>").alias("sums"))
    *others, last = models.tables
    if others:
        folder = run_folder(documents.sparkSession, "language_id")
        for k, table in enumerate(others):
            rows = stored(rows.mapInArrow(_add_sums(table), rows.schema), f"{folder}/{k}")
    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    decide = LanguageModels(models.languages, [], models.usual, models.spread).decide
    return rows.mapInArrow(_add_sums(last, decide), schema).select("row.*", *made)


def _add_sums(shared: Broadcast, decide: Callable | None = None):
    """(row, text, sums) with the table's part added to the sums, or (row, *decided) by the full sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for first, texts in parts(batch.column(1).to_pylist()):
                row, text, before = (c.slice(first, len(texts)) for c in batch.columns)
                sums, size = table.sums(texts)
                if not before.null_count:
                    sums += before.flatten().to_numpy().reshape(sums.shape)
                if decide:
                    yield pa.RecordBatch.from_arrays([row, *map(pa.array, decide(sums, size))], ["row", "lang_pred", "score", "rejected"])
                else:
                    ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * table.languages, pa.int32())
                    yield pa.RecordBatch.from_arrays([row, text, pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))], ["row", "text", "sums"])

    return add
