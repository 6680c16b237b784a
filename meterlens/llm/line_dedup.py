"""Lines that repeat, exactly or but for a few characters, across and within documents.

Exact repeats of any line that isn't blank are found by hash. For lines of
LEAST_CHARS or more that differ in at most EDITS
characters, each distinct line is split into EDITS + 1 segments, one of which
such a line must contain unchanged, shifted by no more than the differences
allow. Segments are indexed together with the line's length and looked up with
the few substrings that can hold them. Where many lines agree in one, the rest
of them is split again. What is left is compared by its edit distance, on a band of 2 * EDITS + 1 diagonals whose cells are bits of one
number. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from meterlens.llm.columns import let
from meterlens.llm.stored import stored
from meterlens.workspace import run_folder

EDITS = 2
LEAST_CHARS = 20
AHEAD = 40
POINTS = 4  # bytes of a character in UTF-32
CROWD = 1000  # lines with a segment in common whose signatures are all compared with each other
GROUP = 8  # bits of the state for each number of edits


def lookups() -> list[tuple[int, int, int]]:
    """(characters shorter, segment, shift) of all substrings that a line is looked up by.

    First its own EDITS + 1 segments. They are followed by the substrings that may be a
    shifted segment of a line as long or up to EDITS characters shorter. A
    segment with k others before it was shifted by k edits at most, if it is
    the first one unchanged, and what follows it by as many as segments follow,
    if it is the last one.
    """
    found = [(0, k, 0) for k in range(EDITS + 1)]
    for shorter in range(EDITS + 1):
        for k in range(EDITS + 1):
            after = EDITS - k
            shifts = range(max(-k, shorter - after), min(k, shorter + after) + 1)
            # of two lines as long, one is shifted forward, or the segment is in the same place
            found += [(shorter, k, shift) for shift in shifts if shorter or shift > 0]
    return found


def of_segments(length: Column, use: Callable[[Column, int, Column, Column], Column]) -> Column:
    """``use(length, segment, place, size)`` for each of the ``lookups`` of a line with this length."""
    start = lambda own, k: F.call_function("div", own * k, F.lit(EDITS + 1)).cast("int")
    found = []
    for shorter, k, shift in lookups():
        own = length - shorter
        found.append(use(own, k, start(own, k) + 1 + shift, start(own, k + 1) - start(own, k)))
    return F.array(*found)


def keys(points: Column, length: Column, within: Column) -> Column:
    """A key for each of the line's ``lookups``, told apart by what else the lines must have in common.

    ``points`` are the line's characters in POINTS bytes each, of which a part can be taken without reading the others.
    """
    part = lambda place, size: F.substr(points, POINTS * (place - 1) + 1, POINTS * size)
    return of_segments(length, lambda own, k, place, size: F.xxhash64(within, own, F.lit(k), part(place, size)))


def rests(points: Column, length: Column) -> Column:
    """What is left of the line without each of the substrings in ``lookups``."""
    before = lambda place: F.substr(points, F.lit(1), POINTS * (place - 1))
    return of_segments(length, lambda own, k, place, size: F.concat(before(place), F.substr(points, POINTS * (place + size - 1) + 1)))


def near(a: Column, b: Column) -> Column:
    """Whether two lines are at most EDITS insertions, deletions and changes of a character apart.

    What they begin with in common is skipped. Most pairs differ too much
    within the next AHEAD characters, so those are looked at first.
    """
    same = F.lit(0)
    for step in (2**k for k in range(20, -1, -1)):  # longer lines just have a shorter part skipped
        same = let(same, lambda n, step=step: n + F.when(F.substring(a, n + 1, step) == F.substring(b, n + 1, step), step).otherwise(0))
    rest = let(same, lambda n: F.struct(*(F.split(F.substr(x, n + 1), "").alias(name) for name, x in (("a", a), ("b", b)))))
    return let(rest, lambda r: edits_reach(r["a"], F.slice(r["b"], 1, AHEAD), None) & edits_reach(r["a"], r["b"], F.size(r["a"]) - F.size(r["b"])))


def signature(line: Column) -> Column:
    """64 bits, each the parity of how often some pairs of neighbouring characters occur in the line.

    An edit changes at most four pairs, so lines EDITS apart differ in at most 4 * EDITS bits.
    """

    def step(state: Column, char: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(state["last"], char), F.lit(64)))
        return F.struct(char.alias("last"), state["bits"].bitwiseXOR(bit).alias("bits"))

    first = F.struct(F.lit("").alias("last"), F.lit(0).cast("long").alias("bits"))
    return F.aggregate(F.split(line, ""), first, step, lambda s: s["bits"])


def edits_reach(a: Column, b: Column, longer: Column | None) -> Column:
    """Whether EDITS edits turn the characters ``b`` into ``a``, which has ``longer`` more; None: into some start of it.

    Bit d of the e-th group of the state says that what was read of ``b`` can
    be turned into as many characters of ``a``, plus d - EDITS, with e edits.
    """
    width = 2 * EDITS + 1
    mask = sum((2**width - 1) << GROUP * e for e in range(EDITS + 1))
    ones = sum(1 << GROUP * e for e in range(EDITS + 1))

    def skip(state: Column) -> Column:  # characters of a that have no partner
        for _ in range(EDITS):
            state = state.bitwiseOR(F.shiftleft(state, GROUP + 1).bitwiseAND(F.lit(mask)))
        return state

    def step(state: Column, char: Column) -> Column:
        same = [F.when(F.get(a, state["at"] + d - EDITS) == char, F.lit(ones << d)).otherwise(F.lit(0)) for d in range(width)]
        equal = reduce(Column.bitwiseOR, same)
        before = state["bits"]
        changed = F.shiftleft(before, GROUP).bitwiseOR(F.shiftleft(before, GROUP - 1)).bitwiseAND(F.lit(mask))
        bits = skip(before.bitwiseAND(equal).bitwiseOR(changed))
        return F.struct((state["at"] + 1).alias("at"), bits.alias("bits"))

    start = sum(1 << GROUP * e + EDITS + d for e in range(EDITS + 1) for d in range(e + 1))
    first = F.struct(F.lit(0).alias("at"), F.lit(start).alias("bits"))
    reached = F.aggregate(b, first, step, lambda s: s["bits"])
    if longer is None:
        return reached != 0
    end = F.call_function("shiftright", reached, GROUP * EDITS + EDITS + longer)
    return (F.abs(longer) <= EDITS) & (end.bitwiseAND(F.lit(1)) == 1)


def dedup_lines(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text, ...)`` with repeated lines taken out of the texts, and n_lines and n_removed.

    A line goes if an earlier document, or the same one further up, has a line
    that is equal or at most EDITS characters apart; documents are ordered by
    doc_id, those without one first. Lines of under LEAST_CHARS characters only
    go if they are equal, and blank lines stay. A null text stays null and has no lines. Rows equal in id and text
    count as one document and keep the same lines. n_lines and n_removed
    replace columns of those names; all other columns and rows stay.
    """
    folder = run_folder(documents.sparkSession, "line_dedup")
    row = F.xxhash64(documents["doc_id"], documents["text"]).alias("row")
    parts = documents.select("doc_id", row, F.split("text", "\n").alias("lines"))  # first, so that no line carries the text along
    lines = parts.select("doc_id", "row", F.posexplode("lines").alias("no", "line"))
    lines = lines.withColumns({"length": F.length("line"), "points": F.encode("line", "UTF-32")})
    own_keys = keys(F.col("points"), F.col("length"), F.lit(0)).alias("keys")  # of short lines too, which is faster than a condition
    placed = lines.where(F.col("line").rlike("\\S")).select(F.xxhash64("line").alias("hash"), F.struct("doc_id", "row", "no").alias("at"), own_keys, "length")
    once = [F.first(c).alias(c) for c in ("keys", "length")]
    firsts = stored(placed.groupBy("hash").agg(F.min("at").alias("first"), *once), f"{folder}/lines")
    copies = placed.select("hash", "at").join(firsts.select("hash", "first"), "hash").where("at <> first").select("at.row", "at.no")
    near_copies = _near_lines(documents.select(row, "text"), firsts, folder).select("first.row", "first.no")
    gone = copies.union(near_copies).groupBy("row").agg(F.collect_set("no").alias("gone"))
    found = documents.select(row, F.struct(*documents.columns).alias("own")).join(gone, "row", "left")
    text, made = F.col("own.text"), ["n_lines", "n_removed"]
    kept = F.filter(F.split(text, "\n"), lambda _, k: ~F.array_contains("gone", k))
    return found.select(
        *(F.col("own")[c].alias(c) if c != "text" else F.when(F.col("gone").isNull(), text).otherwise(F.array_join(kept, "\n")).alias(c)
          for c in documents.columns if c not in made),
        F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )


def _shared(keyed: DataFrame) -> DataFrame:
    """(hash, key, place, n, spent) for each of ``keyed(hash, keys, length)`` that another line has too.

    One of them must have the key for its own segment. ``n`` is how often there is the key, and ``spent`` says that a
    line with it has too little left to be split.
    """
    rows, same = keyed.select("hash", "length", F.posexplode("keys").alias("place", "key")), Window.partitionBy("key")
    spent = (F.min("length").over(same) <= EDITS).alias("spent")
    counted = rows.select("hash", "key", "place", F.count("*").over(same).alias("n"), F.min("place").over(same).alias("least"), spent)
    return counted.where(f"n > 1 AND least <= {EDITS}").drop("least")


def _near_lines(texts: DataFrame, firsts: DataFrame, folder: str) -> DataFrame:
    """(hash, first) of the lines that have an earlier one within EDITS characters, both of LEAST_CHARS or more.

    Lines sharing a key are compared with each other if they are up to CROWD:
    first their signatures, then those close enough character by character.
    Of more lines each is only compared with the first. Where that leaves lines
    without a partner, what they don't have in common yet is split into
    segments again, one of which near lines must share as well, and so on. So
    a segment that very many lines contain never has all of them compared.
    """
    members = stored(_shared(firsts.where(F.col("length") >= LEAST_CHARS)), f"{folder}/members_0")
    wanted = members.select("hash").distinct().join(firsts.select("hash", "first"), "hash").withColumn("row", F.col("first.row"))
    line = F.get(F.split("text", "\n"), F.col("first.no")).alias("line")
    texts = texts.join(wanted, "row").select("hash", "first", line).dropDuplicates(["hash"])
    lines = stored(texts.withColumn("bits", signature(F.col("line"))), f"{folder}/texts")
    strings, found, level = lines.select("hash", F.encode("line", "UTF-32").alias("rest"), F.lit(0).alias("within")), None, 0
    while True:
        few = (F.col("n") <= CROWD) | F.col("spent")
        placed = members.join(lines.select("hash", "first", "bits"), "hash")
        open_lines = placed if found is None else placed.join(found, "hash", "left_anti")
        earlier = placed.where(few).select("key", *(F.col(c).alias(f"other_{c}") for c in ("hash", "first", "place", "bits")))
        alike = f"other_first < first AND least(place, other_place) <= {EDITS} AND bit_count(bits ^ other_bits) <= {4 * EDITS}"
        pairs = open_lines.where(few).join(earlier, "key").where(alike).withColumnRenamed("other_hash", "other")
        crowds = placed.where(~few).groupBy("key").agg(F.min(F.struct("first", "hash")).alias("least"))
        to_first = open_lines.where(~few).join(crowds, "key").select("hash", F.col("least.hash").alias("other")).where("hash <> other")
        pairs = pairs.select("hash", "other").union(to_first).distinct()
        texts_of = lambda name, text: lines.select(F.col("hash").alias(name), F.col("line").alias(text))
        compared = pairs.join(texts_of("hash", "a"), "hash").join(texts_of("other", "b"), "other").select("hash", F.array(F.struct("a", "b")).alias("pair"))
        new = compared.where(F.exists("pair", lambda p: near(p["a"], p["b"]))).select("hash").distinct()
        new = stored(new, f"{folder}/found_{level}")
        found = new if found is None else found.union(new)
        left = placed.where(~few).join(crowds, "key").where("hash <> least.hash").join(found, "hash", "left_anti").select("key").distinct()
        left = stored(left, f"{folder}/crowds_{level}")
        if left.isEmpty():
            return lines.join(found, "hash", "left_semi").select("hash", "first")
        level += 1
        length = (F.length("rest") / POINTS).cast("int")
        own_keys = keys(F.col("rest"), length, F.col("within"))
        parts = F.arrays_zip(own_keys.alias("key"), rests(F.col("rest"), length).alias("rest"))
        parts = strings.select("hash", F.explode(parts).alias("part")).select("hash", F.col("part.key").alias("within"), F.col("part.rest").alias("rest"))
        strings = stored(parts.join(left.withColumnRenamed("key", "within"), "within", "left_semi").distinct(), f"{folder}/strings_{level}")
        keyed = strings.select("hash", length.alias("length"), own_keys.alias("keys"))
        members = stored(_shared(keyed), f"{folder}/members_{level}")
