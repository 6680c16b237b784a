"""Drop persistence: does a heavy line that falls below a threshold stay below?

Input is cycle usage (one row per line and cycle, see ``cycles.cycle_usage``).
Each cycle gets a never-null state: 1 above the threshold, -1 below it, 0 when
the sum equals the threshold or is null. Within a line, cycles are ordered and
compared with their neighbours through ``lag``/``lead`` over a window
partitioned by line, so no line's series is ever gathered on the driver.

* a *drop* is a low cycle right after a high one that is not the line's last;
* a *sustained drop* is a drop followed directly by another low cycle;
* a line qualifies with at least ``min_high_cycles`` high cycles, adjacent or not;
* percentage = floor(100 * sustained / drops), 0 without drops.

The cycle table holds one row per line and cycle, so even a line with a large
share of all bill items contributes only a few dozen rows here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import parse_amount, render_series
from meterlens.operators.cycles import PLAN_ITEM

THRESHOLD = 10
MIN_HIGH_CYCLES = 2
MONTH_ORDER = "month_index"
CALENDAR_ORDER = "chronological"


def order_columns(order: str) -> list[Column]:
    """Sort keys of a line's cycles.

    ``month_index`` orders by month number, then date, then cycle text, so a
    series crossing a year end wraps around (January before the previous
    November). ``chronological`` orders by the cycle date.
    """
    if order == MONTH_ORDER:
        return [
            F.col("month_index").asc_nulls_first(),
            F.col("cycle_date").asc_nulls_first(),
            F.col("cycle").asc_nulls_first(),
        ]
    if order == CALENDAR_ORDER:
        return [F.col("cycle_date").asc(), F.col("cycle").asc()]
    raise ValueError(f"unknown order {order!r}")


def ordered_cycles(cycles: DataFrame, order: str) -> DataFrame:
    """Cycles that take part in the given order (only dated ones when chronological)."""
    if order == CALENDAR_ORDER:
        return cycles.where(F.col("cycle_date").isNotNull())
    return cycles


def _threshold(threshold: float | str | Column) -> Column:
    if isinstance(threshold, Column):
        return threshold
    if isinstance(threshold, str):
        return F.col(threshold)
    return F.lit(threshold)


def usage_state(gigabytes: Column, threshold: Column) -> Column:
    """1 above the threshold, -1 below, 0 at it, for null or for NaN."""
    return (
        F.when(gigabytes.isNull() | F.isnan(gigabytes), 0)
        .when(gigabytes > threshold, 1)
        .when(gigabytes < threshold, -1)
        .otherwise(0)
    )


def flag_cycles(
    cycles: DataFrame,
    threshold: float | str | Column = THRESHOLD,
    order: str = MONTH_ORDER,
    keys: Sequence[str] = ("line_number",),
) -> DataFrame:
    """Each cycle with its state, 0-based position and drop flags.

    Adds: state, position, previous_gigabytes, next_cycle, is_drop,
    is_sustained. ``keys`` partition the series (add a threshold column to
    score several thresholds in one pass).
    """
    w = Window.partitionBy(*keys).orderBy(*order_columns(order))
    t = _threshold(threshold)
    flagged = (
        ordered_cycles(cycles, order)
        .withColumn("state", usage_state(F.col("gigabytes"), t))
        .withColumn("position", F.row_number().over(w) - 1)
        .withColumn("previous_state", F.lag("state").over(w))
        .withColumn("next_state", F.lead("state").over(w))
        .withColumn("previous_gigabytes", F.lag("gigabytes").over(w))
        .withColumn("next_cycle", F.lead("cycle").over(w))
    )
    drop = (F.col("previous_state") == 1) & (F.col("state") == -1)
    return flagged.withColumn(
        "is_drop", F.coalesce(drop & F.col("next_state").isNotNull(), F.lit(False))
    ).withColumn("is_sustained", F.coalesce(drop & (F.col("next_state") == -1), F.lit(False)))


def percentage(underneath: Column, dropped: Column) -> Column:
    """floor(100 * underneath / dropped) as int, 0 when there are no drops."""
    return F.when(dropped > 0, F.floor(underneath * 100 / dropped)).otherwise(0).cast("int")


def drop_persistence(
    cycles: DataFrame,
    threshold: float | str | Column = THRESHOLD,
    min_high_cycles: int = MIN_HIGH_CYCLES,
    order: str = MONTH_ORDER,
    keys: Sequence[str] = ("line_number",),
    series: bool = True,
) -> DataFrame:
    """One row per qualifying line: gigabytes series, dropped, underneath, percentage.

    With ``series=False`` the series column is left out, and the final
    aggregate is a plain hash aggregate over counts.
    """
    flagged = flag_cycles(cycles, threshold, order, keys)
    aggregates = [
        F.count_if(F.col("state") == 1).alias("high_cycles"),
        F.count_if("is_drop").cast("int").alias("dropped"),
        F.count_if("is_sustained").cast("int").alias("underneath"),
    ]
    if series:
        ordered = F.sort_array(F.collect_list(F.struct("position", "gigabytes")))
        aggregates.append(ordered.getField("gigabytes").alias("gigabytes"))
    lines = flagged.groupBy(*keys).agg(*aggregates).where(F.col("high_cycles") >= min_high_cycles)
    columns = [*keys] + (["gigabytes"] if series else []) + ["dropped", "underneath"]
    return lines.select(
        *columns, percentage(F.col("underneath"), F.col("dropped")).alias("percentage")
    )


def qualifying_flags(
    cycles: DataFrame,
    threshold: float | str | Column = THRESHOLD,
    min_high_cycles: int = MIN_HIGH_CYCLES,
    order: str = MONTH_ORDER,
    keys: Sequence[str] = ("line_number",),
) -> DataFrame:
    """Flagged cycles of qualifying lines only (line-level count over the same partitioning)."""
    flagged = flag_cycles(cycles, threshold, order, keys)
    high = F.count_if(F.col("state") == 1).over(Window.partitionBy(*keys))
    return flagged.withColumn("high_cycles", high).where(F.col("high_cycles") >= min_high_cycles)


def drop_events(cycles: DataFrame, **options) -> DataFrame:
    """One row per counted drop of a qualifying line."""
    return (
        qualifying_flags(cycles, **options)
        .where("is_drop")
        .select("line_number", "cycle", "position", "previous_gigabytes", "gigabytes")
    )


def sustained_drop_events(cycles: DataFrame, **options) -> DataFrame:
    """One row per sustained drop, naming the first low cycle and the next one."""
    return (
        qualifying_flags(cycles, **options)
        .where("is_sustained")
        .select("line_number", "cycle", "position", "next_cycle")
    )


def usage_series(cycles: DataFrame, order: str = MONTH_ORDER) -> DataFrame:
    """Each line's cycle texts and usage sums in order, and the series as text.

    The series is built by sorting each line's (order keys, value) structs, a
    per-line aggregate bounded by the line's number of distinct cycles.
    """
    ordered = ordered_cycles(cycles, order)
    if order == MONTH_ORDER:
        key = F.struct(
            F.col("month_index"), F.col("cycle_date"), F.col("cycle"), F.col("gigabytes")
        )
    else:
        key = F.struct(F.col("cycle_date"), F.col("cycle"), F.col("gigabytes"))
    series = ordered.groupBy("line_number").agg(F.sort_array(F.collect_list(key)).alias("s"))
    return series.select(
        "line_number",
        F.col("s").getField("cycle").alias("cycles"),
        F.col("s").getField("gigabytes").alias("gigabytes"),
        render_series(F.col("s").getField("gigabytes")).alias("series_text"),
    )


def heavy_lines(cycles: DataFrame, threshold: float = THRESHOLD, min_high_cycles: int = MIN_HIGH_CYCLES) -> DataFrame:
    """Lines with at least ``min_high_cycles`` cycles above the threshold."""
    return (
        cycles.groupBy("line_number")
        .agg(
            F.count_if(F.col("gigabytes") > threshold).alias("high_cycles"),
            F.count(F.lit(1)).alias("cycles"),
        )
        .where(F.col("high_cycles") >= min_high_cycles)
    )


def rank_lines(result: DataFrame, by: str, k: int = 100) -> DataFrame:
    """The first ``k`` rows by ``by`` descending, line number ascending (null first), ranked 1..k.

    Spark plans the sort-and-limit as a per-partition top-k merged on one
    task, which handles at most ``k`` rows per partition.
    """
    order = [F.col(by).desc(), F.col("line_number").asc_nulls_first()]
    top = result.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def persistence_totals(result: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Lines, summed drops and sustained drops, and their ratio (null without drops)."""
    dropped = F.coalesce(F.sum("dropped"), F.lit(0)).cast("bigint")
    underneath = F.coalesce(F.sum("underneath"), F.lit(0)).cast("bigint")
    grouped = result.groupBy(*keys) if keys else result.groupBy()
    totals = grouped.agg(
        F.count(F.lit(1)).alias("lines"),
        dropped.alias("dropped"),
        underneath.alias("underneath"),
        F.avg("percentage").alias("mean_percentage"),
        F.count_if(F.col("dropped") == 0).alias("lines_without_drops"),
    )
    rate = F.when(F.col("dropped") > 0, F.col("underneath") / F.col("dropped"))
    return totals.withColumn("rate", rate.cast("double"))


def high_usage_streaks(cycles: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Longest run of consecutive high cycles per line, in calendar order.

    Runs are numbered with a running count of run starts over the line's
    window, then measured by one aggregate per (line, run) and one per line;
    both reuse the window's partitioning, so only one shuffle follows the
    cycle aggregate.
    """
    w = Window.partitionBy("line_number").orderBy("cycle_date", "cycle")
    high = F.coalesce(F.col("gigabytes") > threshold, F.lit(False))
    dated = (
        cycles.where(F.col("cycle_date").isNotNull())
        .withColumn("high", high)
        .withColumn("start", F.col("high") & ~F.coalesce(F.lag("high").over(w), F.lit(False)))
        .withColumn("run", F.sum(F.col("start").cast("int")).over(w))
        .withColumn("run_key", F.when(F.col("high"), F.col("run")))
    )
    runs = dated.groupBy("line_number", "run_key").agg(
        F.count(F.lit(1)).alias("length"),
        F.min_by("cycle", "cycle_date").alias("first_cycle"),
        F.min("cycle_date").alias("first_date"),
    )
    is_run = F.col("run_key").isNotNull()
    earliest_longest = F.struct((~is_run).alias("gap"), (-F.col("length")).alias("l"), F.col("first_date"))
    per_line = runs.groupBy("line_number").agg(
        F.max(F.when(is_run, F.col("length")).otherwise(0)).cast("int").alias("longest_streak"),
        F.count("run_key").cast("int").alias("streaks"),
        F.min_by(F.when(is_run, F.col("first_cycle")), earliest_longest).alias("streak_start"),
    )
    return per_line


def cycle_gaps(cycles: DataFrame) -> DataFrame:
    """Calendar months without a dated cycle between a line's first and last dated cycles.

    Per line, the months present are collected as a set (bounded by the
    line's date range) and subtracted from the full month sequence.
    """
    months = cycles.where(F.col("cycle_date").isNotNull()).select(
        "line_number", F.trunc("cycle_date", "month").alias("month")
    )
    per_line = months.groupBy("line_number").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.collect_set("month").alias("present")
    )
    missing = F.array_except(
        F.sequence(F.col("first"), F.col("last"), F.expr("INTERVAL 1 MONTH")), F.col("present")
    )
    return per_line.select("line_number", F.explode(missing).alias("missing_month"))


def cycle_over_cycle_change(cycles: DataFrame) -> DataFrame:
    """Each dated cycle's usage next to the same line's previous dated cycle."""
    w = Window.partitionBy("line_number").orderBy("cycle_date", "cycle")
    previous = F.lag("gigabytes").over(w)
    return (
        cycles.where(F.col("cycle_date").isNotNull())
        .withColumn("previous_gigabytes", previous)
        .select(
            "line_number",
            "cycle",
            "cycle_date",
            "gigabytes",
            "previous_gigabytes",
            (F.col("gigabytes") - F.col("previous_gigabytes")).alias("change"),
        )
    )


def low_spells(
    cycles: DataFrame, threshold: float = THRESHOLD, min_high_cycles: int = MIN_HIGH_CYCLES, order: str = CALENDAR_ORDER
) -> DataFrame:
    """One row per run of low cycles that follows a high one: line_number, length and recovered.

    Only lines with enough high cycles count. A spell has recovered if the
    line has a cycle after it; otherwise its end is not known yet. Runs are
    told apart by a running count of changes of state, over the line's window.
    """
    w = Window.partitionBy("line_number").orderBy(*order_columns(order))
    changed = (~F.col("previous_state").eqNullSafe(F.col("state"))).cast("int")
    flagged = qualifying_flags(cycles, threshold, min_high_cycles, order).withColumn("run", F.sum(changed).over(w))
    runs = flagged.where(F.col("state") == -1).groupBy("line_number", "run").agg(
        F.count(F.lit(1)).alias("length"),
        F.count_if(F.col("previous_state") == 1).alias("after_high"),
        F.count_if(F.col("next_state").isNull()).alias("last"),
    )
    return runs.where("after_high = 1").select("line_number", "length", (F.col("last") == 0).alias("recovered"))


def spell_survival(spells: DataFrame) -> DataFrame:
    """Share of spells still going on after each number of cycles (Kaplan-Meier), for every length up to the longest.

    Spells are first counted per length, so the running sums and products
    see one row per length only.
    """
    ended = spells.groupBy("length").agg(
        F.count_if("recovered").alias("recovered"), F.count_if(~F.col("recovered")).alias("censored")
    )
    lengths = spells.agg(F.max("length").alias("longest")).where("longest IS NOT NULL").select(
        F.explode(F.sequence(F.lit(1).cast("long"), "longest")).alias("length")
    )
    counts = lengths.join(ended, "length", "left").select(
        "length", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("recovered", "censored"))
    )
    from_here = Window.orderBy("length").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("recovered") + F.col("censored")).over(from_here))
    survival = F.product(1 - F.col("recovered") / F.col("at_risk")).over(Window.orderBy("length"))
    return at_risk.select(F.col("length").cast("int").alias("cycles_below"), "at_risk", "recovered", "censored", survival.alias("survival"))


def changed_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines whose drops, sustained drops or percentage differ between two results, or that only one of them has.

    change is 'changed', 'added' (only after) or 'removed' (only before). Both
    results go through one aggregate, in which the null line meets itself.
    """
    figures = ["dropped", "underneath", "percentage"]
    both = before.select("line_number", F.struct(*figures).alias("before"), F.lit(None).alias("after")).unionByName(
        after.select("line_number", F.lit(None).alias("before"), F.struct(*figures).alias("after"))
    )
    lines = both.groupBy("line_number").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return lines.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "line_number", change.alias("change"), *(F.col(f"{side}.{f}").alias(f"{f}_{side}") for f in figures for side in ("before", "after"))
    )


def bill_changes(cycles: DataFrame, usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """Other items on the bills just before and at a drop, per description and whether the drop was sustained.

    ``cycles`` are those of ``item`` in ``usage``; drops are counted in calendar
    order. A cycle before a drop is high and the one at it low, so each cycle
    has one part only. The other items are summed per line, cycle and
    description before they meet the drops.
    """
    w = Window.partitionBy("line_number").orderBy(*order_columns(CALENDAR_ORDER))
    flagged = qualifying_flags(cycles, order=CALENDAR_ORDER).withColumn("previous_cycle", F.lag("cycle").over(w))
    dropped = flagged.where("is_drop").select("line_number", "previous_cycle", "cycle", F.col("is_sustained").alias("sustained"))
    sides = F.inline(F.array(
        F.struct(F.col("previous_cycle").alias("at"), F.lit(False).alias("after")), F.struct(F.col("cycle").alias("at"), F.lit(True).alias("after"))
    ))
    bills = dropped.select("line_number", "sustained", sides)
    others = usage.where(~F.col("rd_item_description").eqNullSafe(item)).groupBy("rd_wireless_number", "rd_bill_cycle_date", "rd_item_description").agg(
        F.try_sum(parse_amount("rd_used")).alias("amount")
    )
    same_bill = F.col("line_number").eqNullSafe(F.col("rd_wireless_number")) & (F.col("at") == F.col("rd_bill_cycle_date"))
    amount = lambda side: F.coalesce(F.try_sum(F.when(side, F.col("amount"))).cast("double"), F.lit(0.0))
    found = others.join(bills, same_bill).groupBy(F.col("rd_item_description").alias("description"), "sustained").agg(
        F.count_if(~F.col("after")).alias("drops_before"), F.count_if("after").alias("drops_after"),
        amount(~F.col("after")).alias("amount_before"), amount(F.col("after")).alias("amount_after"),
    )
    totals = dropped.groupBy("sustained").agg(F.count(F.lit(1)).alias("drops"))  # two rows at most
    return found.join(F.broadcast(totals), "sustained").select(
        "description", "sustained", "drops", "drops_before", "drops_after", "amount_before", "amount_after"
    )
