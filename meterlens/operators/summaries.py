"""Usage summaries: per account, per item category, top lines, pivots and sketches.

All are grouped aggregates over bill items with exact decimal sums. The
approximate ones use Spark's own sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles, a frequent-items sketch for heavy hitters),
whose state is fixed-size per group, so their cost does not depend on how
skewed the data is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import allowance_gigabytes, month_index, parse_amount
from meterlens.operators.cycles import PLAN_ITEM, exact_sum, plan_items


def account_cycle_usage(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """Plan usage per (account number, cycle text): distinct lines, items and exact gigabytes."""
    plan = usage.where(F.col("rd_item_description") == item).select(
        F.col("rd_account_number").alias("account_number"),
        F.col("rd_bill_cycle_date").alias("cycle"),
        "rd_wireless_number",
        parse_amount("rd_used").alias("amount"),
    )
    return plan.groupBy("account_number", "cycle").agg(
        F.count_distinct("rd_wireless_number").alias("lines"),
        F.count(F.lit(1)).alias("items"),
        exact_sum("amount").alias("gigabytes"),
    )


def share_cycle_usage(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """Plan usage per (sharing arrangement, cycle text): distinct lines, items and exact gigabytes.

    Sharing arrangements ('Individual', 'Shared', pooled plans, free-text
    notes) are taken as written, so pooled and individual usage can be
    compared cycle by cycle.
    """
    plan = usage.where(F.col("rd_item_description") == item).select(
        F.col("rd_share_description").alias("share_description"),
        F.col("rd_bill_cycle_date").alias("cycle"),
        "rd_wireless_number",
        parse_amount("rd_used").alias("amount"),
    )
    return plan.groupBy("share_description", "cycle").agg(
        F.count_distinct("rd_wireless_number").alias("lines"),
        F.count(F.lit(1)).alias("items"),
        exact_sum("amount").alias("gigabytes"),
    )


def top_usage_lines(usage: DataFrame, k: int = 100, item: str = PLAN_ITEM) -> DataFrame:
    """The ``k`` lines with the most plan usage over the whole period, ranked."""
    totals = (
        plan_items(usage, item)
        .where(F.col("line_number").isNotNull())
        .groupBy("line_number")
        .agg(exact_sum("amount").alias("gigabytes"), F.count_distinct("cycle").alias("cycles"))
        .where(F.col("gigabytes").isNotNull())
    )
    order = [F.col("gigabytes").desc(), F.col("line_number").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "line_number",
        "gigabytes",
        "cycles",
    )


def account_line_rollup(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """Plan usage at line, account and overall level; the overall row is there without any items too."""
    plan = usage.where(F.col("rd_item_description") == item).select(
        F.col("rd_account_number").alias("account_number"),
        F.col("rd_wireless_number").alias("line_number"),
        parse_amount("rd_used").alias("amount"),
    )
    sums = [F.count(F.lit(1)).alias("items"), exact_sum("amount").alias("gigabytes")]
    rolled = plan.rollup("account_number", "line_number").agg(F.grouping_id().alias("g"), *sums).where("g < 3")
    level = F.when(F.col("g") == 0, "line").otherwise("account")
    names = F.lit("total").alias("level"), *(F.lit(None).cast("string").alias(c) for c in ("account_number", "line_number"))
    return rolled.select(level.alias("level"), "account_number", "line_number", "items", "gigabytes").union(
        plan.agg(*sums).select(*names, "items", "gigabytes")
    )


def monthly_usage_pivot(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """One row per line with its plan usage per month number 1-12 as columns m01..m12.

    All years fall together; unknown month prefixes count as month 1.
    """
    plan = usage.where(F.col("rd_item_description") == item).select(
        F.col("rd_wireless_number").alias("line_number"),
        month_index("rd_bill_cycle_date").alias("month_index"),
        parse_amount("rd_used").alias("amount"),
    )
    # Twelve conditional sums in one aggregate: a single partial/final
    # aggregation keyed by line, where a pivot would group by (line, month)
    # first and shuffle twice.
    return plan.groupBy("line_number").agg(
        *[exact_sum(F.when(F.col("month_index") == m, F.col("amount"))).alias(f"m{m:02d}") for m in range(1, 13)]
    )


def usage_by_item_category(usage: DataFrame) -> DataFrame:
    """Every (category, description) with items, distinct lines, readable amount and unreadable rows."""
    items = usage.select(
        F.col("rd_item_category").alias("category"),
        F.col("rd_item_description").alias("description"),
        "rd_wireless_number",
        parse_amount("rd_used").alias("amount"),
    )
    return items.groupBy("category", "description").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("rd_wireless_number").alias("lines"),
        exact_sum("amount").alias("amount"),
        F.count_if(F.col("amount").isNull()).alias("unreadable"),
    )


def allowance_overage(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """Line cycles whose plan usage exceeded the greatest '<N> GB' allowance of their items."""
    plan = usage.where(F.col("rd_item_description") == item).select(
        F.col("rd_wireless_number").alias("line_number"),
        F.col("rd_bill_cycle_date").alias("cycle"),
        parse_amount("rd_used").alias("amount"),
        allowance_gigabytes("rd_allowance").alias("allowance"),
    )
    cycles = plan.groupBy("line_number", "cycle").agg(
        F.max("allowance").alias("allowance"), exact_sum("amount").alias("gigabytes")
    )
    return cycles.where(
        F.col("allowance").isNotNull() & (F.col("gigabytes") > F.col("allowance"))
    ).select(
        "line_number",
        "cycle",
        "allowance",
        "gigabytes",
        (F.col("gigabytes") - F.col("allowance")).alias("overage"),
    )


def approx_distinct_lines_per_cycle(usage: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct lines per cycle text, with exact item counts."""
    return usage.groupBy(F.col("rd_bill_cycle_date").alias("cycle")).agg(
        F.approx_count_distinct("rd_wireless_number", relative_error).alias("lines"),
        F.count(F.lit(1)).alias("items"),
    )


def approx_usage_quantiles(cycles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cycle usage per month number."""
    valid = cycles.where(F.col("month_index").isNotNull() & F.col("gigabytes").isNotNull())
    q = F.percentile_approx("gigabytes", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("month_index").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "month_index",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_lines(usage: DataFrame, share: float = 0.01, support: float = 0.009) -> DataFrame:
    """Lines holding at least ``share`` of all bill items, with exact counts.

    A frequent-items sketch (one pass, fixed-size state per task) proposes
    every line above ``support``; there are at most about 1/support such
    candidates, so they are broadcast. A second pass counts each candidate's
    rows and, in the same aggregate, all other rows under one empty key
    (combined map-side), which gives the total; no per-line aggregate over
    the whole table is needed.
    """
    lines = usage.where(F.col("rd_wireless_number").isNotNull()).select(
        F.col("rd_wireless_number").alias("line_number")
    )
    sketch = lines.stat.freqItems(["line_number"], support)
    candidates = sketch.select(F.explode(sketch.columns[0]).alias("line_number")).withColumn(
        "candidate", F.col("line_number")
    )
    counted = (
        lines.join(F.broadcast(candidates), "line_number", "left")
        .groupBy("candidate")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    total = F.sum("items").over(Window.partitionBy())
    return (
        counted.withColumn("total", total)
        .where(F.col("candidate").isNotNull() & (F.col("items") >= F.lit(share) * F.col("total")))
        .select(
            F.col("candidate").alias("line_number"),
            "items",
            (F.col("items") / F.col("total")).cast("double").alias("share"),
        )
    )
