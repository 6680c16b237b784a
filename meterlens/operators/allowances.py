"""Plan usage against plan sizes: pooled allowances, and what other sizes would have meant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import allowance_amount, parse_amount
from meterlens.operators.cycles import PLAN_ITEM

POOLED = "Pooled"


def pooled_allowance_use(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """Per pooled account and cycle, the usage of all lines against the sum of their allowances.

    An account's cycle is pooled if any of its plan items has a sharing
    arrangement beginning with ``Pooled``. Items are first summed per line,
    where the line's greatest allowance counts once however many items name
    it; then the lines are summed.
    """
    lines = (
        usage.where(F.col("rd_item_description") == item)
        .groupBy(
            F.col("rd_account_number").alias("account_number"), F.col("rd_bill_cycle_date").alias("cycle"), "rd_wireless_number"
        )
        .agg(
            F.try_sum(parse_amount("rd_used")).alias("amount"),
            F.max(allowance_amount("rd_allowance")).alias("allowance"),
            F.bool_or(F.col("rd_share_description").startswith(POOLED)).alias("pooled"),
        )
    )
    accounts = lines.groupBy("account_number", "cycle").agg(
        F.count(F.lit(1)).alias("lines"),
        F.try_sum("amount").cast("double").alias("gigabytes"),
        F.try_sum("allowance").cast("double").alias("allowance"),
        F.count_if(F.col("allowance").isNull()).alias("lines_without_allowance"),
        F.bool_or("pooled").alias("pooled"),
    )
    share = F.when(F.col("allowance") > 0, F.col("gigabytes") / F.col("allowance"))
    return accounts.where("pooled").drop("pooled").withColumn("used_share", share)


def plan_size_what_if(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """What each offered plan size would have meant for each line, one row per line and size.

    Sizes are the allowances that any plan item names. A line's cycles and the
    sizes are put in one order by gigabytes; running sums up to a size then
    give the cycles within it, and the line's totals give the rest, so no
    cycle is compared with every size. All sums are exact decimals.
    """
    plan = usage.where(F.col("rd_item_description") == item)
    size = allowance_amount("rd_allowance").cast("decimal(27,9)")  # leaves room to multiply it by a number of cycles
    offered = plan.agg(F.coalesce(F.collect_set(size), F.array()).alias("sizes"))  # one row
    cycles = (
        plan.where(F.col("rd_wireless_number").isNotNull())
        .groupBy(F.col("rd_wireless_number").alias("line_number"), "rd_bill_cycle_date")
        .agg(F.try_sum(parse_amount("rd_used")).alias("gigabytes"))
    )
    lines = cycles.where(F.col("gigabytes").isNotNull()).groupBy("line_number").agg(F.collect_list("gigabytes").alias("cycles"))
    none = F.lit(None)
    points = F.concat(
        F.transform("cycles", lambda g: F.struct(g.alias("at"), none.cast("decimal(27,9)").alias("size"), g.alias("gigabytes"))),
        F.transform("sizes", lambda n: F.struct(n.cast("decimal(38,9)").alias("at"), n.alias("size"), none.cast("decimal(38,9)").alias("gigabytes"))),
    )
    placed = lines.crossJoin(F.broadcast(offered)).select("line_number", F.explode(points).alias("p")).select("line_number", "p.*")
    line = Window.partitionBy("line_number")
    up_to = line.orderBy("at", F.col("size").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda window: F.coalesce(F.sum("gigabytes").over(window), F.lit(0).cast("decimal(38,9)"))
    summed = placed.select(
        "line_number", "size",
        F.count("gigabytes").over(line).alias("cycles"), total(line).alias("used"),
        F.count("gigabytes").over(up_to).alias("within"), total(up_to).alias("used_within"),
    ).where(F.col("size").isNotNull())
    over = F.col("cycles") - F.col("within")
    return summed.select(
        "line_number",
        F.col("size").cast("double").alias("plan_gigabytes"),
        "cycles",
        over.alias("cycles_over"),
        (F.col("used") - F.col("used_within") - over.cast("decimal(10,0)") * F.col("size")).cast("double").alias("gigabytes_over"),
        (F.col("within").cast("decimal(10,0)") * F.col("size") - F.col("used_within")).cast("double").alias("gigabytes_unused"),
    )
