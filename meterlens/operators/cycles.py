"""Bill items to usage per phone line and billing cycle.

A cycle is the exact pair (line number text, cycle date text), so two
spellings of one month are two cycles, and a null line number forms its own
group. Usage text is parsed as an exact decimal and summed exactly before it
becomes a double, so the order in which items arrive cannot move a sum across
a threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import (
    MONTH_ABBREVIATIONS,
    PLAIN_DECIMAL,
    cycle_date,
    month_index,
    month_label,
    parse_amount,
)

# The item whose usage the analysis measures, matched exactly (case and
# spaces count).
PLAN_ITEM = "Monthly Data Plan"


def plan_items(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """Items of one description with the line number as text and usage as DECIMAL(38,9).

    Repeated rows stay repeated; unreadable usage text gives a null amount.
    """
    return usage.where(F.col("rd_item_description") == item).select(
        "general_id",
        F.col("rd_wireless_number").alias("line_number"),
        F.col("rd_bill_cycle_date").alias("cycle"),
        parse_amount("rd_used").alias("amount"),
    )


def exact_sum(amount: str | F.Column) -> F.Column:
    """Exact decimal sum as a double; null when every amount is null."""
    return F.try_sum(amount).cast("double")


def cycle_usage(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """One row per (line_number, cycle) of plan items.

    Columns: line_number, cycle, items (rows, unreadable amounts included),
    month_index, cycle_date (null unless the text is 'Mon d, yyyy') and
    gigabytes. The aggregate runs partial-then-final, so a line holding a
    large share of all items is collapsed map-side before the shuffle.
    """
    items = plan_items(usage, item)
    sums = items.groupBy("line_number", "cycle").agg(
        F.count(F.lit(1)).alias("items"),
        exact_sum("amount").alias("gigabytes"),
    )
    return sums.select(
        "line_number",
        "cycle",
        "items",
        month_index("cycle").alias("month_index"),
        cycle_date("cycle").alias("cycle_date"),
        "gigabytes",
    )


# Usage of a cycle as far as some of its items go: item count, count of
# readable amounts and their exact sum, null if it is too large.
CYCLE_SUMS = "line_number string, cycle string, items long, readable long, amount decimal(38,9)"


def cycle_sums(usage: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """Plan items of one load as partial sums, which ``added_cycle_usage`` puts together with those of others."""
    return plan_items(usage, item).groupBy("line_number", "cycle").agg(
        F.count(F.lit(1)).alias("items"), F.count("amount").alias("readable"), F.try_sum("amount").alias("amount")
    )


def added_cycle_usage(sums: DataFrame) -> DataFrame:
    """``cycle_usage`` of all items that went into the partial sums."""
    too_large = F.bool_or(F.col("amount").isNull() & (F.col("readable") > 0))
    added = sums.groupBy("line_number", "cycle").agg(
        F.sum("items").alias("items"), F.when(~too_large, exact_sum("amount")).alias("gigabytes")
    )
    return added.select(
        "line_number", "cycle", "items", month_index("cycle").alias("month_index"), cycle_date("cycle").alias("cycle_date"), "gigabytes"
    )


def month_index_table(usage: DataFrame) -> DataFrame:
    """Month label and month number of every distinct cycle text."""
    cycles = usage.select(F.col("rd_bill_cycle_date").alias("cycle")).distinct()
    return cycles.select(
        "cycle",
        month_label("cycle").alias("month"),
        month_index("cycle").alias("month_index"),
    )


# Plan usage per line and cycle text over a named view. Items are summed
# first; month label and number are then worked out once for each sum.
CYCLE_USAGE_SQL = """
WITH plan AS (
  SELECT rd_wireless_number AS line, rd_bill_cycle_date AS cycle,
         TRY_CAST(NULLIF(REGEXP_EXTRACT(rd_used, '^\\\\s*({decimal})\\\\s*$', 1), '') AS DECIMAL(38, 9)) AS amount
  FROM {view}
  WHERE rd_item_description = '{item}'
), sums AS (
  SELECT line, UPPER(LEFT(cycle, 3)) AS month, COUNT(*) AS total, TRY_SUM(amount) AS amount
  FROM plan
  GROUP BY line, cycle
)
SELECT total, line, month, 1 + INSTR('{months}', month) DIV 4 AS month_index, CAST(amount AS DOUBLE) AS gigabytes
FROM sums
ORDER BY month_index
"""


def cycle_usage_sql(
    spark: SparkSession, usage: DataFrame, view: str = "usage_items", item: str = PLAN_ITEM
) -> DataFrame:
    """Register the items under ``view`` and run the cycle usage SQL against it."""
    usage.createOrReplaceTempView(view)
    text = CYCLE_USAGE_SQL.format(
        months=MONTH_ABBREVIATIONS,
        decimal=PLAIN_DECIMAL.replace("\\", "\\\\"),
        view=view,
        item=item.replace("'", "''"),
    )
    return spark.sql(text)


def cycles_by_report_month(usage: DataFrame, imports: DataFrame, months: list[dt.date], item: str = PLAN_ITEM) -> DataFrame:
    """Cycle usage as known at the end of each of ``months`` (first days): the columns of ``cycle_usage`` and report_month.

    An item is known from the first import of its bill on; items whose bill
    was never imported, or at no known time, are left out. Items are summed
    per bill before they meet the imports, and a running sum over the months in
    which a cycle changed then gives its usage for every month up to the next change.
    """
    per_bill = plan_items(usage, item).groupBy("line_number", "cycle", F.lower("general_id").alias("id")).agg(
        F.count(F.lit(1)).alias("items"), F.try_sum("amount").alias("amount")
    )
    known = first_imports(imports).select("id", F.trunc("imported_at", "month").alias("month"))
    changes = per_bill.join(known, "id").groupBy("line_number", "cycle", "month").agg(
        F.sum("items").alias("items"), F.try_sum("amount").alias("amount")
    )
    w = Window.partitionBy("line_number", "cycle").orderBy("month")
    sums = changes.select(
        "line_number", "cycle", "month", F.lead("month").over(w).alias("until"),
        F.sum("items").over(w).alias("items"), F.try_sum("amount").over(w).cast("double").alias("gigabytes"),
    )
    valid = F.filter(F.lit(months).cast("array<date>"), lambda m: (m >= F.col("month")) & F.coalesce(m < F.col("until"), F.lit(True)))
    return sums.select(
        F.explode(valid).alias("report_month"), "line_number", "cycle", "items",
        month_index("cycle").alias("month_index"), cycle_date("cycle").alias("cycle_date"), "gigabytes",
    )


def first_imports(imports: DataFrame) -> DataFrame:
    """(id, imported_at): lower-cased import ids with the earliest time at which each was imported, if one is known."""
    times = imports.groupBy(F.lower("id").alias("id")).agg(F.min("target_timestamp").alias("imported_at"))
    return times.where(F.col("imported_at").isNotNull())
