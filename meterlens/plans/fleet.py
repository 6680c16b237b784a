"""Jobs about lines, accounts, the line register and fleet-wide usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import allowances, lines, summaries
from meterlens.functions.columns import parse_amount
from meterlens.operators.cycles import PLAN_ITEM, cycle_usage, exact_sum
from meterlens.operators.drops import drop_persistence, persistence_totals
from meterlens.sources.tables import read_table
from meterlens.workspace import run_folder, shared_folder


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "usage_items")


def lines_without_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed phone lines missing from the line register."""
    return lines.lines_without_attributes(_usage(spark, tables_dir), read_table(spark, tables_dir, "line_attributes"))


def attributes_without_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered phone lines that never appear on a bill."""
    return lines.attributes_without_usage(read_table(spark, tables_dir, "line_attributes"), _usage(spark, tables_dir))


def account_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone lines billed under more than one account."""
    return lines.account_transfers(_usage(spark, tables_dir))


def account_line_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts connected through shared phone lines."""
    shared_folder(spark)
    return lines.account_components(_usage(spark, tables_dir))


def import_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each bill's cycle date and its import."""
    return lines.import_lag(read_table(spark, tables_dir, "bill_imports"), _usage(spark, tables_dir))


def drop_persistence_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop persistence totals per device model of the line."""
    result = drop_persistence(cycle_usage(_usage(spark, tables_dir)), series=False)
    models = lines.line_models(read_table(spark, tables_dir, "line_attributes"))
    joined = result.join(models, "line_number", "left")
    return persistence_totals(joined, keys=["model"]).select("model", "lines", "dropped", "underneath", "rate")


def drop_persistence_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop persistence totals per main account of the line (the account billing most of its plan items)."""
    usage = _usage(spark, tables_dir)
    result = drop_persistence(cycle_usage(usage), series=False)
    accounts = lines.line_main_accounts(usage, PLAN_ITEM)
    joined = result.join(accounts, result["line_number"].eqNullSafe(accounts["line_number"]), "left").select(
        result["line_number"], "account_number", "dropped", "underneath", "percentage"
    )
    return persistence_totals(joined, keys=["account_number"]).select(
        "account_number", "lines", "dropped", "underneath", "rate"
    )


def drop_persistence_by_share_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop persistence totals per main sharing arrangement of the line (the one on most of its plan items)."""
    usage = _usage(spark, tables_dir)
    result = drop_persistence(cycle_usage(usage), series=False)
    shares = lines.line_main_value(usage, PLAN_ITEM, "rd_share_description", "share_description")
    joined = result.join(shares, result["line_number"].eqNullSafe(shares["line_number"]), "left").select(
        result["line_number"], "share_description", "dropped", "underneath", "percentage"
    )
    return persistence_totals(joined, keys=["share_description"]).select(
        "share_description", "lines", "dropped", "underneath", "rate"
    )


def line_cycle_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and cycle plan usage with the bills' account ids and the line's model.

    One scan of the items: they are summed per (line, cycle, bill id) first,
    so each bill meets the imports once per cycle however many items it
    holds; imports are reduced to one row per id (its set of accounts), so
    the join never repeats a partial sum; a second aggregate per
    (line, cycle) adds the partial sums up exactly and merges the accounts.
    """
    usage = _usage(spark, tables_dir)
    per_bill = (
        usage.where(F.col("rd_item_description") == PLAN_ITEM)
        .select(
            F.col("rd_wireless_number").alias("line_number"),
            F.col("rd_bill_cycle_date").alias("cycle"),
            F.lower("general_id").alias("id"),
            parse_amount("rd_used").alias("amount"),
        )
        .groupBy("line_number", "cycle", "id")
        .agg(F.try_sum("amount").alias("amount"))
    )
    owners = (
        read_table(spark, tables_dir, "bill_imports")
        .where(F.col("id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy(F.lower("id").alias("id"))
        .agg(F.collect_set(F.lower("account_id")).alias("accounts"))
    )
    no_accounts = F.array().cast("array<string>")
    per_cycle = (
        per_bill.join(owners, "id", "left")
        .groupBy("line_number", "cycle")
        .agg(
            exact_sum("amount").alias("gigabytes"),
            F.collect_list(F.coalesce("accounts", no_accounts)).alias("accounts"),
        )
        .withColumn("account_ids", F.array_sort(F.array_distinct(F.flatten("accounts"))))
    )
    models = lines.line_models(read_table(spark, tables_dir, "line_attributes"))
    return per_cycle.join(models, "line_number", "left").select(
        "line_number", "cycle", "gigabytes", "account_ids", "model"
    )


def line_attribute_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the stored line register and return the stored result.

    The register is stored as numbered versions: version 0 is the current
    register, each merge writes the next version from the previous one and
    the feed. Merging the same feed again yields an identical version.
    """
    folder = out_dir or run_folder(spark, "line_register")
    base = read_table(spark, tables_dir, "line_attributes")
    feed = read_table(spark, tables_dir, "line_attribute_updates")
    lines.merge_line_register(base, feed.limit(0)).write.mode("overwrite").parquet(f"{folder}/v0")
    merged = lines.merge_line_register(spark.read.parquet(f"{folder}/v0"), feed)
    merged.write.mode("overwrite").parquet(f"{folder}/v1")
    return spark.read.parquet(f"{folder}/v1")


def line_model_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full version history of each line's attributes."""
    return lines.line_model_history(
        read_table(spark, tables_dir, "line_attributes"), read_table(spark, tables_dir, "line_attribute_updates")
    )


def account_cycle_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan usage per account and billing cycle."""
    return summaries.account_cycle_usage(_usage(spark, tables_dir))


def cycle_usage_by_share_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan usage per sharing arrangement and cycle."""
    return summaries.share_cycle_usage(_usage(spark, tables_dir))


def top_usage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 lines with the most plan usage."""
    return summaries.top_usage_lines(_usage(spark, tables_dir))


def account_line_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan usage totals at line, account and overall level."""
    return summaries.account_line_rollup(_usage(spark, tables_dir))


def monthly_usage_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line with plan usage per calendar month."""
    return summaries.monthly_usage_pivot(_usage(spark, tables_dir))


def usage_by_item_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill items summarised by category and description."""
    return summaries.usage_by_item_category(_usage(spark, tables_dir))


def allowance_overage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line cycles whose plan usage exceeded the gigabyte allowance."""
    return summaries.allowance_overage(_usage(spark, tables_dir))


def approx_distinct_lines_per_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct lines per cycle."""
    return summaries.approx_distinct_lines_per_cycle(_usage(spark, tables_dir))


def approx_usage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate usage quantiles per calendar month."""
    return summaries.approx_usage_quantiles(cycle_usage(_usage(spark, tables_dir)))


def approx_top_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines holding at least 1% of all bill items."""
    return summaries.approx_top_lines(_usage(spark, tables_dir))


def line_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone lines by first billed month, and how many of them are still billed in each later month."""
    return lines.retention_cohorts(_usage(spark, tables_dir))


def pooled_allowance_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan usage of pooled accounts against the sum of their lines' allowances, per cycle."""
    return allowances.pooled_allowance_use(_usage(spark, tables_dir))


def plan_size_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycles over, gigabytes over and gigabytes unused for every line under every offered plan size."""
    return allowances.plan_size_what_if(_usage(spark, tables_dir))


def device_change_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan usage of a line before and after each change of device, to see whether new phones explain drops."""
    return lines.device_changes(line_model_history(spark, tables_dir), cycle_usage(_usage(spark, tables_dir)))
