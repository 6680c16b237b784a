"""Integrity and quality jobs over the billing tables.

Key, not-null, type and foreign-key checks as declared for the billing
database, the cascading delete of bill imports, and the data quality checks
that explain why usage drops out of the analysis (unreadable amounts,
near-miss descriptions, odd cycle texts, repeated rows).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import integrity, repair
from meterlens.operators.cycles import PLAN_ITEM
from meterlens.sources.tables import read_table
from meterlens.tables import BILL_IMPORTS, USAGE_ITEMS
from meterlens.workspace import run_folder


def duplicate_import_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary key check on bill imports (ids compared lower-cased)."""
    return integrity.duplicate_import_ids(read_table(spark, tables_dir, "bill_imports"))


def duplicate_line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary key check on the line register."""
    return integrity.duplicate_line_numbers(read_table(spark, tables_dir, "line_attributes"))


def required_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in each required column of the three billing tables."""
    tables = {t: read_table(spark, tables_dir, t) for t in ("bill_imports", "usage_items", "line_attributes")}
    return integrity.required_null_counts(tables)


def bad_typed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UUID columns holding text that is not a UUID."""
    return integrity.bad_typed_values(
        read_table(spark, tables_dir, "bill_imports"), read_table(spark, tables_dir, "usage_items")
    )


def orphan_usage_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign key check: usage items whose bill import does not exist."""
    return integrity.orphan_items(
        read_table(spark, tables_dir, "usage_items"), read_table(spark, tables_dir, "bill_imports")
    )


def dedup_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per import id, the latest load winning."""
    return integrity.dedup_imports(read_table(spark, tables_dir, "bill_imports"))


def latest_import_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's most recent bill import."""
    return integrity.latest_import_per_account(read_table(spark, tables_dir, "bill_imports"))


def repeated_usage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage items present more than once with every column equal."""
    return integrity.repeated_rows(read_table(spark, tables_dir, "usage_items"))


def unparsable_usage_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan usage texts that are not numbers and so drop out of the sums."""
    return integrity.unreadable_amounts(read_table(spark, tables_dir, "usage_items"), PLAN_ITEM)


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions that look like the data plan but miss its exact text."""
    return integrity.description_variants(read_table(spark, tables_dir, "usage_items"), PLAN_ITEM)


def cycle_text_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle texts not in the 'Mon d, yyyy' form."""
    return integrity.cycle_text_anomalies(read_table(spark, tables_dir, "usage_items"))


def cascade_delete_imports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete requested imports and, by cascade, their usage items.

    Both remaining tables are written to a new location; the result counts
    rows before, deleted and after per table, from the stored copies.
    """
    folder = out_dir or run_folder(spark, "cascade_delete")
    imports = read_table(spark, tables_dir, "bill_imports")
    usage = read_table(spark, tables_dir, "usage_items")
    deletions = read_table(spark, tables_dir, "import_deletions")
    kept_imports, kept_usage = integrity.cascade_delete(imports, usage, deletions)
    outputs = [(kept_imports, f"{folder}/bill_imports"), (kept_usage, f"{folder}/usage_items")]
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda out: out[0].write.mode("overwrite").parquet(out[1]), outputs))
    after = {
        "bill_imports": spark.read.parquet(f"{folder}/bill_imports"),
        "usage_items": spark.read.parquet(f"{folder}/usage_items"),
    }
    return integrity.row_count_changes({"bill_imports": imports, "usage_items": usage}, after)


def assign_import_ids(spark: SparkSession, imports: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Give import rows without an id column a fresh random UUID each, and store them.

    The ids are random, so they are written once and read back; anything
    that refers to them must use the stored copy, which a task retry cannot
    change.
    """
    folder = out_dir or run_folder(spark, "import_ids")
    integrity.apply_defaults(imports, BILL_IMPORTS).write.mode("overwrite").parquet(f"{folder}/bill_imports")
    return spark.read.parquet(f"{folder}/bill_imports")


def usage_repair_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the usage items repaired and without repeated rows.

    Beside the table stand ``repairs``, each changed value with its old and
    new text, and ``unreadable``, the plan items that no rule could mend.
    """
    folder = out_dir or run_folder(spark, "usage_repair")
    usage = read_table(spark, tables_dir, "usage_items")
    repair.repair_usage(usage).write.mode("overwrite").parquet(f"{folder}/usage_items")
    repaired = spark.read.schema(USAGE_ITEMS).parquet(f"{folder}/usage_items")
    outputs = [(repair.repairs(usage), f"{folder}/repairs"), (repair.unreadable_items(repaired), f"{folder}/unreadable")]
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda out: out[0].write.mode("overwrite").parquet(out[1]), outputs))
    return repaired


CHECKS = (
    "duplicate_import_ids",
    "duplicate_line_numbers",
    "required_nulls",
    "bad_uuids",
    "orphan_items",
    "repeated_usage_rows",
    "unreadable_plan_amounts",
    "description_variants",
    "cycle_text_anomalies",
)


def integrity_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Violations per check, nine rows, written as a table beside each check's listed violations.

    Each check's violation rows are stored under ``violations/<check>`` so
    they stay available for inspection; the counts are then taken from the
    stored copies, and the report itself is stored under ``report``.
    """
    folder = out_dir or run_folder(spark, "integrity_report")
    listings = {
        "duplicate_import_ids": (duplicate_import_ids(spark, tables_dir), None),
        "duplicate_line_numbers": (duplicate_line_numbers(spark, tables_dir), None),
        "required_nulls": (required_null_counts(spark, tables_dir), F.col("nulls")),
        "bad_uuids": (bad_typed_values(spark, tables_dir), F.col("rows")),
        "orphan_items": (orphan_usage_items(spark, tables_dir), F.col("items")),
        "repeated_usage_rows": (repeated_usage_rows(spark, tables_dir), F.col("copies") - 1),
        "unreadable_plan_amounts": (unparsable_usage_values(spark, tables_dir), F.col("items")),
        "description_variants": (description_variants(spark, tables_dir), F.col("items")),
        "cycle_text_anomalies": (cycle_text_anomalies(spark, tables_dir), F.col("items")),
    }

    def store(check: str) -> None:
        listings[check][0].write.mode("overwrite").parquet(f"{folder}/violations/{check}")

    # The checks are independent jobs; submitting them together lets the
    # scheduler fill the cluster with tasks of several small jobs at once.
    with ThreadPoolExecutor(max_workers=len(CHECKS)) as pool:
        list(pool.map(store, CHECKS))
    counts = None
    for check in CHECKS:
        weight = listings[check][1]
        stored = spark.read.parquet(f"{folder}/violations/{check}")
        amount = F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))
        row = stored.agg(amount.cast("bigint").alias("violations")).select(
            F.lit(check).alias("check"), "violations"
        )
        counts = row if counts is None else counts.unionByName(row)
    counts.coalesce(1).write.mode("overwrite").parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")
