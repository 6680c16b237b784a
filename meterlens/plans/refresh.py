"""The regular refresh of the billing tables and of the reports made from them.

New billing files are loaded, requested bills deleted, the line register is
brought up to date and the drop persistence analysis run over what results.
Everything is kept under one folder:

* ``tables/`` and ``ledger/``: accepted rows of the files, and each file's outcome;
* ``bill_imports``, ``usage_items``, ``line_attributes``: the updated tables;
* ``result``, ``summary``, ``detail``: the analysis and its two reports.

Files are loaded once, which their ledger sees to. Each later step replaces what
it wrote before with what follows from the loaded files and the tables it was
given, never from its own earlier output. A refresh that stopped anywhere is
therefore completed by running it again, and one that was complete stays as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators.cycles import cycle_usage
from meterlens.operators.drops import drop_persistence
from meterlens.operators.integrity import cascade_delete, lower_id
from meterlens.operators.lines import merge_line_register
from meterlens.plans.reports import write_reports
from meterlens.sources import bulk_load
from meterlens.sources.tables import read_table
from meterlens.tables import BILL_IMPORTS, USAGE_ITEMS
from meterlens.workspace import run_folder, shared_folder

LOADED = (bulk_load.IMPORTS, bulk_load.USAGE_ITEMS, bulk_load.USAGE_EXPORTS)


def replaced(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` in place of what is at ``path``, and read them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_new_files(spark: SparkSession, lines: DataFrame, imports: DataFrame, root: str) -> None:
    """Load all files that have no outcome yet: bills first, then usage files with and without header."""
    shared_folder(spark)
    known = imports.where(F.col("id").isNotNull()).select(lower_id("id").alias("id"))
    bulk_load.load_files(spark, lines, root, LOADED, import_ids=known)


def refresh_billing(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring everything under ``root`` up to date with the given tables, by name.

    ``raw_csv_lines`` are the lines of all files received so far; ``bill_imports``,
    ``usage_items`` and ``line_attributes`` are the tables as they were before
    the first refresh, ``import_deletions`` and ``line_attribute_updates`` all
    requests and changes since. Returns drop persistence per line with the
    line's current device model.
    """
    load_new_files(spark, tables["raw_csv_lines"], tables["bill_imports"], root)
    added = {t: bulk_load.stored_table(spark, root, t) for t in (bulk_load.IMPORTS, bulk_load.USAGE_ITEMS)}
    imports = tables["bill_imports"].select(*BILL_IMPORTS.fieldNames()).union(added[bulk_load.IMPORTS].select(*BILL_IMPORTS.fieldNames()))
    usage = tables["usage_items"].select(*USAGE_ITEMS.fieldNames()).union(added[bulk_load.USAGE_ITEMS].select(*USAGE_ITEMS.fieldNames()))
    kept_imports, kept_usage = cascade_delete(imports, usage, tables["import_deletions"])
    replaced(kept_imports, f"{root}/bill_imports")
    usage = replaced(kept_usage, f"{root}/usage_items")
    register = replaced(merge_line_register(tables["line_attributes"], tables["line_attribute_updates"]), f"{root}/line_attributes")
    models = register.select(F.col("wireless_number").alias("line_number"), "model")
    result = replaced(drop_persistence(cycle_usage(usage)).join(models, "line_number", "left"), f"{root}/result")
    write_reports(result, root)
    return result


def billing_refresh_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the billing tables and reports under ``root`` from the folder's files, requests and changes."""
    names = ("raw_csv_lines", "bill_imports", "usage_items", "import_deletions", "line_attributes", "line_attribute_updates")
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    return refresh_billing(spark, tables, root or run_folder(spark, "billing_refresh"))
