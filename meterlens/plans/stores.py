"""Stored tables for later jobs: typed usage items and mergeable cycle usage.

Usage items are stored once with the typed amount and billing month, so
later jobs prune by month and skip re-parsing text. Cycle usage is stored
as exact decimal sums per batch of items, which are added up when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.columns import cycle_date, month_index, parse_amount
from meterlens.operators.cycles import CYCLE_SUMS, added_cycle_usage, cycle_sums
from meterlens.sources.batches import read_batches, write_batch
from meterlens.sources.tables import read_table
from meterlens.tables import USAGE_ITEMS
from meterlens.workspace import run_folder

TYPED_USAGE = T.StructType(
    USAGE_ITEMS.fields
    + [
        T.StructField("amount", T.DecimalType(38, 9)),
        T.StructField("cycle_month", T.DateType()),
        T.StructField("month_index", T.LongType()),
    ]
)

def cycle_month(cycle: str | F.Column) -> F.Column:
    """First day of the cycle's month for 'Mon d, yyyy' texts, else null."""
    return F.trunc(cycle_date(cycle), "month")


def typed_usage(usage: DataFrame) -> DataFrame:
    """Usage items with amount (exact decimal), cycle_month and month_index added."""
    return usage.select(
        *[F.col(f.name) for f in USAGE_ITEMS.fields],
        parse_amount("rd_used").alias("amount"),
        cycle_month("rd_bill_cycle_date").alias("cycle_month"),
        month_index("rd_bill_cycle_date").alias("month_index"),
    )


def store_typed_usage(
    spark: SparkSession, usage: DataFrame, path: str, files_per_month: int | None = None
) -> DataFrame:
    """Write typed usage items partitioned by cycle_month, replacing any earlier table.

    Rows without a billing month go to Spark's default (null) partition. Rows
    are brought together by month first; adaptive execution splits large
    months and merges small ones, so files have a useful size whatever the
    number of input tasks. With ``files_per_month`` each month is written as
    that many files at most. Returns the stored table read back.
    """
    typed = typed_usage(usage)
    if files_per_month:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in typed.columns]), F.lit(files_per_month))
        typed = typed.repartition("cycle_month", spread)
    else:
        typed = typed.hint("rebalance", F.col("cycle_month"))
    typed.write.mode("overwrite").partitionBy("cycle_month").parquet(path)
    return spark.read.schema(TYPED_USAGE).parquet(path).select(*[f.name for f in TYPED_USAGE.fields])


def typed_usage_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the usage items typed and partitioned by billing month."""
    path = f"{run_folder(spark, 'typed_usage')}/usage_items"
    return store_typed_usage(spark, read_table(spark, tables_dir, "usage_items"), path)


def merge_usage_batches(spark: SparkSession, batches: list[DataFrame], path: str) -> DataFrame:
    """Store each batch of usage items as sums per line and cycle under ``path``; cycle usage of all of them.

    A batch's sums stand in a folder of their own, so a later batch leaves
    what is stored as it is, and one that is merged again replaces itself. The
    sums of a cycle are added up when the table is read.
    """
    for number, usage in enumerate(batches):
        write_batch(cycle_sums(usage), path, number)
    return added_cycle_usage(read_batches(spark, path, CYCLE_SUMS))
