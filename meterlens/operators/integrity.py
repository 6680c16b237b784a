"""Integrity and quality checks of the billing tables.

The billing database declares primary keys, NOT NULL columns, typed columns
(UUID, timestamp, numeric, int4), a foreign key from usage items to bill
imports with cascading deletes, and a random UUID default for import ids.
These operators enforce the same rules on DataFrames. Each check returns its
violations as rows rather than failing, so a load can report every problem at
once. All of them are aggregates with map-side partial aggregation, and the
key lookups pre-aggregate the large side first, so a key holding a large share
of the rows is collapsed before any shuffle or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.columns import (
    cycle_date,
    is_plain_decimal,
    is_uuid,
    month_index,
    normalise_spaces,
    parse_amount,
)
from meterlens.operators.joins import groups_without
from meterlens.tables import REQUIRED_COLUMNS, USAGE_ITEMS


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c)


def lower_id(c: str) -> Column:
    return F.lower(F.col(c))


def duplicate_import_ids(imports: DataFrame) -> DataFrame:
    """Lower-cased ids held by more than one row; versions counts distinct contents, nulls included."""
    return (
        imports.where(F.col("id").isNotNull())
        .groupBy(lower_id("id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("account_id", "target_timestamp")).alias("versions"),
        )
        .where(F.col("rows") > 1)
    )


def duplicate_line_numbers(attributes: DataFrame) -> DataFrame:
    """Wireless numbers (exact text) listed more than once in the line register."""
    return (
        attributes.groupBy("wireless_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("model")).alias("models"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
        .where(F.col("rows") > 1)
    )


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Nulls per required column, in one pass: (table_name, column_name, nulls)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "nulls")
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name", "nulls")


def required_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in every NOT NULL column of the given tables, zero counts included."""
    parts = [null_counts(tables[t], t, REQUIRED_COLUMNS[t]) for t in REQUIRED_COLUMNS if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_uuid_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-null values of a UUID column that are not 8-4-4-4-12 hex text, with row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~is_uuid(column))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            "rows",
        )
    )


def bad_typed_values(imports: DataFrame, usage: DataFrame) -> DataFrame:
    """Invalid UUID text in bill_imports.id, bill_imports.account_id and usage_items.general_id."""
    return (
        bad_uuid_values(imports, "bill_imports", "id")
        .unionByName(bad_uuid_values(imports, "bill_imports", "account_id"))
        .unionByName(bad_uuid_values(usage, "usage_items", "general_id"))
    )


def parent_ids(imports: DataFrame) -> DataFrame:
    """Distinct lower-cased ids of imports that are valid UUIDs."""
    return imports.where(is_uuid("id")).select(lower_id("id").alias("id")).distinct()


def orphan_items(usage: DataFrame, imports: DataFrame) -> DataFrame:
    """Usage items whose lower-cased general_id names no import: (general_id, items, lines).

    Items are first counted per (general_id, line), which collapses a bill
    with very many items map-side; only one row per bill meets the parent ids.
    """
    pairs = (
        usage.where(F.col("general_id").isNotNull())
        .groupBy(lower_id("general_id").alias("general_id"), F.col("rd_wireless_number").alias("line"))
        .agg(F.count(F.lit(1)).alias("items"))
    )
    bills = pairs.groupBy("general_id").agg(F.sum("items").alias("items"), F.count("line").alias("lines"))
    return groups_without(bills, parent_ids(imports), "general_id")


def deleted_import_ids(imports: DataFrame, deletions: DataFrame) -> DataFrame:
    """Lower-cased import ids that a deletion request names and that exist.

    The requests stand on the left, so Spark expects no more ids than requests
    and can hand them to every task instead of moving the tables' rows.
    """
    requested = deletions.where(F.col("id").isNotNull()).select(lower_id("id").alias("id")).distinct()
    present = imports.where(F.col("id").isNotNull()).select(lower_id("id").alias("id")).join(requested, "id", "left_semi")
    return requested.join(present, "id", "left_semi")


def cascade_delete(
    imports: DataFrame, usage: DataFrame, deletions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The imports and usage items left after deleting requested imports and their items.

    Ids compare lower-cased; unknown and repeated requests do nothing; null
    keys never match; every other row stays, repeats included. Rows only
    move if there are too many deleted ids to broadcast; adaptive execution
    then splits the partition of a bill that holds a large share of all items.
    """
    gone = deleted_import_ids(imports, deletions).withColumnRenamed("id", "_gone")
    kept_imports = imports.join(gone, lower_id("id") == F.col("_gone"), "left_anti")
    kept_usage = usage.join(gone, lower_id("general_id") == F.col("_gone"), "left_anti")
    return kept_imports, kept_usage


def row_count_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, rows_deleted, rows_after) from counts of both states.

    Built from one-row aggregates combined by a union and a group-by, so the
    counts stay on the cluster until the caller collects them.
    """
    parts = []
    for name in before:
        parts.append(before[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.col("n").alias("rows_before"), F.lit(0).cast("bigint").alias("rows_after")))
        parts.append(after[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows_before"), F.col("n").alias("rows_after")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    totals = union.groupBy("table_name").agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")
    )
    return totals.select(
        "table_name",
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
        "rows_after",
    )


def dedup_imports(imports: DataFrame) -> DataFrame:
    """One row per lower-cased id: latest target_timestamp wins, then the least account_id.

    Two aggregates instead of a window: the least account per (id, time),
    then the latest time per id. Both combine map-side, so an id repeated
    very often never lands whole on one task.
    """
    per_time = (
        imports.where(F.col("id").isNotNull())
        .groupBy(lower_id("id").alias("id"), "target_timestamp")
        .agg(F.min("account_id").alias("account_id"), F.count(F.lit(1)).alias("copies"))
    )
    latest = per_time.groupBy("id").agg(
        F.max_by(F.struct("account_id", "target_timestamp"), F.struct("target_timestamp")).alias("w"),
        F.sum("copies").alias("copies"),
    )
    return latest.select("id", "w.account_id", "w.target_timestamp", "copies")


def latest_import_per_account(imports: DataFrame) -> DataFrame:
    """Each account's most recent import (ties to the least id) and its count of distinct ids."""
    rows = imports.where(F.col("account_id").isNotNull() & F.col("target_timestamp").isNotNull()).select(
        F.lower("account_id").alias("account_id"), lower_id("id").alias("id"), "target_timestamp"
    )
    order = F.struct((-ntz_micros("target_timestamp")).alias("t"), F.col("id").isNull().alias("n"), F.col("id"))
    return rows.groupBy("account_id").agg(
        F.min_by(F.struct("id", "target_timestamp"), order).alias("w"),
        F.count_distinct("id").alias("imports"),
    ).select("account_id", "w.id", "w.target_timestamp", "imports")


def equal_rows_together(usage: DataFrame) -> DataFrame:
    """Usage items with fully equal ones in the same partition.

    Few items repeat, so grouping them before they move, as Spark would, only
    fills memory and spills.
    """
    return usage.select(*USAGE_ITEMS.fieldNames()).repartition(*USAGE_ITEMS.fieldNames())


def repeated_rows(usage: DataFrame) -> DataFrame:
    """Groups of fully equal usage rows (nulls equal) with more than one row, and their size."""
    columns = [f.name for f in USAGE_ITEMS.fields]
    return equal_rows_together(usage).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def unreadable_amounts(usage: DataFrame, item: str) -> DataFrame:
    """Distinct usage texts of an item that are not plain decimals, with items and lines."""
    return (
        usage.where((F.col("rd_item_description") == item) & ~F.coalesce(is_plain_decimal("rd_used"), F.lit(False)))
        .groupBy(F.col("rd_used").alias("value"))
        .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("rd_wireless_number").alias("lines"))
    )


def description_variants(usage: DataFrame, item: str) -> DataFrame:
    """Descriptions that differ from ``item`` only in case and white space."""
    target = " ".join(item.lower().split())
    return (
        usage.where((F.col("rd_item_description") != item) & (normalise_spaces("rd_item_description") == target))
        .groupBy(F.col("rd_item_description").alias("description"))
        .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("rd_wireless_number").alias("lines"))
    )


def cycle_text_anomalies(usage: DataFrame) -> DataFrame:
    """Cycle texts not in the 'Mon d, yyyy' form, with item counts and their month number."""
    counted = usage.groupBy(F.col("rd_bill_cycle_date").alias("cycle")).agg(F.count(F.lit(1)).alias("items"))
    return counted.where(cycle_date("cycle").isNull()).select(
        "cycle", "items", month_index("cycle").alias("month_index")
    )


def apply_defaults(df: DataFrame, schema, id_column: str = "id") -> DataFrame:
    """Add columns the schema declares but the rows lack.

    A missing id gets a fresh random version-4 UUID (lower-case text), as
    the table's default does; other missing columns are null of their type.
    Generated ids are random, so store the result before anything refers to
    them.
    """
    present = set(df.columns)
    columns = []
    for field in schema.fields:
        if field.name in present:
            columns.append(F.col(field.name))
        elif field.name == id_column:
            columns.append(F.expr("uuid()").alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*columns)


# Bytes per gigabyte and megabytes per gigabyte of the optional amounts
# (binary units: 1 GB of usage text is 2^30 bytes and 1024 MB).
BYTES_PER_GIGABYTE = 1073741824
MEGABYTES_PER_GIGABYTE = 1024


def used_amount_mismatches(usage: DataFrame) -> DataFrame:
    """Items whose optional byte or megabyte amount disagrees with their usage text.

    For every item with pd_used_in_bytes or pd_used present: the expected
    bytes are amount x 2^30 and the expected megabytes amount x 1024, from the
    exact decimal amount; a stored value agrees when it is the expected value
    rounded to a whole number. Items whose usage text is not a number cannot
    be checked and are reported as 'unreadable_amount'.
    """
    amount = parse_amount("rd_used")
    items = usage.where(F.col("pd_used_in_bytes").isNotNull() | F.col("pd_used").isNotNull()).select(
        "general_id",
        F.col("rd_wireless_number").alias("line_number"),
        F.col("rd_bill_cycle_date").alias("cycle"),
        "rd_item_description",
        "rd_used",
        amount.alias("amount"),
        "pd_used_in_bytes",
        "pd_used",
    )
    expected_bytes = F.try_multiply("amount", F.lit(BYTES_PER_GIGABYTE)).try_cast("decimal(38,9)")
    expected_mb = F.try_multiply("amount", F.lit(MEGABYTES_PER_GIGABYTE)).try_cast("decimal(38,9)")
    bytes_off = F.col("pd_used_in_bytes").isNotNull() & F.coalesce(F.abs(F.try_subtract("pd_used_in_bytes", expected_bytes)) > 0.5, F.lit(True))
    mb_off = F.col("pd_used").isNotNull() & F.coalesce(F.abs(F.try_subtract("pd_used", expected_mb)) > 0.5, F.lit(True))
    problem = (
        F.when(F.col("amount").isNull(), "unreadable_amount")
        .when(bytes_off & mb_off, "bytes_and_megabytes_mismatch")
        .when(bytes_off, "bytes_mismatch")
        .when(mb_off, "megabytes_mismatch")
    )
    checked = items.select(
        "*",
        F.round(expected_bytes).try_cast("decimal(38,0)").alias("expected_bytes"),
        F.round(expected_mb).try_cast("bigint").alias("expected_megabytes"),
        problem.alias("problem"),
    )
    return checked.where(F.col("problem").isNotNull()).drop("amount")
