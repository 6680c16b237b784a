"""Declared schemas, keys and required columns of the billing tables.

Types follow the table definitions of the billing database: UUIDs and all bill
item fields are text, timestamps carry no time zone, the byte amount is an
unbounded numeric (capped at Spark's DECIMAL(38,9)) and the megabyte amount a
32-bit integer. Line numbers are text, so leading zeros are kept.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS = T.StringType(), T.TimestampNTZType()

BILL_IMPORTS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("account_id", S),
        T.StructField("target_timestamp", TS),
    ]
)

USAGE_TEXT_COLUMNS = [
    "general_id",
    "rd_bill_cycle_date",
    "rd_account_number",
    "rd_wireless_number",
    "rd_item_category",
    "rd_date",
    "rd_item_type",
    "rd_item_description",
    "rd_share_description",
    "rd_usage_period",
    "rd_allowance",
    "rd_used",
]

USAGE_ITEMS = T.StructType(
    [T.StructField(c, S) for c in USAGE_TEXT_COLUMNS]
    + [
        T.StructField("pd_used_in_bytes", T.DecimalType(38, 9)),
        T.StructField("pd_used", T.IntegerType()),
    ]
)

LINE_ATTRIBUTES = T.StructType(
    [
        T.StructField("wireless_number", S),
        T.StructField("created_at", TS),
        T.StructField("model", S),
    ]
)

LINE_ATTRIBUTE_UPDATES = T.StructType(
    [
        T.StructField("wireless_number", S),
        T.StructField("model", S),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
        T.StructField("op", S),
    ]
)

IMPORT_DELETIONS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("requested_at", TS),
    ]
)

RAW_CSV_LINES = T.StructType(
    [
        T.StructField("file_name", S),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", S),
    ]
)

SCHEMAS = {
    "bill_imports": BILL_IMPORTS,
    "usage_items": USAGE_ITEMS,
    "line_attributes": LINE_ATTRIBUTES,
    "line_attribute_updates": LINE_ATTRIBUTE_UPDATES,
    "import_deletions": IMPORT_DELETIONS,
    "raw_csv_lines": RAW_CSV_LINES,
}

# Primary keys of the three stored tables (usage items have none).
PRIMARY_KEYS = {
    "bill_imports": ["id"],
    "line_attributes": ["wireless_number"],
}

# Columns declared NOT NULL, in table order.
REQUIRED_COLUMNS = {
    "bill_imports": ["id", "account_id", "target_timestamp"],
    "usage_items": list(USAGE_TEXT_COLUMNS),
    "line_attributes": ["wireless_number", "created_at"],
}
