"""Column expressions shared by the operators."""

from meterlens.functions.columns import (
    MONTH_ABBREVIATIONS,
    PLAIN_DECIMAL,
    UUID_PATTERN,
    allowance_gigabytes,
    cycle_date,
    is_plain_decimal,
    is_uuid,
    normalise_spaces,
    render_series,
    month_label,
    month_index,
    parse_amount,
    strict_timestamp,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "PLAIN_DECIMAL",
    "UUID_PATTERN",
    "allowance_gigabytes",
    "cycle_date",
    "is_plain_decimal",
    "is_uuid",
    "normalise_spaces",
    "render_series",
    "month_label",
    "month_index",
    "parse_amount",
    "strict_timestamp",
]
