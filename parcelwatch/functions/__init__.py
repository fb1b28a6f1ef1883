"""Column expressions shared by the operators. All are Spark built-ins (no Python UDF)."""

from parcelwatch.functions.columns import (
    center_name,
    collapse_empty_slots,
    contains_any,
    contains_text,
    is_readable_ship_date,
    strip_leading_separator,
)

__all__ = [
    "center_name",
    "collapse_empty_slots",
    "contains_any",
    "contains_text",
    "is_readable_ship_date",
    "strip_leading_separator",
]
