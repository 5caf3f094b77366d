"""Column helpers and threshold rules, all built from native Spark expressions."""

from cohortlab.functions.columns import (
    binary_label,
    drop_columns,
    fill_numeric_nulls,
    numeric_columns,
    parse_currency,
    parse_grouped_number,
    quote,
    rename_columns,
    select_columns,
)
from cohortlab.functions.rules import Rule, filter_rule, keep_rows

__all__ = [
    "Rule",
    "binary_label",
    "drop_columns",
    "fill_numeric_nulls",
    "filter_rule",
    "keep_rows",
    "numeric_columns",
    "parse_currency",
    "parse_grouped_number",
    "quote",
    "rename_columns",
    "select_columns",
]
