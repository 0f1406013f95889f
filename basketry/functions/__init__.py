"""Column expressions shared by the readers and operators; all are Spark built-ins."""

from basketry.functions.columns import (
    canonical,
    ceil_div,
    digits_only,
    drop_trailing_cr,
    item_line,
    parse_integer_or_fail,
    relative_support,
    signed_integer_text,
    tokens,
)

__all__ = [
    "canonical",
    "ceil_div",
    "digits_only",
    "drop_trailing_cr",
    "item_line",
    "parse_integer_or_fail",
    "relative_support",
    "signed_integer_text",
    "tokens",
]
