"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from stockyard.functions.expressions import (
    cast_columns,
    clean_name,
    daily_gain,
    fill_missing_text,
    normalize_category,
    parse_date,
    pct_change,
    round_half_even,
    split_field,
    strip_line,
    year_of,
)

__all__ = [
    "cast_columns",
    "clean_name",
    "daily_gain",
    "fill_missing_text",
    "normalize_category",
    "parse_date",
    "pct_change",
    "round_half_even",
    "split_field",
    "strip_line",
    "year_of",
]
