"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from hhreach.functions.expressions import (
    age_band,
    household_composition,
    in_window,
    income_band,
    is_integer_text,
    parse_int,
    real_luid,
    utc_date,
)

__all__ = [
    "age_band",
    "household_composition",
    "in_window",
    "income_band",
    "is_integer_text",
    "parse_int",
    "real_luid",
    "utc_date",
]
