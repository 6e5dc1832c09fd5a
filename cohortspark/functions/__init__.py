"""Column-level helpers shared by the operators."""

from cohortspark.functions.columns import (
    MISSING_TEXT,
    as_text,
    display_value,
    exact_in,
    valid_date,
)

__all__ = ["MISSING_TEXT", "as_text", "display_value", "exact_in", "valid_date"]
