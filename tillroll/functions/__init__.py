"""Column expressions shared by the jobs."""

from tillroll.functions.exprs import (
    cents,
    holiday_label,
    is_missing,
    is_present,
    mean_from_cents,
    money_from_cents,
    normalized_store_type,
    round_half_away,
    safe_divide,
)

__all__ = [
    "cents",
    "holiday_label",
    "is_missing",
    "is_present",
    "mean_from_cents",
    "money_from_cents",
    "normalized_store_type",
    "round_half_away",
    "safe_divide",
]
