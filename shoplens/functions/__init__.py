"""Column expressions shared by every operator: one definition per metric."""

from shoplens.functions.expressions import (
    FUNNEL_TYPES,
    PURCHASE,
    calendar_date,
    is_type,
    purchase_value,
    round_money,
    safe_rate,
)

__all__ = [
    "FUNNEL_TYPES",
    "PURCHASE",
    "calendar_date",
    "is_type",
    "purchase_value",
    "round_money",
    "safe_rate",
]
