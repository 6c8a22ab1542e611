"""Column expressions shared by the reports."""

from diecast.functions.dates import completed_years, in_year, month_name
from diecast.functions.money import money, payment_band, total
from diecast.functions.text import (
    COLLATION,
    ci,
    full_name,
    text_contains,
    text_differs,
    text_equals,
)

__all__ = [
    "COLLATION",
    "ci",
    "completed_years",
    "full_name",
    "in_year",
    "money",
    "month_name",
    "payment_band",
    "text_contains",
    "text_differs",
    "text_equals",
    "total",
]
