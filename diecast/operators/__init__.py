"""Relational building blocks shared by the reports."""

from diecast.operators.relations import (
    book,
    column,
    customer_offices,
    key_set,
    office_cities,
    orders_with_line,
    rep_cities,
    rep_set,
    rows_at_extreme,
    sort_small,
    staff,
)

__all__ = [
    "book",
    "column",
    "customer_offices",
    "key_set",
    "office_cities",
    "orders_with_line",
    "rep_cities",
    "rep_set",
    "rows_at_extreme",
    "sort_small",
    "staff",
]
