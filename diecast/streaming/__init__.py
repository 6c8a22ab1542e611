"""Streaming versions of the running totals."""

from diecast.streaming.totals import (
    customer_cities,
    order_stream,
    orders_by_month_totals,
    parquet_stream,
    payment_stream,
    receipts_by_office_city_totals,
    start_orders_by_month,
    start_receipts_by_customer,
    start_receipts_by_office_city,
)

__all__ = [
    "customer_cities",
    "order_stream",
    "orders_by_month_totals",
    "parquet_stream",
    "payment_stream",
    "receipts_by_office_city_totals",
    "start_orders_by_month",
    "start_receipts_by_customer",
    "start_receipts_by_office_city",
]
