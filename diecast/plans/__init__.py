"""The sales reports, each a function from the table bundle to a lazy DataFrame.

``REPORTS`` lists the twenty-five standing reports in their customary order;
each takes a ``SalesTables`` and keyword parameters with working defaults.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from diecast.plans.accounts import customer_balance, receivables_aging
from diecast.plans.customers import (
    customer_rep_office,
    customers_by_street_and_credit,
    product_line_buyers,
)
from diecast.plans.followup import duplicate_customers, inactive_customers
from diecast.plans.orders import (
    customers_by_city_and_status,
    late_shipments,
    line_orders_by_order_count,
    oldest_order_age,
    orders_by_month,
    orders_by_month_in_year,
)
from diecast.plans.payments import (
    large_payments_in_year,
    payers_around_date,
    payment_bands,
    payment_summary,
    payments_by_office_city,
    receipts_by_office_city,
    reps_with_large_payments,
    reps_with_small_payers,
    top_paying_customers,
)
from diecast.plans.pricing import price_changes
from diecast.plans.products import (
    costliest_products,
    frequently_ordered_products,
    products_by_description,
    sales_by_product_line,
)
from diecast.plans.purchasing import demand_forecast, products_bought_together, sales_facts
from diecast.plans.quality import orphan_references, validate_sales_tables
from diecast.plans.segments import customer_segments
from diecast.plans.staff import (
    branch_directory,
    cities_by_rep_load,
    office_city_summary,
    office_headcount,
    rep_chain,
    staff_with_boss,
    staff_without_payments,
    team_receipts,
    unassigned_staff,
    unassigned_staff_names,
)
from diecast.plans.warehouse import allocate_stock, open_orders_by_day
from diecast.sources.tables import SalesTables

Report = Callable[..., DataFrame]

# The twenty-five standing reports, in their customary order.
REPORTS: dict[str, Report] = {
    "costliest_products": costliest_products,
    "customers_by_street_and_credit": customers_by_street_and_credit,
    "frequently_ordered_products": frequently_ordered_products,
    "large_payments_in_year": large_payments_in_year,
    "payments_by_office_city": payments_by_office_city,
    "payers_around_date": payers_around_date,
    "products_by_description": products_by_description,
    "unassigned_staff_names": unassigned_staff_names,
    "staff_without_payments": staff_without_payments,
    "office_headcount": office_headcount,
    "orders_by_month": orders_by_month,
    "reps_with_large_payments": reps_with_large_payments,
    "unassigned_staff": unassigned_staff,
    "oldest_order_age": oldest_order_age,
    "payment_summary": payment_summary,
    "reps_with_small_payers": reps_with_small_payers,
    "payment_bands": payment_bands,
    "branch_directory": branch_directory,
    "customer_rep_office": customer_rep_office,
    "staff_with_boss": staff_with_boss,
    "receipts_by_office_city": receipts_by_office_city,
    "product_line_buyers": product_line_buyers,
    "cities_by_rep_load": cities_by_rep_load,
    "line_orders_by_order_count": line_orders_by_order_count,
    "customers_by_city_and_status": customers_by_city_and_status,
}

__all__ = [
    "REPORTS",
    "Report",
    "SalesTables",
    "allocate_stock",
    "branch_directory",
    "cities_by_rep_load",
    "costliest_products",
    "customer_balance",
    "customer_rep_office",
    "customers_by_city_and_status",
    "customers_by_street_and_credit",
    "demand_forecast",
    "duplicate_customers",
    "frequently_ordered_products",
    "inactive_customers",
    "large_payments_in_year",
    "late_shipments",
    "line_orders_by_order_count",
    "office_city_summary",
    "office_headcount",
    "oldest_order_age",
    "open_orders_by_day",
    "orders_by_month",
    "orders_by_month_in_year",
    "orphan_references",
    "payers_around_date",
    "payment_bands",
    "payment_summary",
    "payments_by_office_city",
    "price_changes",
    "product_line_buyers",
    "products_bought_together",
    "products_by_description",
    "receipts_by_office_city",
    "receivables_aging",
    "rep_chain",
    "reps_with_large_payments",
    "reps_with_small_payers",
    "sales_by_product_line",
    "sales_facts",
    "staff_with_boss",
    "staff_without_payments",
    "team_receipts",
    "top_paying_customers",
    "unassigned_staff",
    "unassigned_staff_names",
    "validate_sales_tables",
]
