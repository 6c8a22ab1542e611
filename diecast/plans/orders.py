"""Reports over customer orders: monthly counts, age, line membership."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.functions.dates import completed_years, in_year, month_name
from diecast.operators.relations import (
    orders_with_line,
    rep_cities,
    rows_at_extreme,
    sort_small,
)
from diecast.sources.tables import SalesTables


def monthly_counts(orders: DataFrame) -> DataFrame:
    """Order rows per calendar month number, with the month's English name.

    Grouping on the month number leaves at most 13 groups (a NULL date forms
    its own), so each task sends at most 13 partial rows. Sorted by month
    number, the NULL month first.

    Columns: month, num_of_orders.
    """
    counts = orders.groupBy(F.month("orderDate").alias("m")).agg(
        F.count(F.lit(1)).alias("num_of_orders")
    )
    return sort_small(counts, F.asc_nulls_first("m")).select(
        month_name("m").alias("month"), "num_of_orders"
    )


def orders_by_month(tables: SalesTables) -> DataFrame:
    """Orders per calendar month, all years pooled, January first.

    Months without orders are absent.

    Columns: month, num_of_orders.
    """
    return monthly_counts(tables.customer_orders)


def orders_by_month_in_year(tables: SalesTables, yr: int = 2004) -> DataFrame:
    """Orders of one calendar year per month, January first.

    The year reaches the Parquet scan as a date range.

    Columns: month, num_of_orders.
    """
    return monthly_counts(tables.customer_orders.where(in_year("orderDate", yr)))


def oldest_order_age(tables: SalesTables, as_of: dt.date | None = None) -> DataFrame:
    """Orders placed on the earliest order date, and the whole years since.

    ``as_of`` defaults to the query's current date.

    Columns: orderNumber, customerNumber, antiquity.
    """
    today = F.lit(as_of) if as_of is not None else F.current_date()
    first = rows_at_extreme(tables.customer_orders, "orderDate", "min")
    return first.select(
        "orderNumber",
        "customerNumber",
        completed_years("orderDate", today).alias("antiquity"),
    )


def line_orders_by_order_count(
    tables: SalesTables,
    line: str = "Planes",
    start: dt.date = dt.date(2004, 5, 1),
    end: dt.date = dt.date(2004, 5, 31),
    n_orders: int = 2,
) -> DataFrame:
    """Orders dated from ``start`` to ``end`` (both included) holding a line
    of product line ``line``, placed by customers with exactly ``n_orders``
    orders over the whole table.

    Only the lines of orders in the date range are looked at (the range
    reaches the scan of orders); the order count per customer is a partial
    aggregate over the unfiltered orders; membership in both sets is a semi
    join, so each order appears once however many matching lines it has.

    Columns: orderNumber, orderDate.
    """
    orders = tables.customer_orders
    counted = (
        orders.groupBy("customerNumber")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == F.lit(n_orders))
        .select("customerNumber")
    )
    in_range = orders.where(F.col("orderDate").between(F.lit(start), F.lit(end))).select(
        "orderNumber", "orderDate", "customerNumber"
    )
    return (
        in_range.join(orders_with_line(tables, line, among=in_range), "orderNumber", "left_semi")
        .join(counted, "customerNumber", "left_semi")
        .select("orderNumber", "orderDate")
    )


def customers_by_city_and_status(tables: SalesTables) -> DataFrame:
    """Distinct customers per (office city, order status), through each
    customer's current rep.

    Orders first shrink to distinct (customer, status) pairs — a handful
    per customer however many orders they place. The pairs are counted per
    (rep, status) after meeting customers, and only those counts meet
    employees and offices. A customer has one rep (customer numbers are
    unique), so adding the per-rep counts of a city counts its distinct
    customers exactly.

    Columns: customers, office, order_status.
    """
    pairs = (
        tables.customer_orders.select("customerNumber", "status")
        .where(F.col("customerNumber").isNotNull())
        .distinct()
    )
    per_rep = (
        pairs.join(
            tables.customers.select(
                "customerNumber", F.col("salesRepEmployeeNumber").alias("employeeNumber")
            ),
            "customerNumber",
        )
        .groupBy("employeeNumber", "status")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return (
        per_rep.join(rep_cities(tables), "employeeNumber")
        .groupBy("cityKey", "status")
        .agg(F.sum("customers").alias("customers"))
        .select(
            "customers",
            F.col("cityKey").alias("office"),
            F.col("status").alias("order_status"),
        )
    )


def late_shipments(tables: SalesTables) -> DataFrame:
    """Orders shipped after the date the customer required them, and by how
    many days.

    A filter over orders alone (unshipped orders, with no shipped date, are
    not late yet), so it runs as one scan with no shuffle.

    Columns: orderNumber, customerNumber, status, requiredDate, shippedDate,
    days_late.
    """
    return tables.customer_orders.where(F.col("shippedDate") > F.col("requiredDate")).select(
        "orderNumber",
        "customerNumber",
        "status",
        "requiredDate",
        "shippedDate",
        F.datediff("shippedDate", "requiredDate").cast("bigint").alias("days_late"),
    )
