"""What customers owe: shipped goods against payments.

A batch is sometimes sent twice. Order lines equal in order and product, and
payments equal in customer and check number, are such copies and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diecast.operators.relations import lines_once
from diecast.sources.tables import SalesTables

MONEY = "decimal(38,2)"


def order_values(tables: SalesTables) -> DataFrame:
    """Value of each order's lines. Columns: orderNumber, value."""
    lines = tables.orderdetails.select("orderNumber", "productCode", "quantityOrdered", "priceEach")
    return (
        lines_once(lines)
        .groupBy("orderNumber")
        .agg(F.sum(F.col("quantityOrdered") * F.col("priceEach")).cast(MONEY).alias("value"))
    )


def paid_totals(tables: SalesTables, counts: Column | None = None) -> DataFrame:
    """What each customer paid, by the payments that ``counts`` admits.

    Columns: customerNumber, paid.
    """
    payments = tables.payments if counts is None else tables.payments.where(counts)
    return (
        payments.groupBy("customerNumber", "checkNumber")
        .agg(F.max("amount").alias("amount"))
        .groupBy("customerNumber")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("paid"))
    )


def customer_balance(tables: SalesTables) -> DataFrame:
    """Value of shipped orders minus payments, for every customer.

    Orders count once they have a shipping date; payments count dated or not.
    Both are added up per customer before customers are joined, so the
    largest customer is one row by then. A balance below 0 is a credit.

    Columns: customerNumber, customerName, shipped_value, paid, balance.
    """
    shipped = (
        tables.customer_orders.where(F.col("shippedDate").isNotNull())
        .select("orderNumber", "customerNumber")
        .join(order_values(tables), "orderNumber")
        .groupBy("customerNumber")
        .agg(F.sum("value").cast(MONEY).alias("shipped_value"))
    )
    zero = F.lit(0).cast(MONEY)
    return (
        tables.customers.select("customerNumber", "customerName")
        .join(shipped, "customerNumber", "left")
        .join(paid_totals(tables), "customerNumber", "left")
        .select(
            "customerNumber", "customerName",
            F.coalesce("shipped_value", zero).alias("shipped_value"),
            F.coalesce("paid", zero).alias("paid"),
        )
        .withColumn("balance", (F.col("shipped_value") - F.col("paid")).cast(MONEY))
    )


def receivables_aging(tables: SalesTables, as_of: dt.date = dt.date(2005, 12, 31)) -> DataFrame:
    """Open amounts per customer on ``as_of``, by days since shipping.

    Payments settle a customer's oldest shipments first. Orders are added up
    per customer and shipping day before that, so the running sum passes over
    days, not orders, however many orders a customer has.

    Columns: customerNumber, customerName, days_0_30, days_31_60, days_61_90,
    days_over_90, open_total; only customers who owe something.
    """
    daily = (
        tables.customer_orders.where(F.col("shippedDate") <= F.lit(as_of))
        .select("orderNumber", "customerNumber", "shippedDate")
        .join(order_values(tables), "orderNumber")
        .groupBy("customerNumber", "shippedDate")
        .agg(F.sum("value").cast(MONEY).alias("value"))
    )
    counts = F.col("paymentDate").isNull() | (F.col("paymentDate") <= F.lit(as_of))
    so_far = Window.partitionBy("customerNumber").orderBy("shippedDate")
    zero = F.lit(0).cast(MONEY)
    settled = F.greatest(F.coalesce("paid", zero), zero)
    days = F.datediff(F.lit(as_of), "shippedDate")

    def open_in(name: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("open"))), zero).cast(MONEY).alias(name)

    owed = (
        daily.withColumn("owed", F.sum("value").over(so_far))
        .join(paid_totals(tables, counts), "customerNumber", "left")
        .withColumn("open", F.greatest(F.least("value", F.col("owed") - settled), zero))
        .groupBy("customerNumber")
        .agg(
            open_in("days_0_30", days <= 30),
            open_in("days_31_60", days.between(31, 60)),
            open_in("days_61_90", days.between(61, 90)),
            open_in("days_over_90", days > 90),
            open_in("open_total", F.lit(True)),
        )
        .where("open_total > 0")
    )
    names = tables.customers.select("customerNumber", "customerName")
    return names.join(owed, "customerNumber").select("customerNumber", "customerName", *owed.columns[1:])
