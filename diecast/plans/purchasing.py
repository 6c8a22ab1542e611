"""Order lines for analysis and purchasing: facts, demand and bundles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.functions.money import TOTAL_TYPE
from diecast.operators.relations import by_order, lines_once, tasks_for
from diecast.sources.tables import SalesTables

#: Months of past demand that a forecast averages.
PAST_MONTHS = 12
#: Shares into which the orders of each product are split.
SHARES = 32


def sales_facts(tables: SalesTables) -> DataFrame:
    """Every order line, once, with its order, customer, rep, office and
    product, its value and its margin over the purchase price.

    Customers meet their reps and offices first, so the lines are joined only
    to orders, customers and products. What is missing leaves nulls.
    """
    lines = lines_once(tables.orderdetails)
    reps = tables.employees.select(F.col("employeeNumber").alias("salesRepEmployeeNumber"), "officeCode")
    offices = tables.offices.select("officeCode", F.col("city").alias("office_city"))
    customers = (
        tables.customers.select("customerNumber", "customerName", "country", "salesRepEmployeeNumber")
        .join(reps.join(offices, "officeCode", "left"), "salesRepEmployeeNumber", "left")
    )
    orders = tables.customer_orders.select("orderNumber", "orderDate", "status", "customerNumber")
    products = tables.products.select("productCode", "productLine", "buyPrice")
    quantity = F.col("quantityOrdered")
    return (
        lines.join(orders, "orderNumber", "left")
        .join(customers, "customerNumber", "left")
        .join(products, "productCode", "left")
        .select(
            "orderNumber", "productCode", "orderDate", "status", "customerNumber", "customerName",
            "country", "salesRepEmployeeNumber", "officeCode", "office_city", "productLine",
            "quantityOrdered", "priceEach",
            (quantity * F.col("priceEach")).cast(TOTAL_TYPE).alias("line_value"),
            (quantity * (F.col("priceEach") - F.col("buyPrice"))).cast(TOTAL_TYPE).alias("margin"),
        )
    )


def demand_forecast(tables: SalesTables, start: dt.date = dt.date(2005, 10, 1)) -> DataFrame:
    """Units of every product expected in each of three months from ``start``.

    The forecast is the product's average month over the year before
    ``start``; a product that was not ordered then gets 0.

    Columns: productCode, month, forecast_units.
    """
    first = F.add_months(F.lit(start), -PAST_MONTHS)
    recent = tables.customer_orders.where(
        (F.col("orderDate") >= first) & (F.col("orderDate") < F.lit(start))
    ).select("orderNumber")
    lines, recent = by_order(tables.orderdetails.select("orderNumber", "productCode", "quantityOrdered"), recent)
    sold = (
        lines.join(recent, "orderNumber", "left_semi")
        .dropDuplicates(["orderNumber", "productCode"])
        .groupBy("productCode")
        .agg((F.sum("quantityOrdered") / PAST_MONTHS).alias("average"))
    )
    months = F.sequence(F.lit(start), F.add_months(F.lit(start), 2), F.expr("interval 1 month"))
    return (
        tables.products.select("productCode")
        .join(sold, "productCode", "left")
        .select("productCode", F.explode(months).alias("month"),
                F.coalesce("average", F.lit(0.0)).alias("forecast_units"))
    )


def products_bought_together(tables: SalesTables, min_orders: int = 50) -> DataFrame:
    """Pairs of products that more than ``min_orders`` orders hold together.

    ``lift`` says how many times more often than by chance. A pair cannot be
    more frequent than its parts, so rare products leave before orders are
    paired with themselves. The orders of a product are looked at in shares,
    so that one that most orders hold does not come to a single task.

    Columns: code_a, name_a, code_b, name_b, orders_together, lift.
    """
    held = lines_once(tables.orderdetails.where(F.col("orderNumber").isNotNull()).select("orderNumber", "productCode"))
    orders = held.agg(F.count_distinct("orderNumber"))
    frequent = (
        held.where(F.col("productCode").isNotNull()).groupBy("productCode")
        .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") > min_orders)
    )
    tasks, spread = tasks_for(tables.orderdetails), ("productCode", "share")
    shares = frequent.select("productCode", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    held = (
        held.withColumn("share", F.pmod(F.hash("orderNumber"), F.lit(SHARES))).repartition(tasks, *spread)
        .join(shares.repartition(tasks, *spread), list(spread), "left_semi")
        .repartition(tasks, "orderNumber")
    )
    pairs = (
        held.select("orderNumber", F.col("productCode").alias("code_a"))
        .join(held.select("orderNumber", F.col("productCode").alias("code_b")), "orderNumber")
        .where("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") > min_orders)
    )
    parts = frequent.join(tables.products.select("productCode", "productName"), "productCode", "left")
    for side in ("a", "b"):
        pairs = pairs.join(parts.toDF(f"code_{side}", f"orders_{side}", f"name_{side}"), f"code_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("code_a", "name_a", "code_b", "name_b", "orders_together",
                        (F.col("orders_together") * orders.scalar() / chance).alias("lift"))
