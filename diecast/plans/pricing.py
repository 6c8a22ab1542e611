"""What customers paid for a product, from one purchase to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diecast.operators.relations import lines_once
from diecast.sources.tables import SalesTables


def price_changes(tables: SalesTables) -> DataFrame:
    """Order lines at another price than the customer's last purchase of the
    same product, by order date and then order number.

    Purchases are lined up month by month. The first one of a month looks back
    to the last one of the month before it that has any. So a customer who
    buys a product all the time is spread over as many tasks as months.

    Columns: orderNumber, productCode, customerNumber, orderDate, priceEach,
    previous_date, previous_price, change.
    """
    lines = lines_once(tables.orderdetails.select("orderNumber", "productCode", "priceEach"))
    orders = tables.customer_orders.select("orderNumber", "customerNumber", "orderDate")
    month = ["customerNumber", "productCode", "month"]
    bought = (
        lines.join(orders, "orderNumber")
        .select("customerNumber", "productCode", F.trunc("orderDate", "month").alias("month"),
                F.struct("orderDate", "orderNumber", "priceEach").alias("purchase"))
        .repartition(*month)  # both halves below work on this one shuffle
    )
    in_month = Window.partitionBy(*month).orderBy("purchase")
    within = bought.withColumn("previous", F.lag("purchase").over(in_month)).drop("month")
    by_month = Window.partitionBy("customerNumber", "productCode").orderBy("month")
    across = (
        bought.groupBy(*month).agg(F.min("purchase").alias("purchase"), F.max("purchase").alias("last"))
        .select("customerNumber", "productCode", "purchase", F.lag("last").over(by_month).alias("previous"))
    )
    change = F.col("purchase.priceEach") - F.col("previous.priceEach")
    return within.unionByName(across).where(change != 0).select(
        "purchase.orderNumber", "productCode", "customerNumber", "purchase.orderDate", "purchase.priceEach",
        F.col("previous.orderDate").alias("previous_date"), F.col("previous.priceEach").alias("previous_price"),
        change.cast("decimal(11,2)").alias("change"))
