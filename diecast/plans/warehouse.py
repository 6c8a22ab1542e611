"""Orders waiting to be shipped, and the stock there is for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diecast.operators.relations import lines_once
from diecast.sources.tables import SalesTables


def open_orders_by_day(tables: SalesTables) -> DataFrame:
    """Orders and units waiting to be shipped on each day, and overdue orders.

    An order waits from its order date to the day before it ships; without a
    shipping date it waits on if it is in process or on hold, and not at all
    otherwise. It is overdue after its required date. Each order only adds to
    the day on which it starts to wait and takes off the day on which it
    stops; the running sum passes over days, one row each.

    Columns: day, open_orders, overdue_orders, open_units; every day from the
    first order date to the last.
    """
    orders = tables.customer_orders.select(
        "orderNumber", "orderDate", "requiredDate", "shippedDate", "status")
    units = (
        lines_once(tables.orderdetails.select("orderNumber", "productCode", "quantityOrdered"))
        .groupBy("orderNumber")
        .agg(F.sum("quantityOrdered").alias("units"))
    )
    waits = F.when(F.col("shippedDate").isNotNull(), F.col("shippedDate") > F.col("orderDate")).otherwise(
        F.col("status").isin("In Process", "On Hold"))
    late_from = F.greatest("orderDate", F.date_add("requiredDate", 1))
    gets_late = F.coalesce(late_from < F.col("shippedDate"), F.col("shippedDate").isNull())

    def change(day: str, orders: int, overdue: int, sign: int):
        return F.struct(F.col(day).alias("day"), F.lit(orders).alias("orders"), F.lit(overdue).alias("overdue"),
                        (sign * F.coalesce("units", F.lit(0))).alias("units"))

    changes = (
        orders.where(waits).join(units, "orderNumber", "left").withColumn("late_from", late_from)
        .select(F.inline(F.concat(
            F.array(change("orderDate", 1, 0, 1), change("shippedDate", -1, 0, -1)),
            F.when(gets_late, F.array(change("late_from", 0, 1, 0), change("shippedDate", 0, -1, 0)))
            .otherwise(F.array().cast("array<struct<day:date,orders:int,overdue:int,units:bigint>>")))))
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ("orders", "overdue", "units")])
    )
    dates = tables.customer_orders.agg(F.min("orderDate").alias("first"), F.max("orderDate").alias("last"))
    days = dates.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row a day, so one task is enough
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint")
    return days.join(changes, "day", "left").select(
        "day", total("orders").alias("open_orders"), total("overdue").alias("overdue_orders"),
        total("units").alias("open_units"))


def allocate_stock(tables: SalesTables) -> DataFrame:
    """Stock dealt out to the orders in process, oldest first.

    A line gets what earlier lines of its product left, up to what it asks
    for. Demand is added up per product and day first, so that of a product in
    half of all orders no task has to line up more than a day.

    Columns: orderNumber, productCode, orderDate, allocated, short,
    order_complete (no line of the order is short).
    """
    waiting = tables.customer_orders.where("status = 'In Process' AND shippedDate IS NULL").select(
        "orderNumber", "orderDate")
    lines = (
        tables.orderdetails.select("orderNumber", "productCode", "quantityOrdered")
        .join(waiting, "orderNumber")
        .dropDuplicates(["orderNumber", "productCode"])
        .withColumn("asked", F.greatest("quantityOrdered", F.lit(0)).cast("bigint"))
    )
    day = ["productCode", "orderDate"]
    earlier_days = (
        lines.groupBy(*day).agg(F.sum("asked").alias("asked"))
        .withColumn("before", F.sum("asked").over(Window.partitionBy("productCode").orderBy("orderDate")) - F.col("asked"))
        .drop("asked")
    )
    stock = tables.products.select("productCode", F.greatest("quantityInStock", F.lit(0)).alias("stock"))
    same_day = Window.partitionBy(*day).orderBy("orderNumber")
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("before") - F.col("earlier"), F.lit(0))
    dealt = (
        lines.withColumn("earlier", F.sum("asked").over(same_day) - F.col("asked"))
        .join(earlier_days, day)
        .join(stock, "productCode", "left")
        .withColumn("allocated", F.least("asked", left))
        .withColumn("short", F.col("asked") - F.col("allocated"))
    )
    complete = F.max("short").over(Window.partitionBy("orderNumber")) == 0
    return dealt.select("orderNumber", "productCode", "orderDate", F.col("allocated").cast("int").alias("allocated"),
                        F.col("short").cast("int").alias("short"), complete.alias("order_complete"))
