"""Reports about products and how often they are ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.functions.text import text_contains
from diecast.operators.relations import by_order, column, lines_once, rows_at_extreme
from diecast.sources.tables import SalesTables


def costliest_products(tables: SalesTables) -> DataFrame:
    """Every product at the highest purchase price, ties kept.

    Columns: purchase_price, quantity_in_stock, product_name.
    """
    top = rows_at_extreme(tables.products, "buyPrice", "max")
    return top.select(
        F.col("buyPrice").alias("purchase_price"),
        F.col("quantityInStock").alias("quantity_in_stock"),
        F.col("productName").alias("product_name"),
    )


def frequently_ordered_products(tables: SalesTables, min_orders: int = 50) -> DataFrame:
    """Products in strictly more than ``min_orders`` distinct orders, most first.

    Order lines are counted before the join. They are dealt out by order,
    where repeated lines meet and count once, so the product that sits in
    half of all orders spreads over every task; only one row per product
    then meets ``products``. Order lines of unknown products are dropped by
    the join.

    Columns: name, code, num_of_orders.
    """
    held = lines_once(tables.orderdetails.select("orderNumber", "productCode"))
    counts = held.groupBy("productCode").agg(F.count("orderNumber").alias("num_of_orders"))
    products = tables.products.select("productCode", "productName")
    if min_orders >= 0:
        ranked = products.join(
            counts.where(F.col("num_of_orders") > F.lit(min_orders)), "productCode"
        )
    else:
        # A negative threshold also admits products that were never ordered.
        ranked = products.join(counts, "productCode", "left").withColumn(
            "num_of_orders", F.coalesce("num_of_orders", F.lit(0).cast("bigint"))
        )
    return ranked.select(
        F.col("productName").alias("name"),
        F.col("productCode").alias("code"),
        "num_of_orders",
    ).orderBy(F.desc("num_of_orders"), "code")


def products_by_description(
    tables: SalesTables, line_text: str = "Vintage", product_text: str = "tires"
) -> DataFrame:
    """Products whose description holds ``product_text`` and whose product
    line's description holds ``line_text`` (case- and accent-blind).

    Returns the products rows unchanged, every column in table order.
    """
    lines = tables.productlines.where(text_contains("textDescription", line_text)).select(
        "productLine"
    )
    products = tables.products
    return (
        products.where(text_contains("productDescription", product_text))
        .join(lines, "productLine", "left_semi")
        .select(*map(column, products.columns))
    )


def sales_by_product_line(tables: SalesTables) -> DataFrame:
    """Order lines, units and revenue per product line and order year.

    Copies of an order line (equal in order number and product, as a batch
    sent twice) count once. Lines are first joined to their order — both
    shuffled on the order number — and the copies are dropped within that
    same partitioning, so deduplication costs no extra shuffle. Units and
    revenue are then summed per (product, year) with map-side partial
    aggregation, which keeps a best-selling product from gathering its
    lines in one task, and only those sums meet the products table. Lines
    of unknown orders or products are left out.

    Columns: product_line, year, order_lines, units, revenue.
    """
    lines, orders = by_order(
        tables.orderdetails.select("orderNumber", "productCode", "quantityOrdered", "priceEach"),
        tables.customer_orders.select("orderNumber", F.year("orderDate").alias("year")),
    )
    once = lines.join(orders, "orderNumber").groupBy("orderNumber", "productCode", "year").agg(
        F.first("quantityOrdered").alias("units"), F.first("priceEach").alias("price")
    )
    per_product = once.groupBy("productCode", "year").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("price")).alias("revenue"),
    )
    return (
        per_product.join(tables.products.select("productCode", "productLine"), "productCode")
        .groupBy(F.col("productLine").alias("product_line"), "year")
        .agg(
            F.sum("order_lines").alias("order_lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )
