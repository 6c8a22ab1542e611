"""Customers to call, and customer records to merge."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from diecast.sources.tables import SalesTables


def inactive_customers(
    tables: SalesTables, as_of: dt.date = dt.date(2005, 12, 31), factor: float = 3
) -> DataFrame:
    """Customers whose last order is long ago for them.

    A customer's usual gap is the median number of days between successive
    days with orders, up to ``as_of``. Listed are those whose last order is
    more than ``factor`` usual gaps ago; fewer than three order days make no
    usual gap. Orders are first reduced to days, so the largest customer has
    no more rows than the calendar.

    Columns: customerNumber, customerName, phone, salesRepEmployeeNumber,
    last_order_date, days_since_order, usual_gap_days.
    """
    days = (
        tables.customer_orders.where(F.col("orderDate") <= F.lit(as_of))
        .select("customerNumber", "orderDate")
        .distinct()
    )
    before = F.lag("orderDate").over(Window.partitionBy("customerNumber").orderBy("orderDate"))
    habits = (
        days.withColumn("gap", F.datediff("orderDate", before))
        .groupBy("customerNumber")
        .agg(
            F.max("orderDate").alias("last_order_date"),
            F.median("gap").alias("usual_gap_days"),
            F.count("gap").alias("gaps"),
        )
        .withColumn("days_since_order", F.datediff(F.lit(as_of), "last_order_date"))
        .where((F.col("gaps") >= 2) & (F.col("days_since_order") > factor * F.col("usual_gap_days")))
    )
    return (
        tables.customers.select("customerNumber", "customerName", "phone", "salesRepEmployeeNumber")
        .join(habits, "customerNumber")
        .select("customerNumber", "customerName", "phone", "salesRepEmployeeNumber",
                "last_order_date", "days_since_order", "usual_gap_days")
    )


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Text with accents as characters of their own (Unicode NFD)."""
    return text.str.normalize("NFD")


def plain(text: Column) -> Column:
    """Lower-case letters and digits only: no accents, spaces or punctuation."""
    return F.regexp_replace(decomposed(F.lower(text)), r"[^\p{L}\p{Nd}]", "")


def shortened(text: Column, edits: int) -> Column:
    """Hashes of ``text`` and of all it can become by deleting up to ``edits``
    characters. Texts within as many edits of each other share one."""
    def one_less(value: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1))),
            lambda i: F.concat(F.substring(value, F.lit(1), i - 1),
                               F.substring(value, i + 1, F.length(value))))

    found = F.array(text)
    for _ in range(edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, one_less))))
    return F.transform(found, lambda value: F.xxhash64(value))


def duplicate_customers(tables: SalesTables, max_edits: int = 1) -> DataFrame:
    """Pairs of customer records that probably mean the same company.

    Names are compared in plain form, without case, accents, spaces and
    punctuation, and pair up when at most ``max_edits`` insertions, deletions
    or replacements apart, if the countries agree or one is missing. Each
    different name is compared once, and only with names that share a
    shortened form, however many customers carry it. Names have many times
    their own size in shortened forms, which Spark's estimates leave out: these
    are merged, so that no machine has to hold all of them.

    Columns: customer_a (the lesser number), name_a, customer_b, name_b, edits.
    """
    customers = tables.customers.select(
        "customerNumber", "customerName",
        plain(F.col("customerName")).alias("name"), plain(F.col("country")).alias("place"),
    ).where("name != ''")
    names = customers.select("name").distinct()
    forms = names.select("name", F.explode(shortened(F.col("name"), max_edits)).alias("form"))
    others = forms.select(F.col("name").alias("other"), "form")
    edits = F.levenshtein("name", "other")
    near = (
        forms.join(others.hint("merge"), "form").where("name < other").select("name", "other").distinct()
        .withColumn("edits", edits).where(F.col("edits") <= max_edits)
        .unionByName(names.select("name", F.col("name").alias("other"), F.lit(0).alias("edits")))
    )
    one = customers.select("name", F.struct("customerNumber", "customerName").alias("one"), "place")
    two = customers.select(F.col("name").alias("other"), F.struct("customerNumber", "customerName").alias("two"),
                           F.col("place").alias("other_place"))
    agree = F.coalesce(F.col("place") == F.col("other_place"), F.lit(True))
    number, other_number = F.col("one.customerNumber"), F.col("two.customerNumber")
    # Records of one name meet twice; of different names, once, in either order.
    once = (number < other_number) | ((F.col("edits") > 0) & (number != other_number))
    pairs = near.join(one, "name").join(two, "other").where(agree & once)
    low, high = F.least("one", "two"), F.greatest("one", "two")
    return pairs.select(
        low["customerNumber"].alias("customer_a"), low["customerName"].alias("name_a"),
        high["customerNumber"].alias("customer_b"), high["customerName"].alias("name_b"), "edits")
