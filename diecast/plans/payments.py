"""Reports over payments: lists, bands, totals and the reps behind them.

Payments are the second largest fact table and one customer holds about a
tenth of them. Reports that only need to know *whether* a customer paid
reduce payments to a distinct key set first; reports that add money up
aggregate per customer before any join; reports that list payment rows
join the payments to a one-row-per-customer relation, which adaptive
execution broadcasts when it is small and splits by skew when it is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.functions.dates import in_year
from diecast.functions.money import money, payment_band, total
from diecast.functions.text import text_equals
from diecast.operators.relations import (
    book,
    customer_offices,
    key_set,
    office_cities,
    rep_cities,
    sort_small,
)
from diecast.sources.tables import SalesTables


def large_payments_in_year(
    tables: SalesTables, yr: int = 2005, min_amount: float = 100000
) -> DataFrame:
    """Payments dated in ``yr`` above ``min_amount``, with the customer.

    One row per payment row (repeats kept) whose customer exists; the
    customer needs no sales rep. Both filters reach the Parquet scan.

    Columns: customer_name, customer_num, payment_amount.
    """
    big = tables.payments.where(
        in_year("paymentDate", yr) & (F.col("amount") > money(min_amount))
    ).select("customerNumber", "amount")
    return big.join(book(tables.customers), "customerNumber").select(
        F.col("customerName").alias("customer_name"),
        F.col("customerNumber").alias("customer_num"),
        F.col("amount").alias("payment_amount"),
    )


def payments_by_office_city(tables: SalesTables, city: str = "San Francisco") -> DataFrame:
    """Payment dates of customers whose rep works in an office of ``city``.

    The office filter runs on the small side first (offices -> reps ->
    customers); payments then meet one row per customer. Sorted by date,
    NULL dates first; the customer and check number break ties, so the
    range partitioning of the sort spreads one busy customer's payments of
    a day over several tasks.

    Columns: customer_name, payment_date.
    """
    offices = office_cities(tables.offices).where(text_equals("city", city))
    served = customer_offices(tables, offices).select("customerNumber", "customerName")
    return (
        tables.payments.select("customerNumber", "checkNumber", "paymentDate")
        .join(served, "customerNumber")
        .orderBy(
            F.asc_nulls_first("paymentDate"), "customerName", "customerNumber", "checkNumber"
        )
        .select(
            F.col("customerName").alias("customer_name"),
            F.col("paymentDate").alias("payment_date"),
        )
    )


def payers_around_date(
    tables: SalesTables, pivot: dt.date = dt.date(2004, 11, 16), days: int = 1
) -> DataFrame:
    """Payments made exactly ``days`` before or after ``pivot``.

    One row per payment row whose customer exists; the pivot day itself is
    not included for ``days`` >= 1. The two dates reach the scan as an IN
    filter.

    Columns: customer_name, customer_num.
    """
    before = pivot - dt.timedelta(days=days)
    after = pivot + dt.timedelta(days=days)
    near = tables.payments.where(F.col("paymentDate").isin(before, after)).select(
        "customerNumber"
    )
    return near.join(book(tables.customers), "customerNumber").select(
        F.col("customerName").alias("customer_name"),
        F.col("customerNumber").alias("customer_num"),
    )


def payment_summary(tables: SalesTables) -> DataFrame:
    """One row: payments with a check number, least and greatest amount.

    A global aggregate: each task reduces its rows to one partial row.

    Columns: num_of_payments, minimum_amount, maximum_amount.
    """
    return tables.payments.agg(
        F.count("checkNumber").alias("num_of_payments"),
        F.min("amount").alias("minimum_amount"),
        F.max("amount").alias("maximum_amount"),
    )


def payment_bands(
    tables: SalesTables, state: str = "NY", high: float = 50000, medium: float = 15000
) -> DataFrame:
    """Payments handled by offices in ``state``, labelled by size.

    Only payment columns are shown, so payments are semi-joined to the set
    of customers served from that state. Sorted by label descending
    (very high, medium, low); the amount and check number break ties so
    that the range partitioning of the sort never puts a whole band into
    one task.

    Columns: payment, amount, category.
    """
    offices = office_cities(tables.offices).where(text_equals("state", state))
    served = customer_offices(tables, offices).select("customerNumber")
    return (
        tables.payments.join(served, "customerNumber", "left_semi")
        .select(
            F.col("checkNumber").alias("payment"),
            "amount",
            payment_band("amount", high, medium).alias("category"),
        )
        .orderBy(F.desc("category"), F.desc("amount"), "payment")
    )


def payments_per_customer(payments: DataFrame) -> DataFrame:
    """Exact total and number of payment rows per customer number.

    Map-side partial aggregation collapses a customer's rows within each
    task, so the shuffle carries at most one row per customer per task.
    """
    return payments.groupBy("customerNumber").agg(
        F.sum("amount").alias("money"), F.count(F.lit(1)).alias("payments")
    )


def receipts_by_office_city(tables: SalesTables) -> DataFrame:
    """Payments received per office city, through each customer's current
    rep; largest total first.

    A rollup up the references: payments are summed per customer, the
    customer totals per rep (customers are shuffled once, on the customer
    number the payment totals are already partitioned by), and only the
    per-rep totals meet employees and offices. Cities equal ignoring case
    and accents merge under their byte-least spelling.

    Columns: office, total_money.
    """
    per_rep = (
        payments_per_customer(tables.payments)
        .join(
            tables.customers.select(
                "customerNumber", F.col("salesRepEmployeeNumber").alias("employeeNumber")
            ),
            "customerNumber",
        )
        .groupBy("employeeNumber")
        .agg(F.sum("money").alias("money"))
    )
    per_city = (
        per_rep.join(rep_cities(tables), "employeeNumber")
        .groupBy("cityKey")
        .agg(total("money").alias("total_money"))
        .select(F.col("cityKey").alias("office"), "total_money")
    )
    return sort_small(per_city, F.desc("total_money"), "office")


def reps_with_large_payments(tables: SalesTables, min_amount: float = 100000) -> DataFrame:
    """Employees with a customer who made one payment above ``min_amount``.

    Each employee once, by employee number.

    Columns: employeeNumber, firstName, lastName.
    """
    payers = key_set(
        tables.payments.where(F.col("amount") > money(min_amount)), "customerNumber"
    )
    reps = key_set(
        tables.customers.join(payers, "customerNumber", "left_semi"),
        "salesRepEmployeeNumber",
        "employeeNumber",
    )
    return (
        tables.employees.join(reps, "employeeNumber", "left_semi")
        .select("employeeNumber", "firstName", "lastName")
        .orderBy("employeeNumber")
    )


def reps_with_small_payers(tables: SalesTables, max_amount: float = 3000) -> DataFrame:
    """Per employee, how many of their customers made a payment below
    ``max_amount``; most first.

    Customers are counted, not payments: payments shrink to the distinct
    set of small payers, customers (one row each, by their key) are counted
    per rep, and only then are employees joined.

    Columns: employeeNumber, firstName, customers.
    """
    payers = key_set(
        tables.payments.where(F.col("amount") < money(max_amount)), "customerNumber"
    )
    per_rep = (
        tables.customers.join(payers, "customerNumber", "left_semi")
        .groupBy(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
        .agg(F.count("customerNumber").alias("customers"))
    )
    return (
        tables.employees.select("employeeNumber", "firstName")
        .join(per_rep, "employeeNumber")
        .orderBy(F.desc("customers"), "employeeNumber")
    )


def top_paying_customers(tables: SalesTables, n: int = 10) -> DataFrame:
    """The ``n`` customers who paid the most in total, largest first.

    Payments equal in customer and check number are copies and count once.
    They are then summed per customer; the top ``n`` are then picked by Spark's
    take-ordered plan, which keeps ``n`` rows per task and merges them, so
    no task ever sorts all customers. Ties on the total go to the lower
    customer number; payments of unknown customers or with no amount are
    left out.

    Columns: customerNumber, customerName, total_money.
    """
    totals = (
        tables.payments.where(F.col("amount").isNotNull())
        .groupBy("customerNumber", "checkNumber")
        .agg(F.max("amount").alias("amount"))
        .groupBy("customerNumber")
        .agg(total("amount").alias("total_money"))
    )
    return (
        totals.join(tables.customers.select("customerNumber", "customerName"), "customerNumber")
        .select("customerNumber", "customerName", "total_money")
        .orderBy(F.desc("total_money"), "customerNumber")
        .limit(n)
    )
