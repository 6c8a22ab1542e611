"""One query per relational construct the reports are made of.

Each function isolates one construct — a scan, a projection, a kind of
filter, join, aggregate, sort or scalar function — as the smallest query on
the sales tables that uses it the way the reports do. Together they form a
checklist of the building blocks: each can be run, timed and compared on
its own, and a change in one construct shows up here before it shows up in
a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.functions.dates import completed_years, month_name
from diecast.functions.money import money, payment_band, total
from diecast.functions.text import full_name, text_contains, text_differs, text_equals
from diecast.operators.relations import column, customer_offices, key_set, rep_set, rows_at_extreme, staff
from diecast.plans.customers import customers_by_street_and_credit
from diecast.plans.orders import orders_by_month
from diecast.sources.tables import SalesTables

# Scans and projections


def scan_table(tables: SalesTables) -> DataFrame:
    """Every row and column of one table (``products``)."""
    return tables.products


def project_alias(tables: SalesTables) -> DataFrame:
    """Columns picked and renamed: price, stock and name of every product."""
    return tables.products.select(
        F.col("buyPrice").alias("purchase_price"),
        F.col("quantityInStock").alias("quantity_in_stock"),
        F.col("productName").alias("product_name"),
    )


def project_star(tables: SalesTables) -> DataFrame:
    """All columns of one side of a join, in table order: products whose
    product line exists."""
    products = tables.products
    return products.join(
        tables.productlines.select("productLine"), "productLine", "left_semi"
    ).select(*map(column, products.columns))


# Filters and predicates


def filter_equal(tables: SalesTables) -> DataFrame:
    """Text equality ignoring case and accents: offices in San Francisco."""
    return tables.offices.where(text_equals("city", "San Francisco"))


def filter_not_equal(tables: SalesTables) -> DataFrame:
    """Text inequality, where NULL fails: employees not titled Sales Rep."""
    return tables.employees.where(text_differs("jobTitle", "Sales Rep"))


def filter_compare(tables: SalesTables) -> DataFrame:
    """A number compared with a literal: customers with credit above 80000."""
    return tables.customers.where(F.col("creditLimit") > money(80000))


def filter_and_or(tables: SalesTables) -> DataFrame:
    """``(p OR q) AND r`` in three-valued logic: customers on a lane with
    credit above 80000."""
    return customers_by_street_and_credit(tables)


def filter_like(tables: SalesTables) -> DataFrame:
    """A plain substring test ignoring case and accents: addresses on a Lane."""
    return tables.customers.where(text_contains("addressLine1", "Lane"))


def filter_in_list(tables: SalesTables) -> DataFrame:
    """A date in a list of dates: payments on 2004-11-15 or 2004-11-17."""
    return tables.payments.where(
        F.col("paymentDate").isin(dt.date(2004, 11, 15), dt.date(2004, 11, 17))
    )


def filter_between(tables: SalesTables) -> DataFrame:
    """A date in a closed range: orders of May 2004, both ends included."""
    return tables.customer_orders.where(
        F.col("orderDate").between(F.lit(dt.date(2004, 5, 1)), F.lit(dt.date(2004, 5, 31)))
    )


def filter_is_null(tables: SalesTables) -> DataFrame:
    """Rows whose outer-joined partner is NULL: employees who are nobody's
    sales rep."""
    reps = rep_set(tables.customers).withColumn("isRep", F.lit(True))
    return (
        tables.employees.join(reps, "employeeNumber", "left")
        .where(F.col("isRep").isNull())
        .select("employeeNumber", "firstName", "lastName")
    )


def filter_numeric_code(tables: SalesTables, office: int = 7) -> DataFrame:
    """A text code compared with a number: employees of office 7, where a
    code such as ``7B`` is not a number and never matches."""
    return tables.employees.where(F.col("officeCode").try_cast("decimal(38,10)") == F.lit(office))


def filter_scalar_subquery(tables: SalesTables) -> DataFrame:
    """Rows equal to an uncorrelated MAX subquery: products at the highest
    purchase price, ties kept."""
    return rows_at_extreme(tables.products, "buyPrice", "max")


# Joins


def join_inner(tables: SalesTables) -> DataFrame:
    """An inner equi-join: order lines with their product's name."""
    return tables.orderdetails.select("orderNumber", "productCode").join(
        tables.products.select("productCode", "productName"), "productCode"
    ).select("orderNumber", "productCode", "productName")


def join_chain(tables: SalesTables) -> DataFrame:
    """Inner joins over four tables: each payment with its customer's rep
    and the rep's office city. Customers meet their reps first, so the
    payments are shuffled once."""
    served = customer_offices(tables).select("customerNumber", "employeeNumber", "city")
    return (
        tables.payments.select("customerNumber", "checkNumber", "amount")
        .join(served, "customerNumber")
        .select("customerNumber", "checkNumber", "amount", "employeeNumber", "city")
    )


def join_left(tables: SalesTables) -> DataFrame:
    """A left outer join: every employee with each of their customers, or
    NULL when they have none.

    Written as its two halves — the matches, with the many customers on the
    side adaptive execution may split, plus the employees without any match
    — so a rep holding a large share of all customers is spread over many
    tasks instead of being buffered by one.
    """
    book = tables.customers.select(
        F.col("salesRepEmployeeNumber").alias("employeeNumber"), "customerNumber"
    )
    employees = tables.employees.select("employeeNumber")
    matched = book.join(employees, "employeeNumber").select("employeeNumber", "customerNumber")
    unmatched = employees.join(rep_set(tables.customers), "employeeNumber", "left_anti").select(
        "employeeNumber", F.lit(None).cast("bigint").alias("customerNumber")
    )
    return matched.unionByName(unmatched)


def join_self(tables: SalesTables) -> DataFrame:
    """A left self join: every employee with their boss's last name."""
    bosses = tables.employees.select(
        F.col("employeeNumber").alias("reportsTo"), F.col("lastName").alias("bossLastName")
    )
    return tables.employees.select("employeeNumber", "reportsTo").join(
        bosses, "reportsTo", "left"
    ).select("employeeNumber", "reportsTo", "bossLastName")


def join_anti(tables: SalesTables) -> DataFrame:
    """Rows with no match: full rows of employees who are nobody's rep."""
    employees = tables.employees
    return employees.join(rep_set(tables.customers), "employeeNumber", "left_anti").select(
        *map(column, employees.columns)
    )


def join_anti_two_hop(tables: SalesTables) -> DataFrame:
    """Rows with no grandchild: employees none of whose customers made a
    dated payment, including employees without customers."""
    employees = tables.employees
    paid = key_set(tables.payments.where(F.col("paymentDate").isNotNull()), "customerNumber")
    paid_reps = key_set(
        tables.customers.join(paid, "customerNumber", "left_semi"),
        "salesRepEmployeeNumber",
        "employeeNumber",
    )
    return employees.join(paid_reps, "employeeNumber", "left_anti").select(*map(column, employees.columns))


def join_semi_in_subquery(tables: SalesTables) -> DataFrame:
    """Membership in a grouped subquery: employees with exactly five customers."""
    five = (
        tables.customers.groupBy(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 5)
        .select("employeeNumber")
    )
    employees = tables.employees
    return employees.join(five, "employeeNumber", "left_semi").select(*map(column, employees.columns))


# Aggregates


def agg_global_min_max(tables: SalesTables) -> DataFrame:
    """MIN and MAX without grouping: one row, NULLs on empty input."""
    return tables.payments.agg(
        F.min("amount").alias("minimum_amount"),
        F.max("amount").alias("maximum_amount"),
        F.min("paymentDate").alias("first_payment"),
        F.max("paymentDate").alias("last_payment"),
    )


def agg_count(tables: SalesTables) -> DataFrame:
    """COUNT of a column (NULLs skipped) next to COUNT of rows."""
    return tables.payments.agg(
        F.count("paymentDate").alias("dated_payments"),
        F.count(F.lit(1)).alias("payments"),
    )


def agg_count_distinct(tables: SalesTables) -> DataFrame:
    """Exact COUNT(DISTINCT): per product, the distinct orders holding it."""
    return tables.orderdetails.groupBy("productCode").agg(
        F.count_distinct("orderNumber").alias("orders")
    )


def agg_sum(tables: SalesTables) -> DataFrame:
    """An exact money SUM: payments received per customer."""
    return tables.payments.groupBy("customerNumber").agg(total("amount").alias("total_money"))


def group_by_columns(tables: SalesTables) -> DataFrame:
    """GROUP BY two columns, NULL being one group: orders per customer and status."""
    return tables.customer_orders.groupBy("customerNumber", "status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def group_by_expression(tables: SalesTables) -> DataFrame:
    """GROUP BY a computed value: orders per calendar month number."""
    return tables.customer_orders.groupBy(F.month("orderDate").alias("month")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def group_by_key_dependents(tables: SalesTables) -> DataFrame:
    """GROUP BY a key while showing what the key determines: employees per
    office code, with the office's city."""
    per_office = tables.employees.groupBy("officeCode").agg(
        F.count_distinct("employeeNumber").alias("employees")
    )
    return tables.offices.select("officeCode", "city").join(per_office, "officeCode")


def having(tables: SalesTables) -> DataFrame:
    """A filter on an aggregate: customers with exactly two orders."""
    return (
        tables.customer_orders.groupBy("customerNumber")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") == 2)
    )


def distinct_rows(tables: SalesTables) -> DataFrame:
    """SELECT DISTINCT on the projected columns: (customer, status) pairs."""
    return tables.customer_orders.select("customerNumber", "status").distinct()


# Sorts


def sort_ascending(tables: SalesTables) -> DataFrame:
    """ORDER BY ascending, NULLs first: payments by date."""
    return tables.payments.select("customerNumber", "checkNumber", "paymentDate").orderBy(
        F.asc_nulls_first("paymentDate"), "customerNumber", "checkNumber"
    )


def sort_descending_alias(tables: SalesTables) -> DataFrame:
    """ORDER BY a computed column, descending: customers by number of orders."""
    return (
        tables.customer_orders.groupBy("customerNumber")
        .agg(F.count(F.lit(1)).alias("num_of_orders"))
        .orderBy(F.desc("num_of_orders"), "customerNumber")
    )


def sort_hidden_expression(tables: SalesTables) -> DataFrame:
    """ORDER BY an expression that is not shown: monthly order counts in
    calendar order, shown by month name only."""
    return orders_by_month(tables)


# Scalar functions


def fn_concat(tables: SalesTables) -> DataFrame:
    """CONCAT, NULL when any part is NULL: every employee's full name."""
    return tables.employees.select("employeeNumber", full_name().alias("name"))


def fn_case_when(tables: SalesTables) -> DataFrame:
    """CASE WHEN, first true branch wins: every payment's band."""
    return tables.payments.select(
        "checkNumber", "amount", payment_band("amount", 50000, 15000).alias("category")
    )


def fn_year(tables: SalesTables) -> DataFrame:
    """YEAR of a date: payments per calendar year (NULL dates form a group)."""
    return tables.payments.groupBy(F.year("paymentDate").alias("year")).agg(
        F.count(F.lit(1)).alias("payments")
    )


def fn_month(tables: SalesTables) -> DataFrame:
    """MONTH of a date, 1 to 12: each order's month."""
    return tables.customer_orders.select("orderNumber", F.month("orderDate").alias("month"))


def fn_month_name(tables: SalesTables) -> DataFrame:
    """The full English month name of a date: each order's month name."""
    return tables.customer_orders.select(
        "orderNumber", month_name(F.month("orderDate")).alias("month")
    )


def fn_years_between(tables: SalesTables, as_of: dt.date = dt.date(2025, 2, 28)) -> DataFrame:
    """Completed years between two dates: each order's age on ``as_of``."""
    return tables.customer_orders.select(
        "orderNumber", completed_years("orderDate", F.lit(as_of)).alias("age")
    )


def fn_current_date(tables: SalesTables) -> DataFrame:
    """The current date, fixed for the query: orders dated before today."""
    return tables.customer_orders.where(F.col("orderDate") < F.current_date()).agg(
        F.count(F.lit(1)).alias("orders")
    )


# The building blocks in checklist order.
CLAUSES = {
    "scan_table": scan_table,
    "project_alias": project_alias,
    "project_star": project_star,
    "filter_equal": filter_equal,
    "filter_not_equal": filter_not_equal,
    "filter_compare": filter_compare,
    "filter_and_or": filter_and_or,
    "filter_like": filter_like,
    "filter_in_list": filter_in_list,
    "filter_between": filter_between,
    "filter_is_null": filter_is_null,
    "filter_numeric_code": filter_numeric_code,
    "filter_scalar_subquery": filter_scalar_subquery,
    "join_inner": join_inner,
    "join_chain": join_chain,
    "join_left": join_left,
    "join_self": join_self,
    "join_anti": join_anti,
    "join_anti_two_hop": join_anti_two_hop,
    "join_semi_in_subquery": join_semi_in_subquery,
    "agg_global_min_max": agg_global_min_max,
    "agg_count": agg_count,
    "agg_count_distinct": agg_count_distinct,
    "agg_sum": agg_sum,
    "group_by_columns": group_by_columns,
    "group_by_expression": group_by_expression,
    "group_by_key_dependents": group_by_key_dependents,
    "having": having,
    "distinct_rows": distinct_rows,
    "sort_ascending": sort_ascending,
    "sort_descending_alias": sort_descending_alias,
    "sort_hidden_expression": sort_hidden_expression,
    "fn_concat": fn_concat,
    "fn_case_when": fn_case_when,
    "fn_year": fn_year,
    "fn_month": fn_month,
    "fn_month_name": fn_month_name,
    "fn_years_between": fn_years_between,
    "fn_current_date": fn_current_date,
}
