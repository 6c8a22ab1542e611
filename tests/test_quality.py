"""Table health and orphan counts, on made-up rows with known problems."""

from __future__ import annotations

from pyspark.sql import functions as F

from diecast import plans
from tests.edge_tables import (
    CUSTOMERS, EMPLOYEES, ORDERDETAILS, PAYMENTS, edge_tables,
)
from tests.helpers import bag, rows_of


def test_validate_counts_nulls_duplicates_and_copies(spark):
    # Made-up defects: a copied payment row, a second payment with the same
    # key but another amount, and an order line without an order number.
    pay_cols, pay_rows = PAYMENTS
    payments = (pay_cols, pay_rows + [pay_rows[0], (101, "A2", None, None)])
    od_cols, od_rows = ORDERDETAILS
    details = (od_cols, od_rows + [(None, "P1")])
    t = edge_tables(spark, payments=payments, orderdetails=details)
    got = {r[0]: r[1:] for r in rows_of(plans.validate_sales_tables(t))}
    assert got["payments"] == (16, 0, 4, 1)
    # (3, 'P3') is on two rows that are equal in every column.
    assert got["orderdetails"] == (12, 1, 2, 1)
    assert got["offices"] == (7, 0, 0, 0)
    assert list(got) == list(t.names())


def test_orphans_counted_per_reference(spark):
    emp_cols, emp_rows = EMPLOYEES
    employees = (emp_cols, emp_rows + [(12, "Lu", "Vo", "99", 77, "Sales Rep")])
    cust_cols, cust_rows = CUSTOMERS
    customers = (cust_cols, cust_rows + [(114, "Nox", "x", "USA", 55, None)])
    pay_cols, pay_rows = PAYMENTS
    payments = (pay_cols, pay_rows + [(999, "Z1", None, None), (999, "Z1", None, None)])
    t = edge_tables(spark, employees=employees, customers=customers, payments=payments)
    got = rows_of(plans.orphan_references(t))
    assert bag(got) == bag([
        ("employees.officeCode", "offices.officeCode", 12, 1),
        ("employees.reportsTo", "employees.employeeNumber", 11, 1),
        ("customers.salesRepEmployeeNumber", "employees.employeeNumber", 13, 1),
        ("payments.customerNumber", "customers.customerNumber", 16, 2),
        ("customer_orders.customerNumber", "customers.customerNumber", 8, 0),
        ("orderdetails.orderNumber", "customer_orders.orderNumber", 11, 0),
        ("orderdetails.productCode", "products.productCode", 11, 0),
        ("products.productLine", "productlines.productLine", 4, 0),
    ])


def test_extra_columns_may_have_any_name(spark):
    t = edge_tables(spark)
    odd = {n: t.table(n).withColumn("loyalty.tier", F.lit(1)).withColumn("a`b", F.lit(None).cast("string"))
           for n in t.names()}
    wide = plans.SalesTables(**odd)
    assert rows_of(plans.validate_sales_tables(wide)) == rows_of(plans.validate_sales_tables(t))
    for report in (plans.customers_by_street_and_credit, plans.unassigned_staff, plans.staff_without_payments,
                   plans.products_by_description):
        assert report(wide).count() == report(t).count()
