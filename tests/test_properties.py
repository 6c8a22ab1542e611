"""Properties that hold on any data: totals add up, repeats change nothing,
empty tables give empty reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from diecast import plans
from diecast.sources.tables import SalesTables, load_tables
from tests.edge_tables import edge_tables
from tests.helpers import bag, rows_of


@pytest.fixture(scope="module")
def sf001(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.01")


def test_monthly_counts_add_up_to_all_orders(sf001):
    total = sum(r.num_of_orders for r in plans.orders_by_month(sf001).collect())
    assert total == sf001.customer_orders.count()


def test_yearly_monthly_counts_add_up_to_the_year(sf001):
    total = sum(r.num_of_orders for r in plans.orders_by_month_in_year(sf001, yr=2004).collect())
    assert total == sf001.customer_orders.where(F.year("orderDate") == 2004).count()


def test_city_receipts_add_up_to_payments_reaching_an_office(sf001):
    t = sf001
    reached = (
        t.payments.join(t.customers, "customerNumber")
        .join(t.employees, F.col("salesRepEmployeeNumber") == F.col("employeeNumber"))
        .join(t.offices.select("officeCode"), "officeCode")
        .agg(F.sum("amount"))
        .first()[0]
    )
    assert sum(r.total_money for r in plans.receipts_by_office_city(t).collect()) == reached


def test_summary_agrees_with_receipts_and_headcount(sf001):
    summary = {r.office: r for r in plans.office_city_summary(sf001).collect()}
    for r in plans.receipts_by_office_city(sf001).collect():
        assert summary[r.office].total_money == r.total_money
    assert sum(r.num_employees for r in summary.values()) == sum(
        r.num_of_employees for r in plans.office_headcount(sf001).collect()
    )


@pytest.mark.parametrize("country", ["Japan", "USA", "France"])
def test_unassigned_reports_agree_in_size(sf001, country):
    assert plans.unassigned_staff_names(sf001, country=country).count() == plans.unassigned_staff(
        sf001, country=country
    ).count()


def _with_repeated_lines(t: SalesTables) -> SalesTables:
    frames = {n: t.table(n) for n in t.names()}
    frames["orderdetails"] = t.orderdetails.unionByName(t.orderdetails)
    return SalesTables(**frames)


@pytest.mark.parametrize("name", ["frequently_ordered_products", "product_line_buyers",
                                  "line_orders_by_order_count", "customers_by_city_and_status"])
def test_repeated_order_lines_change_nothing(spark, name):
    t = edge_tables(spark)
    report = plans.REPORTS[name]
    kwargs = {"min_orders": 1} if name == "frequently_ordered_products" else {}
    assert bag(rows_of(report(_with_repeated_lines(t), **kwargs))) == bag(rows_of(report(t, **kwargs)))


def test_empty_tables_give_empty_reports(spark):
    t = edge_tables(spark)
    empty = SalesTables(**{n: t.table(n).limit(0) for n in t.names()})
    for name, report in plans.REPORTS.items():
        kwargs = {"as_of": dt.date(2025, 1, 1)} if name == "oldest_order_age" else {}
        rows = rows_of(report(empty, **kwargs))
        if name == "payment_summary":
            assert rows == [(0, None, None)]
        else:
            assert rows == [], name
    assert rows_of(plans.office_city_summary(empty)) == []
    assert [r[1:] for r in rows_of(plans.validate_sales_tables(empty))] == [(0, 0, 0, 0)] * 8
    assert [r[2:] for r in rows_of(plans.orphan_references(empty))] == [(0, 0)] * 8
