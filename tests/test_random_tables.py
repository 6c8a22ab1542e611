"""Reports equal their SQL statement on seeded random databases."""

from __future__ import annotations

import datetime as dt

import pytest

from diecast import plans
from diecast.plans.statements import sql_statement, statement_names
from diecast.sources.tables import load_tables
from tests.helpers import bag, duckdb_rows, duckdb_views, rows_of
from tests.random_tables import write_random_tables

REPORTS = {
    **plans.REPORTS,
    "orders_by_month_in_year": plans.orders_by_month_in_year,
    "office_city_summary": plans.office_city_summary,
    "sales_by_product_line": plans.sales_by_product_line,
    "late_shipments": plans.late_shipments,
    "top_paying_customers": plans.top_paying_customers,
    "validate_sales_tables": plans.validate_sales_tables,
    "orphan_references": plans.orphan_references,
}


@pytest.fixture(scope="module", params=[1, 2, 3])
def random_db(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"random-{request.param}"))
    write_random_tables(spark, request.param, folder)
    return load_tables(spark, folder), duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(REPORTS.keys() & set(statement_names())))
def test_report_matches_sql(random_db, name):
    tables, con = random_db
    if name == "oldest_order_age":
        report = plans.oldest_order_age(tables, as_of=dt.date.today())
    else:
        report = REPORTS[name](tables)
    assert bag(rows_of(report)) == bag(duckdb_rows(con, sql_statement(name)))


def test_random_databases_are_not_trivial(random_db):
    tables, _ = random_db
    for name in ["receipts_by_office_city", "payment_bands", "product_line_buyers",
                 "customers_by_street_and_credit", "staff_with_boss"]:
        assert rows_of(REPORTS[name](tables)), name


@pytest.fixture(scope="module")
def one_random_db(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("random-clauses"))
    write_random_tables(spark, 7, folder)
    return load_tables(spark, folder), duckdb_views(folder)
