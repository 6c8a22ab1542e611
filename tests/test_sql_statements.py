"""Reports equal their plain-SQL statement, run on DuckDB, on real tables.

Checked on the sf0.01 tables and on the odd tables (NULLs, repeated rows and
repeated keys); row order is compared separately in the edge-case tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from diecast import plans
from diecast.plans.clauses import CLAUSES
from diecast.plans.statements import sql_statement, statement_names
from diecast.sources.tables import load_tables
from tests.helpers import bag, duckdb_rows, duckdb_views, rows_of

BATCH_REPORTS = {
    **plans.REPORTS,
    "orders_by_month_in_year": plans.orders_by_month_in_year,
    "office_city_summary": plans.office_city_summary,
    "sales_by_product_line": plans.sales_by_product_line,
    "late_shipments": plans.late_shipments,
    "top_paying_customers": plans.top_paying_customers,
    "validate_sales_tables": plans.validate_sales_tables,
    "orphan_references": plans.orphan_references,
    **CLAUSES,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return load_tables(spark, folder), duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(BATCH_REPORTS.keys() & set(statement_names())))
def test_report_matches_sql(table_set, name):
    tables, con = table_set
    report = BATCH_REPORTS[name](tables)
    if name == "oldest_order_age":
        report = plans.oldest_order_age(tables, as_of=dt.date.today())
    got = rows_of(report)
    want = duckdb_rows(con, sql_statement(name))
    assert bag(got) == bag(want)
    assert report.columns == [d[0] for d in con.execute(sql_statement(name)).description]
