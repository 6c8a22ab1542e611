"""Extra columns change no result, even under names that other tables use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from diecast import plans
from diecast.plans.clauses import CLAUSES
from diecast.sources.schemas import SCHEMAS
from diecast.sources.tables import SalesTables
from tests.edge_tables import edge_tables
from tests.helpers import bag, rows_of

OTHERS = {name: getattr(plans, name) for name in (
    "orders_by_month_in_year", "office_city_summary", "sales_by_product_line", "late_shipments",
    "top_paying_customers", "customer_balance", "receivables_aging", "inactive_customers",
    "duplicate_customers", "team_receipts", "price_changes", "open_orders_by_day", "allocate_stock", "customer_segments")}
QUERIES = {**plans.REPORTS, **CLAUSES, **OTHERS}


@pytest.fixture(scope="module")
def both(spark):
    tables = edge_tables(spark)
    names = sorted({field.name for schema in SCHEMAS.values() for field in schema} | {"a.b", "cityKey", "money"})

    def widened(table: str):
        known = set(SCHEMAS[table].names)
        return tables.table(table).select("*", *[F.lit("extra").alias(n) for n in names if n not in known])

    return tables, SalesTables(**{name: widened(name) for name in SalesTables.names()})


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_results_stay_the_same(both, name):
    plain, wide = (QUERIES[name](tables) for tables in both)
    kept = wide.select(*plain.columns)  # full rows carry the extra columns along
    assert bag(rows_of(kept)) == bag(rows_of(plain))


def test_joins_over_several_tables(spark):
    tables = edge_tables(spark)
    chained = {(r.customerNumber, r.checkNumber): (r.employeeNumber, r.city) for r in CLAUSES["join_chain"](tables).collect()}
    payments = {(r.customerNumber, r.checkNumber) for r in tables.payments.collect()}
    reps = {r.customerNumber: r.salesRepEmployeeNumber for r in tables.customers.collect()}
    offices = {r.officeCode: r.city for r in tables.offices.collect()}
    cities = {r.employeeNumber: offices.get(r.officeCode) for r in tables.employees.collect()}
    assert chained == {p: (reps[p[0]], cities[reps[p[0]]]) for p in payments if cities.get(reps.get(p[0]))}

    paid = {r.customerNumber for r in tables.payments.collect() if r.paymentDate}
    idle = {r.employeeNumber for r in CLAUSES["join_anti_two_hop"](tables).collect()}
    assert idle == set(cities) - {reps.get(c) for c in paid}
