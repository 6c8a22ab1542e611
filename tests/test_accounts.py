"""Balances, aging, org chart, facts, forecast, bundles and clean tables,
against the same questions answered in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from diecast import jobs, plans
from diecast.plans.publish import publish_clean_tables
from diecast.sources.tables import load_tables
from tests.edge_tables import edge_tables

AS_OF = dt.date(2005, 12, 31)


@pytest.fixture(scope="module")
def data(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.001")
    return tables, {n: tables.table(n).collect() for n in tables.names()}


def unique_lines(rows):
    return {(r.orderNumber, r.productCode): r for r in rows["orderdetails"]}.values()


def order_values(rows):
    values = defaultdict(Decimal)
    for r in unique_lines(rows):
        values[r.orderNumber] += r.quantityOrdered * r.priceEach
    return values


def test_balances_and_open_amounts(data):
    tables, rows = data
    values = order_values(rows)
    shipped, paid, paid_by = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal)
    for r in rows["customer_orders"]:
        if r.shippedDate:
            shipped[r.customerNumber] += values[r.orderNumber]
    for r in {(r.customerNumber, r.checkNumber): r for r in rows["payments"]}.values():
        paid[r.customerNumber] += r.amount or 0
        if r.paymentDate is None or r.paymentDate <= AS_OF:
            paid_by[r.customerNumber] += r.amount or 0
    want = {r.customerNumber: (shipped[r.customerNumber], paid[r.customerNumber]) for r in rows["customers"]}
    got = plans.customer_balance(tables).collect()
    assert {r.customerNumber: (r.shipped_value, r.paid) for r in got} == want and len(got) == len(want)
    assert all(r.balance == r.shipped_value - r.paid for r in got)

    aging = {}
    for order in sorted((r for r in rows["customer_orders"] if r.shippedDate and r.shippedDate <= AS_OF),
                        key=lambda r: r.shippedDate):
        settled = min(values[order.orderNumber], max(paid_by[order.customerNumber], Decimal(0)))
        paid_by[order.customerNumber] -= settled
        days = (AS_OF - order.shippedDate).days
        bucket = 0 if days <= 30 else 1 if days <= 60 else 2 if days <= 90 else 3
        aging.setdefault(order.customerNumber, [Decimal(0)] * 4)[bucket] += values[order.orderNumber] - settled
    got = {r.customerNumber: list(r)[2:6] for r in plans.receivables_aging(tables, AS_OF).collect()}
    assert got == {c: open_ for c, open_ in aging.items() if sum(open_) > 0}


def test_org_chart_stops_at_loops(spark):
    people = [(i, f"F{i}", f"L{i}", "1", i - 1 if i > 1 else None, None) for i in range(1, 40)]
    people += [(50, "A", "A", "1", 51, None), (51, "B", None, "1", 50, None), (52, "C", "C", "1", 50, None),
               (60, "D", "D", "1", 60, None), (61, "E", "E", "1", 999, None)]
    columns = ("employeeNumber", "firstName", "lastName", "officeCode", "reportsTo", "jobTitle")
    found = {r.employeeNumber: r for r in plans.rep_chain(edge_tables(spark, employees=(columns, people))).collect()}
    assert len(found) == len(people)
    assert found[39].boss_numbers == list(range(38, 0, -1)) and not found[39].has_loop
    assert found[39].boss_names[0] == "F38 L38"
    want = {1: ([], False), 50: ([51], True), 51: ([50], True), 52: ([50, 51], True), 60: ([], True), 61: ([], False)}
    assert {n: (found[n].boss_numbers, found[n].has_loop) for n in want} == want
    assert found[52].boss_names == ["A A", None]


def test_pairs_and_lift(data):
    tables, rows = data
    orders = defaultdict(set)
    for r in rows["orderdetails"]:
        orders[r.orderNumber].add(r.productCode)
    single = Counter(p for held in orders.values() for p in held)
    pairs = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    want = {p: (n, n * len(orders) / (single[p[0]] * single[p[1]])) for p, n in pairs.items() if n > 20}
    got = {(r.code_a, r.code_b): (r.orders_together, r.lift)
           for r in plans.products_bought_together(tables, min_orders=20).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[p][0] == want[p][0] and abs(got[p][1] - want[p][1]) < 1e-9 for p in want)


def test_facts_hold_every_line_once(spark, data, data_root):
    _, rows = data
    facts = jobs.build_sales_facts(spark, f"{data_root}/sf0.001").collect()
    lines, orders = list(unique_lines(rows)), {r.orderNumber: r for r in rows["customer_orders"]}
    customers = {r.customerNumber: r for r in rows["customers"]}
    staff, offices = ({r[0]: r for r in rows[n]} for n in ("employees", "offices"))
    cost = {r.productCode: r.buyPrice for r in rows["products"]}
    assert len(facts) == len(lines)
    for r in facts:
        assert r.line_value == r.quantityOrdered * r.priceEach
        if r.productCode in cost:
            assert r.margin == r.quantityOrdered * (r.priceEach - cost[r.productCode])
        customer = customers.get(orders[r.orderNumber].customerNumber) if r.orderNumber in orders else None
        rep = staff.get(customer.salesRepEmployeeNumber) if customer else None
        assert r.salesRepEmployeeNumber == (customer.salesRepEmployeeNumber if customer else None)
        assert r.office_city == (offices[rep.officeCode].city if rep and rep.officeCode in offices else None)


def test_the_forecast_beats_last_year(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.01")
    dates = {r.orderNumber: r.orderDate.replace(day=1) for r in tables.customer_orders.collect()}
    demand = Counter()
    for r in unique_lines({"orderdetails": tables.orderdetails.collect()}):
        if r.orderNumber in dates:
            demand[r.productCode, dates[r.orderNumber]] += r.quantityOrdered
    forecast = plans.demand_forecast(tables).collect()
    assert len(forecast) == 3 * tables.products.count()
    error = sum(abs(r.forecast_units - demand[r.productCode, r.month]) for r in forecast)
    naive = sum(abs(demand[r.productCode, r.month.replace(year=r.month.year - 1)] - demand[r.productCode, r.month])
                for r in forecast)
    assert error <= naive


def test_clean_tables_are_clean(spark, data_root, scratch):
    odd = load_tables(spark, f"{data_root}/odd")
    some = odd.customers.where("customerNumber % 7 != 0")  # the orders of others lose their parent
    tables = plans.SalesTables(**{n: odd.table(n) for n in odd.names() if n != "customers"}, customers=some)
    first = {r.table_name: r for r in publish_clean_tables(tables, f"{scratch}/clean").collect()}
    assert all(r.rows_read == r.copies_dropped + r.rows_quarantined + r.rows_written for r in first.values())
    assert first["orderdetails"].copies_dropped > 0 and first["orderdetails"].rows_quarantined > 0
    again = publish_clean_tables(load_tables(spark, f"{scratch}/clean"), f"{scratch}/again").collect()
    assert {r.table_name: r.rows_written for r in again} == {n: r.rows_written for n, r in first.items()}
    assert all(r.copies_dropped == r.rows_quarantined == 0 for r in again)
