"""Sales calls, duplicates, team totals, prices, open orders and stock,
against the same questions answered in plain Python."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median

import pytest

from diecast import plans
from diecast.sources.tables import load_tables
from tests.edge_tables import d, edge_tables, m

AS_OF = dt.date(2005, 12, 31)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def data(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.001")
    rows = {n: tables.table(n).collect() for n in tables.names()}
    rows["orderdetails"] = list({(r.orderNumber, r.productCode): r for r in rows["orderdetails"]}.values())
    return tables, rows


def test_inactive_customers(data):
    tables, rows = data
    days = defaultdict(set)
    for r in rows["customer_orders"]:
        if r.orderDate <= AS_OF:
            days[r.customerNumber].add(r.orderDate)
    want = {}
    for r in rows["customers"]:
        when = sorted(days[r.customerNumber])
        if len(when) > 2:
            usual, since = median((b - a).days for a, b in zip(when, when[1:])), (AS_OF - when[-1]).days
            if since > 3 * usual:
                want[r.customerNumber] = (r.customerName, r.phone, r.salesRepEmployeeNumber, when[-1], since, usual)
    assert want and {r[0]: tuple(r)[1:] for r in plans.inactive_customers(tables).collect()} == want


def test_a_usual_gap_takes_three_order_days(spark):
    orders = ("orderNumber", "customerNumber", "orderDate"), [
        (1, 101, d("2005-01-01")), (2, 101, d("2005-01-01")), (3, 101, d("2005-01-11")),  # two days only
        (4, 102, d("2005-01-01")), (5, 102, d("2005-01-11")), (6, 102, d("2005-01-31")), (7, 102, d("2005-12-01")),
        (8, 103, d("2005-01-01")), (9, 103, d("2005-01-11")), (10, 103, d("2005-01-21"))]
    tables = edge_tables(spark, customer_orders=orders)
    found = lambda day: {r.customerNumber: (r.days_since_order, r.usual_gap_days)
                         for r in plans.inactive_customers(tables, dt.date.fromisoformat(day)).collect()}
    assert found("2005-02-20") == {}  # 30 days are exactly three gaps of 103
    assert found("2005-02-21") == {103: (31, 10.0)}
    assert found("2005-03-18") == {103: (56, 10.0), 102: (46, 15.0)}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text.lower())
                   if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def test_duplicate_customers(spark):
    # Companies made up for the test.
    names = ["Café Lune", "CAFE LUNE", "Cafe Lüne, Ltd", "Cafe Lune Ltd.", "Cafe Lume", "Cafe Lumen", "Ørsted", "Orsted",
             "--", "!", "A", "B", "AB", "", "Cafe Lune", "Lune Cafe", "É 7", "e7", "日本", "日 本社", "x" * 300, "x" * 301]
    countries = ["France", "france", None, "FRANCE ", "Spain"]
    customers = [(i, name, countries[i % 5 if i % 3 else 0]) for i, name in enumerate(names + names[:6])]
    tables = edge_tables(spark, customers=(("customerNumber", "customerName", "country"), customers))
    for most in (0, 1, 2):
        want = set()
        for (i, a, x), (j, b, y) in combinations(customers, 2):
            apart = edits(plain(a), plain(b)) if plain(a) and plain(b) and abs(len(a) - len(b)) < 20 else 99
            if apart <= most and (x is None or y is None or plain(x) == plain(y)):
                want.add((i, a, j, b, apart))
        if most == 2:
            tables = edge_tables(spark, customers=(("customerNumber", "customerName", "country"),
                                                   [c for c in customers if len(c[1]) < 300]))
            want = {w for w in want if len(w[1]) < 300}
        got = [tuple(r) for r in plans.duplicate_customers(tables, most).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_team_receipts(data, spark):
    tables, rows = data
    reps = {r.customerNumber: r.salesRepEmployeeNumber for r in rows["customers"]}
    boss = {r.employeeNumber: r.reportsTo for r in rows["employees"]}
    own = defaultdict(Decimal)
    for r in {(r.customerNumber, r.checkNumber): r for r in rows["payments"]}.values():
        own[reps.get(r.customerNumber)] += r.amount or 0
    team = defaultdict(set)
    for person in boss:
        above = boss[person]
        while above in boss and person not in team[above]:
            team[above].add(person)
            above = boss[above]
    got = {r.employeeNumber: tuple(r)[3:] for r in plans.team_receipts(tables).collect()}
    assert got == {p: (own[p], len(team[p]), own[p] + sum(own[t] for t in team[p])) for p in boss}

    # 1 and 2 report to each other, 3 to 2.
    staff = [(1, 2), (2, 1), (3, 2), (4, None)]
    loop = edge_tables(
        spark, employees=(("employeeNumber", "reportsTo", "officeCode"), [(n, b, "1") for n, b in staff]),
        customers=(("customerNumber", "salesRepEmployeeNumber"), [(1, 1), (2, 2), (3, 3), (4, 9)]),
        payments=(("customerNumber", "checkNumber", "amount"),
                  [(1, "a", m("1.00")), (1, "a", m("1.00")), (2, "a", m("10.00")), (3, "a", m("100.00")), (4, "a", m("5.00"))]))
    assert {r[0]: (int(r[3]), r[4], int(r[5])) for r in plans.team_receipts(loop).collect()} == {
        1: (1, 2, 111), 2: (10, 2, 111), 3: (100, 0, 100), 4: (0, 0, 0)}


def test_price_changes(data):
    tables, rows = data
    orders = {r.orderNumber: r for r in rows["customer_orders"]}
    bought = defaultdict(list)
    for r in rows["orderdetails"]:
        if order := orders.get(r.orderNumber):
            bought[order.customerNumber, r.productCode].append((order.orderDate, r.orderNumber, r.priceEach))
    want = {(b[1], code, customer, b[0], b[2], a[0], a[2], b[2] - a[2])
            for (customer, code), lines in bought.items()
            for a, b in zip(sorted(lines), sorted(lines)[1:]) if a[2] != b[2]}
    got = [tuple(r) for r in plans.price_changes(tables).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_open_orders_by_day(data):
    tables, rows = data
    units = defaultdict(int)
    for r in rows["orderdetails"]:
        units[r.orderNumber] += r.quantityOrdered
    want = defaultdict(lambda: [0, 0, 0])
    last = max(r.orderDate for r in rows["customer_orders"])
    for r in rows["customer_orders"]:
        day = r.orderDate
        waits = r.shippedDate or r.status in ("In Process", "On Hold")
        while waits and day <= last and (r.shippedDate is None or day < r.shippedDate):
            for i, value in enumerate((1, r.requiredDate < day, units[r.orderNumber])):
                want[day][i] += value
            day += DAY
    got = {r.day: list(r)[1:] for r in plans.open_orders_by_day(tables).collect()}
    first = min(r.orderDate for r in rows["customer_orders"])
    assert len(got) == (last - first).days + 1
    assert got == {first + i * DAY: want[first + i * DAY] for i in range(len(got))}


def test_allocate_stock(data):
    tables, rows = data
    stock = {r.productCode: max(r.quantityInStock or 0, 0) for r in rows["products"]}
    waiting = {r.orderNumber: r for r in rows["customer_orders"] if r.status == "In Process" and not r.shippedDate}
    lines = [r for r in rows["orderdetails"] if r.orderNumber in waiting]
    want, complete = {}, defaultdict(lambda: True)
    for r in sorted(lines, key=lambda r: (waiting[r.orderNumber].orderDate, r.orderNumber)):
        asked = max(r.quantityOrdered, 0)
        given = min(asked, stock.get(r.productCode, 0))
        stock[r.productCode] = stock.get(r.productCode, 0) - given
        want[r.orderNumber, r.productCode] = (waiting[r.orderNumber].orderDate, given, asked - given)
        complete[r.orderNumber] &= given == asked
    got = {(r.orderNumber, r.productCode): tuple(r)[2:] for r in plans.allocate_stock(tables).collect()}
    assert want and got == {k: (*v, complete[k[0]]) for k, v in want.items()}


def test_empty_tables_give_no_rows(spark):
    tables = edge_tables(spark, **{name: ((), []) for name in plans.SalesTables.names()})
    for report in (plans.inactive_customers, plans.duplicate_customers, plans.team_receipts, plans.price_changes,
                   plans.open_orders_by_day, plans.allocate_stock):
        assert report(tables).collect() == []
