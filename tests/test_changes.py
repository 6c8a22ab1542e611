"""Changes between two exports, and customer segments."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from diecast.operators import relations
from diecast.plans.changes import apply_changes, export_changes, table_changes
from diecast.plans.segments import customer_segments
from diecast.sources.schemas import KEYS
from diecast.sources.tables import SalesTables, load_tables
from tests.edge_tables import d, edge_tables, m

PAYMENTS = "customerNumber long, checkNumber string, amount int, `a.b` string"


def listed(changes):
    return {tuple(r.key_values): (r.change, r.changed_columns) for r in changes.collect()}


def test_rows_added_removed_and_changed(spark):
    before = spark.createDataFrame(
        [(1, "a", 5, None), (1, "b", 5, "x"), (2, "a", None, "x"), (3, "a", 1, "x"), (3, "a", 1, "x"), (None, "n", 1, None)],
        PAYMENTS)
    now = spark.createDataFrame(
        [(1, "a", 5, None), (1, "b", None, "y"), (2, "A", None, "x"), (3, "a", 1, "x"), (None, "n", 2, None)], PAYMENTS)
    keys = ("customerNumber", "checkNumber")
    want = {("1", "b"): ("changed", ["amount", "a.b"]), ("2", "a"): ("removed", []), ("2", "A"): ("added", []),
            (None, "n"): ("changed", ["amount"])}
    changes = table_changes(before, now, keys)
    assert listed(changes) == want
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert listed(table_changes(now, before, keys)) == {k: (swapped[c], cs) for k, (c, cs) in want.items()}
    assert set(apply_changes(before, changes, keys).distinct().collect()) == set(now.collect())
    assert listed(table_changes(before, before, keys)) == {}


def test_rows_are_sent_once_and_to_more_tasks_as_they_grow(spark, monkeypatch, capsys):
    monkeypatch.setattr(relations, "ROWS_PER_TASK", 10)
    now = spark.range(1000).selectExpr("id", "id % 7 AS value")
    table_changes(now.where("id % 3 = 0"), now, ("id",)).explain()
    text = capsys.readouterr().out
    assert text.count("Exchange") == 1 and ", 202), REPARTITION_BY_NUM" in text
    # Rows are sorted after the shuffle only.
    assert "Sort" not in text[text.index("Exchange"):]


def test_a_column_may_be_new_or_gone(spark):
    before = spark.createDataFrame([(1, "x"), (2, "y")], "id long, old string")
    now = spark.createDataFrame([(1, None), (2, 7)], "id long, new int")
    changes = table_changes(before, now, ("id",))
    assert listed(changes) == {("2",): ("changed", ["new"])}
    assert {tuple(r) for r in apply_changes(before, changes, ("id",)).collect()} == {(1, None), (2, 7)}


def test_written_changes_bring_the_last_export_up_to_date(spark, data_root, scratch):
    now = load_tables(spark, f"{data_root}/sf0.001")
    before = SalesTables(**{name: now.table(name) for name in now.names()} | {
        "customers": now.customers.where("customerNumber % 7 != 0").withColumn(
            "phone", F.when(F.col("customerNumber") % 5 == 0, "none").otherwise(F.col("phone"))),
        "payments": now.payments.where("amount > 5000").union(
            now.payments.limit(1).withColumn("checkNumber", F.lit("gone")))})
    found = export_changes(before, now, f"{scratch}/changes")
    kinds = {(r.table_name, r.change) for r in found.collect()}
    assert kinds == {("customers", "added"), ("customers", "changed"), ("payments", "added"), ("payments", "removed")}
    for name, keys in KEYS.items():
        changes = spark.read.parquet(f"{scratch}/changes/{name}.parquet")
        got = apply_changes(before.table(name), changes, keys)
        assert set(got.collect()) == set(now.table(name).collect()), name


def points(rows):
    logs = [[math.log1p(max(float(x), 0)) for x in (r.days_since_order, r.order_count, r.paid)] for r in rows]
    scaled = []
    for values in zip(*logs):
        mean = sum(values) / len(values)
        spread = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        scaled.append([(v - mean) / spread if max(values) > min(values) else 0.0 for v in values])
    return list(zip(*scaled))


@pytest.mark.parametrize("k", [1, 5])
def test_customers_are_in_the_nearest_segment(spark, data_root, k):
    tables = load_tables(spark, f"{data_root}/sf0.01")
    rows = customer_segments(tables, k).collect()
    at, members = points(rows), defaultdict(list)
    for row, point in zip(rows, at):
        members[row.segment].append(point)
    assert set(members) == set(range(1, k + 1))
    centres = {s: [sum(x) / len(x) for x in zip(*found)] for s, found in members.items()}
    off = sum(min(centres, key=lambda s: math.dist(centres[s], point)) != row.segment for row, point in zip(rows, at))
    assert off <= 0.01 * len(rows)
    paid, last, orders = defaultdict(int), {}, defaultdict(int)
    end = dt.date(2005, 12, 31)
    for r in {(r.customerNumber, r.checkNumber): r for r in tables.payments.collect()}.values():
        if r.paymentDate is None or r.paymentDate <= end:
            paid[r.customerNumber] += r.amount or 0
    for r in tables.customer_orders.where(F.col("orderDate") <= F.lit(end)).collect():
        last[r.customerNumber] = max(last.get(r.customerNumber, r.orderDate), r.orderDate)
        orders[r.customerNumber] += 1
    known = {r.customerNumber for r in tables.customers.collect()}
    assert {r.customerNumber: tuple(r)[1:4] for r in rows} == {
        c: ((end - last[c]).days, orders[c], paid[c]) for c in last if c in known}


def test_as_many_segments_as_customers_differ(spark):
    day = d("2005-12-01")
    orders = ("orderNumber", "customerNumber", "orderDate"), [(i, c, day) for i, c in enumerate((101, 102, 103, 103))]
    pays = ("customerNumber", "checkNumber", "amount"), [(101, "a", m("-5")), (102, "b", None), (103, "c", m("9"))]
    tables = edge_tables(spark, customer_orders=orders, payments=pays)
    found = lambda k: {r.customerNumber: r.segment for r in customer_segments(tables, k).collect()}
    two = found(2)
    assert two[101] == two[102] != two[103]
    assert found(5)[101] == found(5)[102] != found(5)[103]
    assert customer_segments(tables, as_of=d("2001-01-01")).collect() == []
