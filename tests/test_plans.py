"""Physical plans stay on the JVM, avoid pair explosions and prune the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from diecast import plans
from diecast.operators import relations
from diecast.plans.clauses import CLAUSES
from diecast.sources.tables import load_tables

ALL = {
    **plans.REPORTS,
    "orders_by_month_in_year": plans.orders_by_month_in_year,
    "office_city_summary": plans.office_city_summary,
    "sales_by_product_line": plans.sales_by_product_line,
    "late_shipments": plans.late_shipments,
    "top_paying_customers": plans.top_paying_customers,
    "validate_sales_tables": plans.validate_sales_tables,
    "orphan_references": plans.orphan_references,
    "customer_balance": plans.customer_balance,
    "receivables_aging": plans.receivables_aging,
    "products_bought_together": plans.products_bought_together,
    "demand_forecast": plans.demand_forecast,
    "sales_facts": plans.sales_facts,
    **CLAUSES,
}

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.01")


def physical(df) -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", sorted(ALL))
def test_no_python_and_no_pair_explosion(tables, name):
    text = physical(ALL[name](tables))
    for word in BANNED:
        assert word not in text, f"{name} plan has {word}"


def test_year_filter_reaches_the_scan(tables):
    text = physical(plans.large_payments_in_year(tables))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "paymentDate" in pushed and "amount" in pushed


def test_scans_read_only_needed_columns(tables):
    text = physical(plans.payment_summary(tables))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "paymentDate" not in schema and "customerNumber" not in schema


def test_receipts_aggregate_payments_before_joining(tables):
    text = physical(plans.receipts_by_office_city(tables))
    # The first aggregate over payments is keyed by customer, below any join.
    assert re.search(r"HashAggregate[^\n]*\nInput[^\n]*\nKeys \[1\]: \[customerNumber", text)


def test_shortened_names_are_merged_not_broadcast(tables):
    text = physical(plans.duplicate_customers(tables))
    assert re.search(r"SortMergeJoin[^\n]*\nLeft keys \[1\]: \[form#", text)


@pytest.mark.parametrize("report", [
    plans.sales_by_product_line,
    plans.products_bought_together,
    plans.demand_forecast,
    plans.frequently_ordered_products,
], ids=lambda report: report.__name__)
def test_a_task_gets_no_more_order_lines_as_they_grow(tables, monkeypatch, report):
    monkeypatch.setattr(relations, "ROWS_PER_TASK", 1000)
    text = physical(report(tables))
    tasks = 1 + tables.orderdetails.count() // 1000
    assert tasks > 50
    assert re.search(rf"hashpartitioning\(orderNumber#\d+L, {tasks}\), REPARTITION_BY_NUM", text)
    # Nothing is gathered before the lines are dealt out.
    first = re.search(r"Scan parquet \n.*?orderdetails\.parquet.*?\) Exchange", text, re.S).group()
    assert "Aggregate" not in first and "Sort" not in first


def test_lines_of_other_products_leave_before_they_meet_orders(tables):
    text = physical(plans.product_line_buyers(tables))
    products, orders = text.index("keys [1]: [productCode#"), text.index("keys [1]: [orderNumber#")
    assert products < orders


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_settings(spark):
    """Join settings that make the small test tables behave like large ones:
    no broadcasts, and skew detection at kilobyte scale."""
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["payment_bands", "large_payments_in_year", "payments_by_office_city"])
def test_hot_customer_payments_are_split_across_tasks(spark, data_root, scratch, skew_settings, name):
    from pyspark.sql import functions as F

    from diecast.functions.text import text_equals
    from diecast.operators.relations import customer_offices, office_cities
    from diecast.sources.tables import SalesTables

    base = load_tables(spark, f"{data_root}/sf0.01")
    hot = (
        customer_offices(base, office_cities(base.offices).where(text_equals("state", "NY")))
        .where(F.col("city") == "NYC")
        .select("customerNumber")
        .first()[0]
    )
    # Made-up payments: one customer gets two thirds of all rows, dated and
    # large enough to pass every report's filters.
    extra = spark.range(2 * base.payments.count()).select(
        F.lit(hot).cast("bigint").alias("customerNumber"),
        F.concat(F.lit("HOT"), F.col("id").cast("string")).alias("checkNumber"),
        F.lit("2005-03-03").cast("date").alias("paymentDate"),
        (F.col("id") % 1000 + 200000).cast("decimal(10,2)").alias("amount"),
    )
    path = f"{scratch}/payments.parquet"
    base.payments.unionByName(extra).repartition(8).write.parquet(path)
    tables = SalesTables(**{**{n: base.table(n) for n in base.names()}, "payments": spark.read.parquet(path)})

    df = plans.REPORTS[name](tables, **({"city": "NYC"} if name == "payments_by_office_city" else {}))
    df.collect()
    final = physical(df)
    assert "isFinalPlan=true" in final
    assert "skew=true" in final, final
