"""Loading the tables: declared columns are checked, extra columns pass."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from diecast import plans
from diecast.sources.tables import SalesTables, SchemaMismatch, check_schema, load_tables
from tests.edge_tables import edge_tables


def test_load_tables_reads_every_table(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.001")
    assert tables.offices.count() == 16
    assert set(SalesTables.names()) == {
        "offices", "productlines", "employees", "customers",
        "products", "customer_orders", "orderdetails", "payments",
    }


def test_missing_column_names_table_and_column(spark):
    t = edge_tables(spark)
    with pytest.raises(SchemaMismatch) as err:
        check_schema("payments", t.payments.drop("amount"))
    assert err.value.table == "payments" and err.value.column == "amount"
    assert "missing" in str(err.value)


def test_wrong_type_names_table_and_column(spark):
    t = edge_tables(spark)
    with pytest.raises(SchemaMismatch) as err:
        SalesTables(**{**{n: t.table(n) for n in t.names()},
                       "customer_orders": t.customer_orders.withColumn("orderDate", F.col("orderDate").cast("timestamp"))})
    assert (err.value.table, err.value.column) == ("customer_orders", "orderDate")
    assert "timestamp" in str(err.value)


def test_extra_columns_pass_through_star_reports(spark):
    t = edge_tables(spark)
    wider = t.customers.withColumn("loyaltyTier", F.lit("gold"))
    t2 = SalesTables(**{**{n: t.table(n) for n in t.names()}, "customers": wider})
    out = plans.customers_by_street_and_credit(t2)
    assert out.columns[-1] == "loyaltyTier"
    assert out.columns[:-1] == t.customers.columns


def test_catalog_tables_are_read_by_name(spark):
    from diecast.sources.tables import load_catalog_tables

    t = edge_tables(spark)
    for name in t.names():
        t.table(name).createOrReplaceGlobalTempView(name)
    from_catalog = load_catalog_tables(spark, "global_temp")
    assert plans.payment_summary(from_catalog).collect() == plans.payment_summary(t).collect()
    assert from_catalog.offices.count() == 7


def test_missing_table_is_named(spark, scratch):
    tables = load_tables(spark, scratch)
    with pytest.raises(FileNotFoundError) as err:
        tables.payments
    assert "payments" in str(err.value)
