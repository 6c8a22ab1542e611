"""Every report as a job over a folder of tables: ``job(spark, tables_dir)``.

Each job loads the eight tables from ``tables_dir`` (``<table>.parquet``
entries) and returns the report with its default parameters as a lazy
DataFrame. Jobs that must write (all reports at once, the streams) keep
their output under the session's shared checkpoint folder and return a
DataFrame that reads it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from diecast import plans
from diecast.plans import clauses
from diecast.plans.batch import run_all_reports as _run_all_reports
from diecast.plans.publish import publish_clean_tables as _publish_clean_tables
from diecast.session import job_dir
from diecast.sources.output import replace_table
from diecast.sources.tables import load_tables, table_path
from diecast.streaming import totals


def on_tables(query: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``query`` (a function of the tables) as a job over a folder of tables."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return query(load_tables(spark, tables_dir))

    job.__name__ = query.__name__
    job.__qualname__ = query.__qualname__
    job.__doc__ = query.__doc__
    return job


# The reports and data-quality jobs, one job each.
costliest_products = on_tables(plans.costliest_products)
customers_by_street_and_credit = on_tables(plans.customers_by_street_and_credit)
frequently_ordered_products = on_tables(plans.frequently_ordered_products)
large_payments_in_year = on_tables(plans.large_payments_in_year)
payments_by_office_city = on_tables(plans.payments_by_office_city)
payers_around_date = on_tables(plans.payers_around_date)
products_by_description = on_tables(plans.products_by_description)
unassigned_staff_names = on_tables(plans.unassigned_staff_names)
staff_without_payments = on_tables(plans.staff_without_payments)
office_headcount = on_tables(plans.office_headcount)
orders_by_month = on_tables(plans.orders_by_month)
reps_with_large_payments = on_tables(plans.reps_with_large_payments)
unassigned_staff = on_tables(plans.unassigned_staff)
oldest_order_age = on_tables(plans.oldest_order_age)
payment_summary = on_tables(plans.payment_summary)
reps_with_small_payers = on_tables(plans.reps_with_small_payers)
payment_bands = on_tables(plans.payment_bands)
branch_directory = on_tables(plans.branch_directory)
customer_rep_office = on_tables(plans.customer_rep_office)
staff_with_boss = on_tables(plans.staff_with_boss)
receipts_by_office_city = on_tables(plans.receipts_by_office_city)
product_line_buyers = on_tables(plans.product_line_buyers)
cities_by_rep_load = on_tables(plans.cities_by_rep_load)
line_orders_by_order_count = on_tables(plans.line_orders_by_order_count)
customers_by_city_and_status = on_tables(plans.customers_by_city_and_status)
orders_by_month_in_year = on_tables(plans.orders_by_month_in_year)
office_city_summary = on_tables(plans.office_city_summary)
sales_by_product_line = on_tables(plans.sales_by_product_line)
late_shipments = on_tables(plans.late_shipments)
top_paying_customers = on_tables(plans.top_paying_customers)
validate_sales_tables = on_tables(plans.validate_sales_tables)
orphan_references = on_tables(plans.orphan_references)
customer_balance = on_tables(plans.customer_balance)
receivables_aging = on_tables(plans.receivables_aging)
rep_chain = on_tables(plans.rep_chain)
products_bought_together = on_tables(plans.products_bought_together)
demand_forecast = on_tables(plans.demand_forecast)
inactive_customers = on_tables(plans.inactive_customers)
duplicate_customers = on_tables(plans.duplicate_customers)
team_receipts = on_tables(plans.team_receipts)
price_changes = on_tables(plans.price_changes)
open_orders_by_day = on_tables(plans.open_orders_by_day)
allocate_stock = on_tables(plans.allocate_stock)
customer_segments = on_tables(plans.customer_segments)


def stream_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder where a job that streams ``source`` keeps totals and progress.

    A folder of files is read on from where the last run stopped. A single
    file is only ever replaced whole, so its next version starts afresh.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    version = f"@{status.getModificationTime()}" if status.isFile() else ""
    return job_dir(spark, purpose, source + version)


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all twenty-five reports to the job's folder in the shared
    checkpoint folder, in place of earlier ones; returns the row count of each."""
    out = job_dir(spark, "reports", tables_dir)
    return _run_all_reports(load_tables(spark, tables_dir), out)


def receipts_by_office_city_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payments table through the running totals per customer until
    it is consumed, then add them up by the cities that customers belong to now.
    Run again, it takes up what is new."""
    payments = table_path(tables_dir, "payments")
    root = stream_dir(spark, "customer-receipts-stream", payments)
    output = f"{root}/totals"
    query = totals.start_receipts_by_customer(spark, payments, output, f"{root}/checkpoint")
    query.awaitTermination()
    cities = totals.customer_cities(load_tables(spark, tables_dir))
    return totals.receipts_by_office_city_totals(spark.read.parquet(output), cities)


def orders_by_month_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the orders table through the running month counts until it is
    consumed, then read the counts table. Run again, it takes up what is new."""
    orders = table_path(tables_dir, "customer_orders")
    root = stream_dir(spark, "orders-stream", orders)
    output = f"{root}/totals"
    query = totals.start_orders_by_month(spark, orders, output, f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(output)


def build_sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide table of order lines to the job's folder and read it."""
    out = job_dir(spark, "sales-facts", tables_dir)
    replace_table(plans.sales_facts(load_tables(spark, tables_dir)), out)
    return spark.read.parquet(out)


def publish_clean_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean tables to the job's folder; returns the counts per table."""
    return _publish_clean_tables(load_tables(spark, tables_dir), job_dir(spark, "clean", tables_dir))


# The single-construct queries, one job each.
scan_table = on_tables(clauses.scan_table)
project_alias = on_tables(clauses.project_alias)
project_star = on_tables(clauses.project_star)
filter_equal = on_tables(clauses.filter_equal)
filter_not_equal = on_tables(clauses.filter_not_equal)
filter_compare = on_tables(clauses.filter_compare)
filter_and_or = on_tables(clauses.filter_and_or)
filter_like = on_tables(clauses.filter_like)
filter_in_list = on_tables(clauses.filter_in_list)
filter_between = on_tables(clauses.filter_between)
filter_is_null = on_tables(clauses.filter_is_null)
filter_numeric_code = on_tables(clauses.filter_numeric_code)
filter_scalar_subquery = on_tables(clauses.filter_scalar_subquery)
join_inner = on_tables(clauses.join_inner)
join_chain = on_tables(clauses.join_chain)
join_left = on_tables(clauses.join_left)
join_self = on_tables(clauses.join_self)
join_anti = on_tables(clauses.join_anti)
join_anti_two_hop = on_tables(clauses.join_anti_two_hop)
join_semi_in_subquery = on_tables(clauses.join_semi_in_subquery)
agg_global_min_max = on_tables(clauses.agg_global_min_max)
agg_count = on_tables(clauses.agg_count)
agg_count_distinct = on_tables(clauses.agg_count_distinct)
agg_sum = on_tables(clauses.agg_sum)
group_by_columns = on_tables(clauses.group_by_columns)
group_by_expression = on_tables(clauses.group_by_expression)
group_by_key_dependents = on_tables(clauses.group_by_key_dependents)
having = on_tables(clauses.having)
distinct_rows = on_tables(clauses.distinct_rows)
sort_ascending = on_tables(clauses.sort_ascending)
sort_descending_alias = on_tables(clauses.sort_descending_alias)
sort_hidden_expression = on_tables(clauses.sort_hidden_expression)
fn_concat = on_tables(clauses.fn_concat)
fn_case_when = on_tables(clauses.fn_case_when)
fn_year = on_tables(clauses.fn_year)
fn_month = on_tables(clauses.fn_month)
fn_month_name = on_tables(clauses.fn_month_name)
fn_years_between = on_tables(clauses.fn_years_between)
fn_current_date = on_tables(clauses.fn_current_date)
