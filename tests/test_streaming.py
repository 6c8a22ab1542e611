"""The streaming totals equal the batch reports, across a stop and restart."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import time

import pytest

from diecast import jobs, plans
from diecast.sources.tables import SchemaMismatch, load_tables, table_path
from diecast.streaming import start_orders_by_month, start_receipts_by_office_city
from tests.helpers import bag, rows_of


def _land_in_parts(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate arrivals: one sub-write per part."""
    from pyspark.sql import functions as F

    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{folder}/arrival-{i}"
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_into(spark, src_dirs, dest):
    """Make files visible in ``dest`` one arrival at a time (copy by rewrite)."""
    for s in src_dirs:
        spark.read.parquet(s).coalesce(1).write.mode("append").parquet(dest)


def test_receipts_stream_resumes_without_double_counting(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    tables = load_tables(spark, folder)
    staged = _land_in_parts(tables.payments, f"{scratch}/staged", 4)
    incoming, out, ckpt = f"{scratch}/incoming", f"{scratch}/out", f"{scratch}/ckpt"

    _move_into(spark, staged[:2], incoming)
    q = start_receipts_by_office_city(spark, incoming, tables, out, ckpt, files_per_trigger=1)
    q.awaitTermination()
    first = rows_of(spark.read.parquet(out))
    assert first  # the first two arrivals are counted

    _move_into(spark, staged[2:], incoming)
    q = start_receipts_by_office_city(spark, incoming, tables, out, ckpt, files_per_trigger=1)
    q.awaitTermination()
    assert bag(rows_of(spark.read.parquet(out))) == bag(rows_of(plans.receipts_by_office_city(tables)))


def test_orders_stream_counts_late_rows_in_their_month(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    orders = spark.read.parquet(table_path(folder, "customer_orders"))
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    q = start_orders_by_month(spark, table_path(folder, "customer_orders"), out, ckpt)
    q.awaitTermination()
    tables = load_tables(spark, folder)
    assert bag(rows_of(spark.read.parquet(out))) == bag(rows_of(plans.orders_by_month(tables)))
    assert sum(r[1] for r in rows_of(spark.read.parquet(out))) == orders.count()


def test_orders_arriving_late_count_in_their_month(spark, data_root, scratch):
    from pyspark.sql import functions as F

    tables = load_tables(spark, f"{data_root}/sf0.01")
    orders = tables.customer_orders
    incoming, out, ckpt = f"{scratch}/incoming", f"{scratch}/out", f"{scratch}/ckpt"
    # Newest orders land first; the oldest year arrives last, as a late batch.
    for part in [F.year("orderDate") == 2005, F.year("orderDate") == 2004, F.year("orderDate") <= 2003]:
        orders.where(part).coalesce(1).write.mode("append").parquet(incoming)
    q = start_orders_by_month(spark, incoming, out, ckpt, files_per_trigger=1)
    q.awaitTermination()
    assert bag(rows_of(spark.read.parquet(out))) == bag(rows_of(plans.orders_by_month(tables)))


def test_a_file_dated_long_ago_still_counts(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    tables = load_tables(spark, folder)
    for name, source, start, report in (
        ("orders", tables.customer_orders, lambda *a: start_orders_by_month(spark, *a), plans.orders_by_month),
        ("payments", tables.payments, lambda incoming, *a: start_receipts_by_office_city(
            spark, incoming, tables, *a), plans.receipts_by_office_city),
    ):
        incoming, paths = f"{scratch}/{name}", (f"{scratch}/{name}-out", f"{scratch}/{name}-progress")
        halves = source.randomSplit([0.5, 0.5], seed=1)
        halves[0].coalesce(1).write.parquet(incoming)
        start(incoming, *paths).awaitTermination()
        before = set(os.listdir(incoming))
        halves[1].coalesce(1).write.mode("append").parquet(incoming)
        old = time.time() - 10 * 86_400
        for file in set(os.listdir(incoming)) - before:
            os.utime(f"{incoming}/{file}", (old, old))
        start(incoming, *paths).awaitTermination()
        assert bag(rows_of(spark.read.parquet(paths[0]))) == bag(rows_of(report(tables)))


def test_a_missing_column_is_named(spark, data_root, scratch):
    orders = load_tables(spark, f"{data_root}/sf0.001").customer_orders.drop("orderDate")
    orders.write.parquet(f"{scratch}/incoming")
    with pytest.raises(SchemaMismatch, match="orderDate"):
        start_orders_by_month(spark, f"{scratch}/incoming", f"{scratch}/out", f"{scratch}/progress")


def test_the_registered_jobs_run_again(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (jobs.receipts_by_office_city_stream, jobs.orders_by_month_stream):
        first = bag(rows_of(job(spark, folder)))
        assert first and bag(rows_of(job(spark, folder))) == first


def test_moved_reps_count_where_they_are_now(spark, data_root, scratch):
    from pyspark.sql import functions as F

    source, folder = f"{data_root}/sf0.001", f"{scratch}/tables"
    for name in plans.SalesTables.names():
        spark.read.parquet(table_path(source, name)).coalesce(1).write.parquet(table_path(folder, name))
    out, progress = f"{scratch}/out", f"{scratch}/progress"

    def run() -> list:
        tables = load_tables(spark, folder)
        start_receipts_by_office_city(spark, table_path(folder, "payments"), tables, out, progress).awaitTermination()
        want = bag(rows_of(plans.receipts_by_office_city(tables)))
        assert bag(rows_of(jobs.receipts_by_office_city_stream(spark, folder))) == want
        assert bag(rows_of(spark.read.parquet(out))) == want
        return want

    before = run()
    employees = spark.read.parquet(table_path(source, "employees"))
    moved = employees.withColumn("officeCode", F.lit(employees.agg(F.min("officeCode")).first()[0]))
    moved.write.mode("overwrite").parquet(table_path(folder, "employees"))
    assert run() != before


RUN_JOB = """
import sys
from pyspark.sql import SparkSession
from diecast import jobs

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": sys.argv[1]}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
print(sum(row.num_of_orders for row in jobs.orders_by_month_stream(spark, sys.argv[2]).collect()))
"""


def test_a_job_goes_on_in_a_new_session_and_replays_a_lost_batch(spark, data_root, scratch):
    orders = load_tables(spark, f"{data_root}/sf0.001").customer_orders
    environment = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}

    def run() -> int:
        done = subprocess.run([sys.executable, "-c", RUN_JOB, f"{scratch}/shared", f"{scratch}/tables"],
                              check=True, env=environment, capture_output=True, text=True, timeout=600)
        return int(done.stdout.split()[-1])

    for arrivals in (1, 2):
        orders.coalesce(1).write.mode("append").parquet(f"{scratch}/tables/customer_orders.parquet")
        assert run() == arrivals * orders.count()
    progress, = glob.glob(f"{scratch}/shared/orders-stream-*/checkpoint")
    assert {"0", "1"} <= set(os.listdir(f"{progress}/commits"))
    for file in ("1", ".1.crc"):  # as if the job had died before noting that batch
        os.remove(f"{progress}/commits/{file}")
    assert run() == 2 * orders.count()
