"""Running all reports: one folder per report, replaced whole, none on failure."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from diecast import plans
from diecast.plans.batch import ReportsFailed, run_all_reports
from tests.edge_tables import edge_tables


def test_writes_every_report_and_counts_rows(spark, scratch):
    t = edge_tables(spark)
    out = f"{scratch}/reports"
    counts = dict(run_all_reports(t, out, as_of=dt.date(2025, 2, 28)).collect())
    assert set(counts) == set(plans.REPORTS)
    assert counts["receipts_by_office_city"] == 5
    assert counts["payment_bands"] == 6
    for name, n in counts.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert written.count() == n
        assert written.columns == plans.REPORTS[name](t, **({"as_of": dt.date(2025, 2, 28)} if name == "oldest_order_age" else {})).columns


def test_second_run_replaces_output_whole(spark, scratch):
    out = f"{scratch}/reports"
    t = edge_tables(spark)
    chosen = {"payment_summary": plans.payment_summary, "payment_bands": plans.payment_bands}
    run_all_reports(t, out, reports=chosen)
    fewer = t.payments.where(F.col("checkNumber") != "B1")
    t2 = plans.SalesTables(**{**{n: t.table(n) for n in t.names()}, "payments": fewer})
    counts = dict(run_all_reports(t2, out, reports=chosen).collect())
    assert counts["payment_bands"] == 5
    assert spark.read.parquet(f"{out}/payment_bands").count() == 5


def test_failed_report_leaves_no_folder(spark, scratch):
    out = f"{scratch}/reports"
    t = edge_tables(spark)

    def broken(tables):
        # Fails only when run: dividing by zero raises under ANSI mode.
        return tables.payments.select((F.col("amount") / F.lit(0)).cast("int").alias("x")).where(
            F.assert_true(F.lit(False)).isNull()
        )

    with pytest.raises(ReportsFailed) as err:
        run_all_reports(t, out, reports={"payment_summary": plans.payment_summary, "broken": broken})
    assert set(err.value.failures) == {"broken"}
    assert not os.path.exists(f"{out}/broken")
    assert dict(err.value.written.collect()) == {"payment_summary": 1}


def test_a_failed_write_keeps_the_earlier_output(spark, scratch):
    out = f"{scratch}/reports"
    t = edge_tables(spark)
    run_all_reports(t, out, reports={"payment_bands": plans.payment_bands})

    def unwritable(tables):
        # Parquet cannot store an interval, which shows only when writing.
        return plans.payment_bands(tables).withColumn("wait", F.expr("make_interval(1)"))

    for name in ("payment_bands", "new_report"):
        with pytest.raises(ReportsFailed):
            run_all_reports(t, out, reports={name: unwritable})
    assert spark.read.parquet(f"{out}/payment_bands").count() == 6
    assert not os.path.exists(f"{out}/new_report")
    assert not [name for name in os.listdir(out) if "-new-" in name]


def test_the_job_replaces_its_own_output(spark, data_root):
    from diecast import jobs

    first = dict(jobs.run_all_reports(spark, f"{data_root}/sf0.001").collect())
    assert dict(jobs.run_all_reports(spark, f"{data_root}/sf0.001").collect()) == first
