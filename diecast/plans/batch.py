"""Run every standing report over one load of the tables and keep the output.

Each report is written once, to a new folder beside its own, which takes its
place only when complete. A report that fails, while computing or while
writing, leaves no partial folder and keeps its previous output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from diecast.plans import REPORTS, Report
from diecast.sources.output import replace_table
from diecast.sources.tables import SalesTables

RESULT_SCHEMA = StructType(
    [StructField("report", StringType(), False), StructField("row_count", LongType(), False)]
)


class ReportsFailed(RuntimeError):
    """Some reports failed; the others were written."""

    def __init__(self, failures: Mapping[str, BaseException], written: DataFrame):
        names = ", ".join(sorted(failures))
        super().__init__(f"reports failed: {names}")
        self.failures = dict(failures)
        self.written = written


def write_report(spark: SparkSession, df: DataFrame, target: str) -> int:
    """Replace ``target`` with the rows of ``df``.

    Returns the number of rows written, read back from the Parquet footers.
    """
    replace_table(df, target)
    return spark.read.parquet(target).count()


def run_all_reports(
    tables: SalesTables,
    output_root: str,
    as_of: dt.date | None = None,
    reports: Mapping[str, Report] | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Write each report's rows to ``<output_root>/<report>`` as Parquet.

    Reports run with their default parameters; ``as_of`` is passed to
    ``oldest_order_age``. Up to ``concurrency`` reports run at once as
    separate Spark jobs, so small reports do not leave the cluster idle.
    Returns one row per report with the number of rows it wrote; raises
    ``ReportsFailed`` after all others are written if any report failed.

    Columns: report, row_count.
    """
    spark = tables.customers.sparkSession
    chosen = dict(REPORTS if reports is None else reports)
    root = output_root.rstrip("/")

    def one(name: str) -> tuple[str, int]:
        report = chosen[name]
        kwargs = {"as_of": as_of} if name == "oldest_order_age" else {}
        return name, write_report(spark, report(tables, **kwargs), f"{root}/{name}")

    counts: dict[str, int] = {}
    failures: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = {name: pool.submit(one, name) for name in chosen}
        for name, future in futures.items():
            try:
                counts[name] = future.result()[1]
            except Exception as exc:  # recorded and re-raised below
                failures[name] = exc
    written = spark.createDataFrame(
        [(name, counts[name]) for name in chosen if name in counts], RESULT_SCHEMA
    )
    if failures:
        raise ReportsFailed(failures, written)
    return written
