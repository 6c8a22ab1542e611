"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from diecast.session import work_dir


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as a Parquet table in the session's shared checkpoint folder.

    Computes ``rows`` once and cuts its lineage: what reads the result sees
    the same rows even when executors are lost meanwhile.
    """
    path = work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
