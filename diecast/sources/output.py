"""Replacing output as a whole."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def replace_table(rows: DataFrame, target: str, remove_old: bool = False) -> None:
    """Write ``rows`` to the folder ``target``; see :func:`replace_folder`."""
    replace_folder(rows.sparkSession, target, rows.write.parquet, remove_old)


def replace_folder(spark: SparkSession, target: str, write: Callable[[str], None],
                   remove_old: bool = False) -> None:
    """Let ``write`` fill a new folder, and put it in the place of ``target``.

    The new folder lies beside ``target`` and takes its name only when
    complete. If writing fails, ``target`` stays as it was. The folder that
    was there before is moved to ``_<name>-before-<id>`` beside it and left
    for its owner to remove; ``remove_old`` removes it, for callers that
    wrote it themselves.
    """
    folder, _, name = target.rstrip("/").rpartition("/")
    version = uuid.uuid4().hex
    path = spark._jvm.org.apache.hadoop.fs.Path
    new, old, final = (path(f"{folder or '.'}/{x}") for x in (
        f"_{name}-new-{version}", f"_{name}-before-{version}", name))
    files = final.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        write(new.toString())
    except Exception:
        files.delete(new, True)
        raise
    replaced = files.exists(final)
    if replaced and not files.rename(final, old) or not files.rename(new, final):
        raise OSError(f"cannot replace {target}; the new rows are in {new.toString()}")
    if replaced and remove_old:
        files.delete(old, True)
