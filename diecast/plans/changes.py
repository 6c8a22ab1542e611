"""What changed between two exports of the sales tables, for incremental loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diecast.operators.relations import column, tasks_for
from diecast.sources.output import replace_folder
from diecast.sources.schemas import KEYS
from diecast.sources.tables import SalesTables


def table_changes(before: DataFrame, now: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per key that only one export has, or whose other columns differ.

    Columns: ``key_values`` (the key as text), ``change`` (added, removed or
    changed), ``changed_columns`` and ``row``: the row as it is now, or of a
    removed one the key alone. Nulls are equal, in keys too. Rows with equal
    keys are copies; should they differ, the least one counts. Columns are
    those of ``now``: one that is new was null before, one that is gone is
    left out.

    Both exports meet in one shuffle by key. Each row is sent once, its key
    apart from its other values, to as many tasks as let each of them sort its
    share in memory.
    """
    types = {field.name: field.dataType for field in now.schema}
    values = [name for name in types if name not in keys]

    def rows(export: DataFrame, is_new: bool) -> DataFrame:
        known = (column(name) if name in export.columns else F.lit(None).cast(types[name]) for name in values)
        return export.select(
            F.struct(*map(column, keys)).alias("key"), F.lit(is_new).alias("is_new"),
            F.struct(*(value.alias(name) for value, name in zip(known, values))).alias("values"))

    new, old = F.col("new"), F.col("old")
    versions = (
        rows(now, True).union(rows(before, False))
        .repartition(2 * tasks_for(now), "key")
        .groupBy("key").agg(F.min(F.when(F.col("is_new"), F.col("values"))).alias("new"),
                            F.min(F.when(~F.col("is_new"), F.col("values"))).alias("old"))
    )
    differing = F.array_compact(F.array(*(
        F.when(~new.getField(name).eqNullSafe(old.getField(name)), F.lit(name)) for name in values)))
    row = F.struct(*((F.col("key") if name in keys else new).getField(name).alias(name) for name in types))
    return versions.where(~new.eqNullSafe(old)).select(
        F.array(*(F.col("key").getField(name).cast("string") for name in keys)).alias("key_values"),
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed").alias("change"),
        F.when(new.isNotNull() & old.isNotNull(), differing)
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        row.alias("row"),
    )


def apply_changes(before: DataFrame, changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The table as it is now, from the one before and its written changes."""
    touched = changes.select(*(F.col("row").getField(key).alias(f"_key{i}") for i, key in enumerate(keys)))
    same = reduce(Column.__and__, (column(key).eqNullSafe(F.col(f"_key{i}")) for i, key in enumerate(keys)))
    rows = changes.where("change != 'removed'").select("row.*")
    return before.join(touched, same, "left_anti").select(
        *(column(name) for name in rows.columns if name in before.columns)
    ).unionByName(rows, allowMissingColumns=True).select(*map(column, rows.columns))


def export_changes(before: SalesTables, now: SalesTables, output_root: str) -> DataFrame:
    """Write what changed in each table to ``<output_root>/<table>.parquet``.

    :func:`table_changes` describes these tables, and :func:`apply_changes`
    brings a copy of the last export up to date with them. The whole folder is
    replaced when all tables are complete.

    Columns: table_name, key_values, change, changed_columns.
    """
    spark = now.offices.sparkSession

    def write(root: str) -> None:
        for name, keys in KEYS.items():
            table_changes(before.table(name), now.table(name), keys).write.parquet(f"{root}/{name}.parquet")

    replace_folder(spark, output_root, write)
    return reduce(DataFrame.unionByName, (
        spark.read.parquet(f"{output_root}/{name}.parquet")
        .select(F.lit(name).alias("table_name"), "key_values", "change", "changed_columns") for name in KEYS))
