"""Data-quality reports over the nightly export: table health and orphans.

Both run as ordinary distributed aggregations, one per table or reference,
combined with ``unionByName``; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.operators.relations import column, sort_small
from diecast.sources.schemas import KEYS, REFERENCES, Reference
from diecast.sources.tables import SalesTables


def key_counts(name: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Per key value of one table: its rows and its distinct rows.

    Equal rows have equal keys, so rows are told apart within their key by a
    64-bit hash of all columns: only keys and hashes are shuffled, never the
    texts of a row. Both aggregations start on the map side, so a row or key
    repeated a million times costs a million additions, not a million
    shuffled rows.

    Columns: table_name, key_null, rows, distinct_rows.
    """
    columns = [column(c) for c in df.columns]
    # The hash passes over nulls, so where they stand is hashed as well.
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    distinct_rows = (
        df.select(*key, row.alias("_row")).groupBy(*key, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    )
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return (
        distinct_rows.groupBy(*key)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            F.lit(name).alias("table_name"),
            key_null.alias("key_null"),
            "rows",
            "distinct_rows",
        )
    )


def validate_sales_tables(tables: SalesTables) -> DataFrame:
    """Size, missing keys, repeated keys and repeated rows of each table.

    Each table is reduced to one row per key value; the eight reductions
    are stacked and summed per table in one final aggregation. The schema
    check happens when a table is first read: a missing declared column or
    one of another type raises ``SchemaMismatch`` naming both. Extra columns
    take part in row equality.

    Columns: table_name, row_count, null_key_rows, duplicate_key_rows,
    repeated_rows.
    """
    names = SalesTables.names()
    per_key = reduce(
        DataFrame.unionByName,
        [key_counts(name, tables.table(name), KEYS[name]) for name in names],
    )
    zero = F.lit(0).cast("bigint")
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    summary = per_key.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("key_null"), F.col("rows"))), zero).alias("null_key_rows"),
        F.coalesce(
            F.sum(F.when(~F.col("key_null") & (F.col("rows") >= 2), F.col("rows"))), zero
        ).alias("duplicate_key_rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )
    every_table = tables.offices.sparkSession.createDataFrame(
        [(n,) for n in names], "table_name string"
    )
    return sort_small(
        every_table.join(summary, "table_name", "left").select(
            "table_name",
            *[F.coalesce(c, zero).alias(c) for c in
              ("row_count", "null_key_rows", "duplicate_key_rows", "repeated_rows")],
        ),
        order[F.col("table_name")],
    )


def orphan_count(tables: SalesTables, ref: Reference) -> DataFrame:
    """Referencing and orphaned child rows of one reference, per child value.

    The child column is first reduced to (value, rows) pairs by a partial
    aggregate, so a value repeated on a third of the rows is one row per
    task. One left join with the distinct parent values then marks those
    that have a parent.

    Columns: child, referencing_rows, orphan_rows.
    """
    value = F.col(ref.child_column)
    per_value = (
        tables.table(ref.child_table)
        .where(value.isNotNull())
        .groupBy(value.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    parents = tables.table(ref.parent_table).select(F.col(ref.parent_column).alias("_v"))
    parents = parents.distinct().withColumn("_found", F.lit(True))
    zero = F.lit(0).cast("bigint")
    return per_value.join(parents, "_v", "left").select(
        F.lit(ref.child).alias("child"),
        F.col("_rows").alias("referencing_rows"),
        F.when(F.col("_found").isNull(), F.col("_rows")).otherwise(zero).alias("orphan_rows"),
    )


def orphan_references(tables: SalesTables) -> DataFrame:
    """For each of the eight references, child rows and orphaned child rows.

    NULL child values are neither; repeated child rows count each time. The
    eight sets of counts are stacked and summed in one aggregation.

    Columns: child, parent, referencing_rows, orphan_rows.
    """
    spark = tables.offices.sparkSession
    parts = reduce(DataFrame.unionByName, [orphan_count(tables, ref) for ref in REFERENCES])
    zero = F.lit(0).cast("bigint")
    counts = parts.groupBy("child").agg(
        F.sum("referencing_rows").alias("referencing_rows"),
        F.sum("orphan_rows").alias("orphan_rows"),
    )
    listed = spark.createDataFrame(
        [(i, ref.child, ref.parent) for i, ref in enumerate(REFERENCES)],
        "position int, child string, parent string",
    )
    return sort_small(
        listed.join(counts, "child", "left").select(
            "position",
            "child",
            "parent",
            F.coalesce("referencing_rows", zero).alias("referencing_rows"),
            F.coalesce("orphan_rows", zero).alias("orphan_rows"),
        ),
        "position",
    ).drop("position")
