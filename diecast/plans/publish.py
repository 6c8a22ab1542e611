"""Clean tables from a nightly export: copies dropped, orphans set aside."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.operators.relations import column
from diecast.sources.output import replace_folder
from diecast.sources.tables import SalesTables

#: Per table, parents first: columns that must name a row of a parent table.
PARENTS: dict[str, dict[str, tuple[str, str]]] = {
    "offices": {},
    "productlines": {},
    "employees": {"officeCode": ("offices", "officeCode")},
    "customers": {},
    "products": {"productLine": ("productlines", "productLine")},
    "customer_orders": {"customerNumber": ("customers", "customerNumber")},
    "orderdetails": {"orderNumber": ("customer_orders", "orderNumber"),
                     "productCode": ("products", "productCode")},
    "payments": {"customerNumber": ("customers", "customerNumber")},
}


def publish_clean_tables(tables: SalesTables, output_root: str) -> DataFrame:
    """Write each table's clean rows to ``<output_root>/<table>.parquet``.

    Of equal rows one stays. Rows that name a missing parent go to
    ``<output_root>/quarantine/<table>.parquet`` with the columns at fault in
    ``_broken``; parents count as written, so a quarantined order takes its
    lines along. The whole folder is replaced when all tables are complete.

    Columns: table_name, rows_read, copies_dropped, rows_quarantined,
    rows_written.
    """
    spark = tables.offices.sparkSession
    counts: list[tuple[str, int, int, int, int]] = []

    def write(root: str) -> None:
        for name, parents in PARENTS.items():
            source = tables.table(name)
            rows, broken = source.distinct(), []
            for i, (child, (parent, key)) in enumerate(parents.items()):
                known = (spark.read.parquet(f"{root}/{parent}.parquet").where(F.col(key).isNotNull())
                         .select(F.col(key).alias(f"_key{i}")).distinct())
                rows = rows.join(known, F.col(child) == F.col(f"_key{i}"), "left")
                broken.append(F.when(F.col(f"_key{i}").isNull(), F.lit(child)))
            rows = rows.select(*map(column, source.columns),
                               (F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")).alias("_broken"))
            clean, aside = f"{root}/{name}.parquet", f"{root}/quarantine/{name}.parquet"
            if parents:  # clean and quarantined rows come from one pass
                rows = rows.persist(StorageLevel.DISK_ONLY)
            rows.where(F.size("_broken") == 0).drop("_broken").write.parquet(clean)
            if parents:
                rows.where(F.size("_broken") > 0).write.parquet(aside)
                rows.unpersist()
            read, kept = source.count(), spark.read.parquet(clean).count()
            set_aside = spark.read.parquet(aside).count() if parents else 0
            counts.append((name, read, read - kept - set_aside, set_aside, kept))

    replace_folder(spark, output_root, write)
    return spark.createDataFrame(
        counts, "table_name string, rows_read long, copies_dropped long, rows_quarantined long, rows_written long")
