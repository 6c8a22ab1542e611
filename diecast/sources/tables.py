"""Loading the eight sales tables as one bundle of lazy DataFrames.

A bundle is only a set of scans: nothing is read until a report runs an
action, and every report over the same bundle shares one schema check per
table.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import Union

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from diecast.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""

    def __init__(self, table: str, column: str, problem: str):
        super().__init__(f"table {table!r}, column {column!r}: {problem}")
        self.table = table
        self.column = column


def check_schema(table: str, df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged after checking its declared columns.

    Every declared column must exist under its exact name and with its
    declared type (nullability is not checked). Extra columns pass through.
    """
    declared: StructType = SCHEMAS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in present:
            raise SchemaMismatch(table, field.name, "missing")
        if present[field.name] != field.dataType:
            raise SchemaMismatch(
                table,
                field.name,
                f"has type {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}",
            )
    return df


TableSource = Union[DataFrame, Callable[[], DataFrame]]


class SalesTables:
    """The eight tables of the sales database, each a checked DataFrame.

    Each table is given as a DataFrame or as a function that makes one; a
    function runs the first time a report touches that table, so a report
    that reads two tables never lists or opens the other six. Every table
    is schema-checked once, when it is first resolved.
    """

    def __init__(self, **sources: TableSource):
        expected = set(SCHEMAS)
        if set(sources) != expected:
            missing = sorted(expected - set(sources))
            unknown = sorted(set(sources) - expected)
            raise TypeError(f"tables missing: {missing}, unknown: {unknown}")
        self._sources = dict(sources)
        self._frames: dict[str, DataFrame] = {}
        self._lock = threading.Lock()
        for name, source in sources.items():
            if isinstance(source, DataFrame):
                self._frames[name] = check_schema(name, source)

    def table(self, name: str) -> DataFrame:
        """The checked DataFrame of one table, made on first use."""
        with self._lock:
            if name not in self._frames:
                self._frames[name] = check_schema(name, self._sources[name]())
            return self._frames[name]

    def check_all(self) -> "SalesTables":
        """Resolve and check every table now."""
        for name in self.names():
            self.table(name)
        return self

    @classmethod
    def names(cls) -> tuple[str, ...]:
        return tuple(SCHEMAS)

    def __repr__(self) -> str:
        return f"SalesTables({', '.join(self.names())})"

    offices = property(lambda self: self.table("offices"))
    productlines = property(lambda self: self.table("productlines"))
    employees = property(lambda self: self.table("employees"))
    customers = property(lambda self: self.table("customers"))
    products = property(lambda self: self.table("products"))
    customer_orders = property(lambda self: self.table("customer_orders"))
    orderdetails = property(lambda self: self.table("orderdetails"))
    payments = property(lambda self: self.table("payments"))


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table under a folder holding ``<name>.<fmt>`` entries."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> SalesTables:
    """Tables read from ``<root>/<table>.parquet``, each opened on first use.

    Each entry may be a single file or a folder of part files (optionally
    partitioned); Spark lists it and reads only the columns a report uses.
    """

    def reader(name: str) -> Callable[[], DataFrame]:
        def read() -> DataFrame:
            path = table_path(root, name, fmt)
            try:
                return spark.read.format(fmt).load(path)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" in str(err):
                    raise FileNotFoundError(f"table {name!r}: nothing at {path}") from err
                raise

        return read

    return SalesTables(**{name: reader(name) for name in SalesTables.names()})


def load_catalog_tables(spark: SparkSession, database: str) -> SalesTables:
    """The eight tables of a catalog database, such as a metastore schema."""

    def reader(name: str) -> Callable[[], DataFrame]:
        return lambda: spark.table(f"{database}.{name}")

    return SalesTables(**{name: reader(name) for name in SalesTables.names()})
