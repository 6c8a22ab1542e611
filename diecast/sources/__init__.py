"""Table schemas and loaders for the sales database."""

from diecast.sources.schemas import KEYS, REFERENCES, SCHEMAS, Reference
from diecast.sources.tables import (
    SalesTables,
    SchemaMismatch,
    check_schema,
    load_catalog_tables,
    load_tables,
    table_path,
)

__all__ = [
    "KEYS",
    "REFERENCES",
    "SCHEMAS",
    "Reference",
    "SalesTables",
    "SchemaMismatch",
    "check_schema",
    "load_catalog_tables",
    "load_tables",
    "table_path",
]
