"""Sales reporting for a scale-model retailer, on Spark.

Load the eight tables of the sales database with
:func:`diecast.sources.load_tables`, then call any report in
:mod:`diecast.plans`; each returns a lazy DataFrame that runs on the
cluster when an action is taken.
"""

from diecast.sources import SalesTables, SchemaMismatch, load_catalog_tables, load_tables

__all__ = ["SalesTables", "SchemaMismatch", "load_catalog_tables", "load_tables"]
