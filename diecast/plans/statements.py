"""Plain-SQL statements of what reports return, for cross-checking.

``sql/<report>.sql``, where there is one, states a report with its default parameters in
ordinary SQL over views named after the eight tables (``offices``,
``customer_orders``, ...). Text is compared as ``lower(strip_accents(x))``.
They are written independently of the Spark plans so that running them
on another engine checks the plans.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL text stating report ``name`` with its default parameters."""
    return resources.files("diecast.plans").joinpath("sql", f"{name}.sql").read_text()


def statement_names() -> list[str]:
    """Reports that have a SQL statement."""
    folder = resources.files("diecast.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
