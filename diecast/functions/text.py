"""Text comparison that ignores letter case and accents.

The export spells the same thing in several ways (``Japan``/``JAPAN``,
``São Paulo``/``Sao Paulo``), so every text filter, sort and grouping goes
through one collation. Spaces and punctuation still count: ``'Sales Rep '``
differs from ``'Sales Rep'`` and ``'Ln.'`` does not match ``'Lnx'``.

The collation is Spark's ICU ``UNICODE_CI_AI``; comparisons stay in the JVM
and in generated code. Codes and join keys are never collated: they compare
byte for byte, so joins keep hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: str | Column) -> Column:
    """The column under the case- and accent-blind collation."""
    return F.collate(_col(c), COLLATION)


def text_equals(c: str | Column, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and accents; NULL never matches."""
    return ci(c) == F.lit(value)


def text_differs(c: str | Column, value: str) -> Column:
    """``c`` is non-NULL and differs from ``value`` ignoring case and accents."""
    return _col(c).isNotNull() & (ci(c) != F.lit(value))


def text_contains(c: str | Column, fragment: str) -> Column:
    """``c`` holds ``fragment`` as a plain substring, ignoring case and accents."""
    return ci(c).contains(F.lit(fragment))


def full_name(first: str | Column = "firstName", last: str | Column = "lastName") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
