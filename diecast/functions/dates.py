"""Calendar helpers written as plain column expressions.

Year filters are written as half-open date ranges rather than ``year(d) = n``
so that Parquet min/max statistics and partition pruning can skip data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_year(c: str | Column, year: int) -> Column:
    """``c`` falls in the calendar year; NULL dates never do."""
    d = F.col(c) if isinstance(c, str) else c
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def month_name(month_number: str | Column) -> Column:
    """Full English month name (``January`` .. ``December``) of a month number."""
    m = F.col(month_number) if isinstance(month_number, str) else month_number
    return F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM")


def completed_years(start: str | Column, end: str | Column) -> Column:
    """Whole years from ``start`` to ``end``.

    The year difference, minus one when ``end``'s month and day come before
    ``start``'s; 29 February to 28 February of the next year is 0.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    not_yet = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))
    )
    years = F.year(e) - F.year(s) - F.when(not_yet, 1).otherwise(0)
    return years.cast("bigint")
