"""Money expressions: exact decimal totals and payment bands."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Totals are reported as decimal(20,2): room for 10^18 in cents, exact.
TOTAL_TYPE = "decimal(20,2)"

# Band labels of a payment, from the highest band down.
VERY_HIGH = "Very high payment"
MEDIUM = "Medium payment"
LOW = "Low payment"


def money(value: int | float | str | Decimal) -> Column:
    """An exact decimal literal for comparing with money columns.

    ``money(100000)`` compares as 100000.00, never through a double."""
    return F.lit(Decimal(str(value)))


def total(c: str | Column) -> Column:
    """Exact sum of a decimal column, NULL when every input is NULL."""
    return F.sum(c).cast(TOTAL_TYPE)


def payment_band(amount: str | Column, high: float, medium: float) -> Column:
    """Label an amount: above ``high`` is very high, from ``medium`` up is
    medium, anything else (NULL included) is low."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(a > money(high), F.lit(VERY_HIGH))
        .when(a >= money(medium), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )
