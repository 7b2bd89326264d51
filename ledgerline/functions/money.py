"""Exact money arithmetic.

Amounts arrive as doubles. Summing doubles depends on row order, so a total could change with
partitioning. Every amount is turned into an exact decimal of cents first (rounded half up);
sums of decimals are exact and order-independent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WIDE_CENTS = T.DecimalType(20, 2)
REWARD_RATE = Decimal("0.02")


def cents(col: Column | str) -> Column:
    """Round a double amount half up to cents as an exact decimal; NULL if there is none or it is too large."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(WIDE_CENTS)


def money(col: Column) -> Column:
    """Final rounding (half up) of an exact sum to the stored money type decimal(18,2)."""
    return col.cast(MONEY)


def sum_cents(col: Column | str, zero_if_empty: bool = True) -> Column:
    """Exact sum of amounts rounded to cents; 0 (or NULL) when no amount is present."""
    s = F.sum(cents(col))
    if zero_if_empty:
        s = F.coalesce(s, F.lit(0))
    return money(s)


def rewards_of(amount_cents: Column, rate: Decimal = REWARD_RATE) -> Column:
    """Unrounded reward of an amount in cents (exact decimal product)."""
    return amount_cents * F.lit(rate)
