"""Keyed totals: customer reward totals, buy/sell splits and row counts.

All aggregates are decomposable (sums and counts), so Spark computes them as a partial
aggregate before the shuffle and a final one after it: the shuffle carries one row per key and
map task, not one per input row, which also tames hot keys.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import REWARD_RATE, cents, money

# Exact (unrounded) total columns kept between batches: cents, and cents times the rate.
EXACT_AMOUNT = T.DecimalType(28, 2)
EXACT_REWARDS = T.DecimalType(30, 4)
TRADE_TOTAL = T.DecimalType(22, 2)


def customer_totals_exact(
    invoices: DataFrame,
    key: str = "CustomerCardNo",
    amount: str = "TotalAmount",
    rate: Decimal = REWARD_RATE,
    with_count: bool = False,
) -> DataFrame:
    """Per key: exact sum of amounts in cents and exact sum of rewards (amount x rate).

    NULL keys form one group; NULL amounts are skipped and a group without amounts gets NULL.
    Results are exact decimals, independent of row order and partitioning.
    """
    a = cents(amount)
    aggs = [
        F.sum(a).cast(EXACT_AMOUNT).alias("total_amount"),
        F.sum(a * F.lit(rate)).cast(EXACT_REWARDS).alias("total_rewards"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_invoices"))
    return invoices.groupBy(key).agg(*aggs)


def round_totals(totals: DataFrame) -> DataFrame:
    """Round exact totals half up to the stored money type, once, at the end."""
    return totals.withColumns(
        {"total_amount": money(F.col("total_amount")), "total_rewards": money(F.col("total_rewards"))}
    )


def customer_totals(invoices: DataFrame, rate: Decimal = REWARD_RATE) -> DataFrame:
    """Total amount and rewards per customer card over all given invoices, with a row count."""
    exact = customer_totals_exact(invoices, rate=rate, with_count=True)
    return round_totals(exact).select("CustomerCardNo", "total_amount", "total_rewards", "n_invoices")


def side_amount(type_col: Column, amount: Column, label: str, dtype: T.DataType) -> Column:
    """The amount when the type equals ``label`` exactly (case-sensitive), else 0.

    A NULL type or amount gives 0 and NULL respectively, so every row still opens its window.
    """
    return F.when(type_col == F.lit(label), amount).otherwise(F.lit(0)).cast(dtype)


def buy_sell_sums() -> list[Column]:
    """Buy and sell totals side by side, in one pass (NULLs skipped; NULL if none)."""
    return [
        F.sum("buy_amount").cast(TRADE_TOTAL).alias("total_buy"),
        F.sum("sell_amount").cast(TRADE_TOTAL).alias("total_sell"),
    ]


def row_count(df: DataFrame, label: str) -> DataFrame:
    """One row: ``label`` and the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("layer"), "rows")
