"""Batch reports over the customer-rewards table and its reconciliation with bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import money, sum_cents
from ledgerline.functions.timefmt import epoch_ms_to_date
from ledgerline.operators.totals import customer_totals_exact
from ledgerline.operators.upsert import upsert_additive
from ledgerline.plans import inputs
from ledgerline.sources.tables import written

OVERFLOW = 100_000_000
REWARD_MEASURES = ["total_amount", "total_rewards"]


def rewards_after_additive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rewards table after adding every bronze invoice's card totals to reward_balances -
    what the additive rewards stream leaves once drained, computed as one batch join."""
    target = inputs.reward_balances(spark, data_dir)
    deltas = written(customer_totals_exact(inputs.bronze(spark, data_dir)), "card_totals")
    merged = upsert_additive(target, deltas, "CustomerCardNo", REWARD_MEASURES)
    return merged.select("CustomerCardNo", *[money(F.col(m)).alias(m) for m in REWARD_MEASURES])


def reward_overflow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose totals no longer fit the original decimal(10,2) columns."""
    r = rewards_after_additive_upsert(spark, data_dir)
    too_big = (F.abs("total_amount") >= OVERFLOW) | (F.abs("total_rewards") >= OVERFLOW)
    return r.where(too_big)


def reward_target_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards held more than once in the rewards table (it has no enforced key)."""
    r = inputs.reward_balances(spark, data_dir)
    g = r.groupBy("CustomerCardNo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("sum_amount"),
        F.sum("total_rewards").cast(T.DecimalType(20, 2)).alias("sum_rewards"),
    )
    return g.where(F.col("n_rows") > 1)


def daily_rewards_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and sale day: the day's amount and the running balance on top of the card's
    existing rewards total. The running sum is a window per card over its days, after the
    per-day aggregate, so a busy card contributes one row per day, not per invoice."""
    b = inputs.bronze(spark, data_dir).where(F.col("CreatedTime").isNotNull())
    days = b.groupBy("CustomerCardNo", epoch_ms_to_date("CreatedTime").alias("sale_date")).agg(
        sum_cents("TotalAmount").alias("day_amount")
    )
    opening = inputs.reward_balances(spark, data_dir).groupBy("CustomerCardNo").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("opening")
    ).withColumnRenamed("CustomerCardNo", "_card")
    j = days.join(opening, days["CustomerCardNo"].eqNullSafe(opening["_card"]), "left")
    w = Window.partitionBy("CustomerCardNo").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.coalesce(F.col("opening"), F.lit(0)) + F.sum("day_amount").over(w)
    return j.select("CustomerCardNo", "sale_date", "day_amount", money(balance).alias("balance"))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per layer - topic, bronze, line items, card totals, rewards - to reconcile them."""
    b = inputs.bronze(spark, data_dir)
    per_message = b.agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.array_size("InvoiceLineItems")), F.lit(0)).alias("line_items"),
    )
    flows = per_message.select(
        F.explode(
            F.array(
                F.struct(F.lit("messages").alias("layer"), F.col("messages").alias("rows")),
                F.struct(F.lit("bronze").alias("layer"), F.col("messages").alias("rows")),
                F.struct(F.lit("line_items").alias("layer"), F.col("line_items").cast("bigint").alias("rows")),
            )
        ).alias("r")
    ).select("r.*")
    cards = customer_totals_exact(b).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("cards").alias("layer"), "rows")
    rewards = rewards_after_additive_upsert(spark, data_dir).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("rewards").alias("layer"), "rows"
    )
    return flows.unionByName(cards).unionByName(rewards)
