"""Batch reports over the trades landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timefmt import parse_trade_time
from ledgerline.operators.totals import buy_sell_sums
from ledgerline.operators.trades import TRADE_AMOUNT, flagged_trades, normalize_trades
from ledgerline.operators.windows import arrival_watermark, window_ends, window_totals
from ledgerline.plans import inputs

WINDOW = "15 minutes"
SLIDE = "5 minutes"
DELAY = "30 minutes"


def normalized_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_trades(inputs.trades(spark, data_dir))


def trade_summary_complete(spark: SparkSession, data_dir: str, slide: str | None = None) -> DataFrame:
    """Buy and sell totals per 15-minute window (tumbling, or sliding by ``slide``) over all
    brokers; every timed row counts, as in a complete-mode stream."""
    t = normalized_trades(spark, data_dir)
    return window_totals(t, "created_time", WINDOW, buy_sell_sums(), slide=slide)


def trade_summary_sliding_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_summary_complete(spark, data_dir, SLIDE)


def trade_late_rows(spark: SparkSession, data_dir: str, delay: str = DELAY) -> DataFrame:
    """Trades that arrived behind the watermark, by how much, and in how many of their
    tumbling and sliding windows they were still counted."""
    raw = inputs.trades(spark, data_dir).withColumn("t", parse_trade_time("created_time"))
    rows = arrival_watermark(raw, "t", "ingested_at", delay, "watermark")
    late = rows.where(F.col("t").isNotNull() & F.col("watermark").isNotNull() & (F.col("t") < F.col("watermark")))
    tumbling_end = window_ends(F.col("t"), WINDOW)[0]
    sliding = [F.when(e > F.col("watermark"), 1).otherwise(0) for e in window_ends(F.col("t"), WINDOW, SLIDE)]
    lateness = F.floor((F.unix_micros("watermark") - F.unix_micros("t")) / F.lit(1_000_000))
    return late.select(
        "broker_code",
        F.col("t").alias("created_time"),
        "trade_type",
        "trade_amount",
        "ingested_at",
        "watermark",
        lateness.cast("bigint").alias("lateness_seconds"),
        (tumbling_end > F.col("watermark")).alias("counted_tumbling"),
        sum(sliding[1:], sliding[0]).cast("int").alias("sliding_windows_counted"),
    )


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows the window summaries skip or count as zero, with sorted reasons (batch)."""
    return flagged_trades(inputs.trades(spark, data_dir))


def trade_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades inserted more than once: identical in all five trade columns."""
    t = inputs.trades(spark, data_dir)
    g = t.groupBy("trade_date", "broker_code", "created_time", "trade_type", "trade_amount").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return g.where(F.col("copies") > 1)


def broker_window_totals(spark: SparkSession, data_dir: str, slide: str | None = None) -> DataFrame:
    """Buy and sell totals and trade counts per broker per 15-minute window (tumbling, or
    sliding by ``slide``); nothing is dropped as late."""
    t = normalized_trades(spark, data_dir).where(F.col("created_time").isNotNull())
    return window_totals(
        t, "created_time", WINDOW, [*buy_sell_sums(), F.count(F.lit(1)).alias("n_trades")], slide=slide, keys=["broker_code"]
    )


def broker_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker_window_totals(spark, data_dir, SLIDE)


def broker_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy and sell totals and trade counts per broker per trade date, as given."""
    t = normalized_trades(spark, data_dir)
    return t.groupBy("trade_date", "broker_code").agg(*buy_sell_sums(), F.count(F.lit(1)).alias("n_trades"))


def broker_totals(trades: DataFrame) -> DataFrame:
    """Lifetime buy and sell totals and trade counts per broker (batch or streaming)."""
    t = normalize_trades(trades)
    return t.groupBy("broker_code").agg(*buy_sell_sums(), F.count(F.lit(1)).alias("n_trades"))


def trade_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade amount per broker (rank error at
    most n/accuracy), with the exact count of amounts."""
    t = inputs.trades(spark, data_dir)
    q = F.percentile_approx("trade_amount", [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("broker_code").agg(F.count("trade_amount").alias("n"), q.alias("_q"))
    return g.select(
        "broker_code",
        "n",
        *[F.col("_q")[i].cast(TRADE_AMOUNT).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )
