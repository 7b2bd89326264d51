"""Trade normalisation: parse event time, split the amount into buy and sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.timefmt import parse_trade_time
from ledgerline.operators.totals import side_amount

TRADE_AMOUNT = T.DecimalType(12, 2)
NORMALIZED_COLUMNS = ["trade_date", "broker_code", "created_time", "buy_amount", "sell_amount"]


def normalize_trades(trades: DataFrame, keep: tuple[str, ...] = (), strict_time: bool = False) -> DataFrame:
    """One row per trade: trade_date and broker_code as given, created_time parsed (NULL when
    the text is not exactly 'yyyy-MM-dd HH:mm:ss'), and buy_amount / sell_amount holding the
    amount on the side named exactly by trade_type ('Buy' / 'Sell') and 0 on the other.
    ``keep`` adds further input columns after these."""
    t, a = F.col("trade_type"), F.col("trade_amount")
    return trades.select(
        "trade_date",
        "broker_code",
        parse_trade_time("created_time", strict=strict_time).alias("created_time"),
        side_amount(t, a, "Buy", TRADE_AMOUNT).alias("buy_amount"),
        side_amount(t, a, "Sell", TRADE_AMOUNT).alias("sell_amount"),
        *keep,
    )


def trade_problems(trades: DataFrame) -> DataFrame:
    """Add ``reasons``: why the window summaries skip a trade or count it as zero."""
    t = parse_trade_time("created_time")
    reasons = F.array_compact(
        F.array(
            F.when(t.isNull(), F.lit("bad_time")),
            F.when(~F.coalesce(F.col("trade_type").isin("Buy", "Sell"), F.lit(False)), F.lit("bad_type")),
            F.when(
                t.isNotNull()
                & (F.col("trade_date").isNull() | (F.col("trade_date") != F.date_format(t, "yyyy-MM-dd"))),
                F.lit("date_mismatch"),
            ),
            F.when(F.col("trade_amount").isNull(), F.lit("no_amount")),
        )
    )
    return trades.withColumn("reasons", F.array_sort(reasons))


def flagged_trades(trades: DataFrame) -> DataFrame:
    """Only the trades with at least one reason, every input column kept (batch or streaming)."""
    return trade_problems(trades).where(F.size("reasons") > 0)
