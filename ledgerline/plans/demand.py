"""Forecasts of how many units of each item the coming week will sell, for reordering.

An item's forecast is its mean weekly sales over the latest weeks. How many weeks serve best is learned by
forecasting past weeks from what came before them, so steady demand gets a long memory and changing demand
a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timefmt import epoch_ms_to_date
from ledgerline.plans import inputs
from ledgerline.plans.invoice_reports import latest_invoices
from ledgerline.sources.tables import TableSpace, written

#: Numbers of weeks that a mean may go back, and past weeks that they are tried on.
MEMORIES = (1, 2, 3, 4, 6, 8, 13, 26)
TRIALS = 4
FORECAST_TABLE = "item_demand"


def weekly_units(bronze: DataFrame) -> DataFrame:
    """(ItemCode, units, oldest, history, last_date): each item's units sold by week, latest week first.

    ``oldest`` is the item's oldest week and ``history`` that of all items. Weeks end with the last sale date. Each invoice counts once, at its latest version."""
    lines = latest_invoices(bronze).select(epoch_ms_to_date("CreatedTime").alias("date"), F.explode("InvoiceLineItems").alias("item"))
    sold = lines.where("date IS NOT NULL AND item.ItemCode IS NOT NULL AND item.ItemQty > 0")
    days = written(sold.groupBy(F.col("item.ItemCode").alias("ItemCode"), "date").agg(F.sum("item.ItemQty").alias("n")), "item_days")
    first, last = (F.lit(d).cast("date") for d in days.agg(F.min("date"), F.max("date")).first())
    week = lambda date: F.floor(F.date_diff(last, date) / 7).cast("int")
    weeks = days.groupBy("ItemCode", week("date").alias("week")).agg(F.sum("n").alias("n"))
    kept = F.col("week") <= max(MEMORIES) + TRIALS
    items = weeks.groupBy("ItemCode").agg(F.map_from_entries(F.collect_list(F.when(kept, F.struct("week", "n")))).alias("by_week"), F.max("week").alias("oldest"))
    units = F.transform(F.sequence(F.lit(0), F.lit(max(MEMORIES) + TRIALS)), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0)))
    return items.select("ItemCode", units.alias("units"), "oldest", week(first).alias("history"), last.alias("last_date"))


def _mean(week: int, memory: int) -> Column:
    """The forecast for ``week`` from the ``memory`` weeks before it, or as many as there are.

    Weeks before an item's first sale count: leaving them out would overrate whatever sells rarely."""
    total = F.aggregate(F.slice("units", week + 2, memory), F.lit(0).cast("long"), lambda a, b: a + b)
    return total / F.greatest(F.lit(1), F.least(F.lit(memory), F.col("history") - week))


def best_memory(items: DataFrame, week: int) -> int:
    """The memory that would have forecast the weeks before ``week`` best, over all items; the longest, if several would."""
    past = range(week + 1, week + 1 + TRIALS)
    miss = lambda m: sum(F.when(F.col("oldest") > w, F.abs(_mean(w, m) - F.col("units")[w])).otherwise(0) for w in past)
    errors = items.agg(*(F.coalesce(F.sum(miss(m)), F.lit(0.0)) for m in MEMORIES)).first()
    return min(zip(errors, MEMORIES), key=lambda x: (x[0], -x[1]))[1]


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's forecast for the last week, made from the weeks before it, beside what it sold.

    Table ``item_demand`` gets the forecasts for the seven days after the last sale, learned from all sales."""
    space = TableSpace.fresh(spark, "demand")
    items = written(weekly_units(inputs.bronze(spark, data_dir, keep=("timestamp", "partition", "offset"))), "item_weeks")
    coming = items.select("ItemCode", F.date_add("last_date", 1).alias("first_date"), _mean(-1, best_memory(items, -1)).alias("forecast"))
    coming.write.saveAsTable(space.table(FORECAST_TABLE))
    known = items.where("oldest > 0")
    return known.select("ItemCode", F.col("units")[1].alias("previous"), F.col("units")[0].alias("actual"), _mean(0, best_memory(items, 0)).alias("forecast"))
