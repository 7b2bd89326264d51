"""Demand forecasts: weekly figures against plain sums, accuracy on the last week, and made-up sales."""

import datetime as dt
from collections import Counter

import pytest

from ledgerline.plans import demand, inputs

DAY_MS = 86_400_000


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_forecasts_beat_repeating_the_last_week(spark, data_root, name):
    folder, last = f"{data_root}/{name}", {}
    for r in inputs.bronze(spark, folder, keep=("timestamp", "partition", "offset")).where("InvoiceNumber IS NOT NULL").collect():
        last[r.InvoiceNumber] = max(r, last.get(r.InvoiceNumber, r), key=lambda r: (r.timestamp, r.partition, r.offset))
    sold = [(x.ItemCode, r.CreatedTime // DAY_MS, x.ItemQty) for r in last.values() if r.CreatedTime is not None for x in r.InvoiceLineItems or [] if x and x.ItemCode is not None and (x.ItemQty or 0) > 0]
    end, units = max(d for _, d, _ in sold), Counter()
    for item, day, n in sold:
        units[item, (end - day) // 7] += n
    got = demand.item_demand_forecast(spark, folder).collect()
    assert {(r.ItemCode, r.previous, r.actual) for r in got} == {(i, units[i, 1], units[i, 0]) for i, w in units if w > 0}
    assert len(got) == len({r.ItemCode for r in got}) and all(r.forecast >= 0 for r in got)
    assert sum(abs(r.forecast - r.actual) for r in got) < sum(abs(r.previous - r.actual) for r in got)


def _sales(spark, by_week):
    """Made-up invoices, one a week for each item; the last week comes last."""
    rows = [(f"{item}{w}", w * 7 * DAY_MS, None, None, None, None, [(item, n)], dt.datetime(2024, 1, 1), 0, 0) for item, weeks in by_week.items() for w, n in enumerate(weeks) if n]
    return spark.createDataFrame(rows, "InvoiceNumber string, CreatedTime long, StoreID string, CustomerCardNo string, TotalAmount double, PaymentMethod string, InvoiceLineItems array<struct<ItemCode string, ItemQty long>>, timestamp timestamp, partition int, offset long")


def test_memory_fits_the_demand(spark):
    noisy = demand.weekly_units(_sales(spark, {"a": [8, 12] * 6}))
    assert demand.best_memory(noisy, -1) % 2 == 0
    rising = demand.weekly_units(_sales(spark, {"a": range(1, 13), "b": [0] * 11 + [5]}))
    assert demand.best_memory(rising, -1) == 1
    row = {r.ItemCode: r for r in rising.collect()}
    assert row["a"].units[:12] == list(range(12, 0, -1)) and (row["b"].units[0], row["b"].oldest, row["b"].history) == (5, 0, 11)


def test_no_sales(spark):
    assert demand.weekly_units(_sales(spark, {"a": [1]}).limit(0)).count() == 0
