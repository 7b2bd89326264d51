"""Overdue invoices, returns without a purchase and the sales star schema, against plain computations."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.codec import json_string_field, parse_invoice
from ledgerline.plans import inputs, invoice_reports, star_schema
from ledgerline.schemas import JSONL_LINES
from ledgerline.sources.tables import TableSpace
from ledgerline.streaming.control import drain
from ledgerline.streaming.overdue import OVERDUE_TABLE, overdue_invoices

HALF_HOUR = 1_800_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def latest(spark, folder):
    last = {}
    rows = inputs.bronze(spark, folder, keep=("timestamp", "partition", "offset")).where("InvoiceNumber IS NOT NULL").collect()
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        last[r.InvoiceNumber] = r
    return list(last.values())


def _key(text):
    return None if text is None else text.strip().upper()


def _overdue(lines, messages):
    """``lines``: (number, store, created); ``messages``: (number, time in microseconds)."""
    first, reached = {}, max(t for _, t in messages)
    for n, t in messages:
        first[n] = min(t, first.get(n, t))
    due = {(n, s, c) for n, s, c in lines if n is not None and c is not None and (c + HALF_HOUR) * 1000 < reached}
    return {x for x in due if x[0] not in first or first[x[0]] > (x[2] + HALF_HOUR) * 1000}


def _alerts(table):
    rows = table.select("invoice_number", "StoreID", F.unix_millis("sale_time"), F.unix_millis("deadline")).collect()
    assert all(r[3] - r[2] == HALF_HOUR for r in rows) and len(set(rows)) == len(rows)
    return {tuple(r)[:3] for r in rows}


def _expected(spark, folder):
    lines = inputs.jsonl_lines(spark, folder).select(json_string_field(F.col("line"), "InvoiceNumber").alias("n"), parse_invoice(F.col("line")).alias("i"))
    lines = lines.select("n", "i.StoreID", "i.CreatedTime").collect()
    messages = inputs.bronze(spark, folder).select("InvoiceNumber", F.unix_micros("timestamp")).collect()
    return _overdue([tuple(r) for r in lines], [tuple(r) for r in messages])


def test_overdue_invoices_do_not_depend_on_batches(spark, data_root):
    folder, space = f"{data_root}/sf0.001", TableSpace.fresh(spark, "overdue_parts")
    lines, messages = inputs.jsonl_lines(spark, folder), inputs.messages(spark, folder)
    cuts = messages.agg(F.percentile_approx(F.unix_micros("timestamp"), [0.3, 0.6])).first()[0]
    part = sum(F.when(F.unix_micros("timestamp") > c, 1).otherwise(0) for c in cuts)
    for i in range(3):
        lines.where(F.pmod(F.xxhash64("line"), F.lit(3)) == i).write.mode("append").parquet(space.path("lines"))
        messages.where(part == i).write.mode("append").parquet(space.path("messages"))
        streams = [spark.readStream.schema(x.schema).parquet(space.path(name)) for x, name in ((lines, "lines"), (messages, "messages"))]
        drain(overdue_invoices(*streams, space))
    assert _alerts(spark.table(space.table(OVERDUE_TABLE))) == _expected(spark, folder)


def test_an_alert_needs_a_message_after_the_deadline(spark):
    # Made-up sales at minute 0; each step adds lines and messages, and the stream resumes.
    space, t0 = TableSpace.fresh(spark, "overdue_steps"), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    created = int(t0.timestamp() * 1000)
    line = lambda n: ("f", 1, json.dumps({"InvoiceNumber": n, "StoreID": "S", "CreatedTime": created}))
    value = lambda n: json.dumps({"InvoiceNumber": n}).encode()
    steps = [
        ([line("late"), line("in time"), line("never")], [("in time", 30.0)], set()),  # the clock stands at the deadline
        ([line("never")], [("late", 30.0001)], {"late", "never"}),
        ([line("never"), line("in time"), line("new")], [(None, 90)], {"late", "never", "new"}),
    ]
    schema = "value binary, topic string, partition int, offset long, timestamp timestamp"
    for lines, messages, want in steps:
        spark.createDataFrame(lines, JSONL_LINES).write.mode("append").parquet(space.path("lines"))
        rows = [(value(n), "invoices", 0, 0, t0 + dt.timedelta(minutes=m)) for n, m in messages]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(space.path("messages"))
        drain(overdue_invoices(spark.readStream.schema(JSONL_LINES).parquet(space.path("lines")), spark.readStream.schema(schema).parquet(space.path("messages")), space))
        assert {x[0] for x in _alerts(spark.table(space.table(OVERDUE_TABLE)))} == want


def test_returns_without_purchase(spark, folder, latest):
    moved = defaultdict(lambda: [0, 0])
    for r in latest:
        for x in r.InvoiceLineItems or []:
            if x and x.ItemCode is not None and x.ItemQty and r.CustomerCardNo is not None and r.CreatedTime is not None:
                moved[_key(r.CustomerCardNo), x.ItemCode, r.CreatedTime, r.InvoiceNumber][x.ItemQty < 0] += abs(x.ItemQty)
    by_item = defaultdict(list)
    for (card, item, time, number), (bought, returned) in moved.items():
        by_item[card, item].append((time, number, bought, returned))
    want = set()
    for (card, item), rows in by_item.items():
        for time, number, _, returned in rows:
            so_far = [sum(x[i] for x in rows if x[0] <= time) for i in (2, 3)]
            if returned and so_far[1] > so_far[0]:
                want.add((number, item, card, returned, *so_far))
    got = invoice_reports.returns_without_purchase(spark, folder).drop("StoreID", "CashierID", "return_time").collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_sales_star_schema(spark, folder, latest):
    want = Counter()
    for r in latest:
        for i, x in enumerate(r.InvoiceLineItems or [], 1):
            if x:
                amount = None if x.TotalValue is None else Decimal(repr(x.TotalValue)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                want[r.InvoiceNumber, i, _key(r.StoreID), _key(x.ItemCode), _key(r.CustomerCardNo), x.ItemQty, amount] += 1
    got = star_schema.sales_star_schema(spark, folder).collect()
    assert Counter((r.InvoiceNumber, r.line_no, r.StoreID, r.ItemCode, r.CustomerCardNo, r.quantity, r.amount) for r in got) == want
    for key, value in star_schema.DIMENSIONS.values():
        pairs = {(r[key], r[value]) for r in got}
        assert len(pairs) == len({k for k, _ in pairs}) == len({v for _, v in pairs})
        assert all((k is None) == (v is None) for k, v in pairs)


def test_keys_stay_when_messages_are_added(spark, data_root):
    bronze = inputs.bronze(spark, f"{data_root}/sf0.001", keep=("timestamp", "partition", "offset"))
    space = TableSpace.fresh(spark, "star_twice")
    cards = lambda rows: {r.CustomerCardNo: r.card_key for r in rows.select("CustomerCardNo", "card_key").distinct().collect()}
    before = cards(star_schema.update_star_schema(bronze.where("offset % 3 = 0"), space))
    whole = star_schema.update_star_schema(bronze, space)
    after = cards(whole)
    dimension = {r.CustomerCardNo: r.card_key for r in spark.table(space.table("cards")).collect()}
    assert before.items() <= (dimension | {None: None}).items() and len(after) > len(before)
    assert len(set(dimension.values())) == len(dimension)
    assert whole.count() == star_schema.sales_star_schema(spark, f"{data_root}/sf0.001").count()
