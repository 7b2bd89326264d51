"""Jobs about resent, amended, late, lost and undelivered data, against plain computations and made-up rows."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.rescue import rescued_fields
from ledgerline.plans import inputs, invoice_reports
from ledgerline.sources.messages import Topic, messages_from_lines, publish, read_messages
from ledgerline.sources.tables import TableSpace
from ledgerline.streaming import corrections
from ledgerline.streaming.control import drain

CENT = Decimal("0.01")
T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def bronze(spark, folder):
    return inputs.bronze(spark, folder, keep=("timestamp", "partition", "offset")).collect()


def _latest(bronze):
    last = {}
    for r in sorted(bronze, key=lambda r: (r.timestamp, r.partition, r.offset)):
        last[r.InvoiceNumber if r.InvoiceNumber is not None else (r.partition, r.offset)] = r
    return last


def _rewards(rows):
    sums, n = defaultdict(list), Counter()
    for r in rows:
        n[r.CustomerCardNo] += 1
        if r.TotalAmount is not None:
            sums[r.CustomerCardNo].append(Decimal(repr(r.TotalAmount)).quantize(CENT, ROUND_HALF_UP))
    total = {c: sum(sums[c]) if sums[c] else None for c in n}
    return {(c, t, None if t is None else (t * 2 / 100).quantize(CENT, ROUND_HALF_UP), n[c]) for c, t in total.items()}


def test_items_bought_together(spark, folder, bronze):
    baskets = [{i.ItemCode for i in r.InvoiceLineItems or [] if i and i.ItemCode is not None and (i.ItemQty or 0) > 0} for k, r in _latest(bronze).items() if isinstance(k, str)]
    baskets = [b for b in baskets if b]
    single = Counter(x for b in baskets for x in b)
    pairs = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    want = {(a, b, n, single[a], single[b], round(n * len(baskets) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items() if n * 1000 >= len(baskets)}
    got = invoice_reports.items_bought_together(spark, folder).collect()
    assert want and {(*tuple(r)[:5], round(r.lift, 9)) for r in got} == want


def test_nothing_is_left_to_send_after_republishing(spark):
    # Made-up export lines; the topic starts with one of the invoices.
    lines = spark.createDataFrame([("f", i, json.dumps({"InvoiceNumber": n})) for i, n in enumerate(["I1", "I2", "I2", None])], "file_name string, line_no long, line string")
    topic = Topic(path=TableSpace.fresh(spark, "resend").path("topic"))
    publish(messages_from_lines(lines.where("line_no = 0")), topic)
    missing = invoice_reports.undelivered_lines(lines, read_messages(spark, topic))
    assert [r.line_no for r in missing.collect()] == [1]
    publish(messages_from_lines(missing), topic)
    assert invoice_reports.undelivered_lines(lines, read_messages(spark, topic)).count() == 0


# A made-up payload with fields that bronze cannot hold.
ODD = {
    "InvoiceNumber": "I1", "CreatedTime": "soon", "Coupon": {"Code": "X"}, "PosID": None, "Note": None,
    "DeliveryAddress": {"City": "Pune", "Floor": 3},
    "InvoiceLineItems": [{"ItemCode": "a", "Colour": " red "}, {"ItemCode": "b"}],
}


def test_rescued_fields(spark):
    texts = [json.dumps(ODD), '{"InvoiceLineItems":[{"ItemCode":"a","ItemQty":"x"}]}', '{"DeliveryAddress":"Main St"}', "{}", "junk", None, '{"A":1} {"B":2}', '{"A":1,"A":2}']
    rows = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "partition int, offset long, t string").withColumn("value", F.col("t").cast("binary"))
    got = {(r.offset, r.path): (r.reason, r.value) for r in rescued_fields(rows).collect()}
    first = {path: v for (at, path), v in got.items() if at == 0}
    assert first == {
        "$.CreatedTime": ("misfit", "soon"), "$.Coupon": ("unknown", '{"Code":"X"}'), "$.DeliveryAddress.Floor": ("unknown", "3"),
        "$.InvoiceLineItems[0].Colour": ("unknown", " red "),
    }
    assert got[1, "$.InvoiceLineItems[0].ItemQty"] == ("misfit", "x")
    assert got[2, "$.DeliveryAddress"] == ("misfit", "Main St") and (7, "$.A") in got
    assert {at for at, _ in got} == {0, 1, 2, 7} and len(got) == 7


def test_rescued_fields_of_odd_items(spark):
    # Made-up payloads with missing, repeated and empty items and names.
    texts = [
        '{"InvoiceLineItems":[null,{},{"ItemCode":null,"Odd":null},{"ItemQty":1.5,"ItemQty":2,"":[1, null]}]}',
        '{"InvoiceLineItems":[{"Odd":1},"x"],"Odd":1,"Odd":2}', '{"InvoiceLineItems":[]}', '{"InvoiceLineItems":{"ItemCode":"a"}}',
    ]
    rows = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "partition int, offset long, t string").withColumn("value", F.col("t").cast("binary"))
    got = sorted((r.offset, r.path, r.reason, r.value) for r in rescued_fields(rows).collect())
    assert got == [
        (0, "$.InvoiceLineItems[3].", "unknown", "[1,null]"), (1, "$.InvoiceLineItems", "misfit", '[{"Odd":1},"x"]'), (1, "$.Odd", "unknown", "1"),
        (3, "$.InvoiceLineItems", "misfit", '{"ItemCode":"a"}'),
    ]


def test_rescue_parses_all_items_of_a_payload_at_once(spark, capsys):
    rows = spark.createDataFrame([], "partition int, offset long, value binary")
    rescued_fields(rows).explain()
    plan = capsys.readouterr().out
    # The payload as names and as an invoice, its address, and its items; no name is looked up by a loop over the others.
    assert plan.count("from_json(") == 4 and "exists(" not in plan


def test_amendments_and_replays_across_batches(spark):
    # Made-up invoices in two arrivals: one moves to another card, an old version of one comes late.
    columns = "InvoiceNumber string, CustomerCardNo string, TotalAmount double, StoreID string, CreatedTime long, timestamp timestamp, partition int, offset long, topic string"
    arrivals = [
        [("I1", "C1", 10.0, "S1", 0, 2), ("I2", "C1", 5.0, "S1", 0, 2), (None, "C2", 1.0, "S1", 0, 2)],
        [("I1", "C2", 20.0, "S2", 900_000, 3), ("I2", "C3", 7.0, "S2", 900_000, 1), ("I3", "C1", None, "S3", -900_000, 3)],
    ]
    space = TableSpace.fresh(spark, "amended")
    for batch, arrived in enumerate(arrivals):
        rows = [(*r[:5], T0 + dt.timedelta(minutes=r[5]), 0, 10 * batch + i, "invoices") for i, r in enumerate(arrived)]
        frame = spark.createDataFrame(rows, columns)
        frame.coalesce(1).write.mode("append").parquet(space.path("in"))
        stream = spark.readStream.schema(frame.schema).parquet(space.path("in"))
        drain(corrections.amended_rewards(stream, space))
        drain(corrections.shared_card_alerts(stream, space))
    want = {("C1", Decimal("5.00"), Decimal("0.10"), 2), ("C2", Decimal("21.00"), Decimal("0.42"), 2)}
    alerts = {("C1", "I3", "I1"), ("C1", "I3", "I2")}
    for replayed in (False, True):
        if replayed:  # as after a crash before the last batch was marked as done
            for job in ("rewards", "card_alerts"):
                for done in ("1", ".1.crc"):
                    (Path(space.checkpoint(job).removeprefix("file:")) / "commits" / done).unlink()
            drain(corrections.amended_rewards(stream, space))
            drain(corrections.shared_card_alerts(stream, space))
        assert {tuple(r) for r in spark.table(space.table("rewards")).collect()} == want
        found = spark.table(space.table("card_alerts")).collect()
        assert len(found) == 2 and {(r.CustomerCardNo, r.first_invoice, r.second_invoice) for r in found} == alerts
