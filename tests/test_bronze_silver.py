"""Bronze decoding and silver flattening: permissive typing, no lost rows, explode rules."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.invoices import BRONZE_COLUMNS, LINE_ITEM_COLUMNS, decode_envelope, explode_line_items
from ledgerline.plans import inputs
from ledgerline.schemas import ENVELOPE

ADDRESS = '{"AddressLine": "1 Test Road", "City": "Testville", "State": "TS", "PinCode": "00001", "ContactNumber": "000"}'

# Made-up payloads for the test.
PAYLOADS = [
    '{"InvoiceNumber": "I1", "CreatedTime": 1700000000000, "TotalAmount": 12.5, "StoreID": "S1",'
    ' "DeliveryAddress": ' + ADDRESS + ','
    ' "InvoiceLineItems": [{"ItemCode": "A", "ItemQty": 2, "TotalValue": 10.0},'
    ' {"ItemCode": "A", "ItemQty": 2, "TotalValue": 10.0}, null]}\n',
    '{"InvoiceNumber": 42, "CreatedTime": "7", "NumberOfItems": 1.5, "TotalAmount": "12.5", "Unknown": 1,'
    ' "invoicenumber": "lower", "InvoiceLineItems": []}',
    '{"InvoiceNumber": "I3", "InvoiceLineItems": null}',
    '{"InvoiceNumber": "I4", "InvoiceLineItems": [{"ItemCode": "B", "ItemQty": 1}]}',
    "not json",
    "",
    None,
]


def _messages(spark):
    ts = dt.datetime(2023, 11, 14, 22, 13, 20)
    rows = [
        (b"S1", p.encode() if p is not None else None, "invoices", 0, i, ts, 0) for i, p in enumerate(PAYLOADS)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def test_bronze_keeps_every_row_and_types_permissively(spark):
    b = decode_envelope(_messages(spark), keep=("offset", "topic", "timestamp"))
    rows = {r.offset: r for r in b.collect()}
    assert len(rows) == len(PAYLOADS)
    assert rows[0].InvoiceNumber == "I1" and rows[0].CreatedTime == 1700000000000 and rows[0].TotalAmount == 12.5
    assert rows[0].DeliveryAddress.City == "Testville"
    assert rows[1].InvoiceNumber == "42"
    assert rows[1].CreatedTime is None and rows[1].NumberOfItems is None and rows[1].TotalAmount is None
    assert rows[1].InvoiceLineItems == []
    assert rows[2].InvoiceLineItems is None and rows[2].DeliveryAddress is None
    for bad in (4, 5, 6):
        assert all(rows[bad][f] is None for f in BRONZE_COLUMNS[2:])
        assert rows[bad].topic == "invoices"


def test_line_items_follow_the_explode_rules(spark):
    s = explode_line_items(decode_envelope(_messages(spark)))
    assert s.columns == LINE_ITEM_COLUMNS
    rows = s.collect()
    by_invoice = {}
    for r in rows:
        by_invoice.setdefault(r.InvoiceNumber, []).append(r)
    assert sorted(by_invoice) == ["I1", "I4"]
    first = by_invoice["I1"]
    assert len(first) == 3
    assert sorted((r.ItemCode or "", r.ItemQty or 0) for r in first) == [("", 0), ("A", 2), ("A", 2)]
    assert all(r.City == "Testville" and r.DeliveryAddress.State == "TS" for r in first)
    only = by_invoice["I4"][0]
    assert only.ItemCode == "B" and only.City is None and only.DeliveryAddress is None


def test_line_item_count_is_the_sum_of_array_sizes(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        b = inputs.bronze(spark, data_dir)
        sizes = F.when(F.col("InvoiceLineItems").isNotNull(), F.size("InvoiceLineItems")).otherwise(0)
        expected = b.agg(F.sum(sizes.cast("long"))).first()[0]
        assert inputs.line_items(spark, data_dir).count() == expected
