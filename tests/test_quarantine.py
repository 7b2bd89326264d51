"""Quarantine of unreadable invoice messages: reasons per message, and the side table."""

import datetime as dt

import pytest

from ledgerline.operators.quarantine import quarantined
from ledgerline.schemas import ENVELOPE
from ledgerline.sources.messages import Topic
from ledgerline.sources.tables import TableSpace
from ledgerline.streaming import pipelines as P
from ledgerline.streaming.control import drain

GOOD = '{"InvoiceNumber": "I1", "CreatedTime": 1700000000000, "TotalAmount": 10.5, "InvoiceLineItems": []}'

# Made-up payloads for the test, each with the reasons it must get (empty: not quarantined).
CASES = [
    (GOOD, []),
    ("  " + GOOD + "\n", []),
    (None, ["null_value"]),
    (b"", ["empty_value"]),
    ("not json", ["bad_json"]),
    ("[1, 2]", ["bad_json"]),
    ('"I1"', ["bad_json"]),
    ('{"InvoiceNumber": "I1"', ["bad_json"]),
    ("{}", ["no_invoice_number"]),
    ('{"InvoiceNumber": null}', ["no_invoice_number"]),
    ('{"InvoiceNumber": 17}', ["no_invoice_number"]),
    ('{"InvoiceNumber": "I2", "CreatedTime": "1700000000000"}', ["bad_field_type"]),
    ('{"InvoiceNumber": "I3", "NumberOfItems": 1.5}', ["bad_field_type"]),
    ('{"InvoiceNumber": "I4", "CGST": "0.5"}', ["bad_field_type"]),
    ('{"InvoiceNumber": "I5", "CESS": true}', ["bad_field_type"]),
    ('{"InvoiceNumber": "I6", "DeliveryAddress": "Main St"}', ["bad_field_type"]),
    ('{"InvoiceNumber": "I7", "InvoiceLineItems": {"ItemCode": "A"}}', ["bad_field_type"]),
    ('{"InvoiceNumber": "I8", "TotalAmount": null, "DeliveryAddress": null}', []),
    ('{"InvoiceNumber": "I9", "TotalAmount": 7, "SGST": -1e3, "Extra": "x"}', []),
    ('{"CreatedTime": "x"}', ["bad_field_type", "no_invoice_number"]),
]


def _messages(spark):
    ts = dt.datetime(2023, 11, 14, 22, 13, 20)
    rows = []
    for i, (payload, _) in enumerate(CASES):
        value = payload.encode() if isinstance(payload, str) else payload
        rows.append((b"S1", value, "invoices", i % 2, i, ts, 0))
    return spark.createDataFrame(rows, ENVELOPE)


def _expected():
    return sorted((i, reasons) for i, (_, reasons) in enumerate(CASES) if reasons)


def test_reasons_per_message(spark):
    got = sorted((r.offset, list(r.reasons)) for r in quarantined(_messages(spark)).collect())
    assert got == _expected()


def test_payload_is_parsed_once(spark, capsys):
    quarantined(_messages(spark)).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1
    assert "Filter" not in plan


def test_stream_writes_side_table_and_bronze_keeps_all(spark):
    space = TableSpace.fresh(spark, "quarantine_test")
    _messages(spark).coalesce(1).write.parquet(space.path("topic"))
    topic = Topic(path=space.path("topic"))
    for q in [P.ingest_bronze(spark, topic, space), P.ingest_quarantine(spark, topic, space)]:
        drain(q)
    side = spark.table(space.table(P.QUARANTINE_TABLE))
    assert sorted((r.offset, list(r.reasons)) for r in side.collect()) == _expected()
    assert spark.table(space.table(P.BRONZE_TABLE)).count() == len(CASES)
