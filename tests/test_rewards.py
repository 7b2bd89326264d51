"""Customer rewards: the stateful and the additive stream, replays, NULL cards, exact money."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same
from ledgerline.operators.totals import customer_totals, customer_totals_exact
from ledgerline.operators.upsert import upsert_additive, upsert_replace
from ledgerline.operators.invoices import decode_envelope
from ledgerline.plans.reference_sql import reference_sql
from ledgerline.plans.reward_reports import reward_overflow_check
from ledgerline.schemas import ENVELOPE, REWARDS
from ledgerline.sources.messages import Topic
from ledgerline.sources.tables import TableSpace
from ledgerline.streaming import pipelines as P
from ledgerline.streaming.control import drain

# A made-up invoice for the tests: two items, total 55,570.
INVOICE = {
    "InvoiceNumber": "I1", "CreatedTime": 1700000000000, "StoreID": "S1", "PosID": "P1", "CashierID": "E1",
    "CustomerType": "MEMBER", "CustomerCardNo": "C1", "TotalAmount": 55570.0, "NumberOfItems": 2,
    "PaymentMethod": "CARD", "TaxableAmount": 55570.0, "CGST": 0.0, "SGST": 0.0, "CESS": 0.0,
    "DeliveryType": "DELIVERY",
    "DeliveryAddress": {"AddressLine": "1 Test Road", "City": "Testville", "ContactNumber": "000", "PinCode": "00001", "State": "TS"},
    "InvoiceLineItems": [
        {"ItemCode": "A", "ItemDescription": "Desk", "ItemPrice": 25000.0, "ItemQty": 2, "TotalValue": 50000.0},
        {"ItemCode": "B", "ItemDescription": "Lamp", "ItemPrice": 5570.0, "ItemQty": 1, "TotalValue": 5570.0},
    ],
}


def _messages(spark, payloads, start_offset=0):
    ts = dt.datetime(2023, 11, 14, 22, 13, 20)
    rows = [
        (b"S1", p.encode() if isinstance(p, str) else p, "invoices", 0, start_offset + i, ts, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def _send(spark, topic_path, payloads, start_offset=0):
    _messages(spark, payloads, start_offset).coalesce(1).write.mode("append").parquet(topic_path)


def _run_both(spark, space, target_initial):
    """Drain bronze, then both rewards streams; return their tables as {card: (amount, rewards)}."""
    drain(P.ingest_bronze(spark, Topic(path=space.path("topic")), space))
    out = {}
    for kind, fn in [("state", P.rewards_stateful), ("add", P.rewards_incremental)]:
        target = P.rewards_target(spark, space, target_initial, name=f"rewards_{kind}")
        drain(fn(P.read_bronze_stream(spark, space, 1), target, space.checkpoint(f"rewards_{kind}")))
        out[kind] = sorted(
            ((r.CustomerCardNo, r.total_amount, r.total_rewards) for r in target.read(spark).collect()),
            key=str,
        )
    return out


def test_sent_twice_doubles_in_both_streams(spark):
    space = TableSpace.fresh(spark, "rewards_test")
    empty = spark.createDataFrame([], REWARDS)
    _send(spark, space.path("topic"), [json.dumps(INVOICE)])
    first = _run_both(spark, space, empty)
    assert first["state"] == first["add"] == [("C1", Decimal("55570.00"), Decimal("1111.40"))]
    _send(spark, space.path("topic"), [json.dumps(INVOICE)], start_offset=1)
    second = _run_both(spark, space, empty)
    assert second["state"] == second["add"] == [("C1", Decimal("111140.00"), Decimal("2222.80"))]


def test_null_card_is_one_row_and_small_rewards_are_exact(spark):
    space = TableSpace.fresh(spark, "rewards_test")
    empty = spark.createDataFrame([], REWARDS)
    _send(spark, space.path("topic"), [json.dumps({"CustomerCardNo": None, "TotalAmount": 10.0}),
                                       json.dumps({"CustomerCardNo": "C2", "TotalAmount": 0.2})])
    _run_both(spark, space, empty)
    _send(spark, space.path("topic"), [json.dumps({"TotalAmount": 20.0}),
                                       json.dumps({"CustomerCardNo": "C2", "TotalAmount": 0.2}),
                                       "{bad", ""], start_offset=2)
    out = _run_both(spark, space, empty)
    for kind in ("state", "add"):
        rows = {r[0]: r for r in out[kind]}
        assert rows[None][1] == Decimal("30.00")
        assert rows["C2"][1:] == (Decimal("0.40"), Decimal("0.01"))
        assert sum(1 for r in out[kind] if r[0] is None) == 1


def test_replayed_batch_is_applied_once(spark):
    space = TableSpace.fresh(spark, "rewards_replay_test")
    _send(spark, space.path("topic"), [json.dumps(INVOICE)])
    _send(spark, space.path("topic"), [json.dumps({**INVOICE, "CustomerCardNo": "C9"})], start_offset=1)
    drain(P.ingest_bronze(spark, Topic(path=space.path("topic")), space, max_files_per_trigger=1))
    target = P.rewards_target(spark, space, spark.createDataFrame([("C1", Decimal("100.00"), None)], REWARDS))
    ckpt = space.checkpoint("rewards")

    def crash(batch_id):
        if batch_id == 1:
            raise RuntimeError("injected failure after the table write")

    with pytest.raises(Exception):
        drain(P.rewards_incremental(P.read_bronze_stream(spark, space, 1), target, ckpt, after_write=crash))
    drain(P.rewards_incremental(P.read_bronze_stream(spark, space, 1), target, ckpt))
    got = sorted((r.CustomerCardNo, r.total_amount, r.total_rewards) for r in target.read(spark).collect())
    assert got == [("C1", Decimal("55670.00"), Decimal("1111.40")), ("C9", Decimal("55570.00"), Decimal("1111.40"))]


def test_upserts_with_repeated_and_null_target_keys(spark):
    target = spark.createDataFrame(
        [("A", Decimal("1.00"), Decimal("0.02")), ("A", Decimal("2.00"), None), (None, Decimal("5.00"), Decimal("0.10")),
         ("K", Decimal("7.00"), Decimal("0.14"))],
        REWARDS,
    )
    source = spark.createDataFrame(
        [("A", Decimal("10.00"), Decimal("0.20")), (None, Decimal("1.00"), None), ("N", None, None)], REWARDS
    )
    add = sorted(map(tuple, upsert_additive(target, source, "CustomerCardNo", ["total_amount", "total_rewards"]).collect()), key=str)
    assert add == sorted([
        ("A", Decimal("11.00"), Decimal("0.22")), ("A", Decimal("12.00"), Decimal("0.20")),
        (None, Decimal("6.00"), Decimal("0.10")), ("K", Decimal("7.00"), Decimal("0.14")), ("N", None, None),
    ], key=str)
    rep = sorted(map(tuple, upsert_replace(target, source, "CustomerCardNo", ["total_amount", "total_rewards"]).collect()), key=str)
    assert rep == sorted([
        ("A", Decimal("10.00"), Decimal("0.20")), ("A", Decimal("10.00"), Decimal("0.20")),
        (None, Decimal("1.00"), None), ("K", Decimal("7.00"), Decimal("0.14")), ("N", None, None),
    ], key=str)
    legacy = upsert_additive(target, source, "CustomerCardNo", ["total_amount"], null_safe=False)
    assert legacy.where("CustomerCardNo IS NULL").count() == 2


def test_totals_do_not_depend_on_partitioning(spark):
    rows = [(json.dumps({"CustomerCardNo": f"C{i % 7}", "TotalAmount": 0.1 + i / 3}),) for i in range(500)]
    msgs = _messages(spark, [r[0] for r in rows])
    bronze = decode_envelope(msgs)
    a = sorted(map(tuple, customer_totals(bronze.repartition(1)).collect()))
    b = sorted(map(tuple, customer_totals(bronze.repartition(13)).collect()))
    assert a == b
    exact = customer_totals_exact(bronze).collect()
    assert all(r.total_rewards.as_tuple().exponent == -4 for r in exact)


def test_overflow_check_flags_totals_past_the_old_columns(spark, tmp_path):
    """Made-up tables: one card crosses 100,000,000.00 after the upsert, one new card is born past
    it, one stays below, and a NULL card's existing total is exactly at the limit."""
    def invoice(card, amount):
        return json.dumps(dict(INVOICE, CustomerCardNo=card, TotalAmount=amount))

    payloads = [invoice("BIG", 99_999_999.5), invoice("BIG", 0.5), invoice("NEW", 150_000_000.0), invoice("SMALL", 10.0)]
    data_dir = str(tmp_path)
    _messages(spark, payloads).write.parquet(f"{data_dir}/invoice_messages.parquet")
    money10 = pa.decimal128(10, 2)
    pq.write_table(
        pa.table(
            {
                "CustomerCardNo": pa.array(["BIG", "SMALL", None], pa.string()),
                "total_amount": pa.array([Decimal("1.00"), Decimal("5.00"), Decimal("99999999.99")], money10),
                "total_rewards": pa.array([Decimal("0.02"), Decimal("0.10"), Decimal("2000000.00")], money10),
            }
        ),
        f"{data_dir}/reward_balances.parquet",
    )
    got = sorted((r.CustomerCardNo, r.total_amount) for r in reward_overflow_check(spark, data_dir).collect())
    assert got == [("BIG", Decimal("100000001.00")), ("NEW", Decimal("150000000.00"))]
    assert_same(reward_overflow_check(spark, data_dir), reference_sql("reward_overflow_check"), data_dir)
