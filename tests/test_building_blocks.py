"""Building blocks without reference SQL, checked by exact round trips and brute force."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.invoices import FLAT_ADDRESS_FIELDS
from ledgerline.operators.totals import customer_totals_exact
from ledgerline.plans import building_blocks as B
from ledgerline.plans import inputs
from tests.compare import bag, spark_rows

FOLDERS = ["odd", "sf0.001"]


def _same(a, b) -> None:
    assert bag(spark_rows(a)) == bag(spark_rows(b))


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_stream_copy_holds_every_message_once(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    _same(B.topic_stream_copy(spark, data), inputs.messages(spark, data))


@pytest.mark.parametrize("folder", FOLDERS)
def test_bronze_stream_copy_equals_bronze(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    copy = B.bronze_stream_copy(spark, data)
    _same(copy.select("InvoiceNumber", "TotalAmount", "timestamp"), inputs.bronze(spark, data).select("InvoiceNumber", "TotalAmount", "timestamp"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_foreach_batch_writes_each_row_once_over_several_batches(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    got = B.bronze_batches(spark, data, segments=3)
    assert got.select("batch_id").distinct().count() >= 2
    want = inputs.bronze(spark, data).select("InvoiceNumber", "StoreID", "TotalAmount")
    _same(got.drop("batch_id"), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_sql_totals_add_up_to_card_totals(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    per_batch = B.batch_card_totals_sql(spark, data, segments=3)
    assert per_batch.select("batch_id").distinct().count() >= 2
    summed = per_batch.groupBy("CustomerCardNo").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("a"), F.sum("total_rewards").cast("decimal(30,4)").alias("r")
    )
    want = customer_totals_exact(inputs.bronze(spark, data)).toDF("CustomerCardNo", "a", "r")
    _same(summed, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parsed_payload_fields_equal_bronze(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    parsed = B.parsed_payloads(spark, data).select("partition", "offset", "invoice.InvoiceNumber", "invoice.TotalAmount")
    bronze = inputs.bronze(spark, data, keep=("partition", "offset")).select("partition", "offset", "InvoiceNumber", "TotalAmount")
    _same(parsed, bronze)


def _brute_string_field(raw: bytes | None, name: str):
    if raw is None:
        return None
    try:
        doc = json.loads(raw.decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    v = doc.get(name)
    return v if isinstance(v, str) else None


def test_message_fields_match_a_plain_json_reader(spark, data_root):
    data = f"{data_root}/odd"
    got = {(r.partition, r.offset): (r.StoreID, r.InvoiceNumber) for r in B.message_fields(spark, data).collect()}
    msgs = inputs.messages(spark, data).select("partition", "offset", "value").collect()
    assert len(got) == len(msgs)
    for m in msgs:
        raw = bytes(m.value) if m.value is not None else None
        want = (_brute_string_field(raw, "StoreID"), _brute_string_field(raw, "InvoiceNumber"))
        assert got[(m.partition, m.offset)] == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_item_structs_one_row_per_element(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    items = B.line_item_structs(spark, data)
    sizes = inputs.bronze(spark, data).select(F.size("InvoiceLineItems").alias("n")).where("n > 0")
    assert items.count() == sizes.agg(F.sum("n")).first()[0]
    assert items.where("pos < 0").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_flattened_addresses_equal_struct_fields(spark, data_root, folder):
    rows = B.flattened_addresses(spark, f"{data_root}/{folder}").collect()
    assert rows
    for r in rows:
        a = r.DeliveryAddress
        assert tuple(r[f] for f in FLAT_ADDRESS_FIELDS) == tuple(a[f] if a is not None else None for f in FLAT_ADDRESS_FIELDS)


def test_derived_and_dropped_columns(spark, data_root):
    data = f"{data_root}/odd"
    d = B.derived_invoice_columns(spark, data)
    assert d.columns == ["InvoiceNumber", "StoreID", "CreatedTime", "TotalAmount", "created_at", "sale_date", "amount", "n_items"]
    for r in d.where(F.col("CreatedTime").isNotNull()).collect():
        when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.CreatedTime)
        assert r.sale_date == when.date()
    slim = B.slim_line_items(spark, data)
    assert "DeliveryAddress" not in slim.columns and "City" in slim.columns
    assert slim.count() == inputs.line_items(spark, data).count()
