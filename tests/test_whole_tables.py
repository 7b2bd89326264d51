"""Streams read a table stored as a folder of files like one stored as a single file."""

import pytest
from pyspark.sql import functions as F
from ledgerline.functions.codec import json_string_field
from ledgerline.functions.money import sum_cents
from ledgerline.functions.timefmt import epoch_ms_to_date, epoch_ms_to_timestamp
from ledgerline.operators.invoices import decode_envelope


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    out = tmp_path_factory.mktemp("split")
    for name in ("invoice_messages", "trade_rows", "reward_balances"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_extreme_values_do_not_stop_a_report(spark):
    df = spark.createDataFrame([(1e19, 10**17), (2.005, 0)], "amount double, ms long")
    got = df.select(sum_cents("amount"), F.count(epoch_ms_to_timestamp("ms")), F.count(epoch_ms_to_date("ms"))).first()
    assert [float(got[0]), got[1], got[2]] == [2.01, 1, 1]


# Made-up payloads for the test, with the invoice number and amount that bronze reads from them.
ODD_PAYLOADS = [
    ("{'InvoiceNumber':'I1'}", (None, None)),
    ('{"InvoiceNumber":"I2","TotalAmount":"NaN"}', ("I2", None)),
    ('{"InvoiceNumber":"I3","TotalAmount":1.5} \n', ("I3", 1.5)),
    ('{"InvoiceNumber":"I4"} junk', (None, None)),
    ('{"InvoiceNumber":"I5"}{"InvoiceNumber":"I6"}', (None, None)),
    ('{"InvoiceNumber":"I7"},{"InvoiceNumber":"I8"}', (None, None)),
    ('[{"InvoiceNumber":"I9"}]', (None, None)),
    ("", (None, None)),
    (None, (None, None)),
]


def test_only_one_json_object_is_an_invoice(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(ODD_PAYLOADS)], "offset int, t string")
    found = decode_envelope(df.withColumn("value", F.col("t").cast("binary")), keep=("offset",)).orderBy("offset").collect()
    assert [(r.InvoiceNumber, r.TotalAmount) for r in found] == [want for _, want in ODD_PAYLOADS]
    fields = df.select(json_string_field(F.col("t"), "InvoiceNumber").alias("n"), json_string_field(F.col("t"), "InvoiceNumber", allow_numbers=True).alias("m"))
    assert [tuple(r) for r in fields.collect()] == [(want, want) for _, (want, _) in ODD_PAYLOADS]
