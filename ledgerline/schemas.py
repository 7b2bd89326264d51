"""Fixed schemas of the invoice, message and trade data.

Schemas are declared, never inferred: a stream must keep one schema for its whole life, and
inference would need a pass over the data before the stream starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Delivery address of an invoice, in the field order of the point-of-sale export.
ADDRESS = T.StructType(
    [
        T.StructField("AddressLine", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("ContactNumber", T.StringType()),
        T.StructField("PinCode", T.StringType()),
        T.StructField("State", T.StringType()),
    ]
)

LINE_ITEM = T.StructType(
    [
        T.StructField("ItemCode", T.StringType()),
        T.StructField("ItemDescription", T.StringType()),
        T.StructField("ItemPrice", T.DoubleType()),
        T.StructField("ItemQty", T.LongType()),
        T.StructField("TotalValue", T.DoubleType()),
    ]
)

# The 17 fields of one invoice JSON document, in bronze column order.
INVOICE = T.StructType(
    [
        T.StructField("InvoiceNumber", T.StringType()),
        T.StructField("CreatedTime", T.LongType()),
        T.StructField("StoreID", T.StringType()),
        T.StructField("PosID", T.StringType()),
        T.StructField("CashierID", T.StringType()),
        T.StructField("CustomerType", T.StringType()),
        T.StructField("CustomerCardNo", T.StringType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("NumberOfItems", T.LongType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("TaxableAmount", T.DoubleType()),
        T.StructField("CGST", T.DoubleType()),
        T.StructField("SGST", T.DoubleType()),
        T.StructField("CESS", T.DoubleType()),
        T.StructField("DeliveryType", T.StringType()),
        T.StructField("DeliveryAddress", ADDRESS),
        T.StructField("InvoiceLineItems", T.ArrayType(LINE_ITEM)),
    ]
)

INVOICE_FIELDS = [f.name for f in INVOICE.fields]

# Invoice header: every invoice field except the item count and the item array.
HEADER_FIELDS = [f for f in INVOICE_FIELDS if f not in ("NumberOfItems", "InvoiceLineItems")]

# Columns of a message read from a topic (the Kafka source's envelope).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Raw invoice export files, one row per text line.
JSONL_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Landing table of trades as inserted; the event time is still text.
TRADE = T.StructType(
    [
        T.StructField("trade_date", T.StringType()),
        T.StructField("broker_code", T.StringType()),
        T.StructField("created_time", T.StringType()),
        T.StructField("trade_type", T.StringType()),
        T.StructField("trade_amount", T.DecimalType(12, 2)),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TRADE_FIELDS = ["trade_date", "broker_code", "created_time", "trade_type", "trade_amount"]

# Customer rewards totals. Stored totals are widened from decimal(10,2) to decimal(18,2) so
# that a lifetime total of 100 million or more is kept instead of overflowing.
MONEY = T.DecimalType(18, 2)
LEGACY_MONEY = T.DecimalType(10, 2)
REWARDS = T.StructType(
    [
        T.StructField("CustomerCardNo", T.StringType()),
        T.StructField("total_amount", MONEY),
        T.StructField("total_rewards", MONEY),
    ]
)
