"""Alerts on exported invoices that do not reach the topic in time, while both are read as streams.

A join of two streams would report a missing match by the slower of two watermarks, so its result would
change with where batches are cut. Here the messages alone set the clock. Stream state holds each invoice
number's first message and its sales. Each batch judges the invoices it brings and the sales that still
waited after the batch before, which are kept beside the alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.codec import json_string_field, parse_invoice
from ledgerline.functions.timefmt import epoch_ms_to_timestamp
from ledgerline.operators.invoices import decode_envelope
from ledgerline.sources.tables import BatchTable, TableSpace, stream_id
from ledgerline.streaming.control import for_each_batch, state_on_disk

OVERDUE_TABLE = "overdue_invoices"
#: ``clock`` is set in one row of each batch, which has nothing else: the latest message's time.
COLUMNS = "invoice_number string, StoreID string, CreatedTime long, sale_time timestamp, deadline timestamp, overdue boolean, clock long"


def overdue_invoices(lines: DataFrame, messages: DataFrame, space: TableSpace, within_ms: int = 30 * 60 * 1000) -> StreamingQuery:
    """Append to table ``overdue_invoices`` each sale whose invoice no message held within ``within_ms`` of it.

    A sale is written once, when a message later than its deadline has come. Messages must come in the order
    of their timestamps; lines may come at any time, before or after their messages. Lines without an invoice
    number or a time are left out.
    """
    number, invoice = json_string_field(F.col("line"), "InvoiceNumber"), parse_invoice(F.col("line"))
    none = lambda kind: F.lit(None).cast(kind)
    sales = lines.select(number.alias("number"), F.inline(F.array(invoice))).where(epoch_ms_to_timestamp("CreatedTime").isNotNull() & F.col("number").isNotNull())
    sales = sales.select("number", F.struct("StoreID", "CreatedTime").alias("sale"), none("long").alias("arrived"))
    # Deadlines are whole milliseconds, so a message within one is later than its start.
    arrived = F.ceil(F.unix_micros("timestamp") / 1000).cast("long")
    sent = decode_envelope(messages, ("timestamp",)).select(F.col("InvoiceNumber").alias("number"), none("struct<StoreID:string,CreatedTime:bigint>").alias("sale"), arrived.alias("arrived"))
    # Messages without a number drive the clock too.
    invoices = sales.unionByName(sent).groupBy("number").agg(F.min("arrived").alias("first"), F.max("arrived").alias("latest"), F.collect_set("sale").alias("sales"))
    table = BatchTable(lines.sparkSession, space, OVERDUE_TABLE, COLUMNS, "SELECT invoice_number, StoreID, sale_time, deadline FROM {rows} WHERE overdue")

    def judge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        earlier = table.read(batch.sparkSession).where((F.col("stream") == stream_id(batch)) & (F.col("batch_id") < batch_id))
        last = earlier.agg(F.max("batch_id"), F.max("clock")).first()
        clock = max((x for x in (last[1], changed.agg(F.max("latest")).first()[0]) if x is not None), default=None)

        due = F.col("CreatedTime") + within_ms
        brought = changed.where("number IS NOT NULL").select(F.col("number").alias("invoice_number"), "first", F.inline("sales"))
        brought = brought.where(F.col("first").isNull() | (F.col("first") > due)).drop("first")
        known = earlier.where("overdue").select(F.col("invoice_number").alias("n"), F.col("StoreID").alias("s"), F.col("CreatedTime").alias("t"))
        fresh = brought.join(known, (F.col("invoice_number") == F.col("n")) & (F.col("CreatedTime") == F.col("t")) & F.col("StoreID").eqNullSafe(F.col("s")), "left_anti")
        waiting = earlier.where((F.col("batch_id") == F.lit(last[0])) & ~F.col("overdue")).select(*brought.columns)
        waiting = waiting.join(changed.select(F.col("number").alias("n")), F.col("invoice_number") == F.col("n"), "left_anti")
        judged = fresh.unionByName(waiting).select(
            "*", epoch_ms_to_timestamp("CreatedTime").alias("sale_time"), epoch_ms_to_timestamp(due).alias("deadline"),
            F.coalesce(due < F.lit(clock), F.lit(False)).alias("overdue"), none("long").alias("clock"),
        )
        now = batch.sparkSession.range(1).select(F.lit(clock).cast("long").alias("clock"))
        table.write(judged.unionByName(now, allowMissingColumns=True), batch_id)
        changed.unpersist()

    with state_on_disk(lines.sparkSession):
        return for_each_batch(invoices, judge, space.checkpoint(OVERDUE_TABLE))
