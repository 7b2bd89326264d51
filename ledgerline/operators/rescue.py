"""Payload data that has no place in bronze: unknown fields, and values that do not fit their column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.codec import binary_to_string, json_fields, once, parse_invoice
from ledgerline.schemas import ADDRESS, INVOICE, LINE_ITEM

LOST = "array<struct<path: string, reason: string, value: string>>"


def _lost(fields: Column, read: Column, schema: T.StructType, path: Column) -> Column:
    """The members of a JSON object (``fields``: names to texts) that ``read``, its typed form, does not have."""
    kept = F.array(*(F.when(read[f].isNotNull(), F.lit(f)) for f in schema.names))
    missing = F.filter(F.array_except(F.map_keys(fields), kept), lambda k: fields[k].isNotNull())
    reason = lambda k: F.when(k.isin(schema.names), "misfit").otherwise("unknown")
    return F.transform(missing, lambda k: F.struct(F.concat(path, F.lit("."), k).alias("path"), reason(k).alias("reason"), fields[k].alias("value")))


def _lost_from_item(fields: Column, item: Column, path: Column) -> Column:
    return F.coalesce(_lost(fields, item, LINE_ITEM, path), F.array().cast(LOST))


def rescued_fields(messages: DataFrame) -> DataFrame:
    """(partition, offset, path, reason, value): each place in a payload whose value bronze does not hold.

    The reason is ``unknown`` for a field outside the invoice schema, else ``misfit``. Of a lost object
    or array only the outermost place is listed. Works on batch and streaming input.
    """
    text = binary_to_string("value")
    both = F.struct(json_fields(text).alias("fields"), parse_invoice(text).alias("invoice"))
    rows = messages.select("partition", "offset", F.inline(F.array(both)))
    fields, invoice = F.col("fields"), F.col("invoice")
    address = once(json_fields(fields["DeliveryAddress"]), lambda found: _lost(found, invoice["DeliveryAddress"], ADDRESS, F.lit("$.DeliveryAddress")))
    listed = F.from_json(fields["InvoiceLineItems"], "array<map<string, string>>")
    place = lambda i: F.concat(F.lit("$.InvoiceLineItems["), i.cast("string"), F.lit("]"))
    items = F.flatten(F.transform(listed, lambda item, i: _lost_from_item(item, F.get(invoice["InvoiceLineItems"], i), place(i))))
    parts = [_lost(fields, invoice, INVOICE, F.lit("$")), F.when(invoice["DeliveryAddress"].isNotNull(), address), F.when(invoice["InvoiceLineItems"].isNotNull(), items)]
    return rows.select("partition", "offset", F.inline(F.concat(*(F.coalesce(x, F.array().cast(LOST)) for x in parts))))
