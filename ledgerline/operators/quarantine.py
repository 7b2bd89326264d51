"""Messages whose payload cannot be read as a complete invoice, with the reasons why.

Bronze keeps every message (its parse is permissive); this operator names what went wrong so
that bad messages can be routed to a table of their own. The JSON kinds come from one VARIANT
parse per message, all in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.codec import binary_to_string, with_json_kinds

INTEGER_FIELDS = ["CreatedTime", "NumberOfItems"]
DOUBLE_FIELDS = ["TotalAmount", "TaxableAmount", "CGST", "SGST", "CESS"]

# The reason labels, in the sorted order they are reported in.
REASONS = ["bad_field_type", "bad_json", "empty_value", "no_invoice_number", "null_value"]


def parse_problems(messages: DataFrame) -> DataFrame:
    """Add ``reasons``: a sorted array of why a payload is not a complete invoice (empty if none).

    ``null_value``, ``empty_value`` and ``bad_json`` (not one JSON object) exclude the rest;
    otherwise ``no_invoice_number`` (missing, null or not a string) and ``bad_field_type`` (a
    present, non-null top-level field of the wrong JSON kind) can both apply.
    """
    fields = [*INTEGER_FIELDS, *DOUBLE_FIELDS, "DeliveryAddress", "InvoiceLineItems", "InvoiceNumber"]
    df = with_json_kinds(messages, binary_to_string("value"), fields, prefix="_k_")

    def wrong(f: str, ok: list[str]) -> Column:
        k = F.col(f"_k_{f}")
        return k.isNotNull() & (k != "NULL") & ~k.isin(*ok)

    bad_type = F.lit(False)
    for f in INTEGER_FIELDS:
        bad_type = bad_type | wrong(f, ["INTEGER"])
    for f in DOUBLE_FIELDS:
        bad_type = bad_type | wrong(f, ["INTEGER", "NUMBER"])
    bad_type = bad_type | wrong("DeliveryAddress", ["OBJECT"]) | wrong("InvoiceLineItems", ["ARRAY"])
    null_value = F.col("value").isNull()
    empty_value = F.length("value") == 0
    bad_json = F.coalesce(F.col("_k_"), F.lit("")) != "OBJECT"
    unreadable = null_value | empty_value | bad_json
    no_number = F.coalesce(F.col("_k_InvoiceNumber"), F.lit("")) != "STRING"
    flags = {
        "bad_field_type": ~unreadable & bad_type,
        "bad_json": ~null_value & ~empty_value & bad_json,
        "empty_value": empty_value,
        "no_invoice_number": ~unreadable & no_number,
        "null_value": null_value,
    }
    reasons = F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in REASONS]))
    out = df.withColumn("reasons", reasons)
    return out.drop(*[c for c in out.columns if c.startswith("_k_")])


def quarantined(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """The messages with at least one problem: ``keep`` columns and ``reasons``.

    The rows are kept through a one-element ``inline(filter(...))`` rather than ``where``:
    Catalyst pushes a filter below the projections and would re-evaluate every JSON-kind
    expression inside the predicate, while a generator evaluates ``reasons`` once per row.
    Works on batch and streaming input.
    """
    row = F.struct(*[F.col(c) for c in keep], F.col("reasons"))
    flagged = parse_problems(messages).select(row.alias("_row"))
    return flagged.select(F.inline(F.filter(F.array("_row"), lambda r: F.size(r["reasons"]) > 0)))
