"""Invoice transformations: message envelope to bronze rows, bronze to line items.

Every function takes and returns a DataFrame and works the same on batch and streaming input.
None of them shuffles: decoding and flattening are per-row projections, so they pipeline with
the scan inside one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.codec import binary_to_string, parse_invoice
from ledgerline.schemas import HEADER_FIELDS, INVOICE_FIELDS

ITEM_FIELDS = ["ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue"]
# Address fields as flattened into line items; this order differs from the struct's.
FLAT_ADDRESS_FIELDS = ["AddressLine", "City", "State", "PinCode", "ContactNumber"]

BRONZE_COLUMNS = ["topic", "timestamp", *INVOICE_FIELDS]
LINE_ITEM_COLUMNS = [*HEADER_FIELDS, *ITEM_FIELDS, *FLAT_ADDRESS_FIELDS]


def decode_envelope(messages: DataFrame, keep: tuple[str, ...] = ("topic", "timestamp")) -> DataFrame:
    """Message envelope to bronze rows: ``keep`` columns, then the 17 invoice fields.

    The value is read as UTF-8 JSON. No row is dropped: a NULL, empty or broken payload gives
    NULL invoice fields. The fields are lifted by a generator of one row, since a later filter on
    them would move below a projection and parse every payload again.
    """
    return messages.select(*keep, F.inline_outer(F.array(parse_invoice(binary_to_string("value")))))


def header_columns(bronze: DataFrame) -> DataFrame:
    """The 15 invoice header columns: no message metadata, item count or item array."""
    return bronze.select(*HEADER_FIELDS)


def explode_line_items(bronze: DataFrame) -> DataFrame:
    """One row per invoice line item, header repeated, item and address fields flattened.

    A NULL or empty item array gives no row; NULL and repeated elements are kept. The address
    struct stays next to its flattened fields.
    """
    items = bronze.select(*HEADER_FIELDS, F.explode("InvoiceLineItems").alias("_item"))
    return items.select(
        *HEADER_FIELDS,
        *[F.col("_item")[f].alias(f) for f in ITEM_FIELDS],
        *[F.col("DeliveryAddress")[f].alias(f) for f in FLAT_ADDRESS_FIELDS],
    )
