"""Batch reports over bronze invoices and their line items.

Each job reads the message table, decodes it once (``from_json`` with a fixed schema) and
aggregates with built-in expressions. Amounts are summed as exact decimals of cents. Grouping
is a hash aggregate with a partial (map-side) step, so a hot store or card adds one row per map
task to the shuffle, not one per invoice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.codec import binary_to_string, json_doc, json_kind, json_string_field, once, string_member
from ledgerline.functions.money import cents, money, sum_cents
from ledgerline.functions.text import norm_key
from ledgerline.functions.timefmt import epoch_ms_to_date, epoch_ms_to_month, epoch_ms_to_timestamp
from ledgerline.operators.invoices import decode_envelope, header_columns
from ledgerline.operators.quarantine import quarantined
from ledgerline.operators.totals import customer_totals
from ledgerline.operators.windows import prior_max, window_totals
from ledgerline.plans import inputs
from ledgerline.sources.tables import written

ITEM_CODE_SUPPORT = 0.001


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 header columns of every bronze row."""
    return header_columns(inputs.bronze(spark, data_dir))


def card_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount and 2% rewards per customer card over all bronze rows."""
    return customer_totals(inputs.bronze(spark, data_dir))


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice count, sales and tax per store and UTC sale day."""
    b = inputs.bronze(spark, data_dir).where(F.col("CreatedTime").isNotNull())
    tax = sum_cents("CGST") + sum_cents("SGST") + sum_cents("CESS")
    return b.groupBy("StoreID", epoch_ms_to_date("CreatedTime").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_invoices"),
        sum_cents("TotalAmount").alias("total_amount"),
        money(tax).alias("total_tax"),
    )


def store_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per store per one-hour tumbling event-time window; nothing is dropped as late."""
    b = inputs.bronze(spark, data_dir).where(F.col("CreatedTime").isNotNull())
    b = b.withColumn("event_time", epoch_ms_to_timestamp("CreatedTime"))
    return window_totals(
        b,
        "event_time",
        "1 hour",
        [F.count(F.lit(1)).alias("n_invoices"), sum_cents("TotalAmount").alias("total_amount")],
        keys=["StoreID"],
    )


def return_invoices_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value of return invoices (negative total) per store and sale day."""
    b = inputs.bronze(spark, data_dir).where((F.col("TotalAmount") < 0) & F.col("CreatedTime").isNotNull())
    return b.groupBy("StoreID", epoch_ms_to_date("CreatedTime").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_returns"),
        sum_cents("TotalAmount").alias("return_amount"),
    )


def item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, value and price range per item code over all line items."""
    items = inputs.line_items(spark, data_dir)
    return items.groupBy("ItemCode").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("InvoiceNumber").alias("n_invoices"),
        F.sum("ItemQty").alias("total_qty"),
        sum_cents("TotalValue", zero_if_empty=False).alias("total_value"),
        F.min("ItemPrice").alias("min_price"),
        F.max("ItemPrice").alias("max_price"),
    )


def top_items_by_store(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling item codes by quantity in each store (ties by code).

    The rank filter runs after the per-(store, item) aggregate, and Spark applies it as a
    group limit before the window's shuffle, so each task ships at most ``k`` rows per store.
    """
    items = inputs.line_items(spark, data_dir).where(F.col("StoreID").isNotNull() & F.col("ItemCode").isNotNull())
    qty = items.groupBy("StoreID", "ItemCode").agg(F.coalesce(F.sum("ItemQty"), F.lit(0)).alias("qty"))
    w = Window.partitionBy("StoreID").orderBy(F.col("qty").desc(), F.col("ItemCode").asc())
    ranked = qty.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("StoreID", F.col("rank").cast("int").alias("rank"), "ItemCode", F.col("qty").cast("bigint"))


def delivery_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice count and sales per delivery state and city (case and outer spaces ignored)."""
    b = inputs.bronze(spark, data_dir).where(F.col("DeliveryAddress").isNotNull())
    return b.groupBy(
        norm_key(F.col("DeliveryAddress.State")).alias("State"), norm_key(F.col("DeliveryAddress.City")).alias("City")
    ).agg(F.count(F.lit(1)).alias("n_invoices"), sum_cents("TotalAmount").alias("total_amount"))


PAYMENT_METHODS = ["CARD", "CASH", "UPI", "WALLET"]


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, sales split by payment method, all methods in one aggregate."""
    b = inputs.bronze(spark, data_dir).withColumn("_m", norm_key("PaymentMethod"))
    known = F.col("_m").isin(*PAYMENT_METHODS)
    aggs = [money(F.coalesce(F.sum(F.when(F.col("_m") == m, cents("TotalAmount"))), F.lit(0))).alias(m.lower()) for m in PAYMENT_METHODS]
    other = money(F.coalesce(F.sum(F.when(~known | F.col("_m").isNull(), cents("TotalAmount"))), F.lit(0)))
    return b.groupBy("StoreID").agg(*aggs, other.alias("other"))


def tax_totals_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxable amount and each tax per delivery state and UTC sale month."""
    b = inputs.bronze(spark, data_dir).where(F.col("CreatedTime").isNotNull())
    return b.groupBy(
        norm_key(F.col("DeliveryAddress.State")).alias("state"), epoch_ms_to_month("CreatedTime").alias("month")
    ).agg(
        sum_cents("TaxableAmount").alias("taxable"),
        sum_cents("CGST").alias("cgst"),
        sum_cents("SGST").alias("sgst"),
        sum_cents("CESS").alias("cess"),
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: invoices, first and last purchase, total spent and stores visited."""
    b = inputs.bronze(spark, data_dir).where(F.col("CustomerCardNo").isNotNull())
    return b.groupBy("CustomerCardNo").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        epoch_ms_to_timestamp(F.min("CreatedTime")).alias("first_purchase"),
        epoch_ms_to_timestamp(F.max("CreatedTime")).alias("last_purchase"),
        sum_cents("TotalAmount", zero_if_empty=False).alias("total_amount"),
        F.count_distinct("StoreID").alias("n_stores"),
    )


def invoice_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose declared item count or taxable amount disagrees with their items."""
    b = inputs.bronze(spark, data_dir).where(F.col("InvoiceNumber").isNotNull())
    items = F.col("InvoiceLineItems")
    n_lines = F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("int")
    zero = F.lit(0).cast(T.DecimalType(38, 2))
    line_total = money(F.aggregate(items, zero, lambda acc, x: acc + F.coalesce(cents(x["TotalValue"]), F.lit(0))))
    line_total = F.when(items.isNull(), money(F.lit(0))).otherwise(line_total)
    r = b.select(
        "InvoiceNumber",
        "NumberOfItems",
        n_lines.alias("n_lines"),
        "TaxableAmount",
        line_total.alias("line_total"),
    )
    r = r.withColumns(
        {
            "count_mismatch": F.col("NumberOfItems").isNull() | (F.col("NumberOfItems") != F.col("n_lines")),
            "value_mismatch": F.col("TaxableAmount").isNull() | (money(cents("TaxableAmount")) != F.col("line_total")),
        }
    )
    return r.where(F.col("count_mismatch") | F.col("value_mismatch"))


def cashier_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and sales per store, point of sale and cashier."""
    b = inputs.bronze(spark, data_dir)
    return b.groupBy("StoreID", "PosID", "CashierID").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        sum_cents("TotalAmount").alias("total_amount"),
        epoch_ms_to_timestamp(F.min("CreatedTime")).alias("first_sale"),
        epoch_ms_to_timestamp(F.max("CreatedTime")).alias("last_sale"),
    )


def ingest_latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per store, approximate 50th/95th/99th percentile and exact maximum of the delay from sale
    to message time. ``percentile_approx`` is a mergeable sketch: rank error at most n/accuracy."""
    b = inputs.bronze(spark, data_dir).where(F.col("CreatedTime").isNotNull())
    delay = (F.unix_millis("timestamp") - F.col("CreatedTime")).alias("delay_ms")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    g = b.groupBy("StoreID").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max(delay).alias("max_delay_ms"))
    return g.select(
        "StoreID",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p95_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
        F.col("max_delay_ms").cast("bigint"),
    )


def distinct_cards_per_store_day(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct cards per store and sale day with a mergeable HLL sketch.

    The sketch keeps exact coupons while a group is small, so small counts are exact; with
    ``lg_k`` 14 the relative standard error is about 0.8%.
    """
    b = inputs.bronze(spark, data_dir).where(F.col("CreatedTime").isNotNull() & F.col("CustomerCardNo").isNotNull())
    g = b.groupBy("StoreID", epoch_ms_to_date("CreatedTime").alias("sale_date")).agg(
        F.hll_sketch_agg("CustomerCardNo", lg_k).alias("_s")
    )
    return g.select("StoreID", "sale_date", F.hll_sketch_estimate("_s").cast("bigint").alias("approx_cards"))


def frequent_item_codes(spark: SparkSession, data_dir: str, support: float = ITEM_CODE_SUPPORT) -> DataFrame:
    """Item codes whose line count exceeds ``support`` of all line items, with their counts.

    A partial aggregate counts codes map-side, so the shuffle carries one row per code and map
    task. The total is a scalar subquery over those per-code counts, so it reuses their shuffle
    instead of scanning and parsing the topic a second time.
    """
    items = inputs.line_items(spark, data_dir).where(F.col("ItemCode").isNotNull())
    counts = items.groupBy("ItemCode").agg(F.count(F.lit(1)).alias("est_lines"))
    n = counts.agg(F.sum("est_lines")).scalar()
    return counts.where(F.col("est_lines") > n * F.lit(support))


def customer_card_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers that differ only in case or outer white space, with every variant."""
    cards = inputs.bronze(spark, data_dir).select("CustomerCardNo").unionByName(
        inputs.reward_balances(spark, data_dir).select("CustomerCardNo")
    )
    cards = cards.where(F.col("CustomerCardNo").isNotNull())
    per_text = cards.groupBy(norm_key("CustomerCardNo").alias("norm"), "CustomerCardNo").agg(F.count(F.lit(1)).alias("_n"))
    g = per_text.groupBy("norm").agg(
        F.array_sort(F.collect_list("CustomerCardNo")).alias("variants"), F.sum("_n").alias("n_rows")
    )
    return g.where(F.size("variants") >= 2)


def duplicate_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers sent more than once, and whether the copies differ.

    Distinct payloads are counted by their SHA-256 digests, so the distinct-count shuffle carries
    32 bytes per message instead of the whole payload.
    """
    b = inputs.bronze(spark, data_dir, keep=("timestamp", "value")).where(F.col("InvoiceNumber").isNotNull())
    b = b.withColumn("_digest", F.unhex(F.sha2("value", 256))).drop("value")
    g = b.groupBy("InvoiceNumber").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("_digest").alias("n_distinct_values"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        (F.min("TotalAmount") != F.max("TotalAmount")).alias("amounts_differ"),
    )
    g = g.withColumn("amounts_differ", F.coalesce("amounts_differ", F.lit(False)))
    return g.where(F.col("n_messages") > 1)


def latest_invoices(bronze_rows: DataFrame, *more: str) -> DataFrame:
    """One row per invoice number: the version with the latest message time (ties: larger
    partition, then larger offset), and how many versions were seen. ``more`` names further columns to keep."""
    order = F.struct("timestamp", "partition", "offset")
    payload = F.struct(
        "timestamp", "partition", "offset", "CreatedTime", "StoreID", "CustomerCardNo", "TotalAmount",
        "PaymentMethod", "InvoiceLineItems", *more,
    )
    g = bronze_rows.where(F.col("InvoiceNumber").isNotNull()).groupBy("InvoiceNumber").agg(
        F.max_by(payload, order).alias("_v"), F.count(F.lit(1)).alias("n_versions")
    )
    return g.select("InvoiceNumber", "_v.*", "n_versions")


def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's key and value as UTF-8 text (invalid bytes become U+FFFD)."""
    m = inputs.messages(spark, data_dir)
    return m.select("partition", "offset", binary_to_string("key").alias("key_text"), binary_to_string("value").alias("value_text"))


def message_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key disagrees with the StoreID inside their payload, with a reason."""
    m = inputs.messages(spark, data_dir)
    store = lambda doc: F.struct(string_member(doc, "StoreID").alias("payload_store"), (json_kind(doc) == "OBJECT").alias("_object"))
    read = F.inline_outer(F.array(once(json_doc(binary_to_string("value")), store)))
    m = m.select("partition", "offset", binary_to_string("key").alias("key_text"), read)
    reason = (
        F.when(~F.coalesce(F.col("_object"), F.lit(False)), F.lit("no_payload"))
        .when(F.col("key_text").isNull(), F.lit("key_missing"))
        .when(F.col("payload_store").isNull(), F.lit("store_missing"))
        .otherwise(F.lit("mismatch"))
    )
    return m.where(~F.col("key_text").eqNullSafe(F.col("payload_store"))).select(
        "partition", "offset", "key_text", "payload_store", reason.alias("reason")
    )


def invoice_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload cannot be read as a complete invoice, with sorted reasons."""
    return quarantined(inputs.messages(spark, data_dir))


def topic_partition_report(spark: SparkSession, data_dir: str, offsets_per_bucket: int = 1_000_000) -> DataFrame:
    """Per topic partition: messages, offset range and gaps, NULL keys, time range, and rows
    whose producer time is earlier than that of some message at a smaller offset.

    The out-of-order count needs a running maximum along offsets. A topic partition can hold a
    third of the data, so it is not sorted in one task: offsets are cut into buckets, each
    scanned separately, and a small per-bucket table carries the maximum across buckets.
    """
    m = inputs.messages(spark, data_dir).select("topic", "partition", "offset", "timestamp", "key")
    flagged = prior_max(
        m,
        "offset",
        "timestamp",
        "_before",
        group_cols=["topic", "partition"],
        width=offsets_per_bucket,
    )
    g = flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if(F.col("timestamp") < F.col("_before")).alias("out_of_order"),
    )
    return g.select(
        "topic", "partition", "n_messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("missing_offsets"),
        "null_keys", "min_ts", "max_ts", "out_of_order",
    )


def invoice_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each export line: its invoice number, whether it reached the topic, how often, and
    the partition and offset of its earliest message."""
    lines = inputs.jsonl_lines(spark, data_dir).select(
        "file_name", "line_no", json_string_field(F.col("line"), "InvoiceNumber").alias("invoice_number")
    )
    b = inputs.bronze(spark, data_dir, keep=("timestamp", "partition", "offset")).where(F.col("InvoiceNumber").isNotNull())
    first = b.groupBy("InvoiceNumber").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
    )
    j = lines.join(first, lines["invoice_number"] == first["InvoiceNumber"], "left")
    return j.select(
        "file_name",
        "line_no",
        "invoice_number",
        (F.coalesce(F.col("n_messages"), F.lit(0)) > 0).alias("delivered"),
        F.coalesce(F.col("n_messages"), F.lit(0)).alias("n_messages"),
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
    )


def undelivered_lines(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """One export line (the first by file and line number) of each invoice that no message holds."""
    numbered = lines.withColumn("InvoiceNumber", json_string_field(F.col("line"), "InvoiceNumber")).where("InvoiceNumber IS NOT NULL")
    missing = numbered.join(decode_envelope(messages, ()).select("InvoiceNumber"), "InvoiceNumber", "left_anti")
    first = missing.groupBy("InvoiceNumber").agg(F.min(F.struct("file_name", "line_no", "line")).alias("_first"))
    return first.select("_first.*")


def items_bought_together(spark: SparkSession, data_dir: str, least_share: float = 0.001) -> DataFrame:
    """Pairs of items that at least ``least_share`` of all baskets hold together, with their lift.

    A basket is what the latest version of an invoice sells. Rare items are left out before pairs are
    made, since a pair is never more frequent than its items."""
    latest = latest_invoices(inputs.bronze(spark, data_dir, keep=("timestamp", "partition", "offset")))
    sold = F.filter("InvoiceLineItems", lambda x: (x["ItemQty"] > 0) & x["ItemCode"].isNotNull())
    baskets = latest.select("InvoiceNumber", F.explode(F.array_distinct(F.transform(sold, lambda x: x["ItemCode"]))).alias("item"))
    baskets = written(baskets, "baskets")
    total = baskets.agg(F.count_distinct("InvoiceNumber")).first()[0]
    often = F.col("n") >= F.lit(least_share).cast("decimal(10,9)") * total
    items = written(baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(often), "items")
    held = baskets.join(items, "item", "left_semi").groupBy("InvoiceNumber").agg(F.sort_array(F.collect_list("item")).alias("items"))
    rest = held.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = rest.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n")).where(often).withColumnRenamed("n", "n_together")
    for side in "ab":
        counts = counts.join(items.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    lift = F.col("n_together").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return counts.select("item_a", "item_b", "n_together", "n_a", "n_b", lift.alias("lift"))


def returns_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned items that the customer's card had not bought by then in that quantity, in any store.

    Each invoice counts once, at its latest version. Invoices are summed by item first, so the running
    totals of a card and an item see one row for each of its invoices."""
    latest = latest_invoices(inputs.bronze(spark, data_dir, keep=("timestamp", "partition", "offset")), "CashierID")
    dated = latest.where("CustomerCardNo IS NOT NULL AND CreatedTime IS NOT NULL")
    invoice = ["InvoiceNumber", "CustomerCardNo", "StoreID", "CashierID", "CreatedTime"]
    items = dated.withColumn("CustomerCardNo", norm_key("CustomerCardNo")).select(*invoice, F.explode("InvoiceLineItems").alias("item"))
    units = F.col("item.ItemQty")
    moved = items.where("item.ItemCode IS NOT NULL AND item.ItemQty != 0").groupBy(*invoice, F.col("item.ItemCode").alias("ItemCode")).agg(
        F.sum(F.when(units > 0, units).otherwise(0)).alias("bought"), F.sum(F.when(units < 0, -units).otherwise(0)).alias("qty_returned")
    )
    so_far = Window.partitionBy("CustomerCardNo", "ItemCode").orderBy("CreatedTime").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moved.withColumns({"bought_so_far": F.sum("bought").over(so_far), "returned_so_far": F.sum("qty_returned").over(so_far)})
    return totals.where("qty_returned > 0 AND returned_so_far > bought_so_far").select(
        "InvoiceNumber", "ItemCode", "CustomerCardNo", "StoreID", "CashierID", epoch_ms_to_timestamp("CreatedTime").alias("return_time"),
        "qty_returned", "bought_so_far", "returned_so_far",
    )
