"""The building blocks of the pipelines, each run on its own over the input tables.

The pipelines compose these blocks. Running one alone gives its plan (``explain``), its cost
and its edge cases separately from the rest. Every job reads whole tables and returns a
DataFrame. Streaming blocks run real queries in a fresh table space under the shared folder
(``spark.checkpoint.dir``) and return the table they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.codec import binary_to_string, json_string_field, parse_invoice
from ledgerline.functions.money import cents, money, rewards_of
from ledgerline.functions.timefmt import epoch_ms_to_date, epoch_ms_to_timestamp, parse_trade_time
from ledgerline.operators.invoices import FLAT_ADDRESS_FIELDS
from ledgerline.operators.totals import (
    TRADE_TOTAL,
    customer_totals_exact,
    row_count,
    side_amount,
)
from ledgerline.operators.trades import TRADE_AMOUNT, normalize_trades
from ledgerline.operators.upsert import upsert_replace
from ledgerline.operators.windows import arrival_watermark, window_ends
from ledgerline.plans import inputs
from ledgerline.plans.reward_reports import OVERFLOW
from ledgerline.plans.stream_jobs import message_topic, stage_topic, trades_stream
from ledgerline.plans.trade_reports import DELAY, SLIDE, WINDOW
from ledgerline.schemas import REWARDS, TRADE
from ledgerline.sources.messages import stream_messages
from ledgerline.sources.tables import TableSpace, create_table, insert_rows, written
from ledgerline.streaming import pipelines as P
from ledgerline.streaming.control import append_to_table, batch_sql, drain, for_each_batch

# Sources and sinks


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the export files with its text kept as it is (blank and broken lines
    too), its file and line number, and whether it holds only white space."""
    lines = inputs.jsonl_lines(spark, data_dir)
    return lines.select("file_name", "line_no", "line", F.col("line").rlike(r"^[ \t\r\n]*$").alias("is_blank"))


def topic_stream_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream, envelope columns untouched, appended to a table."""
    space = TableSpace.fresh(spark, "topic_copy")
    msgs = stream_messages(spark, message_topic(data_dir))
    drain(append_to_table(msgs, space.table("topic_copy"), space.checkpoint("topic_copy")))
    return spark.table(space.table("topic_copy"))


def bronze_stream_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze read back as a table stream (its rows so far, then appends) into a second
    table. The copy holds each bronze row once."""
    space = TableSpace.fresh(spark, "bronze_copy")
    drain(P.ingest_bronze(spark, message_topic(data_dir), space))
    copy = P.read_bronze_stream(spark, space)
    drain(append_to_table(copy, space.table("bronze_copy"), space.checkpoint("bronze_copy")))
    return spark.table(space.table("bronze_copy"))


def trades_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized trades streamed in append mode into a table that the sink creates."""
    space = TableSpace.fresh(spark, "trades_append")
    rows = normalize_trades(trades_stream(spark, data_dir), keep=("ingested_at",))
    drain(append_to_table(rows, space.table("trades_normalized"), space.checkpoint("trades_normalized")))
    return spark.table(space.table("trades_normalized"))


def bronze_batches(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Bronze streamed through ``foreachBatch``: each micro-batch is written with its batch
    id, overwriting that batch's own folder, so a replayed batch is written once."""
    space = TableSpace.fresh(spark, "bronze_batches")
    width = _staged_bronze(spark, data_dir, space, segments)
    out = space.path("batches")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.select("InvoiceNumber", "StoreID", "TotalAmount").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    drain(for_each_batch(P.read_bronze_stream(spark, space, width), keep, space.checkpoint("batches"), mode="append"))
    return spark.read.parquet(out).select(F.col("batch_id").cast("bigint"), "InvoiceNumber", "StoreID", "TotalAmount")


# Card totals of one micro-batch, in SQL over the batch's view: exact cents, 2% rewards.
BATCH_CARD_TOTALS_SQL = """
SELECT CustomerCardNo,
       CAST(SUM(CAST(TotalAmount AS DECIMAL(20, 2))) AS DECIMAL(28, 2)) AS total_amount,
       CAST(SUM(CAST(TotalAmount AS DECIMAL(20, 2)) * 0.02) AS DECIMAL(30, 4)) AS total_rewards
FROM incoming_data
GROUP BY CustomerCardNo
"""


def batch_card_totals_sql(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Per micro-batch card totals from SQL run on the batch's temporary view, in the batch's
    own session. Summed over batches they equal the card totals over all of bronze."""
    space = TableSpace.fresh(spark, "batch_sql")
    width = _staged_bronze(spark, data_dir, space, segments)
    out = space.path("batch_totals")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch_sql(batch, BATCH_CARD_TOTALS_SQL).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    drain(for_each_batch(P.read_bronze_stream(spark, space, width), keep, space.checkpoint("batch_totals"), mode="append"))
    d = spark.read.parquet(out)
    return d.select(F.col("batch_id").cast("bigint"), "CustomerCardNo", "total_amount", "total_rewards")


def rewards_table_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty typed rewards table created by DDL, then filled with reward_balances."""
    space = TableSpace.fresh(spark, "create_table")
    name = space.table("rewards")
    create_table(spark, name, REWARDS)
    insert_rows(inputs.reward_balances(spark, data_dir).select(*REWARDS.fieldNames()), name)
    return spark.table(name)


def trades_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted into the trade landing table while a stream reads it. The table is
    created by DDL; the earlier half of the insert times goes in first, the stream picks it
    up, then the rest goes in and the restarted stream picks up only that. The stream's
    target ends with every trade once."""
    space = TableSpace.fresh(spark, "insert_rows")
    name = space.table("trades")
    create_table(spark, name, TRADE)
    rows = inputs.trades(spark, data_dir).select(*TRADE.fieldNames())
    first, last = rows.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    early = F.lit(False)
    if first is not None:
        early = F.coalesce(F.col("ingested_at") < F.lit(first + (last - first) / 2), F.lit(False))
    for part in (rows.where(early), rows.where(~early)):
        insert_rows(part, name)
        seen = spark.readStream.table(name)
        drain(append_to_table(seen, space.table("trades_seen"), space.checkpoint("trades_seen")))
    return spark.table(space.table("trades_seen"))


def _staged_bronze(spark: SparkSession, data_dir: str, space: TableSpace, segments: int) -> int:
    """Fill bronze in ``segments`` micro-batches; return the files per batch for readers."""
    staged, width = stage_topic(spark, data_dir, space, segments)
    drain(P.ingest_bronze(spark, staged, space, max_files_per_trigger=width))
    return width


# Projections and scalar functions


def decoded_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message decoded: topic and time, then the 17 invoice fields (no row dropped)."""
    return inputs.bronze(spark, data_dir)


def parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's value parsed under the invoice schema into one nested struct."""
    m = inputs.messages(spark, data_dir)
    return m.select("partition", "offset", parse_invoice(binary_to_string("value")).alias("invoice"))


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two top-level fields read straight from each message's JSON text: the store and the
    invoice number (NULL when absent or not a JSON string)."""
    m = inputs.messages(spark, data_dir)
    text = binary_to_string("value")
    return m.select(
        "partition",
        "offset",
        json_string_field(text, "StoreID").alias("StoreID"),
        json_string_field(text, "InvoiceNumber").alias("InvoiceNumber"),
    )


def line_item_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each invoice's item array, the element kept as a struct with
    its position. Empty and missing arrays give no row; NULL elements are kept."""
    b = inputs.bronze(spark, data_dir)
    return b.select("InvoiceNumber", "StoreID", F.posexplode("InvoiceLineItems").alias("pos", "item"))


def flattened_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice with its delivery address fields lifted to columns; the struct stays."""
    b = inputs.bronze(spark, data_dir)
    return b.select(
        "InvoiceNumber", "DeliveryType", "DeliveryAddress", *[F.col("DeliveryAddress")[f].alias(f) for f in FLAT_ADDRESS_FIELDS]
    )


def derived_invoice_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice headers with computed columns added in one projection: sale time and day from
    epoch milliseconds, amount in exact cents, item count from the array."""
    b = inputs.bronze(spark, data_dir).select("InvoiceNumber", "StoreID", "CreatedTime", "TotalAmount", "InvoiceLineItems")
    return b.withColumns(
        {
            "created_at": epoch_ms_to_timestamp("CreatedTime"),
            "sale_date": epoch_ms_to_date("CreatedTime"),
            "amount": money(cents("TotalAmount")),
            "n_items": F.array_size("InvoiceLineItems"),
        }
    ).drop("InvoiceLineItems")


def slim_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver line items with the nested address struct and message columns dropped."""
    return inputs.line_items(spark, data_dir).drop("DeliveryAddress", "topic", "timestamp")


def parsed_trade_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade's time text beside the parsed event time (NULL unless it reads exactly as
    'yyyy-MM-dd HH:mm:ss')."""
    t = inputs.trades(spark, data_dir)
    parsed = parse_trade_time("created_time")
    return t.select("broker_code", F.col("created_time").alias("created_text"), parsed.alias("created_time"))


def trade_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade's amount on the side its type names exactly ('Buy' or 'Sell'), 0 elsewhere."""
    t = inputs.trades(spark, data_dir)
    kind, amount = F.col("trade_type"), F.col("trade_amount")
    return t.select(
        "broker_code",
        "trade_type",
        "trade_amount",
        side_amount(kind, amount, "Buy", TRADE_AMOUNT).alias("buy_amount"),
        side_amount(kind, amount, "Sell", TRADE_AMOUNT).alias("sell_amount"),
    )


def invoice_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's reward, 2% of its amount in cents, kept exact."""
    b = inputs.bronze(spark, data_dir)
    amount = cents("TotalAmount")
    return b.select("InvoiceNumber", "CustomerCardNo", amount.alias("amount"), rewards_of(amount).alias("reward"))


def invoice_amounts_as_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's double amount rounded half up to cents as an exact decimal, with whether
    it fits the original decimal(10,2) money columns."""
    b = inputs.bronze(spark, data_dir)
    amount = cents("TotalAmount")
    fits = F.abs(amount) < F.lit(OVERFLOW)
    return b.select("InvoiceNumber", "TotalAmount", money(amount).alias("amount"), fits.alias("fits_legacy"))


# Joins and aggregates


def rewards_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """reward_balances with each card's totals over all of bronze written over its row
    (even where the target held more); new cards inserted; other rows unchanged."""
    target = inputs.reward_balances(spark, data_dir)
    totals = written(customer_totals_exact(inputs.bronze(spark, data_dir)), "card_totals")
    merged = upsert_replace(target, totals, "CustomerCardNo", P.REWARD_MEASURES)
    return merged.select("CustomerCardNo", *[money(F.col(m)).alias(m) for m in P.REWARD_MEASURES])


def daily_buy_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy and sell totals side by side per trade day, in one pass over the trades."""
    t = normalize_trades(inputs.trades(spark, data_dir))
    return t.groupBy("trade_date").agg(
        F.sum("buy_amount").cast(TRADE_TOTAL).alias("total_buy"),
        F.sum("sell_amount").cast(TRADE_TOTAL).alias("total_sell"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each input table."""
    tables = {
        "invoice_messages": inputs.messages(spark, data_dir),
        "invoice_jsonl": inputs.jsonl_lines(spark, data_dir),
        "reward_balances": inputs.reward_balances(spark, data_dir),
        "trade_rows": inputs.trades(spark, data_dir),
    }
    counts = [row_count(df.select(F.lit(1).alias("one")), name) for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumnRenamed("layer", "table_name")


# Event time


def trade_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade beside the start and end of every sliding window holding it (three per
    trade); a trade without a readable time is in none."""
    t = normalize_trades(inputs.trades(spark, data_dir), keep=("ingested_at",))
    ends = F.explode(F.array(*window_ends(F.col("created_time"), WINDOW, SLIDE))).alias("end")
    rows = t.where(F.col("created_time").isNotNull()).select(
        "broker_code", "created_time", "ingested_at", "buy_amount", "sell_amount", ends
    )
    return rows.withColumn("start", F.col("end") - F.expr(f"INTERVAL {WINDOW}")).select(
        "broker_code", "created_time", "ingested_at", "start", "end", "buy_amount", "sell_amount"
    )
