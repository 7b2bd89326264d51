"""Jobs that look after tables which streams go on writing and reading: merging small files, erasing customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.erase import clear_customers, drop_customers
from ledgerline.operators.invoices import FLAT_ADDRESS_FIELDS, decode_envelope, explode_line_items
from ledgerline.plans import inputs
from ledgerline.plans.stream_jobs import message_topic
from ledgerline.schemas import INVOICE
from ledgerline.sources.keyed import KeyedTable
from ledgerline.sources.merging import MergingTable
from ledgerline.sources.messages import Topic, read_messages, stream_messages
from ledgerline.sources.tables import TableSpace
from ledgerline.streaming import pipelines as P
from ledgerline.streaming.control import drain, for_each_batch, process_available

LIVE = {"processingTime": "0 seconds"}


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)


def bronze_table(spark: SparkSession, space: TableSpace) -> MergingTable:
    """The bronze table, as one whose files can be merged and rewritten."""
    invoice = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INVOICE.fields)
    return MergingTable(spark, space, P.BRONZE_TABLE, f"topic string, timestamp timestamp, {invoice}")


def line_item_table(spark: SparkSession, space: TableSpace, bronze: MergingTable) -> MergingTable:
    """The line-item table, likewise."""
    return MergingTable(spark, space, P.SILVER_TABLE, _columns(explode_line_items(bronze.stream(spark))))


def ingest(messages: DataFrame, bronze: MergingTable, space: TableSpace, trigger: dict | None = None) -> StreamingQuery:
    """Messages to bronze rows, a folder for each batch."""
    return for_each_batch(decode_envelope(messages), bronze.write, space.checkpoint(P.BRONZE_TABLE), mode="append", trigger=trigger)


def itemize(bronze: MergingTable, items: MergingTable, spark: SparkSession, space: TableSpace, trigger: dict | None = None) -> StreamingQuery:
    """What lands in bronze to line items."""
    return for_each_batch(explode_line_items(bronze.stream(spark)), items.write, space.checkpoint(P.SILVER_TABLE), mode="append", trigger=trigger)


def bronze_merged_midway(spark: SparkSession, data_dir: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of bronze when half of the messages are in, while one stream writes it and another reads it.

    Returns the line items at the end, which the merge must neither repeat nor lose."""
    space = TableSpace.fresh(spark, "bronze_merged")
    bronze = bronze_table(spark, space)
    items = line_item_table(spark, space, bronze)
    messages, topic = read_messages(spark, message_topic(data_dir)), Topic(path=space.path("topic"))
    width = spark.sparkContext.defaultParallelism
    half = F.pmod(F.xxhash64("partition", "offset"), F.lit(2))

    def arrive(part: int) -> None:
        messages.where(half == part).repartition(4 * width).write.mode("append").parquet(topic.path)

    arrive(0)
    streams = [ingest(stream_messages(spark, topic, max_files_per_trigger=width), bronze, space, LIVE), itemize(bronze, items, spark, space, LIVE)]
    try:
        process_available(streams[0])
        arrive(1)
        bronze.merge(spark, file_bytes)
        for stream in streams:
            process_available(stream)
    finally:
        for stream in streams:
            stream.stop()
    return items.read(spark).select("InvoiceNumber", "ItemCode", "ItemQty", "TotalValue", "City")


def erase_cards(spark: SparkSession, cards: DataFrame, bronze: MergingTable, items: MergingTable, rewards: KeyedTable) -> list[str]:
    """Erase customers from the three tables. Their sales stay, without card and address; their rewards go.

    The streams that read the tables must have caught up. They go on from their checkpoints and don't take
    rewritten rows for new ones. Returns folders with erased data that an earlier run wrote, for you to remove."""
    private = ["CustomerCardNo", "DeliveryAddress"]
    return [
        *items.rewrite(spark, lambda rows: clear_customers(rows, cards, [*private, *FLAT_ADDRESS_FIELDS])),
        *rewards.rewrite(spark, lambda rows: drop_customers(rows, cards)),
        *bronze.rewrite(spark, lambda rows: clear_customers(rows, cards, private)),
    ]


def customers_erased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill bronze, line items and rewards from the topic, then erase the customers whose old balance has no
    rewards (they stand for those who ask). Returns bronze."""
    space = TableSpace.fresh(spark, "erasure")
    bronze = bronze_table(spark, space)
    items = line_item_table(spark, space, bronze)
    balances = inputs.reward_balances(spark, data_dir)
    rewards = P.rewards_target(spark, space, balances)
    drain(ingest(stream_messages(spark, message_topic(data_dir)), bronze, space))
    for stream in (itemize(bronze, items, spark, space), P.rewards_incremental(bronze.stream(spark), rewards, space.checkpoint(P.REWARDS_TABLE))):
        drain(stream)
    erase_cards(spark, balances.where("total_rewards IS NULL"), bronze, items, rewards)
    return spark.table(bronze.name)
