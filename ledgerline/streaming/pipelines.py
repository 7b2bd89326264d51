"""The streaming pipelines: topic to bronze, bronze to silver and rewards, trades to windows.

Each builder starts one query and returns it; the caller drains or stops it. Every query has
its own checkpoint. Transformations are the same functions the batch jobs use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.invoices import decode_envelope, explode_line_items
from ledgerline.operators.quarantine import quarantined
from ledgerline.operators.totals import buy_sell_sums, customer_totals_exact
from ledgerline.operators.trades import flagged_trades, normalize_trades
from ledgerline.operators.upsert import upsert_replace
from ledgerline.operators.windows import window_totals
from ledgerline.sources.keyed import ADD, REPLACE, KeyedTable
from ledgerline.sources.messages import Topic, stream_messages
from ledgerline.sources.tables import SnapshotTable, TableSpace, stream_id
from ledgerline.streaming.control import append_to_table, for_each_batch, state_on_disk

BRONZE_TABLE = "invoices_bz_layer"
SILVER_TABLE = "invoices_slvr_layer_transformed"
REWARDS_TABLE = "invoices_slvr_layer_aggregated"
QUARANTINE_TABLE = "invoices_bz_quarantine"
TUMBLING_TABLE = "trades_tumbling_slvr_table"
SLIDING_TABLE = "trades_sliding_slvr_table"
TRADE_QUARANTINE_TABLE = "trades_bz_quarantine"

REWARD_MEASURES = ["total_amount", "total_rewards"]


def ingest_bronze(
    spark: SparkSession,
    topic: Topic,
    space: TableSpace,
    *,
    table: str = BRONZE_TABLE,
    keep: tuple[str, ...] = ("topic", "timestamp"),
    trigger: dict | None = None,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    starting_offsets: DataFrame | None = None,
    starting_timestamp_ms: int | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Topic to the append-only bronze table: one row per message, invoice fields lifted.
    No shuffle: scan, parse and write pipeline in one stage per input split."""
    msgs = stream_messages(
        spark,
        topic,
        max_offsets_per_trigger=max_offsets_per_trigger,
        max_files_per_trigger=max_files_per_trigger,
        starting_offsets=starting_offsets,
        starting_timestamp_ms=starting_timestamp_ms,
    )
    return append_to_table(
        decode_envelope(msgs, keep),
        space.table(table),
        checkpoint or space.checkpoint(table),
        name=f"bronze:{space.database}.{table}",
        trigger=trigger,
    )


def ingest_quarantine(
    spark: SparkSession,
    topic: Topic,
    space: TableSpace,
    *,
    table: str = QUARANTINE_TABLE,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Topic to the quarantine table: partition, offset, time and reasons of every message
    that is not a complete invoice. Runs beside ``ingest_bronze`` on the same topic with its
    own checkpoint, so bronze still receives every message. No shuffle."""
    msgs = stream_messages(spark, topic, max_files_per_trigger=max_files_per_trigger)
    return append_to_table(
        quarantined(msgs),
        space.table(table),
        checkpoint or space.checkpoint(table),
        name=f"quarantine:{space.database}.{table}",
        trigger=trigger,
    )


def read_bronze_stream(spark: SparkSession, space: TableSpace, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bronze table's existing rows, then its appends, as a stream."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.table(space.table(BRONZE_TABLE))


def write_line_items(
    bronze_stream: DataFrame,
    space: TableSpace,
    *,
    table: str = SILVER_TABLE,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Bronze to the silver line-item table (append, own checkpoint). No shuffle."""
    return append_to_table(
        explode_line_items(bronze_stream),
        space.table(table),
        checkpoint or space.checkpoint(table),
        name=f"silver:{space.database}.{table}",
        trigger=trigger,
    )


def rewards_target(spark: SparkSession, space: TableSpace, initial: DataFrame | None = None, name: str = REWARDS_TABLE) -> KeyedTable:
    """The customer-rewards table, created from ``initial`` (or empty) when absent.

    It keeps exact totals (rewards with four decimals) and shows them rounded half up to cents."""
    columns = {"total_amount": ("decimal(28,2)", "decimal(18,2)"), "total_rewards": ("decimal(30,4)", "decimal(18,2)")}
    kinds = {"add": dict.fromkeys(columns, ADD), "replace": dict.fromkeys(columns, REPLACE)}
    return KeyedTable(spark, space, name, "CustomerCardNo", columns, kinds, initial)


def rewards_stateful(
    bronze_stream: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    name: str = "rewards-stateful",
) -> StreamingQuery:
    """Running card totals kept in Spark state (update mode); each batch replaces the changed
    cards' rows in the target. State grows with the number of cards, as no watermark can evict
    lifetime totals, so it is kept in RocksDB, on disk."""
    totals = customer_totals_exact(bronze_stream.select("CustomerCardNo", "TotalAmount"))
    with state_on_disk(bronze_stream.sparkSession):
        return for_each_batch(totals, lambda batch, i: target.upsert(batch, "replace", stream_id(batch), i), checkpoint, name=name, mode="update", trigger=trigger)


def rewards_in_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The exact card totals that the state of ``rewards_stateful`` holds, read from its checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    sums = F.col("value").cast("struct<amount: decimal(28,2), no_amount: boolean, rewards: decimal(30,4), no_rewards: boolean>")
    return state.select("key.CustomerCardNo", sums.alias("s")).select(
        "CustomerCardNo", F.when(~F.col("s.no_amount"), F.col("s.amount")).alias("total_amount"), F.when(~F.col("s.no_rewards"), F.col("s.rewards")).alias("total_rewards")
    )


def rewards_incremental(
    bronze_stream: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    name: str = "rewards-incremental",
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Card totals of each micro-batch alone (no Spark state), added to the target.

    A batch replayed after a crash between the write and the checkpoint commit is applied once.
    Only the two needed columns leave the scan."""
    rows = bronze_stream.select("CustomerCardNo", "TotalAmount")

    def add(batch: DataFrame, batch_id: int) -> None:
        target.upsert(customer_totals_exact(batch), "add", stream_id(batch), batch_id)
        if after_write:
            after_write(batch_id)

    return for_each_batch(rows, add, checkpoint, name=name, mode="update", trigger=trigger)


def trade_window_stream(
    trades_stream: DataFrame,
    space: TableSpace,
    *,
    slide: str | None = None,
    table: str | None = None,
    delay: str = "30 minutes",
    duration: str = "15 minutes",
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Trades to 15-minute buy/sell totals over all brokers with a watermark.

    Each window is appended once, after the watermark passes its end."""
    table = table or (SLIDING_TABLE if slide else TUMBLING_TABLE)
    summary = window_totals(
        normalize_trades(trades_stream), "created_time", duration, buy_sell_sums(), slide=slide, watermark=delay
    )
    return append_to_table(summary, space.table(table), checkpoint or space.checkpoint(table), name=f"trades:{table}", trigger=trigger)


def trade_windows_rewritten(trades_stream: DataFrame, target: SnapshotTable, checkpoint: str, *, slide: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Trades to buy/sell totals of every window, however late a trade is (complete mode).

    The whole summary is written anew after each batch, so use it where the windows are few."""
    summary = window_totals(normalize_trades(trades_stream), "created_time", "15 minutes", buy_sell_sums(), slide=slide)
    return for_each_batch(summary, target.write, checkpoint, mode="complete", trigger=trigger)


def quarantine_trades(
    trades_stream: DataFrame,
    space: TableSpace,
    *,
    table: str = TRADE_QUARANTINE_TABLE,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Trades to the quarantine table: every row the window summaries skip or count as zero,
    copied unchanged with its reasons. Runs beside ``trade_window_stream`` on the same source
    with its own checkpoint, so the summaries still read every row. Stateless, no shuffle."""
    return append_to_table(
        flagged_trades(trades_stream), space.table(table), checkpoint or space.checkpoint(table),
        name=f"trades:{table}", trigger=trigger,
    )


def keyed_running_totals(
    totals_stream: DataFrame,
    target: SnapshotTable,
    key: str,
    measures: list[str],
    checkpoint: str,
    *,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Upsert the rows an update-mode aggregate emits (changed keys only) into a keyed
    snapshot table, replacing the keys' previous rows."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if target.latest_version(spark, below=batch_id) is None:
            target.write(batch.select(key, *measures), batch_id)
            return
        batch = batch.persist()
        try:
            merged = upsert_replace(target.read(spark, below=batch_id), batch, key, measures)
            target.write(merged.select(key, *measures), batch_id)
        finally:
            batch.unpersist()

    return for_each_batch(totals_stream, upsert, checkpoint, name=name, mode="update", trigger=trigger)
