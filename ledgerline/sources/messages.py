"""Keyed message log: read invoices from a topic, publish export lines to it.

Two transports share one interface:

* ``kafka``: Spark's Kafka source and sink (needs the spark-sql-kafka package on the classpath).
  Connection and security settings are passed through as ``kafka.*`` options.
* ``parquet``: a topic export kept as Parquet files with the Kafka source's columns (key, value,
  topic, partition, offset, timestamp, timestampType). A file plays the part of a log segment,
  so admission control is per file (``maxFilesPerTrigger``).

Both give the same envelope columns, so everything downstream is transport-agnostic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.codec import json_string_field
from ledgerline.schemas import ENVELOPE

TOPIC = "invoices"

# Envelope of a message in a Parquet topic export, with Kafka-style headers that carry the
# source file and line of each published line.
HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
ENVELOPE_WITH_HEADERS = T.StructType([*ENVELOPE.fields, T.StructField("headers", T.ArrayType(HEADER))])


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``fmt="kafka"``: ``options`` must hold at least ``kafka.bootstrap.servers``.
    ``fmt="parquet"``: ``path`` is a folder of envelope files; ``file_glob`` selects them.
    """

    name: str = TOPIC
    fmt: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    with_headers: bool = False
    #: Longest message value the topic takes; longer ones are refused.
    max_bytes: int | None = None

    def _file_reader(self, reader):
        reader = reader.schema(ENVELOPE_WITH_HEADERS if self.with_headers else ENVELOPE)
        return reader

    def _topic_filter(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("topic") == F.lit(self.name))


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """All retained messages of ``topic`` as a batch DataFrame of envelope columns."""
    if topic.fmt == "kafka":
        reader = spark.read.format("kafka").options(**topic.options).option("subscribe", topic.name)
        if topic.with_headers:
            reader = reader.option("includeHeaders", "true")
        return reader.load()
    return topic._topic_filter(topic._file_reader(spark.read).parquet(topic.path))


def stream_messages(
    spark: SparkSession,
    topic: Topic,
    *,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    starting_offsets: DataFrame | None = None,
    starting_timestamp_ms: int | None = None,
) -> DataFrame:
    """Messages of ``topic`` as a streaming DataFrame.

    ``max_offsets_per_trigger`` caps the messages of one micro-batch across all partitions
    (Kafka); a Parquet export is capped per file with ``max_files_per_trigger``.
    ``starting_timestamp_ms`` (Kafka) starts each partition at its first offset whose time is at
    or after it, and at its end when there is none. For a Parquet export pass
    ``starting_offsets`` from ``seek_offsets``; it applies to messages at or after those offsets.
    Both apply only when the query starts without a checkpoint.
    """
    if topic.fmt == "kafka":
        # A first run reads all retained messages; the connector's own default would skip them.
        start = {"startingOffsets": "earliest"} if starting_timestamp_ms is None else {}
        reader = spark.readStream.format("kafka").options(**start | topic.options).option("subscribe", topic.name)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if starting_timestamp_ms is not None:
            reader = reader.option("startingTimestamp", str(starting_timestamp_ms)).option(
                "startingOffsetsByTimestampStrategy", "latest"
            )
        if topic.with_headers:
            reader = reader.option("includeHeaders", "true")
        return reader.load()
    reader = topic._file_reader(spark.readStream)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = topic._topic_filter(reader.parquet(topic.path))
    if starting_offsets is not None:
        df = df.where(offset_predicate(starting_offsets))
    return df


def seek_offsets(messages: DataFrame, start_ms: int) -> DataFrame:
    """Per partition, the offset to start from for a start time in epoch milliseconds.

    It is the smallest offset whose timestamp is at or after ``start_ms``; a partition without
    one starts after its last offset, so it contributes only messages that arrive later.
    One row per partition: a small, bounded result.
    """
    start = F.timestamp_millis(F.lit(start_ms))
    return messages.groupBy("partition").agg(
        F.coalesce(
            F.min(F.when(F.col("timestamp") >= start, F.col("offset"))),
            F.max("offset") + F.lit(1),
        ).alias("start_offset")
    )


def offset_predicate(starting_offsets: DataFrame) -> Column:
    """A row predicate ``offset >= start`` for each partition in a (small) seek table.

    Partitions missing from the table are read from their beginning.
    """
    rows = starting_offsets.select("partition", "start_offset").collect()
    if not rows:
        return F.lit(True)
    cond = None
    known = []
    for r in rows:
        known.append(r["partition"])
        c = (F.col("partition") == F.lit(r["partition"])) & (F.col("offset") >= F.lit(r["start_offset"]))
        cond = c if cond is None else cond | c
    return cond | ~F.col("partition").isin(known)


def messages_from_lines(lines: DataFrame, topic_name: str = TOPIC, strict: bool = False) -> DataFrame:
    """Export lines as messages: key is the StoreID read from the line, value the line's bytes.

    A line that is not a JSON object, or whose StoreID is not a string or number, is still sent,
    with a NULL key; with ``strict`` such a line fails the job instead. Nothing is trimmed or
    re-encoded.
    """
    store = json_string_field(F.col("line"), "StoreID", allow_numbers=True)
    if strict:
        store = F.when(store.isNotNull(), store).otherwise(
            F.raise_error(F.concat(F.lit("no StoreID in export line "), F.col("line_no").cast("string")))
        )
    return lines.select(
        "file_name",
        "line_no",
        store.cast("binary").alias("key"),
        F.col("line").cast("binary").alias("value"),
        F.lit(topic_name).alias("topic"),
    )


def _next_offset(spark: SparkSession, topic: Topic) -> int:
    """The first offset after all messages of a Parquet topic export; 0 if there is none yet."""
    try:
        last = spark.read.schema("offset long").parquet(topic.path).agg(F.max("offset")).first()[0]
    except AnalysisException:
        return 0
    return 0 if last is None else last + 1


def has_messages(spark: SparkSession, topic: Topic) -> bool:
    """Whether anything was published to ``topic``; an export without files counts as empty."""
    return topic.fmt == "kafka" or _next_offset(spark, topic) > 0


def publish(messages: DataFrame, topic: Topic, partitions: int = 6, in_order: bool = False) -> DataFrame:
    """Write messages (key, value, file_name, line_no) to ``topic``, wait, and return those it refuses.

    A message over the topic's size limit stops no other one: it is not sent.

    The write is a batch job; it returns once every message is acknowledged and raises if any
    fails. With Kafka the broker assigns partitions and offsets. A Parquet export assigns the
    partition from the key's hash (NULL keys spread by line) and a unique offset after all earlier ones.

    With ``in_order``, messages of one key are sent by file name, then line.
    """
    too_long = F.lit(False) if topic.max_bytes is None else F.coalesce(F.octet_length("value") > topic.max_bytes, F.lit(False))
    refused, messages = messages.where(too_long), messages.where(~too_long)
    headers = F.array(
        F.struct(F.lit("file_name").alias("key"), F.col("file_name").cast("binary").alias("value")),
        F.struct(F.lit("line_no").alias("key"), F.col("line_no").cast("string").cast("binary").alias("value")),
    )
    part_of = F.when(F.col("key").isNull(), F.pmod(F.xxhash64("file_name", "line_no"), F.lit(partitions))).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))
    )
    if topic.fmt == "kafka":
        if in_order:
            # One task sends all of a key's messages.
            messages = messages.repartition(F.coalesce("key", F.concat("file_name", "line_no").cast("binary"))).sortWithinPartitions("file_name", "line_no")
        (
            messages.select("key", "value", headers.alias("headers"))
            .write.format("kafka")
            .options(**topic.options)
            .option("topic", topic.name)
            .save()
        )
        return refused
    if in_order:
        # Offsets rise with a row's place in this order, also from one task to the next.
        order = [part_of, F.col("file_name"), F.col("line_no")]
        messages = messages.repartitionByRange(*order).sortWithinPartitions(*order)
    out = messages.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        part_of.cast("int").alias("partition"),
        (F.monotonically_increasing_id() + _next_offset(messages.sparkSession, topic)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        headers.alias("headers"),
    )
    out.write.mode("append").parquet(topic.path)
    return refused


def header_text(name: str) -> Column:
    """Text of the first message header called ``name``."""
    hit = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.element_at(hit, 1)["value"].cast("string")


def stage_segments(messages: DataFrame, path: str, files: int) -> None:
    """Copy messages into a Parquet topic export in partition and offset order, cut into ``files`` offset ranges."""
    messages.repartitionByRange(files, "partition", "offset").sortWithinPartitions("partition", "offset").write.mode("append").parquet(path)


def stage_lanes(messages: DataFrame, path: str, messages_per_file: int, lanes: int) -> list[Topic]:
    """Deal messages out to ``lanes`` Parquet topic exports, in files of at most ``messages_per_file`` messages.

    With ``maxFilesPerTrigger=1`` a stream over one admits one file per micro-batch, as
    ``maxOffsetsPerTrigger`` does for Kafka.
    """
    lane = F.coalesce(F.pmod(F.floor(F.col("offset") / messages_per_file), F.lit(lanes)), F.lit(0)).cast("int")
    order = ["lane", "partition", "offset"]
    dealt = messages.withColumn("lane", lane).repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.write.option("maxRecordsPerFile", str(messages_per_file)).partitionBy("lane").parquet(path)
    # As patterns, these may match nothing: an empty lane has no folder.
    return [Topic(path=f"{path}/{{lane={i}}}") for i in range(lanes)]
