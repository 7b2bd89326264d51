"""Export files: folders of text files, read with exact line numbers and published to a topic.

Large files are split over tasks, and no task knows how many lines come before its split. So each
line is numbered within its split, and the lines of the file's earlier splits are added from a small
table of counts. Only a newline ends a line, and its text is kept byte for byte. A last line that
lacks its newline counts like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from ledgerline.sources.messages import Topic, has_messages, header_text, messages_from_lines, publish, read_messages
from ledgerline.streaming.control import for_each_batch

OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Queries run in here list their files in about one task per core.

    By default each path has its own task, which sends the driver far more about itself than about the path.
    A stream looks this up while it runs, so drain it in here."""
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING, before)


def _split_lines(lines: DataFrame, folder: str) -> DataFrame:
    """(file_name, split, line); ``file_name`` is the path below ``folder``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = folder.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return lines.select(F.substring_index(path, root, -1).alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


def _numbered(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of lines that still lie in the order and the tasks in which files were read."""
    rows = lines.withColumn("at", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    splits = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(splits, ["file_name", "split"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every line in the files of a folder and below it; lines count from 1."""
    return _numbered(_split_lines(spark.read.options(**OPTIONS).text(folder), folder))


def publish_export_files(spark: SparkSession, folder: str, topic: Topic, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Publish each file that arrives in ``folder`` to ``topic`` once, each line with its newline.

    Lines of one key keep their order: by file name, then line. A run that stopped may have sent its
    last batch without noting it, so the first batch of a run leaves out what the topic already has.
    With thousands of files, run it in ``few_listing_tasks``.
    """
    reader = spark.readStream.options(**OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    started = []

    def send(batch: DataFrame, batch_id: int) -> None:
        lines = _numbered(batch)
        if not started and has_messages(batch.sparkSession, topic):
            sent = read_messages(batch.sparkSession, replace(topic, with_headers=True))
            sent = sent.select(header_text("file_name").alias("file_name"), header_text("line_no").cast("long").alias("line_no"))
            lines = lines.join(sent, ["file_name", "line_no"], "left_anti")
        started.append(batch_id)
        messages = messages_from_lines(lines, topic.name)
        publish(messages.withColumn("value", F.concat("value", F.lit(b"\n"))), topic, in_order=True)

    return for_each_batch(_split_lines(reader.text(folder), folder), send, checkpoint, mode="append")
