"""Backfills that admit few messages at a time."""

from pyspark.sql import functions as F
from ledgerline.sources.messages import read_messages, stage_lanes


def test_lanes_hold_each_message_once_in_small_files(spark, tmp_path):
    rows = [(b"k", b"v", "invoices", i % 3, i // 3) for i in range(500)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    lanes = [read_messages(spark, topic).withColumn("file", F.input_file_name()).collect() for topic in stage_lanes(messages, str(tmp_path / "topic"), 7, 4)]
    assert all(lanes) and sorted((x.partition, x.offset) for lane in lanes for x in lane) == sorted(x[3:] for x in rows)
    files = [x.file for lane in lanes for x in lane]
    assert max(map(files.count, files)) <= 7
