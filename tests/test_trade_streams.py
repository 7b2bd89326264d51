"""The live trade window streams, fed insert by insert and drained after each insert."""

import datetime as dt
import uuid

import pytest
from ledgerline.schemas import TRADE
from ledgerline.sources.tables import TableSpace
from ledgerline.streaming.control import ProgressLog, append_to_table, drain
from ledgerline.streaming.pipelines import trade_window_stream

# The staged inserts of the tumbling and sliding walkthroughs: (broker, HH:MM, type, amount).
BATCHES = {
    1: [("ABX", "10:05", "Buy", "500.00"), ("ACX", "10:12", "Buy", "300.00")],
    2: [("ABX", "10:20", "Buy", "600.00"), ("ACX", "10:40", "Buy", "900.00")],
    3: [("ACX", "10:48", "Sell", "500.00"), ("ABX", "10:25", "Sell", "400.00")],
    "4T": [("ACX", "10:03", "Sell", "150.00")],
    "4S": [("ACX", "11:23", "Sell", "150.00")],
}


def _insert(spark, path, batch):
    from decimal import Decimal

    rows = [
        ("2019-02-05", b, f"2019-02-05 {hm}:00", ty, Decimal(a), dt.datetime(2019, 2, 5, 12, 0))
        for b, hm, ty, a in BATCHES[batch]
    ]
    spark.createDataFrame(rows, TRADE).coalesce(1).write.mode("append").parquet(path)


def _run(spark, space, path, slide, table):
    stream = spark.readStream.schema(TRADE).parquet(path)
    drain(trade_window_stream(stream, space, slide=slide, table=table, checkpoint=space.checkpoint(table)))
    out = spark.table(space.table(table)).collect()
    return sorted((r.start.strftime("%H:%M"), r.end.strftime("%H:%M"), float(r.total_buy), float(r.total_sell)) for r in out)


@pytest.fixture()
def space(spark):
    return TableSpace.fresh(spark, "trade_stream_test")


def test_tumbling_append_after_each_insert(spark, space):
    path = space.path(f"trades-{uuid.uuid4().hex[:6]}")
    seen = []
    for b in [1, 2, 3, "4T"]:
        _insert(spark, path, b)
        seen.append(_run(spark, space, path, None, "tumbling"))
    assert [len(s) for s in seen] == [0, 0, 1, 1]
    # The 10:03 sell of insert 4T is behind the watermark (10:18) in a closed window: dropped.
    assert seen[-1] == [("10:00", "10:15", 800.0, 0.0)]


def test_sliding_append_after_each_insert(spark, space):
    path = space.path(f"trades-{uuid.uuid4().hex[:6]}")
    counts = []
    for b in [1, 2, 3, "4S"]:
        _insert(spark, path, b)
        counts.append(len(_run(spark, space, path, "5 minutes", "sliding")))
    assert counts == [0, 1, 2, 9]
    final = _run(spark, space, path, "5 minutes", "sliding")
    assert final[0] == ("09:55", "10:10", 500.0, 0.0)
    assert ("10:35", "10:50", 900.0, 500.0) in final


def test_restart_keeps_state_and_writes_windows_once(spark, space):
    path = space.path(f"trades-{uuid.uuid4().hex[:6]}")
    for b in [1, 2]:
        _insert(spark, path, b)
        _run(spark, space, path, None, "resume")
    # A new query on the same checkpoint: watermark and open windows come back from it.
    for b in [3, "4T"]:
        _insert(spark, path, b)
        out = _run(spark, space, path, None, "resume")
    assert out == [("10:00", "10:15", 800.0, 0.0)]


def test_quarantine_beside_the_summary_keeps_every_row_in_the_summary(spark, space, tmp_path):
    """Made-up inserts with a bad time, an unknown side, a missing amount and a wrong date:
    the quarantine stream takes exactly those rows, and the summary stream still reads all."""
    from decimal import Decimal

    from ledgerline.streaming.pipelines import TRADE_QUARANTINE_TABLE, TUMBLING_TABLE, quarantine_trades

    at = dt.datetime(2019, 2, 5, 12, 0)
    rows = [
        ("2019-02-05", "ABX", "2019-02-05 10:05:00", "Buy", Decimal("500.00"), at),
        ("2019-02-05", "ABX", "2019-02-05 10:05", "Buy", Decimal("1.00"), at),
        ("2019-02-05", "ACX", "2019-02-05 10:06:00", "buy", Decimal("2.00"), at),
        ("2019-02-05", None, "2019-02-05 10:07:00", "Sell", None, at),
        ("2019-02-06", "ACX", "2019-02-05 10:08:00", "Sell", Decimal("3.00"), at),
        (None, "ACX", None, None, None, at),
    ]
    path = str(tmp_path / "trades")
    spark.createDataFrame(rows, TRADE).coalesce(1).write.parquet(path)
    with ProgressLog(spark, space.path("progress"), every=1) as log:
        drain(trade_window_stream(spark.readStream.schema(TRADE).parquet(path), space))
    summary = log.read().collect()
    drain(quarantine_trades(spark.readStream.schema(TRADE).parquet(path), space))
    assert sum(p.input_rows for p in summary) == len(rows)
    assert sum(p.output_rows for p in summary) == spark.table(space.table(TUMBLING_TABLE)).count()
    got = sorted(
        (r.created_time or "", r.reasons) for r in spark.table(space.table(TRADE_QUARANTINE_TABLE)).collect()
    )
    assert got == [
        ("", ["bad_time", "bad_type", "no_amount"]),
        ("2019-02-05 10:05", ["bad_time"]),
        ("2019-02-05 10:06:00", ["bad_type"]),
        ("2019-02-05 10:07:00", ["no_amount"]),
        ("2019-02-05 10:08:00", ["date_mismatch"]),
    ]


def test_the_log_keeps_batches_that_spark_forgets(spark, space, data_root):
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, "2")
    path = space.path("many")
    spark.range(12).repartition(12).write.parquet(path)
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", "1").parquet(path)
    try:
        with ProgressLog(spark, space.path("progress"), every=5) as log:
            query = drain(append_to_table(stream, space.table("many"), space.checkpoint("many")))
    finally:
        spark.conf.unset(kept)
    rows = [r for r in log.read().collect() if r.input_rows]
    assert len(query.recentProgress) <= 2
    assert len(rows) == len({r.batch_id for r in rows}) >= 8
    assert sum(r.output_rows for r in rows) == 12
