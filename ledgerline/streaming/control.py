"""Starting, draining and inspecting streaming queries."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


def _writer(df: DataFrame, checkpoint: str, name: str | None, mode: str, trigger: dict | None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True}))


#: State beyond an executor's memory: kept in RocksDB, and each batch checkpoints only its changes.
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started in here keep their state in RocksDB. A checkpoint made without it can't be resumed so."""
    before = {k: spark.conf.get(k, None) for k in ROCKSDB}
    for k, v in ROCKSDB.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def append_to_table(
    df: DataFrame,
    table: str,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a table, creating it if absent. Exactly once per checkpoint."""
    w = _writer(df.observe("written", F.count(F.lit(1)).alias("rows")), checkpoint, name, "append", trigger)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.toTable(table)


def for_each_batch(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    mode: str = "update",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hand each micro-batch and its id to ``fn``. A batch can be replayed after a failure,
    so ``fn`` must be idempotent per batch id."""
    return _writer(df, checkpoint, name, mode, trigger).foreachBatch(fn).start()


def batch_sql(batch: DataFrame, query: str, view: str = "incoming_data") -> DataFrame:
    """Run SQL over one micro-batch inside a ``foreachBatch`` function.

    The batch is registered as the temporary view ``view`` in the batch's own session
    (``batch.sparkSession``), which is where the query must run: the session that started the
    stream does not see that view.
    """
    batch.createOrReplaceTempView(view)
    return batch.sparkSession.sql(query)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query to finish (an ``availableNow`` trigger ends by itself) or, for a
    continuous trigger, until everything available is processed. Raises the query's error."""
    if query.isActive:
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def process_available(query: StreamingQuery) -> StreamingQuery:
    """Process everything that has arrived, keep the query running."""
    query.processAllAvailable()
    return query


def _as_dict(p) -> dict:
    return p if isinstance(p, dict) else json.loads(p.json)


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> int:
    """Let a running query commit at least ``batches`` data batches, then stop it (a batch in
    flight is abandoned and replayed on restart). Returns the batches seen before stopping, and
    raises if there are fewer after ``timeout_s``."""
    deadline = time.monotonic() + timeout_s
    seen: set[int] = set()
    while query.isActive and len(seen) < batches and time.monotonic() < deadline:
        seen |= {p["batchId"] for p in map(_as_dict, query.recentProgress) if p.get("numInputRows", 0) > 0}
        time.sleep(0.05)
    query.stop()
    if len(seen) < batches and time.monotonic() >= deadline:
        raise TimeoutError(f"{len(seen)} of {batches} batches after {timeout_s} s")
    return len(seen)


def progress_row(progress: dict) -> dict:
    """Figures of one micro-batch: rows in and out, rows dropped as late, durations in milliseconds, and the
    watermark and largest event time that Spark reports."""
    state = progress.get("stateOperators", [])
    durations, event_time = progress.get("durationMs") or {}, progress.get("eventTime") or {}
    written = (progress.get("observedMetrics") or {}).get("written")
    return {
        "query": progress.get("name") or "",
        "run_id": str(progress["runId"]),
        "batch_id": int(progress["batchId"]),
        "input_rows": int(progress.get("numInputRows", 0)),
        "output_rows": int(written["rows"]) if written else 0,
        "dropped_by_watermark": sum(int(s.get("numRowsDroppedByWatermark", 0)) for s in state),
        "state_rows": sum(int(s.get("numRowsTotal", 0)) for s in state),
        "trigger_ms": int(durations.get("triggerExecution", 0)),
        "batch_ms": int(durations.get("addBatch", 0)),
        "watermark": event_time.get("watermark"),
        "latest_event": event_time.get("max"),
    }


PROGRESS = (
    "query string, run_id string, batch_id bigint, input_rows bigint, output_rows bigint, dropped_by_watermark bigint, "
    "state_rows bigint, trigger_ms bigint, batch_ms bigint, watermark string, latest_event string"
)


class ProgressLog(StreamingQueryListener):
    """Appends the figures of each micro-batch to a Parquet table, a few dozen batches at a time.

    Spark itself keeps only a query's latest 100. Use it as a context: what runs inside is logged, and the
    table is whole when the context ends."""

    def __init__(self, spark: SparkSession, path: str, every: int = 50):
        self.spark, self.path, self.every = spark, path, every
        self.rows: list[dict] = []
        self.running: set[str] = set()
        self.lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        self.running.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        self.rows.append(progress_row(json.loads(event.progress.json)))
        if len(self.rows) >= self.every:
            self.flush()

    def onQueryTerminated(self, event) -> None:
        self.running.discard(str(event.runId))

    def flush(self) -> None:
        with self.lock:
            rows, self.rows = self.rows, []
            if rows:
                self.spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(PROGRESS).parquet(self.path)

    def __enter__(self) -> "ProgressLog":
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        deadline = time.monotonic() + 60
        while self.running and time.monotonic() < deadline:  # events come a little after a query has ended
            time.sleep(0.05)
        self.spark.streams.removeListener(self)
        self.flush()
