"""Windows that close as time goes on, with lateness judged by each row's own arrival.

A row is late for a window if the window ended before the watermark under which the row arrived: the
largest event time of all earlier arrivals, less a delay. Spark's own watermark moves once per
micro-batch, so what it drops depends on where batches are cut. Here the largest event time so far is
carried from batch to batch instead, and within a batch it follows the arrivals, so the result is the
same for any cut between two arrival times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from ledgerline.operators.windows import seconds, window_ends
from ledgerline.sources.tables import BatchTable, TableSpace
from ledgerline.streaming.control import for_each_batch


def closed_windows(
    arrivals: DataFrame,
    space: TableSpace,
    table: str,
    time: str,
    arrival: str,
    sums: dict[str, tuple[Column, str]],
    *,
    delay: str,
    duration: str,
    slide: str | None = None,
    keys: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append each window's totals to ``table`` once the largest ``time`` so far, less ``delay``, has passed its end.

    ``sums`` maps a total to the value that it sums and its type. Rows come in the order of their
    ``arrival``, and those of one arrival time in one micro-batch; one without it counts as the first.
    A batch writes the windows that it closes and those still open, which the next batch goes on with.
    So it reads its own rows and one small table, however long the stream has run.
    """
    spark, late = arrivals.sparkSession, F.expr(f"INTERVAL {delay}")
    types = {f.name: f.dataType.simpleString() for f in arrivals.schema.fields}
    kept = [*keys, "end", *sums]
    columns = ", ".join([*(f"{k} {types[k]}" for k in keys), "end timestamp", *(f"{c} {t}" for c, (_, t) in sums.items()), "closed boolean, latest timestamp"])
    shown = ", ".join([*keys, f"end - INTERVAL {duration} AS start", "end", *sums])
    windows = BatchTable(spark, space, table, columns, f"SELECT {shown} FROM {{rows}} WHERE closed")

    def close(batch: DataFrame, batch_id: int) -> None:
        before = windows.of(batch, batch_id - 1)
        carried = before.agg(F.max("latest")).first()[0]
        carried = F.lit(carried).cast("timestamp")
        at = F.coalesce(F.unix_micros(arrival), F.lit(0))
        summed = [F.sum(value).alias(c) for c, (value, _) in sums.items()]
        # Rows of one arrival time between two window borders share their windows and their lateness.
        same = batch.where(F.col(time).isNotNull()).groupBy(at.alias("at"), window_ends(F.col(time), duration, slide)[0].alias("end"), *keys)
        rows = same.agg(F.max(time).alias("latest"), *summed).withColumn("second", F.expr("at div 1000000")).persist()
        try:
            latest = rows.agg(F.greatest(F.max("latest"), carried)).first()[0]
            earlier = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
            by_second = rows.groupBy("second").agg(F.max("latest").alias("m")).select("second", F.max("m").over(earlier).alias("passed"))
            inside = Window.partitionBy("second").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
            watermark = F.greatest("passed", F.max("latest").over(inside), carried) - late
            marked = rows.join(by_second, "second").withColumn("watermark", watermark)
            step = seconds(slide or duration)
            ends = F.array(*(F.col("end") + F.expr(f"INTERVAL {i * step} SECONDS") for i in range(seconds(duration) // step)))
            counted = marked.withColumn("end", F.explode(ends)).where(F.col("watermark").isNull() | (F.col("end") > F.col("watermark")))
            totals = counted.select(*kept).unionAll(before.where("NOT closed AND end IS NOT NULL").select(*kept))
            totals = totals.groupBy("end", *keys).agg(*(F.sum(c).cast(t).alias(c) for c, (_, t) in sums.items()))
            now = F.lit(latest).cast("timestamp")
            out = totals.select(*kept, (F.col("end") <= now - late).alias("closed"), now.alias("latest"))
            carry = batch.sparkSession.range(1).select(F.lit(False).alias("closed"), now.alias("latest"))
            windows.write(out.unionByName(carry, allowMissingColumns=True), batch_id)
        finally:
            rows.unpersist()

    return for_each_batch(arrivals, close, space.checkpoint(table), name=f"windows:{space.database}.{table}", mode="append")
