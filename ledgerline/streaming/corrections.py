"""Streams that stay right when messages are resent, amended or late.

Each micro-batch is compared with what earlier batches left in their tables. No watermark drops
a row, and a replayed batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import REWARD_RATE, cents
from ledgerline.functions.timefmt import epoch_ms_to_timestamp
from ledgerline.operators.invoices import decode_envelope
from ledgerline.schemas import INVOICE
from ledgerline.sources.tables import BatchTable, TableSpace
from ledgerline.streaming.control import for_each_batch

POSITION = ("partition", "offset", "topic", "timestamp")
ORDER = ("timestamp", "partition", "offset")


def _own_group() -> Column:
    """Splits messages without an invoice number, which are never versions of each other."""
    return F.when(F.col("InvoiceNumber").isNull(), F.struct("partition", "offset")).alias("_own")


def bronze_without_copies(messages: DataFrame, space: TableSpace, delay: str = "30 minutes") -> StreamingQuery:
    """Append each invoice to table ``bronze_once`` when it first arrives, and drop copies sent within ``delay``.

    A copy has the same invoice number and creation time. The messages must come in the order of
    their timestamps. Only invoices kept within the delay are looked at again.
    """
    invoice = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INVOICE.fields)
    kept = BatchTable(messages.sparkSession, space, "bronze_once", f"partition int, offset long, topic string, timestamp timestamp, {invoice}")
    bound = F.expr(f"INTERVAL {delay}")

    def keep(batch: DataFrame, batch_id: int) -> None:
        since = batch.agg(F.min("timestamp")).first()[0]
        rows = decode_envelope(batch, POSITION)
        payload = F.struct(*(c for c in rows.columns if c not in ("InvoiceNumber", "CreatedTime")))
        firsts = rows.groupBy("InvoiceNumber", "CreatedTime", _own_group()).agg(F.min_by(payload, F.struct(*ORDER)).alias("_first"))
        firsts = firsts.select("InvoiceNumber", "CreatedTime", "_first.*").select(rows.columns)
        recent = kept.before(batch, batch_id).where(F.col("timestamp") >= F.lit(since) - bound)
        recent = recent.select(F.col("InvoiceNumber").alias("_n"), F.col("CreatedTime").alias("_c"), F.col("timestamp").alias("_t"))
        same = (F.col("InvoiceNumber") == F.col("_n")) & F.col("CreatedTime").eqNullSafe(F.col("_c"))
        near = F.col("timestamp").between(F.col("_t") - bound, F.col("_t") + bound)
        kept.write(firsts.join(recent, same & near, "left_anti"), batch_id)

    return for_each_batch(messages, keep, space.checkpoint("bronze_once"), mode="append")


def amended_rewards(bronze: DataFrame, space: TableSpace) -> StreamingQuery:
    """Keep table ``rewards`` right when invoices are amended: each counts once, at its latest version.

    A batch writes the versions that are newer than those known, beside what they replace, and from
    these the changes of its cards. The rewards are the sum of all changes.
    """
    spark = bronze.sparkSession
    value = "CustomerCardNo: string, TotalAmount: double"
    columns = f"InvoiceNumber string, timestamp timestamp, partition int, offset long, now struct<{value}>, before struct<{value}>"
    versions = BatchTable(spark, space, "invoice_versions", columns)
    changes = BatchTable(spark, space, "reward_changes", "CustomerCardNo string, amount decimal(28,2), n_amounts long, n_invoices long")
    spark.sql(f"""CREATE VIEW IF NOT EXISTS {space.table("rewards")} AS
        SELECT CustomerCardNo, CAST(total AS DECIMAL(18,2)) AS total_amount,
               CAST(total * {REWARD_RATE} AS DECIMAL(18,2)) AS total_rewards, n_invoices
        FROM (SELECT CustomerCardNo, CASE WHEN SUM(n_amounts) > 0 THEN CAST(SUM(amount) AS DECIMAL(28,2)) END AS total,
                     SUM(n_invoices) AS n_invoices
              FROM {space.table("reward_changes")} GROUP BY CustomerCardNo)
        WHERE n_invoices > 0""")

    def correct(batch: DataFrame, batch_id: int) -> None:
        order = F.struct(*ORDER)
        newest = batch.groupBy("InvoiceNumber", _own_group()).agg(F.max(order).alias("_at"), F.max_by(F.struct("CustomerCardNo", "TotalAmount"), order).alias("now"))
        known = versions.before(batch, batch_id).join(newest.select("InvoiceNumber"), "InvoiceNumber", "left_semi")
        known = known.groupBy(F.col("InvoiceNumber").alias("_n")).agg(F.max(order).alias("_known"), F.max_by("now", order).alias("before"))
        newer = newest.join(known, F.col("InvoiceNumber") == F.col("_n"), "left").where(F.col("_known").isNull() | (F.col("_at") > F.col("_known")))
        versions.write(newer.select("InvoiceNumber", "_at.*", "now", "before"), batch_id)

        written = versions.of(batch, batch_id)
        counted = written.select("now.*", F.lit(1).alias("sign")).unionAll(written.where("before IS NOT NULL").select("before.*", F.lit(-1)))
        amount = F.coalesce(F.sum(cents("TotalAmount") * F.col("sign")), F.lit(0)).cast("decimal(28,2)")
        n_amounts = F.coalesce(F.sum(F.when(cents("TotalAmount").isNotNull(), F.col("sign"))), F.lit(0))
        changes.write(counted.groupBy("CustomerCardNo").agg(amount.alias("amount"), n_amounts.alias("n_amounts"), F.sum("sign").alias("n_invoices")), batch_id)

    return for_each_batch(bronze, correct, space.checkpoint("rewards"), mode="append")


def shared_card_alerts(bronze: DataFrame, space: TableSpace, within_ms: int = 15 * 60 * 1000) -> StreamingQuery:
    """Append to table ``card_alerts`` each pair of uses of one card in two stores within ``within_ms``.

    New uses meet all known ones in time slots of that length, so a late message still finds its pair.
    """
    spark = bronze.sparkSession
    use = ["CustomerCardNo", "InvoiceNumber", "StoreID", "CreatedTime"]
    uses = BatchTable(spark, space, "card_uses", "CustomerCardNo string, InvoiceNumber string, StoreID string, CreatedTime long")
    side = lambda x: f"{x}_invoice string, {x}_store string, {x}_time timestamp"
    alerts = BatchTable(spark, space, "card_alerts", f"CustomerCardNo string, {side('first')}, {side('second')}")
    slot = F.expr(f"CreatedTime div {within_ms}")

    def alert(batch: DataFrame, batch_id: int) -> None:
        found = batch.select(*use).dropna().distinct()
        uses.write(found.join(uses.before(batch, batch_id), use, "left_anti"), batch_id)
        known = uses.before(batch, batch_id).withColumn("old", F.lit(True)).unionByName(uses.of(batch, batch_id).withColumn("old", F.lit(False)), allowMissingColumns=True)
        a = known.where(~F.col("old")).select("CustomerCardNo", F.struct("CreatedTime", "InvoiceNumber", "StoreID").alias("a"), F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"))
        b = known.select("CustomerCardNo", F.struct("CreatedTime", "InvoiceNumber", "StoreID").alias("b"), slot.alias("slot"), "old")
        differ = (F.col("a.StoreID") != F.col("b.StoreID")) & (F.col("a.InvoiceNumber") != F.col("b.InvoiceNumber"))
        near = F.abs(F.col("a.CreatedTime") - F.col("b.CreatedTime")) <= within_ms
        pairs = a.join(b, ["CustomerCardNo", "slot"]).where(differ & near & (F.col("old") | (F.col("a") < F.col("b"))))
        ends = {"first": F.least("a", "b"), "second": F.greatest("a", "b")}
        out = [x.alias(f"{end}_{name}") for end, u in ends.items() for name, x in (("invoice", u["InvoiceNumber"]), ("store", u["StoreID"]), ("time", epoch_ms_to_timestamp(u["CreatedTime"])))]
        alerts.write(pairs.select("CustomerCardNo", *out), batch_id)

    return for_each_batch(bronze, alert, space.checkpoint("card_alerts"), mode="append")
