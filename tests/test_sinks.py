"""Sinks and stream control: SQL over a micro-batch, table round trips, resets."""

from pyspark.sql import functions as F

from ledgerline.operators.totals import customer_totals_exact
from ledgerline.plans import inputs
from ledgerline.sources.messages import Topic
from ledgerline.sources.tables import TableSpace, create_table, drop_table, insert_rows
from ledgerline.streaming import pipelines as P
from ledgerline.streaming.control import batch_sql, drain, for_each_batch

CARD_TOTALS_SQL = """
SELECT CustomerCardNo, CAST(sum(CAST(TotalAmount AS DECIMAL(20,2))) AS DECIMAL(28,2)) AS total_amount
FROM incoming_data GROUP BY CustomerCardNo
"""


def test_sql_over_each_micro_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    space = TableSpace.fresh(spark, "batch_sql_test")
    topic = Topic(path=f"{data_dir}/invoice_messages.parquet*")
    drain(P.ingest_bronze(spark, topic, space))
    out = space.path("per_batch")

    def fn(batch, batch_id):
        batch_sql(batch, CARD_TOTALS_SQL).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    stream = P.read_bronze_stream(spark, space).select("CustomerCardNo", "TotalAmount")
    drain(for_each_batch(stream, fn, space.checkpoint("per_batch"), mode="append"))
    got = spark.read.parquet(out).groupBy("CustomerCardNo").agg(F.sum("total_amount").alias("t"))
    want = customer_totals_exact(inputs.bronze(spark, data_dir))
    diff = got.join(want, got["CustomerCardNo"].eqNullSafe(want["CustomerCardNo"]), "full_outer").where(
        ~F.col("t").eqNullSafe(F.col("total_amount"))
    )
    assert diff.count() == 0


def test_create_insert_drop_round_trip(spark):
    space = TableSpace.fresh(spark, "table_test")
    name = space.table("t")
    schema = "broker_code string, trade_amount double"
    create_table(spark, name, spark.createDataFrame([], schema).schema)
    rows = [("B1", 10.0), ("B1", 10.0), (None, None)]
    insert_rows(spark.createDataFrame(rows, schema), name)
    assert sorted(spark.table(name).collect(), key=str) == sorted(spark.createDataFrame(rows, schema).collect(), key=str)
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name.replace("`", ""))


def test_strict_publish_rejects_lines_without_store(spark):
    import pytest
    from pyspark.errors import PySparkException

    from ledgerline.sources.messages import messages_from_lines

    # Made-up export lines for the test: one good, one without a StoreID, one not JSON.
    lines = spark.createDataFrame(
        [("f", 1, '{"StoreID": "S1"}\n'), ("f", 2, '{"PosID": "P1"}\n'), ("f", 3, "junk\n")],
        "file_name string, line_no int, line string",
    )
    keys = sorted((r.line_no, r.key) for r in messages_from_lines(lines).collect())
    assert keys == [(1, bytearray(b"S1")), (2, None), (3, None)]
    with pytest.raises(PySparkException):
        messages_from_lines(lines, strict=True).collect()
