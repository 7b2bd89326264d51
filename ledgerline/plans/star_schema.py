"""The sales star schema: one fact for each line sold, linked to its store, item and card.

Each run adds the values it has not met to the dimension tables, so a key once given stays. The facts are
built anew from the latest version of every invoice, and the view over them switches in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY, cents
from ledgerline.functions.text import norm_key
from ledgerline.functions.timefmt import epoch_ms_to_date
from ledgerline.plans import inputs
from ledgerline.plans.invoice_reports import latest_invoices
from ledgerline.sources.tables import TableSpace, create_table, insert_rows

#: Each dimension's table, its key and the column that it numbers.
DIMENSIONS = {"stores": ("store_key", "StoreID"), "items": ("item_key", "ItemCode"), "cards": ("card_key", "CustomerCardNo")}
FACTS = "sales_facts"


def extend_dimension(values: DataFrame, table: str, key: str, value: str) -> DataFrame:
    """Give each new value of ``values`` a key in ``table``, and return the table."""
    spark = values.sparkSession
    create_table(spark, table, spark.createDataFrame([], f"{key} long, {value} string").schema)
    known = spark.table(table)
    last = known.agg(F.max(key)).first()[0] or 0
    new = values.select(value).where(F.col(value).isNotNull()).distinct().join(known, value, "left_anti")
    insert_rows(new.select((F.monotonically_increasing_id() + last + 1).alias(key), value), table)
    return spark.table(table)


def update_star_schema(bronze: DataFrame, space: TableSpace) -> DataFrame:
    """Bring the fact and dimension tables up to date with ``bronze``, and return the facts with their dimensions' values."""
    spark = bronze.sparkSession
    lines = latest_invoices(bronze).select("InvoiceNumber", "CreatedTime", "StoreID", "CustomerCardNo", F.posexplode("InvoiceLineItems").alias("at", "item"))
    sold = lines.where("item IS NOT NULL").select(
        "InvoiceNumber", (F.col("at") + 1).alias("line_no"), epoch_ms_to_date("CreatedTime").alias("sale_date"),
        norm_key("StoreID").alias("StoreID"), norm_key("item.ItemCode").alias("ItemCode"), norm_key("CustomerCardNo").alias("CustomerCardNo"),
        F.col("item.ItemQty").alias("quantity"), cents("item.TotalValue").try_cast(MONEY).alias("amount"),
    )
    folder = space.path(f"{FACTS}-{uuid.uuid4().hex}")
    sold.write.parquet(f"{folder}/sold")
    facts = sold = spark.read.parquet(f"{folder}/sold")
    for table, (key, value) in DIMENSIONS.items():
        facts = facts.join(extend_dimension(sold, space.table(table), key, value), value, "left").drop(value)
    facts.write.parquet(f"{folder}/facts")
    spark.sql(f"CREATE OR REPLACE VIEW {space.table(FACTS)} AS SELECT * FROM parquet.`{folder}/facts`")
    return sales_with_dimensions(spark, space)


def sales_with_dimensions(spark: SparkSession, space: TableSpace) -> DataFrame:
    rows = spark.table(space.table(FACTS))
    for table, (key, _) in DIMENSIONS.items():
        rows = rows.join(spark.table(space.table(table)), key, "left")
    return rows.select("InvoiceNumber", "line_no", "sale_date", "store_key", "StoreID", "item_key", "ItemCode", "card_key", "CustomerCardNo", "quantity", "amount")


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold lines of each invoice's latest version, with the keys and values of their dimensions."""
    return update_star_schema(inputs.bronze(spark, data_dir, keep=("timestamp", "partition", "offset")), TableSpace.fresh(spark, "star"))
