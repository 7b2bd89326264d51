"""Loading the input tables from a folder of Parquet files (``<dir>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.invoices import decode_envelope, explode_line_items
from ledgerline.session import apply_session_defaults


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_session_defaults(spark)
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice topic's messages (envelope columns)."""
    return read_table(spark, data_dir, "invoice_messages")


def bronze(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("topic", "timestamp")) -> DataFrame:
    """Bronze rows decoded from every message, as the bronze stream writes them."""
    return decode_envelope(messages(spark, data_dir), keep)


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver line-item rows of every bronze row."""
    return explode_line_items(bronze(spark, data_dir))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_rows")


def reward_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reward_balances")


def jsonl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_jsonl")
