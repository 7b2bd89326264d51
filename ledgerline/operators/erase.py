"""Erasing customers from tables that keep their sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import norm_key


def _asked(cards: DataFrame) -> DataFrame:
    """Every spelling of a card counts: cards match without outer white space and regardless of case."""
    return cards.select(norm_key("CustomerCardNo").alias("_asked")).where("_asked IS NOT NULL").distinct()


def _same() -> Column:
    return norm_key("CustomerCardNo") == F.col("_asked")


def clear_customers(rows: DataFrame, cards: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` set to NULL where ``CustomerCardNo`` is one of ``cards``. No row is lost."""
    marked = rows.join(_asked(cards), _same(), "left")
    return marked.withColumns({c: F.when(F.col("_asked").isNull(), F.col(c)) for c in columns}).select(rows.columns)


def drop_customers(rows: DataFrame, cards: DataFrame) -> DataFrame:
    """``rows`` without those whose ``CustomerCardNo`` is one of ``cards``."""
    return rows.join(_asked(cards), _same(), "left_anti")
