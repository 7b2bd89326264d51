"""Intermediate results in shared storage, without the shuffle files that led to them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in here delete their shuffle files when they end, which frees disk for the next steps."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there.

    A lost executor costs no work from before the checkpoint.
    """
    with dropping_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a compressed table in the session's shared checkpoint folder; for large intermediate results.

    The table stays there until that folder is cleaned.
    """
    path = run_dir(df.sparkSession, name)
    with dropping_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
