"""From raw documents to training batches: filter, remove duplicates and shared passages, mix, pack.

Each stage takes the documents that the one before it kept, stored as Parquet, and returns those it
keeps. The last one returns the training batches, with the text of each piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import curriculum, fm_index, packing, repetition, simhash
from ledgerline.llm.storage import dropping_shuffles, stored
from ledgerline.llm.text import word_count
from ledgerline.session import run_dir

#: Words that a piece of a training batch may have.
LONGEST = 2048


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return repetition.judge(docs).where("verdict.kept").drop("verdict")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=3, distance=3)


def shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; an emptied one stays, with an empty text."""
    cut = fm_index.remove_repeats(docs, window=13).drop("n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for."""
    return curriculum.mixed(docs, word_count(F.col("text")))


def batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in batches of similar length, filled in training order.

    The pieces of a document, joined in their order, are its text.
    """
    ordered = docs.select("doc_id", "source", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    pieces = stored(packing.cut(ordered, longest=LONGEST), "pieces")
    packed = packing.pack(pieces, F.col("row.file"), [F.col("row.at")], longest=LONGEST)
    return packed.select("row.doc_id", "row.source", "piece", "length", "bucket", "batch", "slot", "text")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("shared passages", shared_passages),
    ("mixture", mixture),
    ("batches", batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the steps between are tables in the shared folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        with dropping_shuffles(spark):
            stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
