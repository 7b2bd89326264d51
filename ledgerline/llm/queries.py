"""The corpus operators over a folder of tables (``<dir>/<table>.parquet``), each with digests to compare runs by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import cross_polytope, curriculum, filter_audit, fm_index, hashed_suffixes, packing, repetition, simhash, site_trees, vantage
from ledgerline.llm.storage import checkpointed
from ledgerline.llm.text import WORD, word_count


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies among the training batches. One token is one word here."""
    docs = _table(spark, data_dir, "documents")
    sized = checkpointed(docs.select("doc_id", word_count(F.col("text")).alias("n"), F.xxhash64("text").alias("content")))
    packed = packing.pack(packing.spans(sized, F.col("n")), *packing.shuffled("doc_id", "n", "content"))
    return packed.select("row.doc_id", "piece", "start", "length", "bucket", "batch", "slot")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product to every twentieth vector, by exact search."""
    found = vantage.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, distance=3)
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return found.select(F.col("id").alias("doc_id"), fingerprint, F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = site_trees.extract(_table(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether it is good enough to train on."""
    return repetition.judge(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "verdict.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, and when it uses them."""
    sized = checkpointed(_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n")))
    mix = curriculum.assign(sized, F.col("n"))
    return mix.select("row.doc_id", "size", "source_size", "target", "taken", "positions")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    found = hashed_suffixes.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), window=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages of earlier documents."""
    found = fm_index.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), window=13)
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    words = F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1)
    return found.select("doc_id", (words + F.col("n_removed")).cast("long").alias("n_words"), "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and which good and toxic documents go."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    measured = docs.select(
        "doc_id", "source", F.unhex(F.sha2("text", 256)).alias("content"), (n_words < 200).alias("short"), (100 * n_distinct < 50 * n_words).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("capitals"), F.col("text").rlike("[#$%&*|]").alias("symbols"),
    )
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = filter_audit.earlier_copies(checkpointed(measured), "doc_id", "content", "copy").join(labels, "doc_id", "left")
    filters = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("capitals"), "D": F.col("symbols"), "E": F.col("copy")}
    return filter_audit.audit(marked, F.col("source"), filters, {"good": F.col("good"), "toxic": F.col("toxic")})


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors of its label each vector nearly equals, and the first of its group, which is kept."""
    found = cross_polytope.near_groups(_table(spark, data_dir, "embeddings"), least=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
