"""Batches of similar length for training, with little padding.

All documents' lengths form one histogram. Dynamic programming over it finds the bucket boundaries
that need the least padding in total. Inside a bucket, every piece is padded to the bucket's length,
and as many pieces form a batch as the token budget holds.

A document longer than the longest allowed piece is cut into pieces, so nothing is dropped: either by
its length alone, or as text, at the borders of words. Null and empty texts have length zero; they keep
a row, in bucket 0 and without a batch. Repeated rows are packed like different ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.running import running_total
from ledgerline.llm.text import slices

PARTS = 10  # bits


def best_boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket lengths with the least padding; ``counts[n]`` pieces have length n."""
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    number = np.concatenate([[0], np.cumsum(counts[lengths])]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(counts[lengths] * lengths)]).astype(float)
    n = len(lengths)
    # cost[j]: least padding of the first j lengths; a bucket over lengths i..j-1 pads to lengths[j-1].
    cost, choices = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            total = cost[:j] + lengths[j - 1] * (number[j] - number[:j]) - (tokens[j] - tokens[:j])
            choice[j] = np.argmin(total)
            new[j] = total[choice[j]]
        cost = new
        choices.append(choice)
    ends, j = [], n
    for choice in reversed(choices):
        ends.append(int(lengths[j - 1]))
        j = choice[j]
    return ends[::-1]


def _row(docs: DataFrame, without: str = "") -> Column:
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != without)).alias("row")


def spans(docs: DataFrame, length: Column, longest: int = 2048) -> DataFrame:
    """(row, piece, start, length) for each piece of each row; ``start`` is the piece's first token.

    ``length``: a document's tokens. Each piece carries its whole row, so leave texts out of ``docs``.
    """
    rows = docs.select(_row(docs), length.cast("long").alias("n"))
    last = F.greatest(F.ceil(F.col("n") / longest) - 1, F.lit(0))
    pieces = rows.select("row", "n", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    start = F.col("piece") * longest
    return pieces.select("row", "piece", start.alias("start"), F.least(F.col("n") - start, F.lit(longest)).alias("length"))


def cut_text(text: bytes, longest: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of a text and their numbers of words. Joined together they are the text, white space included."""
    space, word = rb"[\x20\x09-\x0D]*+", rb"[^\x20\x09-\x0D]++"
    piece = None
    for piece in re.finditer(space + b"(?:" + word + space + b"){1,%d}+" % longest, text):
        yield len(piece.group().split()), piece.group()
    if piece is None:
        yield 0, text


def cut(docs: DataFrame, text: str = "text", longest: int = 2048) -> DataFrame:
    """(row, piece, length, text) for each piece of each text; ``row`` holds the other columns of ``docs``.

    Lengths are in words. A null text stays one null piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            cuts = [list(cut_text(x.as_py(), longest)) if x.is_valid else [(0, None)] for x in batch["text"]]
            counts = [len(x) for x in cuts]
            rows = batch["row"].take(pa.array(np.repeat(np.arange(len(cuts)), counts)))
            pieces = pa.array([i for n in counts for i in range(n)], pa.int64())
            lengths, texts = zip(*(y for x in cuts for y in x))
            yield pa.RecordBatch.from_arrays([rows, pieces, pa.array(lengths, pa.int64()), pa.array(texts, pa.binary())], ["row", "piece", "length", "text"])

    whole = docs.select(_row(docs, without=text), F.lit(0).cast("long").alias("piece"), F.lit(0).cast("long").alias("length"), F.col(f"`{text}`").cast("binary").alias("text"))
    return whole.mapInArrow(run, whole.schema).withColumn("text", F.col("text").cast("string"))


def pack(pieces: DataFrame, part: Column, order: list[Column], longest: int = 2048, buckets: int = 12, budget: int = 65536) -> DataFrame:
    """``pieces`` (of ``spans`` or ``cut``, none over ``longest``) with their bucket, batch and slot.

    ``bucket``: the length that its batch is padded to. ``batch`` counts batches within the bucket,
    ``slot`` pieces within the batch. Batches fill up in the order of ``part``, then ``order``, then
    ``piece``; only a part is sorted in one task. ``longest`` also bounds the histogram that reaches
    the driver.
    """
    counts = np.zeros(longest + 1, np.int64)
    for x in pieces.where("length > 0").groupBy("length").count().collect():
        counts[x["length"]] = x["count"]
    ends = F.array(*map(F.lit, best_boundaries(counts, buckets)), F.lit(longest)).cast("array<int>")
    bucket = F.when(F.col("length") == 0, 0).otherwise(F.element_at(F.filter(ends, lambda x: x >= F.col("length")), 1))
    by = {f"by{i}": x for i, x in enumerate([*order, F.col("piece")])}
    placed = running_total(pieces.withColumns({"bucket": bucket, "part": part, **by}), ["bucket"], "part", [*by], F.lit(1), "before")
    held = F.greatest(F.floor(F.lit(budget) / F.col("bucket")), F.lit(1))
    full = F.col("bucket") > 0
    batch = F.when(full, F.floor(F.col("before") / held)).cast("long").alias("batch")
    return placed.select(*pieces.columns, "bucket", batch, F.when(full, F.col("before") % held).cast("int").alias("slot"))


def shuffled(*keys: str) -> tuple[Column, list[Column]]:
    """``part`` and ``order`` for a fixed random order of rows; rows equal in all keys are interchangeable."""
    values = [F.col("row")[k] for k in keys]
    draw = F.xxhash64(*values)
    return F.shiftrightunsigned(draw, 64 - PARTS), [draw, *values]
