"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints are linked if they differ in few bits. To find the links, a fingerprint is mapped to
the bit counts of its two-bit segments. Their Manhattan distance never exceeds the number of
differing bits. The segments are dealt to a few parts, so that linked fingerprints lie within
distance one in some part. A part's counts are a cell of a grid; each fingerprint is entered in its
own cell and in those one step up. All linked fingerprints meet in a cell that way, and their
differing bits are then counted exactly.

Documents with equal fingerprints are one entry. From a crowded cell only a spanning forest of the
links leaves, not all pairs.

Null and empty texts have fingerprint zero and link like any other. Rows with a null id share one
identity; rows that repeat an id link it to all of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected
from ledgerline.llm.storage import checkpointed, stored
from ledgerline.llm.text import slices

EVEN = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; A to Z count as lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text", *others: Column) -> DataFrame:
    """(id, fp) of each row, and ``others`` (of type long); ``fp`` holds the fingerprint's 64 bits as a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t", 16 << 20):
            found = pa.array([fingerprint(x.as_py(), shingle) for x in batch["t"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], found, *(batch[c] for c in names)], ["id", "fp", *names])

    names = docs.select(*others).columns
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("t"), *others)
    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in ("id", "fp", *names)))


def grid_entries(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cell, fingerprint's index, own): each fingerprint's own cells and those one step up."""
    counts = (fps & EVEN) + ((fps >> np.uint64(1)) & EVEN)
    parts = np.array_split(np.arange(32, dtype=np.uint64) * np.uint64(2), distance // 2 + 1)
    cells, rows, own = [], [], []
    at = np.arange(len(fps))
    for k, part in enumerate(parts):
        mask = np.bitwise_or.reduce(np.uint64(3) << part)
        # No count is 3, so the top segment's bits can tell the parts apart after mixing in the part.
        base = (counts & mask) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
        cells.append(base), rows.append(at), own.append(np.ones(len(at), bool))
        for bit in part if distance else ():
            up = np.flatnonzero((counts >> bit) & np.uint64(3) < 2)
            cells.append(((counts[up] & mask) + (np.uint64(1) << bit)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k))
            rows.append(up), own.append(np.zeros(len(up), bool))
    return np.concatenate(cells), np.concatenate(rows), np.concatenate(own)


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64))


def cell_links(cell: np.ndarray, fp: np.ndarray, own: np.ndarray, distance: int, crowd: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links within the cells of sorted entries; a spanning forest of them from cells over ``crowd`` entries."""
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(cell)))
    one, other = [fp[:0]], [fp[:0]]
    small = np.repeat(sizes <= crowd, sizes)
    for step in range(1, min(crowd, int(sizes.max(initial=0)))):
        near = np.flatnonzero((cell[step:] == cell[:-step]) & small[step:] & (own[step:] | own[:-step]))
        near = near[_differ(fp[near], fp[near + step]) <= distance]
        one.append(fp[near]), other.append(fp[near + step])
    for at in np.flatnonzero(sizes > crowd):
        left = np.unique(fp[starts[at] : starts[at] + sizes[at]])
        front: list[np.int64] = []
        while len(left):
            if not front:
                front, left = [left[0]], left[1:]
            x = front.pop()
            near = _differ(left, np.full(len(left), x)) <= distance
            one.append(np.full(near.sum(), x)), other.append(left[near])
            front.extend(left[near])
            left = left[~near]
    return np.concatenate(one), np.concatenate(other)


def linked_fingerprints(fps: DataFrame, distance: int) -> DataFrame:
    """(a, b): links between the distinct fingerprints of column ``fp``; they connect all that differ
    in ``distance`` bits or fewer."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch["fp"].to_numpy()
            for part in np.array_split(fp, len(fp) // 20_000 + 1):
                cell, row, own = grid_entries(part.view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(part[row]), pa.array(own)], ["cell", "fp", "own"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        for batch in batches:
            new = [batch[c].to_numpy(zero_copy_only=False) for c in ("cell", "fp", "own")]
            held = [np.concatenate(x) for x in zip(held, new)]
            end = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last cell may go on
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in cell_links(*(x[:end] for x in held), distance)], ["a", "b"])
            held = [x[end:] for x in held]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in cell_links(*held, distance)], ["a", "b"])

    entries = fps.select("fp").distinct().mapInArrow(enter, "cell long, fp long, own boolean")
    return entries.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def _components(prints: DataFrame, distance: int, order: Column) -> DataFrame:
    """(fp, component): the smallest ``order`` among the rows that each fingerprint is linked to."""
    roots = connected(linked_fingerprints(prints, distance))
    least = prints.groupBy("fp").agg(F.min(order).alias("first"))
    rooted = least.join(roots, least.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rooted.join(components, "root").select("fp", "component")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fp, component): each row's fingerprint and the smallest id it is linked to, directly or through others."""
    prints = checkpointed(fingerprints(docs, shingle, key, text))
    return prints.join(_components(prints, distance, F.col("id")), "fp").select("id", "fp", "component")


def keep_first(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id, null being the last.

    Among rows of one id, a hash of the text decides. The rows are stored first, so that their numbers last.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    digest = F.xxhash64(F.col(f"`{text}`")).alias("digest")
    prints = checkpointed(fingerprints(rows, shingle, key, text, digest, F.col("__row").alias("row")))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "digest", "row")
    later = prints.join(_components(prints, distance, order), "fp").where("row != component.row").select(F.col("row").alias("__row"))
    return rows.join(later, "__row", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
