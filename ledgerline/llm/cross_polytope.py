"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (signs and fast Hadamard transforms, three times) and hashed to the axis
it lies nearest to. A few such hashes make a bucket, and several tables of buckets are searched. In
each table a vector enters its own bucket and the next likely ones, and meets those whose own bucket
is among them. All pairs that meet are then compared exactly.

Equal vectors of one label are one entry. Most buckets hold few vectors, so many of them are compared
in one call. A crowded bucket is dealt out in blocks, and each pair of blocks is compared on its own. A pair counts in the first bucket where it meets. From a block
leave each vector's number of links and one link to its group, never all pairs.

A vector takes no part if it is null, zero, has a null or non-finite component, or has no label.
Vectors of different lengths are never compared. Rows that repeat an id are vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected
from ledgerline.llm.storage import checkpointed

HASHES = 3
#: Axes of each rotation that other buckets are made from.
NEXT_AXES = 4


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate the rows of ``x``, whose length is a power of two, by signs and a Hadamard transform in turn."""
    n = x.shape[1]
    x = np.ascontiguousarray(x.T)  # so that each step adds long stretches of memory
    for s in signs:
        x, half = x * s[:, None], 1
        while half < n:
            pairs = x.reshape(-1, 2, half, x.shape[1])
            x = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], 1).reshape(x.shape)
            half *= 2
        x = x / np.sqrt(n)
    return x.T


def _smallest(x: np.ndarray, n: int) -> np.ndarray:
    """The columns of each row's ``n`` smallest values in order, ties to the first."""
    x, rows, found = np.array(x, order="C"), np.arange(len(x)), []
    for _ in range(n):
        found.append(x.argmin(axis=1))
        x[rows, found[-1]] = np.inf
    return np.stack(found, 1)


def buckets(x: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """(row, table, 1 + probes): each unit vector's own bucket, then the next likely ones."""
    x = np.pad(x, ((0, 0), (0, _padded(x.shape[1]) - x.shape[1])))
    random = np.random.default_rng(x.shape[1])
    choices = np.array(list(product(range(NEXT_AXES), repeat=HASHES))).T
    found = []
    for table in range(tables):
        code, cost = np.full((len(x), choices.shape[1]), table), 0.0
        for choice in choices:
            turned = rotate(x, random.choice([-1.0, 1.0], (3, x.shape[1])))
            axes = _smallest(-np.abs(turned), NEXT_AXES)
            along = np.take_along_axis(turned, axes, 1)
            code = code * 2 * x.shape[1] + (2 * axes + (along < 0))[:, choice]
            cost = cost + ((np.abs(along[:, :1]) - np.abs(along)) ** 2)[:, choice]
        best = _smallest(cost, probes + 1)
        found.append(np.take_along_axis(code, best, 1))
    return np.stack(found, 1)


def first_meeting(a: np.ndarray, b: np.ndarray, tables: int) -> np.ndarray:
    """The smallest bucket of the first ``tables`` tables where each row of ``a`` meets each row of ``b``.

    Both are in that bucket, and it is one's own. Buckets grow with the number of their table.
    """
    first = np.full((len(a), len(b)), np.iinfo(np.int64).max)
    for t in range(tables):
        one, other = a[:, t, None], b[None, :, t]
        for p in range(a.shape[2]):
            first = np.where(one[:, :, 0] == other[:, :, p], np.minimum(first, one[:, :, 0]), first)
            first = np.where(one[:, :, p] == other[:, :, 0], np.minimum(first, other[:, :, 0]), first)
    return first


def near_groups(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label", tables: int = 4, probes: int = 4, block: int = 1024) -> DataFrame:
    """(id, n_links, component): how many other rows are linked to each, and the smallest id it is linked to, directly or through others.

    Rows of one label are linked if the cosine of their vectors is at least ``least``. By default, over
    99.9% of the links at a cosine of 0.98 are found, and more of the closer ones.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, flat = batch["v"].value_lengths().to_numpy(), batch["v"].flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            for n in np.unique(lengths):
                for rows in np.array_split(np.flatnonzero(lengths == n), (lengths == n).sum() // 2000 + 1):
                    found = buckets(_unit(flat[starts[rows, None] + np.arange(n)]), tables, probes)
                    codes = pa.FixedSizeListArray.from_arrays(found.ravel(), tables * (probes + 1)).cast(pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(rows)) for c in batch.schema.names), codes], [*batch.schema.names, "codes"])

    def compare(table: pa.Table) -> pa.Table:
        x, y = (table[c][0].as_py() for c in ("x", "y"))
        side, node, copies, bucket, first = (table[c].to_numpy() for c in ("side", "node", "copies", "code", "first"))
        n_tables = bucket.max() // (2 * _padded(len(table["v"][0]))) ** HASHES + 1
        matrix = lambda c: np.array(table[c].combine_chunks().flatten()).reshape(len(node), -1)
        unit, codes = _unit(matrix("v")), matrix("codes").reshape(len(node), tables, -1)
        a, b = np.flatnonzero(side == x), np.flatnonzero(side == y)
        linked = (unit[a] @ unit[b].T >= least) & (bucket[a, None] == bucket[b]) & (first[a, None] == first[b])
        if x == y:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return pa.Table.from_arrays([pa.array([], pa.int64())] * 3, ["node", "links", "root"])
        new = linked & (first_meeting(codes[a], codes[b], n_tables) == bucket[a, None])
        links, root = np.zeros(len(node), np.int64), node.copy()
        links[a] = new @ copies[b]
        if x != y:
            links[b] = new.T @ copies[a]
        while True:
            down = root.copy()
            down[a] = np.minimum(down[a], np.where(linked, down[b], node.max()).min(1))
            down[b] = np.minimum(down[b], np.where(linked, down[a][:, None], node.max()).min(0))
            if (down == root).all():
                found = pa.table({"node": node, "links": links, "root": root})
                return found.filter(pa.array((links > 0) | (root != node)))
            root = down

    v, same, kind = F.col(f"`{vector}`"), ["grp", "v"], ["grp", "dims"]
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.when(~odd, v).alias("v"), F.col(f"`{label}`").alias("grp"))
    whole = rows.where("v IS NOT NULL AND grp IS NOT NULL").withColumn("h", F.xxhash64("v"))
    distinct = whole.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    entries = checkpointed(distinct.withColumn("node", F.monotonically_increasing_id()))
    plain = entries.select("v", "copies", "node", "grp", F.size("v").alias("dims"))
    coded = checkpointed(plain.mapInArrow(hashed, T.StructType([*plain.schema.fields, T.StructField("codes", T.ArrayType(T.LongType()))])))

    places = coded.select("node", *kind, F.posexplode("codes").alias("at", "code"))
    own = F.count_if(F.col("at") % (probes + 1) == 0)
    # Crowds of different labels in one bucket are told apart by their first nodes, as each node has one label.
    crowds = places.groupBy(*kind, "code").agg(F.count("*").alias("n"), own.alias("own"), F.min("node").alias("first")).where("n > 1 AND own > 0")
    # Small crowds share bins. A bin holds half a block on average if every place is in a crowd, else less.
    shared = F.pmod(F.xxhash64("code", "first"), F.lit(coded.count() * tables * (probes + 1) * 2 // block + 1))
    small = F.col("n") <= block // 32
    parts = crowds.select(*kind, "code", "first", F.ceil(F.col("n") / block).alias("parts"), F.when(~small, F.col("code")).alias("alone"), F.when(small, shared).otherwise(F.col("first")).alias("bin"))
    side = F.pmod(F.xxhash64("node"), "parts")
    dealt = places.join(parts, [*kind, "code"]).select("dims", "code", "first", "alone", "bin", "node", side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.withColumns({"x": F.least("side", "other"), "y": F.greatest("side", "other")}).drop("other")
    found = dealt.join(coded.drop(*kind), "node").groupBy("dims", "alone", "bin", "x", "y").applyInArrow(compare, "node long, links long, root long")
    found = checkpointed(found.groupBy("node", "root").agg(F.sum("links").alias("links")))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected(found.select("node", "root")).toDF("node", "root")
    grouped = entries.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components = grouped.groupBy("root").agg(F.min("first").alias("component"))
    nodes = grouped.join(components, "root").select(F.xxhash64("v").alias("h"), *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    alone = rows.where("v IS NULL OR grp IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    # A sort by hashes first seldom has to compare vectors.
    return whole.join(nodes, ["h", *same]).select("id", "n_links", "component").unionByName(alone)


def _padded(n: int) -> int:
    return max(NEXT_AXES, 1 << (n - 1).bit_length())


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # very large and very small components must not overflow when squared
    return x / np.linalg.norm(x, axis=1, keepdims=True)
