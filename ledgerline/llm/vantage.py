"""Nearest neighbours by inner product with vantage-point trees, one per shard of the vectors.

One more coordinate lifts all vectors to the same length. Among those, the largest inner product is the
smallest distance, for which the triangle inequality holds. A tree node keeps a vantage point and the
ranges of distances to it on its near and far side; a side is skipped if the inequality rules out that it
holds anything closer than what was found. ``relax`` divides the search radius in that test: 1 is exact
search, more skips more.

A small tree over a sample divides the space into regions, and every vector goes to a shard of its region;
regions with many vectors have several. Each query first searches one shard of its own region. What it finds
there bounds how far it must look, and it then visits only the shards of regions that the inequality leaves
open. How many those are depends on how clustered the vectors are. Of equal vectors, a shard keeps only as
many as a result can hold.

Vectors that are null, zero, or hold null or non-finite components take no part. Vectors of different
lengths never meet. Rows that repeat an id count as different vectors; a query skips all of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.storage import checkpointed

LEAF = 256
#: Rounding errors of distances, as a part of the longest vector's length.
SLACK = 1e-7


@dataclass
class Node:
    """``rows`` of a leaf, or a vantage point with two sides and their distance ranges."""

    rows: np.ndarray | None = None
    point: np.ndarray | None = None
    middle: float = 0.0
    sides: tuple[tuple["Node", float, float], ...] = ()


class Tree:
    """Vectors with their ids, indexed by distance."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        squares = np.einsum("nd,nd->n", vectors, vectors)
        self.square = float(squares.max(initial=0.0))
        self.lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.square - squares, 0.0))])
        self.root = self._build(np.arange(len(ids)), np.random.default_rng(0))

    def _build(self, rows: np.ndarray, random: np.random.Generator) -> Node:
        if len(rows) <= LEAF:
            return Node(rows=np.sort(rows))
        point = self.lifted[random.choice(rows)]
        away = np.linalg.norm(self.lifted[rows] - point, axis=1)
        by = np.argsort(away, kind="stable")
        half = len(rows) // 2
        sides = tuple((self._build(rows[x], random), float(away[x[0]]), float(away[x[-1]])) for x in (by[:half], by[half:]))
        return Node(point=point, middle=float(away[by[half]]), sides=sides)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0, least: np.ndarray | float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` nearest of each query, best first, ties to smaller ids; -inf where there are fewer.

        Those that score below ``least`` may be missing."""
        least = np.broadcast_to(least, len(queries))
        found = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), -np.inf)
        squares = np.einsum("qd,qd->q", queries, queries)

        def visit(node: Node, at: np.ndarray) -> None:
            if not len(at):
                return
            if node.rows is not None:
                # einsum adds each pair's products in one order, so equal vectors get equal scores.
                scores = np.einsum("qd,nd->qn", queries[at], self.vectors[node.rows])
                ids = np.broadcast_to(self.ids[node.rows], scores.shape)
                scores[ids == query_ids[at, None]] = -np.inf
                closer = (scores >= np.maximum(found[1][at, -1], least[at])[:, None]).any(axis=1) & (scores > -np.inf).any(axis=1)
                at, ids, scores = at[closer], ids[closer], scores[closer]
                ids, scores = np.hstack([found[0][at], ids]), np.hstack([found[1][at], scores])
                best = np.lexsort((ids, -scores), axis=1)[:, :k]
                found[0][at], found[1][at] = np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)
                return
            away = np.sqrt(np.maximum(squares[at] + self.square - 2 * queries[at] @ node.point[:-1], 0.0))
            outside = away >= node.middle
            # Each query sees its own side first, yet all queries share one visit to the far side.
            for side, mine in ((0, ~outside), (1, True), (0, outside)):
                child, low, high = node.sides[side]
                worst = np.maximum(found[1][at, -1], least[at])
                radius = np.sqrt(np.maximum(squares[at] + self.square - 2 * worst, 0.0)) / relax + SLACK * np.sqrt(self.square)
                visit(child, at[mine & (away + radius >= low) & (away - radius <= high)])

        visit(self.root, np.arange(len(queries)))
        return found


class Regions:
    """A complete tree of vantage points from a sample, whose leaves divide the space."""

    def __init__(self, sample: np.ndarray, square: float, depth: int) -> None:
        self.square, self.depth = square, depth
        self.points = np.zeros((2**depth - 1, sample.shape[1] + 1))
        self.middles = np.zeros(2**depth - 1)
        lifted, random = self._lift(sample), np.random.default_rng(0)
        parts = [np.arange(len(sample))]
        for node in range(2**depth - 1):
            rows = parts[node]
            self.points[node] = lifted[random.choice(rows)]
            away = np.linalg.norm(lifted[rows] - self.points[node], axis=1)
            self.middles[node] = np.median(away)
            by = rows[np.argsort(away, kind="stable")]
            parts += [by[: len(by) // 2], by[len(by) // 2 :]]

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(self.square - np.einsum("nd,nd->n", vectors, vectors), 0.0))])

    def of(self, vectors: np.ndarray, lift: bool = True) -> np.ndarray:
        """The region of each vector. A query isn't lifted: its last coordinate is zero."""
        lifted = self._lift(vectors) if lift else np.column_stack([vectors, np.zeros(len(vectors))])
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            away = np.linalg.norm(lifted - self.points[node], axis=1)
            node = 2 * node + 1 + (away >= self.middles[node])
        return node - (2**self.depth - 1)

    def open(self, queries: np.ndarray, least: np.ndarray, relax: float = 1.0) -> np.ndarray:
        """For each query and region, whether the region may hold a vector that scores ``least`` or more."""
        squares, slack = np.einsum("qd,qd->q", queries, queries), SLACK * np.sqrt(self.square)
        radius = np.sqrt(np.maximum(squares + self.square - 2 * least, 0.0)) / relax + slack
        away = np.sqrt(np.maximum((squares + self.square)[:, None] - 2 * queries @ self.points[:, :-1].T, 0.0))
        may = np.ones((len(queries), 2 ** (self.depth + 1) - 1), bool)
        for node, middle in enumerate(self.middles):
            may[:, 2 * node + 1] = may[:, node] & (away[:, node] - radius <= middle)
            may[:, 2 * node + 2] = may[:, node] & (away[:, node] + radius >= middle)
        return may[:, 2**self.depth - 1 :]


def _matrix(column: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1) if n else np.zeros((0, 0))


def _shard_search(mine: pa.Table, queries: pa.Table, k: int, relax: float) -> pa.Table:
    """(query_id, id, score) of what one shard adds to each query's result."""
    if not mine.num_rows or not queries.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    mine = mine.sort_by("id")
    ids, matrix = mine["id"].to_numpy(), _matrix(mine["v"], mine.num_rows)
    # Of equal vectors the first k + 1 ids will do: a query may skip its own.
    seen: dict[bytes, int] = {}
    few = np.zeros(len(ids), bool)
    for i, row in enumerate(matrix + 0.0):
        at = row.tobytes()
        seen[at] = seen.get(at, 0) + 1
        few[i] = seen[at] <= k + 1
    tree, asks, least = Tree(ids[few], matrix[few]), queries["id"].to_numpy(), queries["least"].to_numpy()
    wanted, out = _matrix(queries["v"], len(asks)), []
    for part in np.array_split(np.arange(len(asks)), len(asks) // 1024 + 1):
        near, scores = tree.search(asks[part], wanted[part], k, relax, least[part])
        real = (scores > -np.inf) & (scores >= least[part, None])
        out.append(pa.table([np.repeat(asks[part], real.sum(axis=1)), near[real], scores[real]], ["query_id", "id", "score"]))
    return pa.concat_tables(out)


@dataclass(frozen=True)
class Layout:
    """Where vectors lie: the regions for each length of vector, and how many shards each region has."""

    regions: dict[int, Regions]
    shards: dict[tuple[int, int], int]

    def _by_width(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            sizes = batch["v"].value_lengths().to_numpy()
            for width in np.unique(sizes):
                same = batch.filter(pa.array(sizes == width))
                yield int(width), same, _matrix(same["v"], same.num_rows)

    def _region(self, width: int, vectors: np.ndarray, lift: bool) -> np.ndarray:
        return self.regions[width].of(vectors, lift) if width in self.regions else np.zeros(len(vectors), np.int64)

    def _shard(self, width: int, region: np.ndarray, hashes: pa.Array) -> np.ndarray:
        parts = np.array([self.shards.get((width, r), 1) for r in region.tolist()], np.int64)
        return hashes.to_numpy() % parts

    def place(self, lift: bool):
        """Adds the length, region and shard of each vector, or of the query it is if not to ``lift``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for width, batch, vectors in self._by_width(batches):
                region = self._region(width, vectors, lift)
                where = [np.full(len(region), width), region, self._shard(width, region, batch["h"])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, where)], [*batch.schema.names, "width", "region", "shard"])

        return run

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many vectors of each length lie in each region, batch by batch."""
        for width, _, vectors in self._by_width(batches):
            region, n = np.unique(self._region(width, vectors, True), return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (np.full(len(region), width), region, n))], ["width", "region", "n"])

    def visit(self, relax: float, pairs: int = 1 << 16):
        """Each query once for every open shard but the one it has searched."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for width, batch, vectors in self._by_width(batches):
                home = self._region(width, vectors, False)
                done = self._shard(width, home, batch["h"])
                held = [(r, s) for (w, r), n in sorted(self.shards.items()) if w == width for s in range(n)]
                region, shard = np.array(held, np.int64).reshape(-1, 2).T
                step = max(1, pairs // max(1, len(held)))
                for a in range(0, len(vectors), step):
                    part = slice(a, a + step)
                    least = batch["least"].to_numpy()[part]
                    may = self.regions[width].open(vectors[part], least, relax)[:, region] if width in self.regions else np.ones((len(least), len(held)), bool)
                    query, at = np.nonzero(may & ~((region == home[part, None]) & (shard == done[part, None])))
                    rows = batch.take(pa.array(query + a))
                    yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, (np.full(len(at), width), region[at], shard[at]))], [*batch.schema.names, "width", "region", "shard"])

        return run


def _layout(rows: DataFrame, n: int, square: float, shard: int, sample: int) -> Layout:
    """Regions from the ``sample`` of the ``n`` rows with the smallest hashes, and each region's number of shards."""
    some = rows.orderBy("h", "id").limit(sample).select("v").toArrow()
    sizes = some["v"].combine_chunks().value_lengths().to_numpy() if n else np.zeros(0, np.int64)
    regions = {}
    for width in np.unique(sizes).tolist():
        chosen = some.filter(pa.array(sizes == width))
        wanted = min(n * chosen.num_rows / some.num_rows / shard, chosen.num_rows / 16)
        if wanted >= 2:
            regions[width] = Regions(_matrix(chosen["v"], chosen.num_rows), square, int(np.log2(wanted)))
    counts = rows.mapInArrow(Layout(regions, {}).count, "width long, region long, n long").groupBy("width", "region").agg(F.sum("n")).collect()
    return Layout(regions, {(w, r): -(-c // shard) for w, r, c in counts})


ROW = "id long, v array<double>, h long"
PLACED = f"{ROW}, width long, region long, shard long"


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0, key: str = "vec_id", vector: str = "embedding", shard: int = 16384, block: int = 65536, sample: int = 8192) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest rows of each row for which ``is_query`` holds.

    ``shard`` and ``block`` bound the vectors and the queries that meet in one task. The regions are drawn
    from ``sample`` vectors, which bounds their number; results at ``relax=1`` don't depend on it.
    """
    v = F.col("v")
    least, most = F.array_min(v), F.array_max(v)  # NaN counts as the largest number
    whole = F.forall(v, lambda x: x.isNotNull()) & (least > float("-inf")) & (most < float("inf")) & ((least != 0) | (most != 0))
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.withColumn("h", F.shiftrightunsigned(F.xxhash64("id"), 1))
    asks, rows = (x.where(whole & F.col("id").isNotNull()) for x in (rows.where("asks"), rows))
    n, n_asks, square = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    asks, rows = asks.drop("asks"), rows.drop("asks")
    layout = _layout(rows, n, square, shard, sample)
    blocks = -(-n_asks // block) or 1
    stored = rows.mapInArrow(layout.place(True), PLACED).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["width", "region", "shard", "block"]

    def search(queries: DataFrame) -> DataFrame:
        dealt = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(blocks)).cast("int"))
        return stored.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(lambda mine, asked: _shard_search(mine, asked, k, relax), "query_id long, id long, score double")

    near = checkpointed(search(asks.mapInArrow(layout.place(False), PLACED).withColumn("least", F.lit(float("-inf")))))
    bounds = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    bounded = asks.join(bounds, "id", "left").select("id", "v", "h", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    far = search(bounded.mapInArrow(layout.visit(relax), f"{ROW}, least double, width long, region long, shard long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.union(far).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
