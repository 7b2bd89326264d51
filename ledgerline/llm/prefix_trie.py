"""A prefix trie over conversations: which openings they share, and what storing these once would save.

Conversations are sorted by their turns. Neighbours are joined by an edge whose depth is the number of
turns they share from the start. A block of neighbours is built by union-find over its edges, deepest
first: each merge makes a branching node, or adds a branch to it, and the nodes between two branching
nodes follow from their ends. All figures of a node are sums over its members, so nodes that cross the
borders of blocks are contracted to one row per block and added up.

Equal conversations are one entry from the start. Turns are compared by 128 bits of their SHA-256.
A null role or text counts as empty. Rows without a conversation id are left out. Turns of one number
are ordered by role and text, and null numbers come first. A task holds 24 bytes for each turn of a
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.storage import checkpointed, stored
from ledgerline.llm.text import slices

#: Bytes of a turn's digest.
SIZE = 16
NODE = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, key, bytes): the digests of each conversation's turns and the sizes of its texts, as packed arrays."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digests, sizes = None, [], []
        row = lambda: {"conv_id": last, "key": b"".join(digests), "bytes": np.array(sizes, "<i8").tobytes()}
        for batch in batches:
            done = []
            for conv, digest, size in zip(*(x.to_pylist() for x in batch.columns)):
                if conv != last:
                    done += [row()] if last is not None else []
                    last, digests, sizes = conv, [], []
                if digest:
                    digests.append(digest), sizes.append(size)
            yield pa.RecordBatch.from_pylist(done, schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([row()], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("key", pa.binary()), ("bytes", pa.binary())])
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    spoken = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    rows = rows.withColumns({"digest": F.substring(F.unhex(F.sha2(spoken, 256)), 1, SIZE), "size": F.octet_length("text").cast("long")})
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "digest", "size").mapInArrow(pack, "conv_id long, key binary, bytes binary")


def _digests(members: DataFrame) -> DataFrame:
    """(ends, ends_sha256): the digest of the ids of each group ``ends``, ascending, with commas between.

    Ids are sorted over all tasks and joined there, so that one task reads a few long strings of a large group.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, ids = batch["ends"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(ends)) if not i or ends[i] != ends[i - 1]]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array([ends[i] for i in starts], pa.binary()), pa.array([ids[i] for i in starts], pa.int64()), pa.array(texts, pa.string())], ["ends", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None
        for batch in batches:
            done = []
            for ends, ids in zip(batch["ends"].to_pylist(), batch["ids"].to_pylist()):
                if ends != last:
                    done += [(last, sha.hexdigest())] if sha else []
                    last, sha = ends, hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["ends", "ends_sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([sha.hexdigest()])], ["ends", "ends_sha256"])

    joined = members.repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id").mapInArrow(join, "ends binary, first long, ids string")
    return joined.repartition("ends").sortWithinPartitions("ends", "first").mapInArrow(digest, "ends binary, ends_sha256 string")


def shared_turns(keys: list[bytes]) -> np.ndarray:
    """How many turns each conversation shares with the one before it, from the start; none for the first."""
    flat, lengths = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2), _lengths(keys)
    starts = np.cumsum(lengths) - lengths
    common = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(common)), common)
    inside = np.arange(len(pair)) - (np.cumsum(common) - common)[pair]
    differ = (flat[starts[1:][pair] + inside] != flat[starts[:-1][pair] + inside]).any(1)
    np.minimum.at(common, pair[differ], inside[differ])
    return np.concatenate([[0], common])


def branches(depths: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
    """The nodes where conversations end or part, by union-find over the edges between neighbours.

    ``depths`` has the turns that each conversation shares with the one before it. Edges are taken
    deepest first and from left to right. Each merge of two components makes a branching node above
    them, or adds the right one to the node that the left one has at this depth. A node has its ``first``
    and ``last`` member, ``depth``, the node ``above`` it (-1: none), the ``merges`` at it and its
    members' ``least`` id. Node i is where conversation i ends; the branching nodes follow.
    """
    n = len(lengths)
    joined, top = list(range(n)), list(range(n))
    first, last, depth, above, merges, least = list(range(n)), list(range(n)), lengths.tolist(), [-1] * n, [0] * n, ids.tolist()

    def find(i: int) -> int:
        while joined[i] != i:
            joined[i] = i = joined[joined[i]]
        return i

    for i in (np.argsort(-depths[1:], kind="stable") + 1).tolist():
        left, right, d = find(i - 1), find(i), int(depths[i])
        a, b = top[left], top[right]
        if depth[a] != d:
            new = len(depth)
            first.append(first[a]), last.append(last[a]), depth.append(d), above.append(-1), merges.append(0), least.append(least[a])
            above[a] = a = new
        above[b], last[a], least[a] = a, last[b], min(least[a], least[b])
        merges[a] += 1
        joined[right], top[left] = left, a
    return {k: np.array(v, np.int64) for k, v in {"first": first, "last": last, "depth": depth, "above": above, "merges": merges, "least": least}.items()}


def block_nodes(block: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """The trie's nodes over a block of sorted, different conversations.

    ``before`` and ``after`` are the turns shared with the neighbours outside, -1 if there are none.
    Nodes that go on outside carry a digest of their turns (``shared``), and their figures are the
    block's part. What a node would save is the bytes below it of all its members, less those of the
    turns that are new with each member.
    """
    keys, copies = block["key"].to_pylist(), block["copies"].to_numpy()
    lengths, depths = _lengths(keys), shared_turns(keys)
    depths[0] = before
    starts = np.cumsum(lengths) - lengths
    weights = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(block["bytes"].to_pylist()), np.int64))])
    upto = lambda i, turns: weights[starts[i] + np.maximum(turns, 0)] - weights[starts[i]]
    at = branches(depths, lengths, block["conv_id"].to_numpy())

    every = np.arange(len(keys))
    full = upto(every, lengths)
    new = full - upto(every, depths)
    over = lambda x: np.concatenate([[0], np.cumsum(x)])[[at["last"] + 1, at["first"]]]
    total = lambda x: np.subtract(*over(x))
    n_convs, n_bytes, n_new = total(copies), total(copies * full), total(new) - new[at["first"]]
    n_leaves = total(np.append(depths[1:], after) < lengths)

    # The turns between a node and the one above it make nodes with the same members.
    chain = at["depth"] - np.where(at["above"] < 0, -1, at["depth"][at["above"]])
    node = np.repeat(np.arange(len(chain)), chain)
    d = at["depth"][node] - (np.arange(len(node)) - (np.cumsum(chain) - chain)[node])
    first = at["first"][node]
    parent = np.where(np.append(node[1:], -1) == node, node, at["above"][node])
    come = depths[first]
    children = np.where(d == at["depth"][node], at["merges"][node], 0) + (come == d) + ((come < d) & (lengths[first] > d))
    saved = n_bytes[node] - n_convs[node] * upto(first, d - 1) - n_new[node] - full[first] + upto(first, np.maximum(come, d - 1))

    left, right = _prefixes(keys[0], before), _prefixes(keys[-1], after)

    def shared(nodes: np.ndarray, depth: np.ndarray) -> pa.Array:
        a, b = (at["first"][nodes] == 0) & (depth <= before), (at["last"][nodes] == len(keys) - 1) & (depth <= after)
        return pa.array([left[i] if x else right[i] if y else None for i, x, y in zip(depth.tolist(), (a & (depth >= 0)).tolist(), (b & (depth >= 0)).tolist())], pa.binary())

    here, up = shared(node, d), shared(parent, d - 1)
    known = (d > 0) & np.array(up.is_null())
    ends = block["ends_sha256"].take(pa.array(first)).to_pylist()
    return pa.RecordBatch.from_arrays(
        [
            here, up, pa.array(d), pa.array(at["least"][node]), pa.array(at["least"][parent], mask=~known), pa.array(n_convs[node]),
            pa.array(children), pa.array(n_leaves[node]), pa.array(saved), pa.array([x if y else None for x, y in zip(ends, (lengths[first] == d).tolist())], pa.string()),
        ],
        ["shared", "above", *NODE, "ends_sha256"],
    )


def _lengths(keys: list[bytes]) -> np.ndarray:
    return np.array([len(k) // SIZE for k in keys], np.int64)


def _prefixes(key: bytes, longest: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``longest`` turns."""
    turns = (key[i * SIZE : (i + 1) * SIZE] for i in range(longest))
    return list(accumulate(turns, lambda a, b: hashlib.sha256(a + b).digest()[:SIZE], initial=b""))


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """The turns that each partition's first and last conversation share with the partitions beside it: two numbers a partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [[-1 if None in pair else int(shared_turns(list(pair))[1]) for pair in zip(batch[a].to_pylist(), batch[b].to_pylist())] for a, b in (("previous", "first"), ("last", "next"))]
            yield pa.RecordBatch.from_arrays([batch["part"].cast(pa.int64()), *(pa.array(x, pa.int64()) for x in pairs)], ["part", "before", "after"])

    ends = ordered.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("part")
    beside = ends.select("part", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    return {x.part: (x.before, x.after) for x in beside.mapInArrow(count, "part long, before long, after long").collect()}


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, which is a different sequence of first turns: its smallest member, ``depth`` and figures.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name further ones (conv_id), which
    have no turns if they are not in ``turns``. ``saved_tokens`` is what the node's subtree saves if each
    text is stored once, in bytes. ``ends_sha256`` is the digest of the ids that end at the node. No
    conversations make no nodes.
    """
    found = checkpointed(_sequences(turns, conversations).withColumn("ends", F.substring(F.unhex(F.sha2("key", 256)), 1, SIZE)))
    distinct = found.groupBy("ends", "key", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    distinct = distinct.join(_digests(found.select("ends", "conv_id")), "ends").drop("ends")
    ordered = checkpointed(distinct.repartitionByRange("key").sortWithinPartitions("key")).withColumn("part", F.spark_partition_id())
    borders = _borders(ordered)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in slices(batches, "key", 16 << 20):
            if block is None:
                before, last = borders[batch["part"][0].as_py()]
            else:
                after = int(shared_turns([block["key"][-1].as_py(), batch["key"][0].as_py()])[1])
                yield block_nodes(block, before, after)
                before = after
            block = batch
        if block is not None:
            yield block_nodes(block, before, last)

    made = stored(ordered.mapInArrow(nodes, f"shared binary, above binary, {', '.join(f'{c} long' for c in NODE)}, ends_sha256 string"), "trie")
    sums = [F.sum(c).alias(c) for c in NODE[3:]]
    parts = made.where("shared IS NOT NULL").groupBy("shared", "above", "depth").agg(F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    parts = checkpointed(parts)
    rows = made.where("shared IS NULL").unionByName(parts)
    parents = parts.select(F.col("shared").alias("above"), F.col("conv_id").alias("parent"))
    below = rows.where("above IS NOT NULL").join(parents, "above").withColumn("parent_conv_id", F.col("parent")).drop("parent")
    whole = rows.where("above IS NULL").unionByName(below)
    return whole.select(*NODE, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
