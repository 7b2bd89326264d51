"""Suffix arrays of integer sequences by prefix doubling, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_order(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort all suffixes of ``keys``.

    Returns the suffix array and, for each length 1, 2, 4, ..., an array of ranks in which two
    positions are equal exactly if that many items from them on are equal. Each round sorts only the
    suffixes that are still tied.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    new = np.ones(n, bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, width = [rank], 1
    while True:
        last = np.ones(n, bool)
        last[:-1] = new[1:]
        tied = np.flatnonzero(~(new & last))
        if not tied.size:
            return order, ranks
        at = order[tied]
        key = rank[at].astype(np.int64) * (n + 1) + rank[np.minimum(at + width, n)] + 1
        by = np.argsort(key, kind="stable")
        order[tied], key = at[by], key[by]
        new[tied[1:]] |= key[1:] != key[:-1]
        rank = rank.copy()
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        ranks.append(rank)
        width *= 2


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray], least: int) -> np.ndarray:
    """Common prefix length of each suffix and the one before it in order; 0 where under ``least``."""
    n = len(order)
    out = np.zeros(n + 1, np.int64)
    if n < 2:
        return out
    level = min(max(least, 1).bit_length() - 1, len(ranks) - 1)
    near = np.flatnonzero(ranks[level][order[1:]] == ranks[level][order[:-1]]) + 1
    a, b = order[near], order[near - 1]
    length = np.zeros(len(near), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][np.minimum(a + length, n)] == ranks[k][np.minimum(b + length, n)]
        length += same.astype(np.int64) << k
    out[near] = np.where(length >= least, length, 0)
    return out


def repeat_lengths(order: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring from there that also starts elsewhere."""
    out = np.empty(len(order), np.int64)
    out[order] = np.maximum(prefixes[:-1], prefixes[1:])
    return out


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in the union of the spans ``[i, i + lengths[i])``."""
    starts = np.flatnonzero(lengths)
    edges = np.zeros(len(lengths) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + lengths[starts], 1)
    return np.cumsum(edges[:-1]) > 0
