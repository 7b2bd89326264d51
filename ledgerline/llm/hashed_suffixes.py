"""Remove byte passages that earlier documents have, found with a hash-compared suffix sort.

The suffixes that windows begin with are sorted by mergesort. Two suffixes are compared through
their longest common extension, which a binary search over prefix hashes finds in logarithmic time.
Neighbours that agree over a whole window are then compared byte by byte. If that ever shows a hash
collision, the shard is sorted again with another base.

See ``passages`` for how windows meet in a shard, and for nulls and repeated ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.passages import BYTES, removed, with_shared_spans
from ledgerline.llm.rolling import BASES, Prefixes
from ledgerline.llm.text import slices


ADDED = ["n_bytes", "kept", "n_removed", "n_spans"]
#: Segments of one anchor that are sorted together: some megabytes. They have many windows each, so few anchors should be split.
CROWD = 1 << 16


class SuffixSorter:
    """Orders places in ``data`` by the ``window`` bytes that follow."""

    def __init__(self, data: np.ndarray, window: int, base: int) -> None:
        self.data, self.window = data, window
        self.prefixes = Prefixes(data.astype(np.uint64), base)
        self.whole = np.zeros(len(data), np.uint64)  # the hash of each window
        self.whole[: len(data) - window + 1] = self.prefixes.grams(window)
        self.eights = np.zeros(len(data) + 8, np.uint64)  # eight bytes from each place, the first one highest
        for i in range(8):
            self.eights[: len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(56 - 8 * i)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes from ``a`` and ``b`` on are equal, up to the window."""
        out = np.full(len(a), self.window)
        differ = np.flatnonzero(self.whole[a] != self.whole[b])
        if differ.size:
            out[differ] = self._common(a[differ], b[differ])
        return out

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``extension`` by binary search over prefix hashes."""
        sums, down = self.prefixes.sums, self.prefixes.down
        sum_a, sum_b, down_a, down_b = sums[a], sums[b], down[a], down[b]
        length = np.zeros(len(a), np.int64)
        step = 1 << (self.window.bit_length() - 1)
        while step:
            longer = np.minimum(length + step, self.window)
            same = (sums[a + longer] - sum_a) * down_a == (sums[b + longer] - sum_b) * down_b
            length = np.where(same, longer, length)
            step >>= 1
        return length

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        same = self.extension(a, b)
        whole = same == self.window
        at = np.where(whole, 0, same)
        return np.where(whole, or_equal, self.data[a + at] < self.data[b + at])

    def sort(self, places: np.ndarray) -> np.ndarray:
        """Places with equal first sixteen bytes are merged from runs of 1, 2, 4, ...; all runs of a width at once."""
        key, more = self.eights[places], self.eights[places + 8]
        by = np.lexsort([more, key])
        order, key, more = places[by], key[by], more[by]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (more[1:] != more[:-1])])
        group = np.flatnonzero(new)
        sizes = np.diff(np.append(group, len(order)))
        width = 1
        while True:
            group, sizes = group[sizes > width], sizes[sizes > width]
            if not len(group):
                return order
            at = np.repeat(group, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first, end = np.repeat(group, sizes), np.repeat(group + sizes, sizes)
            pair = first + (at - first) // (2 * width) * (2 * width)
            right = at >= pair + width
            middle, stop = np.minimum(pair + width, end), np.minimum(pair + 2 * width, end)
            low, high = np.where(right, pair, middle), np.where(right, middle, stop)
            sibling = low.copy()
            for _ in range(width.bit_length() + 1):  # how many of the other run go before each
                open_ = np.flatnonzero(low < high)
                probe = (low[open_] + high[open_]) // 2
                goes = self.before(order[probe], order[at[open_]], right[open_])
                low[open_] = np.where(goes, probe + 1, low[open_])
                high[open_] = np.where(goes, high[open_], probe)
            own = at - np.where(right, middle, pair)
            merged = np.empty(len(at), np.int64)
            slot = np.repeat(np.cumsum(sizes) - sizes, sizes) + (pair - first) + own + (low - sibling)
            merged[slot] = order[at]
            order[at] = merged
            width *= 2

    def equal_neighbours(self, order: np.ndarray) -> tuple[np.ndarray, bool]:
        """Whether each place agrees with the one before it over the window, and whether a hash had it wrong."""
        same = np.zeros(len(order), bool)
        said = np.flatnonzero(self.whole[order[1:]] == self.whole[order[:-1]]) + 1
        a, b = order[said], order[said - 1]
        true = np.ones(len(said), bool)
        for i in [*range(0, self.window - 8, 8), self.window - 8]:
            true &= self.eights[a + i] == self.eights[b + i]
        same[said] = true
        return same, not true.all()


def earliest(pieces: list[bytes], counts: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """The smallest document of each window of the pieces (see ``passages.Search``)."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    owner = np.repeat(np.arange(len(pieces)), counts)
    places = (np.cumsum(sizes) - sizes)[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    for base in BASES:
        sorter = SuffixSorter(data, window, base)
        order = sorter.sort(places)
        same, collided = sorter.equal_neighbours(order)
        if not collided:
            break
    else:
        raise RuntimeError("every base gave equal hashes to different strings; add another to rolling.BASES")
    owner_at = np.zeros(len(data), np.int64)
    owner_at[places] = docs[owner]
    groups = np.flatnonzero(~same)
    least = np.minimum.reduceat(owner_at[order], groups)
    owner_at[order] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return owner_at[places]


def remove_repeats(docs: DataFrame, window: int = 50, gram: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_bytes`` (of the text), ``kept`` (the bytes left of the text's UTF-8 form, which may cut a character), ``n_removed``
    and ``n_spans`` (bytes removed, and unbroken runs of them).

    A byte is removed if it lies in a string of ``window`` bytes (16 at least) that an earlier document
    has too. Columns of these names in ``docs`` are replaced.
    """
    carried = [c for c in docs.columns if c != text and c.lower() not in ADDED]
    if window < 16:
        raise ValueError("window must be 16 bytes or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t", 8 << 20):
            n, n_spans = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            whole = [x or b"" for x in batch["t"].to_pylist()]
            texts = whole.copy()
            for i, spans in enumerate(batch["spans"]):
                if spans.is_valid:
                    gone = removed(spans.values, len(texts[i]))
                    n[i], n_spans[i] = gone.sum(), (gone & ~np.concatenate([[False], gone[:-1]])).sum()
                    texts[i] = np.frombuffer(texts[i], np.uint8)[~gone].tobytes()
            columns = [pa.array(list(map(len, whole)), pa.int64()), pa.array(texts, pa.binary()), pa.array(n), pa.array(n_spans)]
            yield pa.RecordBatch.from_arrays([*(batch["row"].field(c) for c in carried), *columns], [*carried, *ADDED])

    found = with_shared_spans(docs.select(*(f"`{c}`" for c in (*carried, text))), BYTES, earliest, window, gram, key, text, crowd=CROWD)
    added = [T.StructField(c, T.BinaryType() if c == "kept" else T.LongType()) for c in ADDED]
    return found.mapInArrow(run, T.StructType([*(docs.schema[c] for c in carried), *added]))
