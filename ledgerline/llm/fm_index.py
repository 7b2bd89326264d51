"""Remove word passages that earlier documents have, found with an FM-index per shard.

A shard's segments form one sequence of words. Its Burrows-Wheeler transform is kept in a wavelet
matrix (packed bits with running counts), and backward search runs for all windows of the streamed
segments at once. It gives each window's matching statistic up to the threshold, and the interval of
suffixes that begin with it, from which the earliest document follows.

See ``passages`` for how windows meet in a shard, and for nulls and repeated ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.passages import LAST, WORDS, removed, with_shared_spans
from ledgerline.llm.suffixes import suffix_order
from ledgerline.llm.text import slices, split_words, word_ids


class WaveletMatrix:
    """A sequence of small integers that counts any symbol in any prefix."""

    def __init__(self, values: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for bit in range(max(1, (n_symbols - 1).bit_length()) - 1, -1, -1):
            on = (values >> bit) & 1 == 1
            packed = np.zeros(len(values) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (len(values) + 7) // 8] = np.packbits(on, bitorder="little")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, len(values) - int(counts[-1])))
            values = np.concatenate([values[~on], values[on]])
        self.zero = self._down(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _down(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for bit, packed, counts, n_off in self.levels:
            word, rest = ends >> 6, (ends & 63).astype(np.uint64)
            ones = counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            ends = np.where((symbols >> bit) & 1 == 1, n_off + ones, ends - ones)
        return ends

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the end beside it."""
        return self._down(symbols, ends) - self.zero[symbols]


class FMIndex:
    """Backward search over a sequence of positive integers in which 0 separates the parts."""

    def __init__(self, sequence: np.ndarray) -> None:
        self.sequence, self.n_symbols = sequence, int(sequence.max(initial=0)) + 1
        self.order, _ = suffix_order(sequence)
        self.transform = WaveletMatrix(sequence[self.order - 1], self.n_symbols)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=self.n_symbols))])

    def match(self, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with the ``window`` items from each start in the sequence.

        A search ends early once only the start's own suffix is left; its interval then holds that one.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.sequence))
        open_ = np.arange(len(starts))
        for step in range(window - 1, -1, -1):
            symbols = self.sequence[starts[open_] + step]
            for end in (low, high):
                end[open_] = self.below[symbols] + self.transform.rank(symbols, end[open_])
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high


def earliest(pieces: list[bytes], counts: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """The smallest document of each window of the pieces (see ``passages.Search``)."""
    words, at = split_words(pa.array(pieces, pa.binary()).cast(pa.string()))
    sizes = np.diff(at)
    sequence = np.zeros(len(words) + len(pieces), np.int64)
    piece_of = np.repeat(np.arange(len(pieces)), sizes + 1)
    sequence[np.arange(len(words)) + np.repeat(np.arange(len(pieces)), sizes)] = word_ids(words)[0] + 1
    index = FMIndex(sequence)
    begins = at[:-1] + np.arange(len(pieces))
    owner = np.repeat(np.arange(len(pieces)), counts)
    starts = begins[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    low, high = index.match(starts, window)
    firsts = docs[owner]
    many = np.flatnonzero(high - low > 1)
    if many.size:
        # Intervals of equally long matches are equal or apart, so one pass gives all minima.
        lows, which = np.unique(low[many], return_inverse=True)
        highs = np.zeros(len(lows), np.int64)
        highs[which] = high[many]
        by_suffix = np.append(docs[piece_of[index.order]], LAST)
        firsts[many] = np.minimum.reduceat(by_suffix, np.stack([lows, highs], axis=1).ravel())[::2][which]
    return firsts


def _cut(text: bytes, spans: pa.StructArray) -> tuple[int, bytes]:
    """Number of words removed, and the text without them and the white space after each."""
    codes = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], (codes == 32) | ((codes >= 9) & (codes <= 13))])
    begins = np.flatnonzero(space[:-1] & ~space[1:])
    gone = removed(spans, len(begins))
    lead = np.ones(int(begins[0]) if len(begins) else len(codes), bool)
    keep = np.concatenate([lead, np.repeat(~gone, np.diff(np.append(begins, len(codes))))])
    return int(gone.sum()), codes[keep].tobytes()


def remove_repeats(docs: DataFrame, window: int = 13, gram: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all passages removed whose every ``window`` words in a row an earlier document has.

    A last column ``n_removed`` counts the words removed; one of that name in ``docs`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "n_removed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t", 8 << 20):
            n, texts = np.zeros(batch.num_rows, np.int64), batch["t"].to_pylist()
            for i, spans in enumerate(batch["spans"]):
                if spans.is_valid:
                    n[i], texts[i] = _cut(texts[i], spans.values)
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == text else batch["row"].field(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*kept, "n_removed"])

    found = with_shared_spans(docs.select(*(f"`{c}`" for c in kept)), WORDS, earliest, window, gram, key, text)
    return found.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField("n_removed", T.LongType())]))
