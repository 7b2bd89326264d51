"""Quality rules for documents, led by a suffix-array measure of repetition.

The words of each text form a suffix array. Its longest-common-prefix intervals are the substrings
that occur more than once. The maximal ones are united into the part of the text that repeats, and a
document is rejected if that part or its longest repeat is too large. Simple counts (words, symbols,
repeated lines) come with it.

A null text counts as empty. Each row is judged by itself, so repeated rows get the same verdict.
Columns other than the text are carried along untouched and may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.suffixes import common_prefixes, covered, repeat_lengths, suffix_order
from ledgerline.llm.text import slices, split_words, word_ids

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_maximal_words", "longest_repeat"]


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict. Lengths are in words."""

    least_words: int = 50
    #: Share of words in three-word windows that occur again.
    most_repeat_share: float = 0.5
    #: Repeats from this length on count for the two shares below. Running prose hardly has any.
    repeat_words: int = 10
    #: Share of words in such repeats, all occurrences counted: a tenth of the text said twice.
    most_long_repeat_share: float = 0.2
    #: Length of the longest such repeat as a share of the text. This also finds a phrase said over and over.
    longest_repeat_share: float = 0.1
    #: Words that may be said twice in a text of any length, on top of these shares: one short sentence.
    free_repeat: int = 10


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
    return len(lines) - len(set(lines))


def _measured(batch: pa.RecordBatch, long_repeat: int) -> list[np.ndarray]:
    """The columns of MEASURES for a batch whose first column is the text."""
    texts = batch.column(0)
    words, at = split_words(texts)
    n_words = np.diff(at)
    chars = _sums(pc.utf8_length(words).to_numpy(zero_copy_only=False), at)
    symbols = pc.fill_null(pc.count_substring_regex(texts, f"[{SYMBOLS}]"), 0).to_numpy(zero_copy_only=False)
    lines = np.array([_repeated_lines(x) for x in texts.to_pylist()], np.int64)
    ids, names = word_ids(words)
    # Items of different texts differ, so no repeat reaches from one text into another.
    order, ranks = suffix_order(ids + np.repeat(np.arange(len(n_words)), n_words) * max(1, len(names)))
    lengths = repeat_lengths(order, common_prefixes(order, ranks, 3))
    long = np.where(lengths >= long_repeat, lengths, 0)
    longest = np.zeros(len(n_words), np.int64)
    full = np.flatnonzero(n_words)
    if full.size:
        longest[full] = np.maximum.reduceat(lengths, at[:-1][full])
    return [n_words, chars, symbols.astype(np.int64), lines, _sums(covered(lengths), at), _sums(covered(long), at), longest]


def judge(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """``docs`` with one more column, ``verdict``: the measures, ``base_failed`` and ``kept``.

    A column of that name in ``docs`` is replaced.

    ``base_failed``: fewer than ``least_words`` words, or too many words in repeated three-word
    windows. ``kept``: not so, and the maximal repeats are within their limits too.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t", 4 << 20):
            found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in _measured(batch, rules.repeat_words)], MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column(1), found], ["row", "verdict"])

    carried = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "verdict"]
    whole = docs.select(F.col(f"`{text}`").alias("t"), F.struct(*carried).alias("row"))
    verdict = T.StructType([T.StructField(x, T.LongType()) for x in MEASURES])
    v = whole.mapInArrow(measure, T.StructType([whole.schema["row"], T.StructField("verdict", verdict)]))
    x = F.col("verdict")
    failed = (x.n_words < rules.least_words) | (x.n_repeat_words > rules.most_repeat_share * x.n_words)
    covered_fits = x.n_maximal_words <= rules.most_long_repeat_share * x.n_words + 2 * rules.free_repeat
    longest_fits = x.longest_repeat <= rules.longest_repeat_share * x.n_words + rules.free_repeat
    judged = x.withField("base_failed", failed).withField("kept", ~failed & covered_fits & longest_fits)
    return v.select("row.*", judged.alias("verdict"))
