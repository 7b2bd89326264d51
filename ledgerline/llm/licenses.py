"""Licences of files: notices found by TF-IDF cosine, and licence files that cover their folders.

Words are weighed by how rare they are in the corpus. Every stretch of a text that is as long as a
template is compared with it, unless a bound on the cosine rules it out. A file without a notice of
its own inherits from the licence file in the nearest folder at or above it. A licence file whose
licence is not known passes on ``unknown``.

A null text has no notice. A file with a null path can have a notice but inherits nothing. Repeated
rows each get a result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.notices import NOTICES, WEAK
from ledgerline.llm.storage import checkpointed
from ledgerline.llm.text import slices

UNKNOWN = "unknown"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)(\.lesser)?([-_][\w-]+)?(\.\d+)*(\.(txt|md|rst|html))?$"
PLAIN = bytes(x if chr(x).isalnum() and x < 128 or x > 127 else 32 for x in bytes(range(256)).lower())
#: Words in fewer than one of so many files all count as equally rare.
RAREST = 1000
#: Templates under so many words are statements, which name their licence in a word or two.
STATEMENT = 20


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words; anything else than letters and digits separates them."""
    return text.translate(PLAIN).split()


def common_words(files: DataFrame, text: str) -> tuple[int, dict[bytes, int]]:
    """The number of files, and how many of them hold each word that is not among the rarest.

    At most ``RAREST`` times as many words reach the driver as a file has different words on average.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, found = 0, Counter()
        for batch in slices(batches, "t", 8 << 20):
            n += batch.num_rows
            for x in batch["t"]:
                found.update(set(words_of(x.as_py() or b"")))
            if len(found) > 1 << 19:
                yield table(n, found)
                n, found = 0, Counter()
        yield table(n, found)

    def table(n: int, found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"", *found], pa.binary()), pa.array([n, *found.values()], pa.int64())], ["word", "n"])

    counted = files.select(F.col(f"`{text}`").cast("binary").alias("t")).mapInArrow(run, "word binary, n long")
    totals = checkpointed(counted.groupBy("word").agg(F.sum("n").alias("n")))
    n = (totals.where(F.octet_length("word") == 0).first() or {"n": 0})["n"]
    return n, {bytes(x["word"]): x["n"] for x in totals.where((F.col("n") * RAREST >= n) & (F.octet_length("word") > 0)).collect()}


class Matcher:
    """Finds the template that some stretch of a text is most similar to."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]], n_files: int, counts: Mapping[bytes, int], least: float, weak: Collection[str] = WEAK) -> None:
        self.least, self.weak = least, weak
        self.rare = math.log(max(1, min(n_files, RAREST))) + 1
        self.weight = {x: min(self.rare, math.log(n_files / n) + 1) for x, n in counts.items()}
        self.templates = []
        held = {name: {w for x in group for w in words_of(x.encode())} for name, group in notices.items()}
        for name, group in notices.items():
            others = set().union(*(words for other, words in held.items() if other != name))
            for text in group:
                words = words_of(text.encode())
                vector = self.vector(words)
                naming = vector.keys() - others if len(words) < STATEMENT else set()
                self.templates.append((name, len(words), vector, math.sqrt(sum(w * w for w in vector.values())), naming))

    def vector(self, words: list[bytes]) -> dict[bytes, float]:
        return {x: n * self.weight.get(x, self.rare) for x, n in Counter(words).items()}

    def _closest(self, words: list[bytes], weights: np.ndarray, size: int, vector: dict[bytes, float], norm: float, naming: Collection[bytes]) -> float:
        """The largest cosine of ``vector`` and a stretch of ``size`` words that has all words of ``naming``.

        0 if none reaches the least similarity.
        """
        sums = lambda x: np.concatenate([[0.0], np.cumsum(x)])
        shared, squares = sums(weights * np.fromiter((vector.get(x, 0.0) for x in words), float, len(words))), sums(weights * weights)
        start = np.arange(max(1, len(words) - size + 1))
        end = np.minimum(start + size, len(words))
        # Words that a stretch repeats make it longer than this, so its cosine is at most the bound.
        bound = (shared[end] - shared[start]) / (norm * np.sqrt(squares[end] - squares[start]))
        likely = np.flatnonzero(bound >= self.least - 1e-9)
        best = 0.0
        for i in likely[np.argsort(-bound[likely], kind="stable")].tolist():
            if bound[i] <= best:
                break
            found = self.vector(words[i : i + size])
            if not naming <= found.keys():
                continue
            dot = sum(w * vector[x] for x, w in found.items() if x in vector)
            best = max(best, dot / (norm * math.sqrt(sum(w * w for w in found.values()))))
        return best if best >= self.least else 0.0

    def best(self, text: bytes) -> tuple[str | None, float]:
        """The licence of the most similar notice, and the similarity; none if all are under the least one.

        Of templates that are equally similar to two digits, the longest one wins. A short statement
        counts only with the words that no other licence's notices have.
        """
        words = words_of(text)
        held, weights, found = set(words), None, (False, 0.0, 0, 0.0, None)
        for name, size, vector, norm, naming in self.templates:
            # No stretch can be closer than the part of the template that the text has at all.
            if sum(w * w for x, w in vector.items() if x in held) < (self.least * norm) ** 2 - 1e-9:
                continue
            if weights is None:
                weights = np.fromiter((self.weight.get(x, self.rare) for x in words), float, len(words))
            cosine = self._closest(words, weights, size, vector, norm, naming)
            if cosine:
                found = max(found, (name not in self.weak, round(cosine, 2), size, cosine, name), key=lambda x: x[:4])
        return found[4], found[3]


def _folder(path: Column) -> Column:
    """The folder of a path, with a slash at its end; empty at the top."""
    return F.regexp_extract(path, r"^(.*/)?[^/]*$", 1)


def scan(files: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, least: float = 0.85, path: str = "path", text: str = "text") -> DataFrame:
    """(row, license, similarity, origin) of each file.

    ``origin``: ``notice`` (in the file's own text), ``folder`` (from a licence file in the nearest folder
    at or above the file's), or null if there is no licence. Of several licence files in one folder, the
    one most similar to its template counts.
    """
    matcher = Matcher(notices, *common_words(files, text), least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t", 8 << 20):
            names, scores = zip(*(matcher.best(x.as_py() or b"") for x in batch["t"]))
            yield pa.RecordBatch.from_arrays([batch["path"], batch["row"], pa.array(names, pa.string()), pa.array(np.array(scores))], ["path", "row", "found", "similarity"])

    carried = F.struct(*(F.col(f"`{c}`") for c in files.columns if c != text)).alias("row")
    rows = files.select(F.col(f"`{path}`").cast("string").alias("path"), carried, F.col(f"`{text}`").cast("binary").alias("t"))
    schema = rows.select("path", "row", F.lit("").cast("string").alias("found"), F.lit(0.0).alias("similarity")).schema
    for x in schema:
        x.nullable = True
    own = checkpointed(rows.mapInArrow(run, schema))

    best = F.max(F.struct("similarity", F.coalesce("found", F.lit(UNKNOWN)).alias("found")))
    covers = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_folder(F.col("path")).alias("above")).agg(best.alias("cover"))
    folders = own.where("found IS NULL AND path IS NOT NULL").select(_folder(F.col("path")).alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))))
    nearest = folders.select("folder", F.explode(above).alias("above")).join(covers, "above").groupBy("folder").agg(F.max_by("cover", F.length("above")).alias("cover"))
    full = own.join(nearest, (_folder(F.col("path")) == F.col("folder")) & F.col("found").isNull(), "left")
    origin = F.when(F.col("found").isNotNull(), "notice").when(F.col("cover").isNotNull(), "folder")
    return full.select("row", F.coalesce("found", "cover.found").alias("license"), F.coalesce(F.when(F.col("found").isNotNull(), F.col("similarity")), "cover.similarity").alias("similarity"), origin.alias("origin"))
