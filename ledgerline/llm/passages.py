"""Passages that a document shares with an earlier one (one of a smaller id), over a whole corpus.

A passage is shared if each of its windows of a fixed number of units (words or bytes) also starts in
an earlier document. Comparing all documents with each other would grow with their square, so equal
windows are first brought together:

1. Each window is led by its anchor, the smallest hash among its short grams. Equal windows have equal
   anchors. Neighbouring windows mostly share one, so a text is cut into few *runs* of windows.
2. Runs whose anchor turns up only once are dropped. Runs of equal content are one *segment*, led by
   its earliest document, so groups of copies of any size shrink to one segment per run.
3. Segments are dealt out by anchor. Those that agree with no other one next to the anchor share no
   window. The rest of each shard is searched by an exact index (given by the caller), which finds the
   earliest document of every window.
4. Where a widespread passage ends, its last anchor has a different segment in every document. Such
   crowded anchors would fill a shard of any size, so their windows are dealt out one by one instead, by
   their own 64-bit hashes.
5. Each document compares those with its own id and gathers the covered spans.

A null text counts as empty, and a null id as later than all others. Rows that repeat an id never
remove each other's passages. Each such row is judged by its own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.rolling import Prefixes, mix, sliding_min
from ledgerline.llm.storage import stored
from ledgerline.llm.text import slices, split_words, word_ids

LAST = 2**63 - 1
COUNT_BITS = 16

#: Takes a shard's segments (texts, their numbers of windows, their earliest documents) and the window;
#: returns the earliest document of every window, segment after segment.
Search = Callable[[list[bytes], np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Unit:
    """What a text is made of: a number for each unit, and a text's units from one place to another."""

    codes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], bytes | list[bytes]]
    join: Callable[[bytes | list[bytes]], bytes]


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, at = split_words(texts.cast(pa.string()))
    ids, names = word_ids(words)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, names.cast(pa.binary()).to_pylist()), np.uint64, len(names))
    return hashes[ids], at


def _byte_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [x.as_py() or b"" for x in texts]
    return np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64), np.cumsum([0, *map(len, parts)])


WORDS = Unit(_word_codes, bytes.split, b" ".join)
BYTES = Unit(_byte_codes, bytes, bytes)


def runs(codes: np.ndarray, at: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text, anchor, hash of the run's content, first window, number of windows).

    ``at`` has where each text begins in ``codes``, and its end. No window reaches from one text into another.
    """
    ends = np.maximum(at[1:] - (window - 1), at[:-1])  # of each text's windows
    if not (ends > at[:-1]).any():
        return (np.zeros(0, np.int64),) * 5
    prefixes = Prefixes(codes)
    anchors = sliding_min(mix(prefixes.grams(gram)), window - gram + 1)
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = anchors[1:] != anchors[:-1]
    for edge in (at, ends):
        new[edge[edge < len(new)]] = True
    cuts = np.flatnonzero(new)
    starts, counts = cuts[:-1], np.diff(cuts)
    text = np.searchsorted(at, starts, side="right") - 1
    inside = starts < ends[text]
    starts, counts, text = starts[inside], counts[inside], text[inside]
    most = (1 << COUNT_BITS) - 1
    parts = -(-counts // most)
    row = np.repeat(np.arange(len(counts)), parts)
    skipped = (np.arange(len(row)) - (np.cumsum(parts) - parts)[row]) * most
    starts, counts, text = starts[row] + skipped, np.minimum(counts[row] - skipped, most), text[row]
    content = mix(prefixes.hashes(starts, counts + (window - 1)))
    return text, anchors[starts].view(np.int64), content.view(np.int64), starts - at[text], counts


def _identified(docs: DataFrame, key: str, text: str) -> tuple[Column, Column, Column]:
    """The columns ``doc``, ``tag`` (tells texts of one id apart) and ``t`` (the text's bytes)."""
    t = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    return F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(t).alias("tag"), t.alias("t")


def _window_runs(texts: DataFrame, unit: Unit, window: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t", 1 << 18):
            text, anchor, content, start, count = runs(*unit.codes(batch["t"]), window, gram)
            doc, tag = (batch[c].to_numpy()[text] for c in ("doc", "tag"))
            place = (start << COUNT_BITS) | count
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (anchor, content, doc, tag, place)], ["anchor", "content", "doc", "tag", "place"])

    return texts.mapInArrow(run, "anchor long, content long, doc long, tag long, place long")


def _recurring(found: DataFrame) -> DataFrame:
    """Runs whose anchor occurs again.

    ``owner`` is the earliest document with a run's content, and ``lead`` marks one run of it. ``alone`` says that
    all runs of the anchor have one content, so that their windows occur in nothing else.
    """
    anchor, content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    order = anchor.orderBy("content", "doc")
    beside = found.withColumns({"before": F.lag("content").over(order), "after": F.lead("content").over(order)})
    again = beside.where("before IS NOT NULL OR after IS NOT NULL")
    marked = again.withColumn("alone", F.min("content").over(anchor) == F.max("content").over(anchor)).withColumn("owner", F.min("doc").over(content))
    lead = F.col("before").isNull() | (F.col("before") != F.col("content"))
    return marked.select("anchor", "content", "doc", "tag", "place", "owner", lead.alias("lead"), "alone")


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return place >> COUNT_BITS, place & ((1 << COUNT_BITS) - 1)


def _window_hashes(pieces: pa.Array, counts: np.ndarray, unit: Unit, window: int) -> np.ndarray:
    """The hash of each window of each piece, piece after piece."""
    if not len(pieces):
        return np.zeros(0, np.int64)
    codes, at = unit.codes(pieces)
    starts = np.repeat(at[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return mix(Prefixes(codes).grams(window))[starts].view(np.int64)


def _segments(texts: DataFrame, shared: DataFrame, unit: Unit, window: int, crowd: int) -> DataFrame:
    """The leading runs that are not alone, read from their documents.

    ``piece`` is a run's text. If its anchor leads more than ``crowd`` runs, it has ``windows`` instead, their hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t", 4 << 20):
            pieces = []
            for text, places in zip(batch["t"], batch["places"]):
                units = unit.split(text.as_py())
                start, count = _unpack(places.values.to_numpy())
                pieces += [unit.join(units[a:b]) for a, b in zip(start.tolist(), (start + count + window - 1).tolist())]
            sizes = [len(x) for x in batch["places"]]
            anchor, content, place, crowded = (batch[c].flatten() for c in ("anchors", "contents", "places", "crowdeds"))
            doc, count, piece = np.repeat(batch["doc"].to_numpy(), sizes), _unpack(place.to_numpy())[1], pa.array(pieces, pa.binary())
            many = crowded.to_numpy(zero_copy_only=False)
            hashes = _window_hashes(piece.filter(crowded), count[many], unit, window)
            windows = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count * many)]), pa.int32()), pa.array(hashes))
            piece = pc.if_else(crowded, pa.scalar(b"", pa.binary()), piece)
            yield pa.RecordBatch.from_arrays([anchor, content, pa.array(doc), pa.array(count), piece, windows], ["anchor", "content", "doc", "count", "piece", "windows"])

    leads = shared.where("lead AND NOT alone").select("anchor", "content", "doc", "tag", "place")
    crowds = stored(leads.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor", F.lit(True).alias("many")), "crowds")
    marked = leads.join(crowds, "anchor", "left").withColumn("crowded", F.col("many").isNotNull())
    by_text = marked.groupBy("doc", "tag").agg(*(F.collect_list(c).alias(f"{c}s") for c in ("anchor", "content", "place", "crowded")))
    columns = ["t", "doc", "anchors", "contents", "places", "crowdeds"]
    return texts.join(by_text, ["doc", "tag"]).select(*columns).mapInArrow(run, "anchor long, content long, doc long, count long, piece binary, windows array<long>")


def akin(pieces: pa.Array, anchors: np.ndarray, unit: Unit, window: int, gram: int) -> np.ndarray:
    """Which segments may share a window with another one.

    Such a window holds the anchor's gram and, on one side of it, at least half of its other units. So these
    occur twice, next to each other, among all segments.
    """
    codes, at = unit.codes(pieces)
    prefixes, half = Prefixes(codes), (window - gram + 1) // 2
    found = np.flatnonzero(mix(prefixes.grams(gram)).view(np.int64) == np.repeat(anchors, np.diff(at))[: len(codes) - gram + 1])
    which = np.searchsorted(at, found, side="right") - 1
    before, after = found - half >= at[which], found + gram + half <= at[which + 1]
    hashes = prefixes.hashes(np.concatenate([found[before] - half, found[after]]), gram + half)
    order = np.argsort(hashes)
    same = np.concatenate([[False], hashes[order[1:]] == hashes[order[:-1]], [False]])
    out = np.zeros(len(pieces), bool)
    out[np.concatenate([which[before], which[after]])[order[same[1:] | same[:-1]]]] = True
    return out


def _first_documents(segments: DataFrame, unit: Unit, search: Search, window: int, gram: int, shard: int) -> DataFrame:
    """(anchor, content, firsts): the earliest document of each window of each segment."""

    def solve(t: pa.Table) -> pa.RecordBatch:
        count, doc = t["count"].to_numpy(), t["doc"].to_numpy()
        firsts = np.repeat(doc, count)
        # A segment that is alone with its anchor, or with what is around it, holds all occurrences of its windows.
        anchor = t["anchor"].to_numpy()
        again = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]])
        met = again[1:] | again[:-1]
        if met.any():
            met[met] = akin(t["piece"].filter(pa.array(met)).combine_chunks(), anchor[met], unit, window, gram)
        if met.any():
            firsts[np.repeat(met, count)] = search(t["piece"].filter(pa.array(met)).to_pylist(), count[met], doc[met], window)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(firsts, pa.int64()))
        return pa.RecordBatch.from_arrays([t["anchor"].combine_chunks(), t["content"].combine_chunks(), lists], ["anchor", "content", "firsts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in slices(batches, "piece", shard):
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            if held["piece"].nbytes < shard:
                continue
            anchor = held["anchor"].to_numpy()
            end = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if end:
                yield solve(held[:end])
                held = held[end:].combine_chunks()
        if held is not None and held.num_rows:
            yield solve(held)

    once = segments.repartition("anchor").sortWithinPartitions("anchor", "content")
    return once.mapInArrow(run, "anchor long, content long, firsts array<long>").dropDuplicates(["anchor", "content"])


def _first_documents_of_crowds(segments: DataFrame) -> DataFrame:
    """As ``_first_documents``, for segments that are given as hashes of their windows."""
    windows = segments.dropDuplicates(["anchor", "content"]).select("anchor", "content", "doc", F.posexplode("windows").alias("at", "hash"))
    least = windows.groupBy("anchor", "hash").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Read from a table, it can be broadcast if small; otherwise Spark can split the tasks of widespread windows.
    found = windows.join(stored(least, "least"), ["anchor", "hash"], "left").withColumn("first", F.coalesce("first", "doc"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "first")))
    return found.groupBy("anchor", "content").agg(in_order.getField("first").alias("firsts"))


def _covered_spans(shared: DataFrame, firsts: DataFrame, window: int) -> DataFrame:
    """(doc, tag, spans): for each document the spans that earlier documents have, as start and end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, count = _unpack(batch["place"].to_numpy())
            firsts = batch["firsts"].flatten().to_numpy()
            ends = np.cumsum(count)
            row = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(row)) - (ends - count)[row]
            early = np.concatenate([[False], firsts < batch["doc"].to_numpy()[row], [False]])
            # Spans begin and end where `early` changes, and at the ends of rows.
            fresh = np.concatenate([at == 0, [True]])
            first = np.flatnonzero(early[1:-1] & (~early[:-2] | fresh[:-1]))
            last = np.flatnonzero(early[1:-1] & (~early[2:] | fresh[1:]))
            r = row[first]
            span = [start[r] + at[first], start[r] + at[last] + window]
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(r)), batch["tag"].take(pa.array(r)), *map(pa.array, span)], ["doc", "tag", "start", "end"])

    # A run that is alone belongs to its owner as a whole.
    start, count = F.shiftright("place", COUNT_BITS), F.col("place").bitwiseAND((1 << COUNT_BITS) - 1)
    whole = shared.where("alone AND owner < doc").select("doc", "tag", start.alias("start"), (start + count + (window - 1)).alias("end"))
    joined = shared.where("NOT alone").join(firsts, ["anchor", "content"]).select("doc", "tag", "place", "firsts")
    spans = whole.union(joined.mapInArrow(run, "doc long, tag long, start long, end long"))
    return spans.groupBy("doc", "tag").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def with_shared_spans(docs: DataFrame, unit: Unit, search: Search, window: int, gram: int, key: str, text: str, shard: int = 1 << 18, crowd: int = 1000) -> DataFrame:
    """(t, spans, row): each text's bytes, its covered spans (null if none; they may overlap), and the other columns of ``docs``.

    ``gram``: units in the grams that anchors are chosen from. ``shard``: bytes of segments in an index; small ones stay in the processor's cache.
    ``crowd``: different segments of one anchor that an index may hold. Neither changes the result.
    """
    doc, tag, t = _identified(docs, key, text)
    texts = docs.select(doc, tag, t)
    shared = stored(_recurring(_window_runs(texts, unit, window, gram)), "runs")
    segments = stored(_segments(texts, shared, unit, window, crowd), "segments")
    indexed = _first_documents(segments.where("size(windows) = 0").drop("windows"), unit, search, window, gram, shard)
    firsts = stored(indexed.union(_first_documents_of_crowds(segments.where("size(windows) > 0"))), "firsts")
    spans = stored(_covered_spans(shared, firsts, window), "spans")
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("row")
    rows = docs.select(doc, tag, F.col(f"`{text}`").cast("binary").alias("t"), others)
    return rows.join(spans, ["doc", "tag"], "left").select("t", "spans", "row")


def removed(spans: pa.StructArray, n: int) -> np.ndarray:
    """Which of ``n`` units the spans cover."""
    starts, ends = (np.bincount(spans.field(c).to_numpy(), minlength=n + 1) for c in ("start", "end"))
    return np.cumsum(starts - ends)[:n] > 0
