"""Mix sources to target weights along a curriculum whose weights change during training.

Each source has a weight, which sets its share of all words, and a schedule, which says how that
weight is spread over training time. A source's documents follow each other in a fixed random order,
again from the start if the source is to be used more than once. The word at which a document
begins is then looked up in the source's cumulative demand, the integral of its schedule. The time
at which that demand is reached is the document's position in training.

Everything is DataFrame functions. No target exceeds a given multiple of its source's size; what is
cut off goes to the other sources by weight.

A null source is a source of its own, after all others. Null and empty texts have size zero. Repeated
rows are mixed like different ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.running import running_total

#: Weights dealt to the sources in order, and repeated.
WEIGHTS = (1.0, 2.0, 3.0)
#: Relative demand at equally spaced times from start to end, for each of the weights: light sources
#: fade out, heavy ones grow.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
PARTS = 10  # bits


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(none, name, source_size, target, kind) of each source; ``kind`` numbers its weight.

    Targets are the weight times one level for all sources, but ``most`` times the source's size at
    most. Sources reach that limit in the order of limit by weight, so the level follows from running
    sums in that order. One row per source is all that is sorted here.
    """
    sizes = sized.groupBy("none", "name").agg(F.sum("size").alias("source_size"))
    kind = F.pmod(F.row_number().over(Window.orderBy("none", "name")) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("kind", kind).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("kind") + 1))
    full = weighed.withColumn("limit", most * F.col("source_size")).withColumn("turn", F.col("limit") / F.col("weight"))
    by_turn = Window.orderBy("turn", "none", "name")
    before = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    after = by_turn.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = full.withColumn("level", left / F.sum("weight").over(after))
    # The level holds from the first source that it does not lift above its limit.
    first = F.min(F.when(F.col("level") <= F.col("turn"), F.struct("turn", "level"))).over(Window.partitionBy())
    target = F.least(F.col("limit"), F.col("weight") * F.coalesce(first["level"], F.lit(0.0)))
    return level.select("none", "name", "source_size", target.alias("target"), "kind")


def _spans(schedule: Sequence[float]) -> Column:
    """The schedule's pieces: start time, length, demand before it, demand at its end, weights at both ends."""
    pieces, done, step = [], 0.0, 1 / (len(schedule) - 1)
    total = sum((a + b) / 2 * step for a, b in zip(schedule, schedule[1:]))
    for i, (a, b) in enumerate(zip(schedule, schedule[1:])):
        a, b = a / total, b / total
        end = done + (a + b) / 2 * step
        pieces.append(F.struct(*(F.lit(x).alias(n) for x, n in zip((i * step, step, done, end, a, b), ("at", "step", "before", "end", "a", "b")))))
        done = end
    return F.array(*pieces)


def _time_of(share: Column, spans: Column) -> Column:
    """When a source has met this share of its demand: the root of its piece's quadratic integral."""
    piece = F.coalesce(F.element_at(F.filter(spans, lambda x: share < x["end"]), 1), F.element_at(spans, -1))

    def solve(x: Column) -> Column:
        rest = F.greatest(share - x["before"], F.lit(0.0)) / x["step"]
        root = F.sqrt(F.greatest(x["a"] * x["a"] + 2 * (x["b"] - x["a"]) * rest, F.lit(0.0)))
        return x["at"] + x["step"] * F.least(F.coalesce(F.try_divide(2 * rest, x["a"] + root), F.lit(0.0)), F.lit(1.0))

    return F.element_at(F.transform(F.array(piece), solve), 1)


def assign(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES, most: int = 3) -> DataFrame:
    """(row, size, source_size, target, taken, positions) for each row of ``docs``.

    ``size``: words of a document. ``taken``: words that the mix takes from it, repeats counted.
    ``positions``: when it is used, as shares of the training time; one for each use, ``most`` of them
    at most.
    """
    carried = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    named = F.col(f"`{source}`").cast("string")
    sized = docs.select(carried, size.cast("long").alias("size"), named.isNull().alias("none"), F.coalesce(named, F.lit("")).alias("name"))
    targets = source_targets(sized, weights, most)
    draw = sized.withColumn("draw", F.xxhash64(F.col("row")[key], "size")).withColumn("part", F.shiftrightunsigned("draw", 64 - PARTS))
    placed = running_total(draw, ["none", "name"], "part", ["draw"], F.col("size"), "start").join(targets, ["none", "name"])
    # A use belongs to the mix if its middle word does.
    uses = F.ceil(F.try_divide(F.col("target") - F.col("start") - F.col("size") / 2, F.col("source_size")))
    uses = F.greatest(F.least(F.coalesce(uses, F.lit(0)), F.lit(most)), F.lit(0)).cast("int")
    spans = F.element_at(F.array(*map(_spans, schedules)), F.col("kind") % len(schedules) + 1)
    turns = F.filter(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: k < F.col("uses"))
    times = F.transform(turns, lambda k: _time_of((k * F.col("source_size") + F.col("start")) / F.col("target"), F.col("spans")))
    timed = placed.withColumn("uses", uses).withColumn("spans", spans)
    return timed.select("row", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"), times.alias("positions"))


def mixed(docs: DataFrame, size: Column, **options: object) -> DataFrame:
    """The documents that training reads, in its order: each row of ``docs`` once for each use.

    A hash of the row decides between uses at one position.
    """
    used = assign(docs, size, **options).select("row", F.explode("positions").alias("position"))
    return used.orderBy("position", F.xxhash64("row")).select("row.*")
