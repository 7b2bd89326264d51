"""How filters interact: what each removes in every order, and what it would have removed anyway.

Documents are counted once per part by which filters they fail. These counts form a tensor with one
axis of length two (pass, fail) for each filter. Every figure of every order of the filters is then a
contraction of that tensor, which takes pass, fail or both along each axis. So the documents are read
once, however many orders there are.

A filter that is null for a document passes it, and a mark that is null does not count. A null part
is the empty string. An empty table has no parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, FAIL, BOTH = (1, 0), (0, 1), (1, 1)
#: What each measure takes along the axes of filters before a step, of its own, and after it.
MEASURES = {"kept": (PASS, PASS, BOTH), "removed": (PASS, FAIL, BOTH), "failing": (BOTH, FAIL, BOTH), "unique_fails": (PASS, FAIL, PASS)}


def step_counts(tensor: np.ndarray) -> dict[str, np.ndarray]:
    """Each measure by (order, step, mark), for ``tensor`` with the marks first and then an axis per filter.

    Orders come as ``itertools.permutations`` gives them.
    """
    n = tensor.ndim - 1
    position = np.argsort(list(permutations(range(n))), axis=1)
    when = np.sign(position[:, None, :] - np.arange(n)[:, None]) + 1
    axes = ascii_lowercase[:n]
    formula = f"Z{axes},{','.join('XY' + a for a in axes)}->XYZ"
    taken = {name: np.array(states)[when] for name, states in MEASURES.items()}
    return {name: np.einsum(formula, tensor, *np.moveaxis(x, 2, 0), optimize=True) for name, x in taken.items()}


def earlier_copies(docs: DataFrame, key: str, content: str, name: str) -> DataFrame:
    """Add ``name``: whether a row with a smaller ``key`` has the same ``content``. A null key has none before it.

    The smallest key of each content is joined on both columns, so that many copies of one content
    are spread over all tasks.
    """
    firsts = docs.groupBy(content).agg(F.min(key).alias(key)).withColumn("__first", F.lit(True))
    return docs.join(firsts, [content, key], "left").withColumn(name, F.col(key).isNotNull() & F.col("__first").isNull()).drop("__first")


def audit(docs: DataFrame, part: Column, filters: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``filters`` maps a letter to the condition under which a document fails, and ``marks`` names sets
    of documents whose losses are counted as ``<name>_lost``. ``filter_order`` is applied from left to
    right and ``step`` counts from 1. Columns: ``kept`` after the step, ``removed`` by it, ``redundant``
    (fails its filter, but was removed before), ``unique_fails`` (fails no other filter) and ``shapley``
    (what its filter removes, summed over all orders).
    """
    letters, names, shape = "".join(filters), ["all", *marks], (1 + len(marks),) + (2,) * len(filters)
    orders = ["".join(x) for x in permutations(letters)]
    lost = [f"{m}_lost" for m in marks]
    longs = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.array([[letters.index(x) for x in order] for order in orders])
        for batch in batches:
            for name, cells in zip(batch["part"].to_pylist(), batch["cells"].to_pylist()):
                tensor = np.zeros((shape[0], 2 ** len(letters)), np.int64)
                for cell in cells:
                    tensor[:, cell["pattern"]] = cell["counts"]
                found = step_counts(tensor.reshape(shape))
                removed = found["removed"]
                shapley = np.bincount(own.ravel(), removed[..., 0].ravel(), len(letters)).astype(np.int64)
                values = [found["kept"][..., 0], removed[..., 0], (found["failing"] - removed)[..., 0], found["unique_fails"][..., 0], *np.moveaxis(removed[..., 1:], 2, 0), shapley[own]]
                texts = [[name] * own.size, np.repeat(orders, len(letters)), [x for order in orders for x in order]]
                steps = np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders))
                yield pa.RecordBatch.from_arrays([*map(pa.array, texts), pa.array(steps), *(pa.array(x.ravel()) for x in values)], ["part", "filter_order", "filter", "step", *longs])

    pattern = sum((F.when(fails, 2**i).otherwise(0) for i, fails in enumerate(reversed(filters.values()))), F.lit(0))
    rows = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), pattern.alias("pattern"), F.lit(True).alias("all"), *(c.alias(m) for m, c in marks.items()))
    counted = rows.groupBy("part", "pattern").agg(F.array(*(F.count_if(m) for m in names)).alias("counts"))
    tensors = counted.groupBy("part").agg(F.collect_list(F.struct("pattern", "counts")).alias("cells"))
    return tensors.mapInArrow(contract, "part string, filter_order string, filter string, step int, " + ", ".join(f"{c} long" for c in longs))
