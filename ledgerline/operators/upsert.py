"""Keyed upserts expressed as joins, for table formats without MERGE.

``target`` may hold a key more than once and may hold NULL keys; ``source`` must hold each key
at most once (it is an aggregate). Keys match null-safely by default, so a NULL key updates the
NULL-key rows instead of inserting another one each batch.

Plan: two joins, not one full outer join. A full outer join can be neither broadcast nor split
when a key is skewed, and a target key may hold a third of the table.

* Every target row: a left outer join with the source, which takes the source's values on a
  match. Adaptive execution broadcasts the source once its measured size is under the
  broadcast threshold (one row per key changed in a batch), and otherwise splits a skewed
  target partition across tasks.
* New keys: the source rows that find none of the target's distinct keys. The distinct is a
  partial aggregate, so a hot target key collapses to one row per map task before the shuffle.

The source feeds both joins. Batch callers get one shuffle of it, reused by both; callers inside
``foreachBatch`` persist it for the batch, as Spark recommends for a batch used twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    measures: Sequence[str],
    null_safe: bool,
    on_match: Callable[[Column, Column], Column],
) -> DataFrame:
    t = target.select(F.col(key), *[F.col(m).alias(f"_t_{m}") for m in measures])
    s = source.select(
        F.col(key).alias("_s_key"), F.lit(True).alias("_s_hit"), *[F.col(m).alias(f"_s_{m}") for m in measures]
    )

    def match(left: Column, right: Column) -> Column:
        return left.eqNullSafe(right) if null_safe else left == right

    hit = F.coalesce(F.col("_s_hit"), F.lit(False))
    kept = t.join(s, match(t[key], s["_s_key"]), "left").select(
        F.col(key), *[F.when(hit, on_match(F.col(f"_t_{m}"), F.col(f"_s_{m}"))).otherwise(F.col(f"_t_{m}")).alias(m) for m in measures]
    )
    # A left join and a marker rather than an anti join: Spark pushes an anti join below the
    # source's aggregate, which would give the two branches different plans and aggregate the
    # source twice; this way both branches read one shuffle of it.
    keys = target.select(F.col(key).alias("_k")).distinct().withColumn("_k_hit", F.lit(True))
    new = s.join(keys, match(s["_s_key"], keys["_k"]), "left").where(F.col("_k_hit").isNull()).select(
        F.col("_s_key").alias(key), *[F.col(f"_s_{m}").alias(m) for m in measures]
    )
    return kept.unionByName(new)


def upsert_replace(
    target: DataFrame,
    source: DataFrame,
    key: str,
    measures: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Matched target rows take the source's values (even NULLs); new keys are inserted once;
    other target rows are unchanged."""
    return _upsert(target, source, key, measures, null_safe, lambda old, new: new)


def upsert_additive(
    target: DataFrame,
    source: DataFrame,
    key: str,
    measures: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Matched target rows become target + source, column by column, with NULL meaning absent
    (NULL only when both sides are NULL); new keys are inserted once; other rows unchanged."""
    return _upsert(target, source, key, measures, null_safe, lambda old, new: F.coalesce(old + new, old, new))
