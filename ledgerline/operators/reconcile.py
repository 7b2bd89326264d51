"""Reconciliation of two keyed tables that should hold the same totals.

Both tables are tagged with their side, unioned and grouped once by key: one shuffle, and the
per-side row counts and sums are decomposable, so Spark aggregates partially before the
shuffle and a key holding a large share of either table arrives as one row per map task. A
join of the two tables would need each side aggregated first and then a full outer join,
which can be neither broadcast nor skew-split.

Keys are compared as values, NULL included: rows whose key is NULL form one group, as they
do in a grouped report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status of a key that differs: held only by the expected table, only by the actual table,
# or by both with different row counts or totals.
MISSING = "missing"
UNEXPECTED = "unexpected"
DIFFERS = "differs"


def _side_sum(measure: str, side: str) -> Column:
    # NULL when the side holds no row for the key, so a missing key never reads as a zero total.
    return F.sum(F.when(F.col("_side") == side, F.col(measure)))


def reconcile(actual: DataFrame, expected: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Keys whose row count or per-key sums differ between ``actual`` and ``expected``.

    Returns ``key``, ``status``, ``actual_rows``, ``expected_rows`` and, per measure,
    ``actual_<m>`` and ``expected_<m>``; keys that agree are not returned.
    """
    cols = [key, *measures]
    both = actual.select(*cols, F.lit("a").alias("_side")).unionByName(
        expected.select(*cols, F.lit("e").alias("_side"))
    )
    sums = []
    for m in measures:
        sums += [_side_sum(m, "a").alias(f"actual_{m}"), _side_sum(m, "e").alias(f"expected_{m}")]
    g = both.groupBy(key).agg(
        F.count(F.when(F.col("_side") == "a", 1)).alias("actual_rows"),
        F.count(F.when(F.col("_side") == "e", 1)).alias("expected_rows"),
        *sums,
    )
    differs = F.col("actual_rows") != F.col("expected_rows")
    for m in measures:
        differs = differs | ~F.col(f"actual_{m}").eqNullSafe(F.col(f"expected_{m}"))
    status = (
        F.when(F.col("actual_rows") == 0, F.lit(MISSING))
        .when(F.col("expected_rows") == 0, F.lit(UNEXPECTED))
        .otherwise(F.lit(DIFFERS))
    )
    out = [key, status.alias("status"), "actual_rows", "expected_rows"]
    for m in measures:
        out += [f"actual_{m}", f"expected_{m}"]
    return g.where(differs).select(*out)
