"""Event-time windows, and the watermark that each row arrives under.

Lateness is judged per (row, window): a row counts in a window when the window ends after the
watermark the row arrived under.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def seconds(duration: str) -> int:
    """The length of a duration such as ``15 minutes``."""
    n, unit = duration.split()
    mult = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return int(n) * mult[unit.rstrip("s")]


def window_totals(
    df: DataFrame,
    time_col: str,
    duration: str,
    aggs: Sequence[Column],
    slide: str | None = None,
    keys: Sequence[str] = (),
    watermark: str | None = None,
) -> DataFrame:
    """Group rows into epoch-aligned [start, end) windows (tumbling, or sliding with ``slide``)
    and aggregate; ``start`` and ``end`` come out as plain columns. Rows with a NULL time are in
    no window. With ``watermark`` the input gets ``withWatermark`` (used by streams)."""
    if watermark:
        df = df.withWatermark(time_col, watermark)
    w = F.window(time_col, duration, slide)
    g = df.groupBy(w.alias("window"), *keys).agg(*aggs)
    return g.select(*keys, F.col("window.start").alias("start"), F.col("window.end").alias("end"), *[
        c for c in g.columns if c not in ("window", *keys)
    ])


def prior_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    group_cols: Sequence[str] = (),
    width: int = 1_000_000,
    fan_out: int = 4096,
    levels: int = 3,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows of the same ``group_cols`` whose
    ``order_col`` is strictly smaller (NULL when there is none). Rows sharing an order value
    see the same result; a row with a NULL order value gets NULL and adds to no other row.

    ``order_col`` is a timestamp (taken in microseconds) or a whole number. The running
    maximum is a distributed multi-level scan with no global sort and no unbounded task:

    1. one row per distinct (group, order value) with its maximum (a partial aggregate);
    2. order values are cut into buckets of ``width`` (one second of microseconds, or a
       million offsets); within each bucket a window takes the running maximum over the
       earlier values, so a window partition holds at most ``width`` rows of one group;
    3. the buckets' own maxima form a table of one row per (group, bucket), which gets the
       same treatment one level up with buckets of ``fan_out`` buckets, ``levels`` deep;
       the top table is the order range over ``width * fan_out ** (levels - 1)`` rows, a few
       rows per group for any real range;
    4. each level joins its "earlier buckets" maximum back onto its rows.

    A hot group or a hot stretch of time is spread over many buckets, so no task sorts it
    whole. Rows sharing one order value (one large insert) meet one per-key row in the final
    join, which adaptive execution splits when it is skewed.
    """
    groups = list(group_cols)
    kind = df.schema[order_col].dataType
    as_long = F.unix_micros(F.col(order_col)) if isinstance(kind, T.TimestampType) else F.col(order_col).cast("long")
    per_key = (
        df.where(F.col(order_col).isNotNull())
        .groupBy(*groups, order_col)
        .agg(F.max(value_col).alias("_m"))
        .withColumn("_o", as_long)
    )
    before = _prior_max_levels(per_key, groups, width, fan_out, levels)
    keyed = before.select(*[F.col(g).alias(f"_k_{g}") for g in groups], F.col(order_col).alias("_k_o"), F.col("_p").alias(out_col))
    cond = [df[g].eqNullSafe(keyed[f"_k_{g}"]) for g in groups] + [df[order_col] == keyed["_k_o"]]
    return df.join(keyed, cond, "left").drop(*[f"_k_{g}" for g in groups], "_k_o")


def _prior_max_levels(t: DataFrame, groups: list[str], width: int, fan_out: int, levels: int) -> DataFrame:
    """Add ``_p`` to ``t`` (one row per (groups, ``_o``) with value ``_m``): the largest ``_m``
    at a smaller ``_o`` in the same group. See ``prior_max``."""
    if levels <= 1:
        top = Window.partitionBy(*groups).orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
        return t.withColumn("_p", F.max("_m").over(top))
    t = t.withColumn("_b", F.floor(F.col("_o") / F.lit(width)))
    within = Window.partitionBy(*groups, "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_in", F.max("_m").over(within))
    buckets = t.groupBy(*groups, F.col("_b").alias("_o")).agg(F.max("_m").alias("_m"))
    up = _prior_max_levels(buckets, groups, fan_out, fan_out, levels - 1)
    up = up.select(*[F.col(g).alias(f"_u_{g}") for g in groups], F.col("_o").alias("_u_b"), F.col("_p").alias("_before"))
    cond = [t[g].eqNullSafe(up[f"_u_{g}"]) for g in groups] + [t["_b"] == up["_u_b"]]
    joined = t.join(up, cond, "inner")
    return joined.select(*t.columns, F.greatest("_in", "_before").alias("_p")).drop("_b", "_in")


def arrival_watermark(df: DataFrame, time_col: str, order_col: str, delay: str, out_col: str = "watermark") -> DataFrame:
    """Add ``out_col``: the watermark a row arrived under, when each distinct ``order_col``
    value is one micro-batch - the largest event time of earlier arrivals minus ``delay``."""
    out = prior_max(df, order_col, time_col, "_prior")
    return out.withColumn(out_col, F.col("_prior") - F.expr(f"INTERVAL {seconds(delay)} SECONDS")).drop("_prior")


def window_ends(time_col: Column, duration: str, slide: str | None = None) -> list[Column]:
    """End times of every epoch-aligned window holding ``time_col``, earliest first."""
    step = seconds(slide or duration)
    n = seconds(duration) // step
    secs = F.unix_seconds(time_col)
    first_end = (F.floor(secs / F.lit(step)) + F.lit(1)) * F.lit(step)
    return [F.timestamp_seconds(first_end + F.lit(k * step)) for k in range(n)]
