"""Running totals over groups of any size, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_total(df: DataFrame, keys: list[str], part: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows of the same keys that come before this one.

    Rows are ordered by ``part``, then by ``order`` within a part. Only a part is ever sorted in one
    task. What comes before a part is added from a small table of the parts' sums, so a key may hold
    any share of all rows. No key and no part may be null.
    """
    rows = df.withColumn("__value", value)
    sums = rows.groupBy(*keys, part).agg(F.sum("__value").alias("__sum"))
    over = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, part, F.coalesce(F.sum("__sum").over(over), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("__inside", F.coalesce(F.sum("__value").over(inside), F.lit(0)))
    return summed.join(before, [*keys, part]).withColumn(name, F.col("__before") + F.col("__inside")).drop("__value", "__before", "__inside")
