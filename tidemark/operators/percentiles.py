"""Exact percentiles of whole numbers, for groups of any size.

Sorting a group, or holding its distinct values in one aggregate, needs one
task per group.  Here values are counted first, and every percentile is then
found like a word in a dictionary: in which wide range of values its rank lies,
in which narrower range of that one, and at last at which value.  No task sees
more than the ranges of one step, at most ``2 ** STEP_BITS`` of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP_BITS = 22


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]) -> DataFrame:
    """The nearest-rank percentiles of ``value`` (a 64-bit integer) per group.

    Percentile p is the least value that at least p% of the group's values do
    not exceed.  Returns the keys and one column ``p<percent>`` for each of
    ``percents``.  Null values do not count; a group without others has no row,
    and neither has one with a null key.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    found = None
    for shift in range((63 // STEP_BITS) * STEP_BITS, -1, -STEP_BITS):
        ranges = counts.groupBy(*keys, F.shiftright("_value", shift).alias("_range")).agg(F.sum("_n").alias("_n"))
        if found is None:
            ranges = ranges.withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys)))
            ranks = F.array(*(F.struct(F.lit(p), F.ceil(F.col("_total") * p / 100)) for p in percents))
            asked = ranges.select("*", F.inline(ranks).alias("_percent", "_rank"))
        else:
            wider = found.withColumnRenamed("_range", "_wider")
            asked = ranges.withColumn("_wider", F.shiftright("_range", STEP_BITS)).join(wider, [*keys, "_wider"])
        upto = F.sum("_n").over(Window.partitionBy(*keys, "_percent").orderBy("_range"))
        here = asked.withColumn("_before", upto - F.col("_n")).where("_before < _rank and _rank <= _before + _n")
        found = here.select(*keys, "_percent", (F.col("_rank") - F.col("_before")).alias("_rank"), "_range")
    return found.groupBy(*keys).agg(*(F.max(F.when(F.col("_percent") == p, F.col("_range"))).alias(f"p{p}") for p in percents))
