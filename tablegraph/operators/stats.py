"""Distributed statistics that stay exact without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16  # level-one buckets hold at most 2**16 distinct integer values


def group_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of an integer column per group: the middle value, or the mean of the
    two middle values for even counts.

    Level one counts values per (group, value >> 16) bucket and finds, with a running
    sum over the group's buckets, the bucket(s) holding the middle ranks. Level two
    counts distinct values only inside those buckets (at most 2**16 per bucket) and
    reads the middle values off a running sum. Both levels are partial aggregations,
    so a group holding a third of all rows is spread over every task.
    """
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("bigint").alias("_v"))
    v = v.withColumn("_b", F.shiftright("_v", BUCKET_BITS))
    buckets = v.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("_cum", F.sum("_c").over(w))
    totals = buckets.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    buckets = buckets.join(totals, keys).withColumn("_start", F.col("_cum") - F.col("_c"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    wanted = buckets.where(((F.col("_start") < lo) & (lo <= F.col("_cum")))
                           | ((F.col("_start") < hi) & (hi <= F.col("_cum")))) \
        .select(*keys, "_b", "_start", "_n")
    counts = v.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    inside = counts.join(wanted, [*keys, "_b"])
    w2 = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_cum", F.col("_start") + F.sum("_c").over(w2)) \
        .withColumn("_first", F.col("_cum") - F.col("_c") + 1)
    at_lo = F.when((F.col("_first") <= lo) & (lo <= F.col("_cum")), F.col("_v"))
    at_hi = F.when((F.col("_first") <= hi) & (hi <= F.col("_cum")), F.col("_v"))
    return inside.groupBy(*keys).agg(((F.max(at_lo) + F.max(at_hi)) / 2.0).alias(out))


def least_squares_line(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per group: n, slope, intercept and mean of y of the least-squares line y = a + b x, from
    partial sums (one aggregation, no group ever gathered)."""
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(F.col(x) * F.col(x)).alias("sxx"), F.sum(F.col(x) * F.col(y)).alias("sxy"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    return g.select(*keys, "n", slope.alias("slope"),
                    ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
                    (F.col("sy") / F.col("n")).alias("mean"))
