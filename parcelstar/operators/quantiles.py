"""Exact, linearly interpolated quantiles that scale with the data.

Spark's ``percentile`` aggregate keeps, per group, a map from every distinct
value to its count, and merges the maps of all tasks in the one task that
finishes the group.  For money amounts that map grows with the number of
distinct cent values, and every task ships its own copy.

``exact_quantiles`` reaches the same answer in three distributed steps:

1. count each distinct value per group (a ``groupBy`` with map-side combine);
2. put values into monotone log-scale buckets (16 per doubling) and order
   them within each bucket (a window partitioned by group and bucket);
3. add up the buckets, at most a few thousand rows per group, whose prefix
   sums turn a value's place in its bucket into its place in the group.

The quantile q of n values lies at position ``p = q * (n - 1)`` of the
sorted values; with ``lo = floor(p)`` and ``hi = ceil(p)`` it is
``(hi - p) * x[lo] + (p - lo) * x[hi]`` (``x[lo]`` when they coincide),
the definition Spark's ``percentile`` and pandas use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 16


def value_bucket(v: Column) -> Column:
    """A bucket number that never decreases as ``v`` grows: log-scale
    buckets for positive and negative values, mirrored around zero."""
    pos = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(float(BUCKETS_PER_DOUBLING))).cast("long")
    return F.when(v < 0, -pos - F.lit(1)).otherwise(pos)


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], by: Sequence[str] = (),
                    count: str | None = None) -> DataFrame:
    """One row per group of ``by`` (one row in all when ``by`` is empty)
    with columns ``q0``, ``q1``, ... holding the exact interpolated quantiles
    ``qs`` of ``col``; NULLs are skipped and a group without values is absent.
    ``count`` names a column that tells how often a row's value occurs."""
    by = list(by)
    qs = [float(q) for q in qs]
    times = F.col(count) if count else F.lit(1)
    values = (df.select(*by, F.col(col).cast("double").alias("_v"), times.alias("_n")).filter(F.col("_v").isNotNull())
              .groupBy(*by, "_v").agg(F.sum("_n").alias("_c"))
              .withColumn("_b", value_bucket(F.col("_v"))))
    in_bucket = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("_upto", F.sum("_c").over(in_bucket))
    whole = Window.partitionBy(*by)
    buckets = (values.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc")).withColumns({
        "_before": F.sum("_bc").over(whole.orderBy("_b")) - F.col("_bc"), "_n": F.sum("_bc").over(whole)}))
    same = [F.col(f"b.{k}").eqNullSafe(F.col(f"v.{k}")) for k in (*by, "_b")]  # NULL is a group like any other
    ranked = values.alias("v").join(buckets.alias("b"), same).select(
        *[F.col(f"v.{k}").alias(k) for k in by], "_v", "_n", (F.col("_before") + F.col("_upto")).alias("_end"),
        (F.col("_before") + F.col("_upto") - F.col("_c")).alias("_start"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col("_v")))

    found = []
    for i, q in enumerate(qs):
        position = F.lit(q) * (F.col("_n") - 1)
        found += [at(F.floor(position)).alias(f"_low{i}"), at(F.ceil(position)).alias(f"_high{i}")]
    groups = ranked.groupBy(*by).agg(F.max("_n").alias("_n"), *found)

    def interpolated(i: int, q: float) -> Column:
        position, low, high = F.lit(q) * (F.col("_n") - 1), F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise(
            (F.ceil(position) - position) * low + (position - F.floor(position)) * high)

    return groups.filter(F.col("_n").isNotNull()).select(*by, *[interpolated(i, q).alias(f"q{i}") for i, q in enumerate(qs)])
