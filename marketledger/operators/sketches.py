"""Approximate aggregates for dashboards over the logs.

All are mergeable sketches that Spark combines map-side: HyperLogLog for
distinct counts and the Greenwald-Khanna summary behind ``percentile_approx``
for quantiles. Heavy hitters use an exact map-side-combined count (one row per
product leaves each task) followed by a top-k merge, which is within any error
bound and costs one small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the sketch's buckets: the error's standard deviation is below 1%. A
# group of few values takes a few bytes, not the full sketch.
SKETCH_BITS = 14
# Accuracy of the quantile summary: rank error about 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per non-NULL ``group``."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)).cast("bigint").alias(out))
    )


def approx_quantiles(df: DataFrame, value: str, quantiles: Sequence[float]) -> DataFrame:
    """One row per quantile q: a value of ``value`` at about rank q."""
    qs = [float(q) for q in quantiles]
    summary = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias(value))
    return summary.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.quantile").alias("quantile"), F.col(f"_p.{value}").alias(value)
    )


def heavy_hitters(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent ``key`` values with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.col("row_count").desc(), F.col(key).asc_nulls_last()).limit(k)
