"""Approximate summaries that stay cheap on hot keys and long tails.

All are Spark built-in aggregates with mergeable buffers (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles), so they combine map-side and
a hot key costs one small buffer per input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_quantiles(col: str | Column, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Values whose rank is within n/accuracy of q*n, one per quantile."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def approx_distinct(col: str | Column, rsd: float) -> Column:
    return F.approx_count_distinct(col, rsd)


def approx_distinct_small(col: str | Column, log_buckets: int = 12) -> Column:
    """Distinct count whose buffer stays small for keys with few values; 12 gives a relative error near 1.6%."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(log_buckets)))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their exact counts.

    Counts per key are a map-side-combined aggregate; the total is a single
    scalar computed first, so no join or cross product is needed.
    """
    total = df.count()
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_count"))
    return per.where(F.col("approx_count") >= F.lit(share * total))
