"""Approximate aggregates with bounded error: distinct buyers, spend
quantiles and heavy-hitter products.

All three merge partial results, so they run as ordinary partial and final
aggregations and never hold a whole group in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers give about 0.8% standard error, and counts
# up to about 1,500 are kept exactly in the sketch's list and set modes.
HLL_LG_K = 14

# Rank accuracy of percentile_approx: the error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: str, column: str) -> DataFrame:
    """Estimated distinct ``column`` values per ``group`` (repeats never change it)."""
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("bigint")
        .alias("approx_users"))


def approx_quantiles(df: DataFrame, group: str, column: str,
                     probabilities: dict[str, float]) -> DataFrame:
    """Count and approximate quantiles of the finite values of ``column`` per group."""
    finite = df.where(F.col(column).isNotNull() & ~F.isnan(column)
                      & (F.abs(column) != F.lit(float("inf"))))
    names = list(probabilities)
    q = F.percentile_approx(column, [probabilities[n] for n in names], QUANTILE_ACCURACY)
    agg = finite.groupBy(group).agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
    return agg.select(group, "users", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, report_share: float = 0.005,
                  error_share: float = 0.001) -> DataFrame:
    """Items with at least ``report_share`` of the rows, found in one aggregation.

    Estimates are off by at most ``error_share`` of the rows, so an item is reported
    when its estimate reaches ``report_share - error_share`` of the rows: every item at
    ``report_share`` is found, and none that is two errors below it. Each task sends one
    sketch, whose size depends on ``error_share`` alone.
    """
    # A sketch of m counters is off by at most 3.5 / m of the rows.
    counters = math.ceil(4 / error_share)
    items = math.ceil(1 / (report_share - 2 * error_share))
    found = df.agg(F.expr(f"approx_top_k(cast({column} AS string), {items}, {counters})").alias("_top"),
                   F.count(F.lit(1)).alias("_rows"))
    return (found.select("_rows", F.inline("_top").alias("_item", "_count"))
            .where(F.col("_item").isNotNull()
                   & (F.col("_count") >= F.col("_rows") * F.lit(report_share - error_share)))
            .select(F.col("_item").alias(column), F.col("_count").alias("approx_purchases")))
