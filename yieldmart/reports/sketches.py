"""Approximate staging profiles using mergeable sketches: one scan and no raw-row shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    to_date,
    trunc,
    when,
    xxhash64,
)

from yieldmart.operators.series import truncate_to_day
from yieldmart.plans.core import explode_reward_tokens
from yieldmart.sources.warehouse import read_table
from yieldmart.tables import STAGED_HISTORY, STAGED_POOLS

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
_HLL_REGISTER_BITS = 15
# This many counters keep the count error below 0.04% of all occurrences.
_MAX_TRACKED_ADDRESSES = 10_000


def estimate_monthly_percentiles(
    staged_points: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of ``apy`` and ``tvlusd`` per month."""
    quantiles = [percentile / 100 for percentile in percentiles]
    sketches = [
        struct(
            lit(name).alias("measure"),
            percentile_approx(
                col(name).cast("double"), quantiles, _PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in ("apy", "tvlusd")
    ]
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        staged_points.groupBy(trunc(to_date("ts"), "month").alias("month_start"))
        .agg(count("*").alias("points"), array(*sketches).alias("sketches"))
        .select("*", inline("sketches"))
        .select("*", explode(estimates_by_percentile).alias("pct", "estimate"))
        .select("month_start", "measure", "pct", "points", "estimate")
    )


def estimate_active_pools(staged_points: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct pools per day and over a trailing window of ``window_days``.

    Each day is sketched once; only the sketches are replicated across overlapping windows.
    """
    daily_sketches = (
        truncate_to_day(staged_points)
        .groupBy(col("date_").alias("reported_on"))
        .agg(
            count("*").alias("points"),
            hll_sketch_agg(xxhash64("pool_id"), _HLL_REGISTER_BITS).alias("pools"),
        )
    )
    window_end_dates = sequence("reported_on", date_add("reported_on", window_days - 1))
    is_window_end = col("reported_on") == col("date_")
    return (
        daily_sketches.withColumn("date_", explode(window_end_dates))
        .groupBy("date_")
        .agg(
            F.max(when(is_window_end, col("points"))).alias("points"),
            F.max(when(is_window_end, hll_sketch_estimate("pools"))).alias("pools_day"),
            hll_sketch_estimate(hll_union_agg("pools")).alias(f"pools_{window_days}d"),
        )
        .filter(col("points").isNotNull())
    )


def find_frequent_addresses(
    staged_pools: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find reward addresses with at least ``min_share`` of occurrences, allowing near misses."""
    # Lower the threshold by 10% to allow for sketch error and avoid false negatives.
    threshold = 0.9 * min_share
    k = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_ADDRESSES, 40 * k)
    return (
        explode_reward_tokens(staged_pools)
        .selectExpr(
            f"approx_top_k(rew_token_addr, {k}, {max_tracked}) as top",
            "count(*) as total_mentions",
        )
        .select(inline("top").alias("address", "mentions"), "total_mentions")
        .filter(col("mentions") >= threshold * col("total_mentions"))
    )


def approx_apy_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate monthly APY and TVL percentiles over all staged points."""
    return estimate_monthly_percentiles(read_table(spark, location, STAGED_HISTORY))


def approx_active_pools(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of active pools per day and over the trailing 30 days."""
    return estimate_active_pools(read_table(spark, location, STAGED_HISTORY))


def approx_frequent_reward_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Find the reward tokens that account for a large share of staged reward listings."""
    return find_frequent_addresses(read_table(spark, location, STAGED_POOLS))
