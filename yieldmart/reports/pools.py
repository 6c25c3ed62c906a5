"""Pool yield reports, weighted by reward token risk."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    nullif,
    posexplode,
    row_number,
    sort_array,
    try_divide,
    when,
)

from yieldmart.functions import trust
from yieldmart.functions.yields import total_value_locked, weighted_yields
from yieldmart.operators.keyed import max_subquery, last_per_key
from yieldmart.operators.skew import salted_join
from yieldmart.plans.core import CHAIN, SYMBOL, with_dimension_names
from yieldmart.plans.marts import join_snapshot_ratings, with_weighted_yields
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import Warehouse, read_table, read_tables
from yieldmart.tables import POOL_TOKEN_BRIDGE, POOLS, SCALED_RATINGS, TOKENS

# An address's effective rating is its last row when ordered by these columns.
_LATEST_RATING_ORDER = ("rated_on", "snapshot_date", "rating_id")


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots from the latest run."""
    return snapshots.filter(col("date_") == max_subquery(snapshots, "date_"))


def _run_days(snapshots: DataFrame) -> DataFrame:
    """Return a single row with a sorted array of the distinct run days."""
    return snapshots.select(sort_array(collect_set("date_")).alias("run_days"))


def _address_ratings(tokens: DataFrame, ratings: DataFrame) -> DataFrame:
    return join_snapshot_ratings(tokens, ratings).select(
        col("contract_addr").alias("rew_token_addr"),
        col("date_").alias("snapshot_date"),
        "rated_on",
        "rating_id",
        trust.trust_points().alias("points"),
    )


def _token_mean_aggs() -> list[Column]:
    return [
        count("*").alias("rated_tokens"),
        trust.mean_trust_coefficient(F.sum("points"), count("*")).alias("mean"),
    ]


def yields_by_latest_ratings(
    snapshots: DataFrame, bridge: DataFrame, tokens: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Weight the yield of each pool's latest snapshot by the latest rating of each reward token."""
    latest_ratings = last_per_key(
        _address_ratings(tokens, ratings), ["rew_token_addr"], *_LATEST_RATING_ORDER
    )
    mean_trust = (
        salted_join(bridge, latest_ratings, ["rew_token_addr"])
        .groupBy("pool_id")
        .agg(*_token_mean_aggs())
    )
    return (
        last_per_key(snapshots, ["pool_id"], "date_")
        .join(mean_trust, "pool_id", "left")
        .withColumns(weighted_yields(col("mean")))
        .select(
            *POOLS.key,
            "tvlusd",
            "apy",
            "rated_tokens",
            "apyreward_coef",
            "apy_weighted",
        )
        .fillna({"rated_tokens": 0})
    )


def yields_by_as_of_ratings(
    snapshots: DataFrame, bridge: DataFrame, tokens: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Weight every snapshot's yield by its reward tokens' ratings as of the snapshot date.

    Each rating is exploded over the run days on which it is valid, which turns the as-of join into
    an equi-join. The join has one row per snapshot and reward token, and none for days without a
    snapshot.
    """
    rating_key = ["rew_token_addr", "rated_on"]
    daily_ratings = last_per_key(
        _address_ratings(tokens, ratings), rating_key, *_LATEST_RATING_ORDER
    )
    next_rated_on = lead("rated_on").over(
        Window.partitionBy("rew_token_addr").orderBy("rated_on")
    )
    start = col("rated_on")
    end = col("replaced_on")
    valid_days = F.filter(
        "run_days", lambda day: (day >= start) & (end.isNull() | (day < end))
    )
    effective_ratings = daily_ratings.withColumns(
        {"replaced_on": next_rated_on, "run_days": _run_days(snapshots).scalar()}
    ).select(*rating_key, "points", explode(valid_days).alias("date_"))
    reward_tokens = snapshots.join(bridge, "pool_id").select(
        *POOLS.key, "rew_token_addr"
    )
    mean_trust = (
        salted_join(
            materialize(reward_tokens, "paid-tokens"),
            effective_ratings,
            ["rew_token_addr", "date_"],
        )
        .groupBy(*POOLS.key)
        .agg(*_token_mean_aggs(), F.min("rated_on").alias("oldest_rating"))
    )
    return (
        snapshots.join(mean_trust, list(POOLS.key), "left")
        .withColumns(weighted_yields(col("mean")))
        .select(
            *POOLS.key,
            "rated_tokens",
            "oldest_rating",
            "apyreward_coef",
            "apy_weighted",
        )
        .fillna({"rated_tokens": 0})
    )


def rank_top_pools(weighted_pools: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top pools per chain and symbol by ``apy_weighted``, with their rank by ``apy``.

    Pools may be skewed towards one chain, so no group is fully sorted. Spark keeps only the top N
    per partition before the shuffle, and the ``apy`` rank is computed by counting the pools that
    rank at or above each one.
    """
    group_cols = ["chain", "symbol"]
    pool_cols = ["pool_id", "tvlusd", "apy", "apy_weighted"]
    pools = materialize(
        weighted_pools.select(*group_cols, *pool_cols), "weighted-pools"
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("apy_weighted"), "pool_id"
    )
    ranked = pools.withColumn("place", row_number().over(rank_window))
    top_pools = ranked.filter(col("place") <= top_n)
    peers = pools.selectExpr(*group_cols, "pool_id as rival", "apy as rival_apy")
    ranks_at_or_above = expr(
        "rival_apy > apy or (rival_apy = apy and rival <= pool_id)"
    )
    return (
        peers.join(top_pools, group_cols)
        .groupBy(*group_cols, "place", *pool_cols)
        .agg(count_if(ranks_at_or_above).cast("int").alias("advertised_place"))
    )


def build_yield_cube(weighted_pools: DataFrame) -> DataFrame:
    """Compute daily totals for every combination of chain, project and symbol.

    Snapshots are pre-aggregated once at the finest grain, and only those sums are rolled up.
    """
    dimensions = ["chain", "project_name", "symbol"]
    apy_cols = ["apy", "apy_weighted"]
    base_totals = weighted_pools.groupBy("date_", *dimensions).agg(
        count("*").alias("pools"),
        total_value_locked().alias("tvlusd"),
        *(F.sum(col(name) * col("tvlusd")).alias(name) for name in apy_cols),
    )
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    total_tvl = F.sum("tvlusd")
    return base_totals.groupingSets(
        [["date_", *subset] for subset in subsets], "date_", *dimensions
    ).agg(
        F.sum("pools").alias("pools"),
        total_tvl.alias("tvlusd"),
        *(
            try_divide(F.sum(name).cast("double"), total_tvl.cast("double")).alias(
                f"mean_{name}"
            )
            for name in apy_cols
        ),
    )


def compute_pool_churn(snapshots: DataFrame) -> DataFrame:
    """Count pools and sum TVL per run day and status: 'new', 'stayed', 'returned' or 'left'."""
    runs = (
        _run_days(snapshots)
        .select("run_days", posexplode("run_days").alias("run", "date_"))
        .selectExpr("run", "date_", "get(run_days, run + 1) as next_run_day")
    )
    pool_window = Window.partitionBy("pool_id").orderBy("date_")
    last_seen_run = lag("run").over(pool_window)
    status = (
        when(last_seen_run.isNull(), "new")
        .when(last_seen_run == col("run") - 1, "stayed")
        .otherwise("returned")
    )
    churn_date = nullif(col("next_run_day"), lead("date_").over(pool_window))
    return (
        snapshots.select("pool_id", "date_", "tvlusd")
        .join(runs, "date_")
        .withColumns({"arrival": status, "left_on": churn_date})
        .selectExpr(
            "stack(2, date_, arrival, left_on, 'left') as (date_, movement)", "tvlusd"
        )
        .filter(col("date_").isNotNull())
        .groupBy("date_", "movement")
        .agg(count("*").alias("pools"), total_value_locked().alias("tvlusd"))
    )


def current_pool_yields(spark: SparkSession, location: str) -> DataFrame:
    """Return the current yield of each pool, giving each reward token equal weight."""
    tables = read_tables(
        spark, location, POOLS, POOL_TOKEN_BRIDGE, TOKENS, SCALED_RATINGS
    )
    return yields_by_latest_ratings(*tables)


def weighted_apy_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return point-in-time risk-weighted yields for backtesting without look-ahead bias."""
    tables = read_tables(
        spark, location, POOLS, POOL_TOKEN_BRIDGE, TOKENS, SCALED_RATINGS
    )
    return yields_by_as_of_ratings(*tables)


def top_pools_by_weighted_apy(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest run's top ten pools per chain and stablecoin, with advertised APY rank."""
    warehouse = Warehouse(spark, location)
    current = with_dimension_names(
        warehouse, get_latest_snapshots(warehouse.read(POOLS)), [CHAIN, SYMBOL]
    )
    return rank_top_pools(with_weighted_yields(warehouse, current, "left"))


def yield_cube(spark: SparkSession, location: str) -> DataFrame:
    """Report daily TVL and mean advertised and risk-weighted APY at every aggregation level."""
    warehouse = Warehouse(spark, location)
    snapshots = with_dimension_names(warehouse, warehouse.read(POOLS))
    return build_yield_cube(with_weighted_yields(warehouse, snapshots, "left"))


def pool_churn(spark: SparkSession, location: str) -> DataFrame:
    """Report the count and TVL of pools that enter, stay in, return to or leave the tracked set."""
    return compute_pool_churn(read_table(spark, location, POOLS))
