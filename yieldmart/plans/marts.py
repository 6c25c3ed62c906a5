"""Build the pool yield and reward token marts, and the token coefficients that weight yields."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from yieldmart.functions import trust
from yieldmart.functions.yields import weighted_yields
from yieldmart.operators.keyed import max_subquery
from yieldmart.operators.series import point_lags_on
from yieldmart.operators.skew import salted_join
from yieldmart.plans.core import get_snapshot_history, with_dimension_names
from yieldmart.session import run_together
from yieldmart.sources.warehouse import Warehouse
from yieldmart.tables import (
    POOL_TOKEN_BRIDGE,
    CORE_TABLES,
    HISTORY,
    LAG_COLUMNS,
    POOL_YIELD_MART,
    POOLS,
    REWARD_TOKEN_MART,
    SCALED_RATINGS,
    TOKEN_RATINGS,
    TOKENS,
)


def join_snapshot_ratings(tokens: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each rating row to its token snapshot.

    The rating's id and date columns are renamed to ``rating_id`` and ``rated_on``.
    """
    rating_rows = ratings.withColumnsRenamed({"id": "rating_id", "date_": "rated_on"})
    snapshots = tokens.withColumn("rew_token_id", col("id"))
    return rating_rows.join(snapshots, "rew_token_id")


def address_trust(tokens: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the total trust ``points`` and the count of ``rating_rows`` per rated address.

    Pre-aggregating to one row per address avoids join fan-out for tokens shared by many pools.
    """
    per_snapshot = ratings.groupBy(col("rew_token_id").alias("id")).agg(
        F.sum(trust.trust_points()).alias("points"), count("*").alias("rating_rows")
    )
    return (
        per_snapshot.join(tokens, "id")
        .groupBy(col("contract_addr").alias("rew_token_addr"))
        .agg(F.sum("points").alias("points"), F.sum("rating_rows").alias("rating_rows"))
    )


def mean_coefficients(
    pairs: DataFrame, trust_by_address: DataFrame, *key: str
) -> DataFrame:
    """Return the mean coefficient per ``key`` over all rating rows of its addresses in ``pairs``.

    Unrated addresses are ignored. If no address is rated, ``weight_coef`` is 0.
    """
    pairs = pairs.select(*key, "rew_token_addr")
    rating_count = coalesce(F.sum("rating_rows"), lit(0))
    mean = trust.mean_trust_coefficient(F.sum("points"), rating_count)
    return (
        salted_join(pairs, trust_by_address, ["rew_token_addr"], "left")
        .groupBy(*key)
        .agg(
            coalesce(mean, lit(0.0)).alias("weight_coef"),
            count("rew_token_addr").alias("addresses"),
            count("rating_rows").alias("rated_addresses"),
            rating_count.alias("rating_rows"),
        )
    )


def pool_coefficients(warehouse: Warehouse) -> DataFrame:
    """Return the mean coefficient of every pool in the bridge table."""
    trust_by_address = address_trust(
        warehouse.read(TOKENS), warehouse.read(SCALED_RATINGS)
    )
    return mean_coefficients(
        warehouse.read(POOL_TOKEN_BRIDGE), trust_by_address, "pool_id"
    )


def with_weighted_yields(
    warehouse: Warehouse, snapshots: DataFrame, how: str
) -> DataFrame:
    """Add risk-weighted yields. An 'inner' join drops pools that never listed a reward token."""
    coefficients = pool_coefficients(warehouse).select("pool_id", "weight_coef")
    weighted_columns = weighted_yields(col("weight_coef"))
    return (
        snapshots.join(coefficients, "pool_id", how)
        .withColumns(weighted_columns)
        .drop("weight_coef")
    )


def build_pool_mart(warehouse: Warehouse, run_day: date | Column) -> DataFrame:
    """Build the main mart from the reward-paying snapshots with a history point on ``run_day``.

    Each row has the snapshot's measures, its risk-weighted yield and lags relative to the run day.
    """
    history = warehouse.read(HISTORY)
    pools = warehouse.read(POOLS)
    day = lit(run_day)
    active_ids = history.filter(col("date_") == day).selectExpr("pool_id as id")
    bridge = warehouse.read(POOL_TOKEN_BRIDGE)
    eligible_snapshots = pools.join(active_ids, "id", "left_semi").join(
        bridge, "pool_id", "left_semi"
    )
    lags = point_lags_on(
        get_snapshot_history(history, eligible_snapshots), "pool_id", day
    )
    snapshots = with_weighted_yields(warehouse, pools, "inner")
    snapshots_with_lags = snapshots.join(
        lags.selectExpr("pool_id as id", *LAG_COLUMNS), "id"
    )
    return with_dimension_names(warehouse, snapshots_with_lags).select(
        *POOL_YIELD_MART.columns
    )


def build_token_mart(warehouse: Warehouse) -> DataFrame:
    """Build the token mart by joining every token snapshot to each of its ratings."""
    return (
        join_snapshot_ratings(warehouse.read(TOKENS), warehouse.read(SCALED_RATINGS))
        .select("*", trust.rew_token_coef("float"))
        .select(*REWARD_TOKEN_MART.columns)
    )


def refresh_pool_yield_mart(warehouse: Warehouse, run_day: date | Column) -> None:
    """Atomically replace the main mart. Readers see the old version until the write completes."""
    warehouse.replace(POOL_YIELD_MART, build_pool_mart(warehouse, run_day))


def refresh_reward_token_mart(warehouse: Warehouse) -> None:
    """Atomically replace the token mart. Readers see the old version until the write completes."""
    warehouse.replace(REWARD_TOKEN_MART, build_token_mart(warehouse))


def refresh_marts(warehouse: Warehouse, run_day: date | Column) -> None:
    """Rebuild and replace both marts."""
    refresh_tasks = [
        partial(refresh_pool_yield_mart, warehouse, run_day),
        partial(refresh_reward_token_mart, warehouse),
    ]
    run_together(warehouse.spark, refresh_tasks)


def pool_yield_mart(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the main mart on a branch, as of the latest pool snapshot date, and return it."""
    warehouse = Warehouse(spark, location).branch(CORE_TABLES)
    refresh_pool_yield_mart(warehouse, max_subquery(warehouse.read(POOLS), "date_"))
    return warehouse.read(POOL_YIELD_MART)


def reward_token_mart(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the token mart on a branch and return it."""
    warehouse = Warehouse(spark, location).branch([TOKENS, TOKEN_RATINGS])
    refresh_reward_token_mart(warehouse)
    return warehouse.read(REWARD_TOKEN_MART)


def pool_coefficient(spark: SparkSession, location: str) -> DataFrame:
    """Return every pool's mean token coefficient, with its address and rating counts."""
    return pool_coefficients(Warehouse(spark, location))
