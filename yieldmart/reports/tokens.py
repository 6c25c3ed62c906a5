"""Reward token reports: exposure, pool connectivity and ratings."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lag,
    min_by,
    size,
    sort_array,
    struct,
    translate,
    try_divide,
)

from yieldmart.functions import trust
from yieldmart.functions.reward_lists import NULL_PLACEHOLDER
from yieldmart.functions.yields import total_value_locked
from yieldmart.models import features
from yieldmart.models.rating import rank_groups
from yieldmart.operators.components import connected_components
from yieldmart.operators.keyed import last_per_key
from yieldmart.operators.skew import many_to_many_join, salted_join
from yieldmart.plans.marts import address_trust, join_snapshot_ratings
from yieldmart.reports.pools import get_latest_snapshots
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import read_table, read_tables
from yieldmart.tables import (
    POOL_TOKEN_BRIDGE,
    POOLS,
    RATING_COLUMNS,
    SCALED_RATINGS,
    STAGED_TOKENS,
    TOKEN_RATINGS,
    TOKENS,
)


def join_pool_token_ratings(
    bridge: DataFrame, tokens: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Left join each pool-token pair to all ratings for its token address."""
    rated = join_snapshot_ratings(tokens, ratings).select(
        col("contract_addr").alias("rew_token_addr"),
        "rating_id",
        col("date_").alias("snapshot_date"),
        "rated_on",
        trust.rew_token_coef(),
    )
    pairs = bridge.drop("id")
    join_keys = ["rew_token_addr"]
    unrated = salted_join(pairs, address_trust(tokens, ratings), join_keys, "left_anti")
    matched = many_to_many_join(pairs, rated, join_keys).select(
        "pool_id", *rated.columns
    )
    return matched.unionByName(unrated, allowMissingColumns=True)


def compute_token_exposures(
    snapshots: DataFrame, bridge: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Aggregate the TVL and yearly rewards of ``snapshots`` by reward token address."""
    token_counts = bridge.groupBy("pool_id").count()
    yearly_reward = (col("tvlusd") * col("apyreward")).cast("double") / 100
    pools = snapshots.join(token_counts, "pool_id").select(
        "pool_id", "chain_id", "tvlusd", (yearly_reward / col("count")).alias("share")
    )
    latest = last_per_key(tokens, ["contract_addr"], "date_")
    market_caps = latest.filter("mcap >= 0").selectExpr(
        "contract_addr as rew_token_addr", "mcap"
    )
    return (
        bridge.join(pools, "pool_id")
        .groupBy("rew_token_addr")
        .agg(
            count("*").alias("pools"),
            count_distinct("chain_id").alias("chains"),
            total_value_locked().alias("tvlusd"),
            F.sum("share").alias("yearly_reward_usd"),
        )
        .join(market_caps, "rew_token_addr", "left")
        .withColumn("reward_to_mcap", try_divide("yearly_reward_usd", "mcap"))
    )


def find_address_conflicts(staged_tokens: DataFrame) -> DataFrame:
    """Find addresses with multiple chains or case variants, matching on ASCII lowercase."""
    address_key = translate(
        "contract_addr", string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        staged_tokens.groupBy(address_key.alias("address_key"))
        .agg(
            sort_array(collect_set("chain")).alias("chains"),
            sort_array(collect_set("contract_addr")).alias("spellings"),
            count("*").alias("staged_rows"),
            min_by("chain", "id").alias("first_chain"),
        )
        .filter((size("chains") > 1) | (size("spellings") > 1))
    )


def find_connected_pools(bridge: DataFrame) -> DataFrame:
    """Return each pool's connected component and its size, linking pools by shared reward tokens.

    Each token adds edges only from its pools to its lowest pool id. This gives the same components
    as adding an edge for every pair of pools.
    """
    pairs = bridge.select(*POOL_TOKEN_BRIDGE.key).filter(
        ~col("rew_token_addr").isin(NULL_PLACEHOLDER, "")
    )
    first_pools = pairs.groupBy("rew_token_addr").agg(
        F.min("pool_id").alias("first_pool")
    )
    edges = salted_join(pairs, first_pools, ["rew_token_addr"]).select(
        "pool_id", "first_pool"
    )
    components = connected_components(edges).toDF("pool_id", "group_id")

    token_counts = first_pools.groupBy(col("first_pool").alias("pool_id")).count()
    members = materialize(
        bridge.select("pool_id")
        .distinct()
        .join(components, "pool_id", "left")
        .join(token_counts, "pool_id", "left")
        .withColumn("group_id", coalesce("group_id", "pool_id"))
        .fillna({"count": 0}),
        "group-members",
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_pools"), F.sum("count").alias("group_tokens")
    )
    return salted_join(members, group_sizes, ["group_id"]).select(
        "pool_id", *group_sizes.columns
    )


def profile_rating_clusters(tokens: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize each run's clusters, with the rating that the ranking rule assigns to them."""
    unpivoted = features.explode_features(
        label=features.LABEL_COLUMNS, measure=features.MEASURE_EXPRS
    )
    return (
        join_snapshot_ratings(tokens, ratings)
        .select("rated_on", unpivoted)
        .groupBy("rated_on", "feature", "label")
        .agg(
            count("*").alias("members"),
            F.min("measure").alias("low"),
            F.max("measure").alias("high"),
            F.abs(avg("measure")).alias("statistic"),
        )
        .withColumn("rating", rank_groups(col("statistic"), "label", ["rated_on"]))
    )


def count_rating_transitions(ratings: DataFrame) -> DataFrame:
    """Count token snapshots' rating transitions between consecutive rating days, per feature."""
    snapshot_window = Window.partitionBy("rew_token_id").orderBy("date_")
    prev_cols = {feature: f"before.{name}" for feature, name in RATING_COLUMNS.items()}
    from_rating_window = Window.partitionBy("feature", "from_rating")
    return (
        last_per_key(ratings, ["rew_token_id", "date_"], "id")
        .withColumn(
            "before", lag(struct(*RATING_COLUMNS.values())).over(snapshot_window)
        )
        .filter(col("before").isNotNull())
        .select(
            features.explode_features(
                from_rating=prev_cols, to_rating=features.LABEL_COLUMNS
            )
        )
        .groupBy("feature", "from_rating", "to_rating")
        .agg(count("*").alias("pairs"))
        .withColumn("share", col("pairs") / F.sum("pairs").over(from_rating_window))
    )


def token_coefficient(spark: SparkSession, location: str) -> DataFrame:
    """Compute the stability score, size score and trust coefficient for each rating row."""
    return read_table(spark, location, SCALED_RATINGS).select(
        col("id").alias("rating_id"),
        "rew_token_id",
        trust.stability_score().alias("stability_score"),
        trust.size_score().alias("mcap_score"),
        trust.rew_token_coef(),
    )


def pool_token_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Return the rating rows used to compute each pool's coefficient."""
    return join_pool_token_ratings(
        *read_tables(spark, location, POOL_TOKEN_BRIDGE, TOKENS, SCALED_RATINGS)
    )


def reward_token_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Report the latest run's pool exposure to each reward token, relative to its market cap."""
    snapshots, bridge, tokens = read_tables(
        spark, location, POOLS, POOL_TOKEN_BRIDGE, TOKENS
    )
    return compute_token_exposures(get_latest_snapshots(snapshots), bridge, tokens)


def token_address_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find staged addresses that the core layer would merge across chains or split by case."""
    return find_address_conflicts(read_table(spark, location, STAGED_TOKENS))


def shared_token_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find groups of pools exposed to contagion risk through shared reward tokens."""
    return find_connected_pools(read_table(spark, location, POOL_TOKEN_BRIDGE))


def rank_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Profile clusters from previous runs, showing where price gains and losses cancel out."""
    return profile_rating_clusters(*read_tables(spark, location, TOKENS, TOKEN_RATINGS))


def rating_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Report rating drift for the same snapshot between consecutive rating runs."""
    return count_rating_transitions(read_table(spark, location, TOKEN_RATINGS))
