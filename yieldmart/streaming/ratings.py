"""Streaming jobs that apply the token ratings and keep their models up to date."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, inline, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from yieldmart.functions.reward_lists import parse_reward_list
from yieldmart.functions.trust import RATING_LEVELS
from yieldmart.functions.yields import impute_apy_split, weighted_yields
from yieldmart.models import features
from yieldmart.operators.histogram import Bins, Solution, solve_on_bins
from yieldmart.operators.kmeans import solve_kmeans
from yieldmart.plans.marts import address_trust, mean_coefficients
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import Warehouse, read_table, read_tables
from yieldmart.streaming.replay import replay
from yieldmart.streaming.sinks import append_batch, start
from yieldmart.tables import (
    SCALED_RATINGS,
    STAGED_POOLS,
    STAGED_TOKENS,
    TOKENS,
    Table,
    to_ddl,
)

SCORED_POOLS = Table(
    "live_weighted_yields",
    "live",
    {
        "id": "bigint",
        "pool_id": "string",
        "ts": "timestamp_ntz",
        "apyreward_coef": "double",
        "apy_weighted": "double",
    },
)

_MODEL_COLUMNS = {
    "centres": "array<double>",
    "rows_seen": "bigint",
    "summary": "array<struct<value: double, weight: bigint>>",
}
TOKEN_MODELS = Table(
    "live_token_models",
    "live",
    {"feature": "string", **_MODEL_COLUMNS, "batch_id": "bigint"},
    ("feature",),
)


def score_pools(
    staged_pools: DataFrame,
    warehouse: Warehouse,
    trust_by_address: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Weight the yield of each staged pool row by the ``address_trust`` of its reward tokens."""
    group_cols = ["id", "pool_id", "ts", "apybase", "apyreward"]
    reward_address = explode_outer(parse_reward_list(col("rewardtokens")))
    pool_rewards_df = staged_pools.withColumns(impute_apy_split()).withColumn(
        "rew_token_addr", reward_address
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        coefficients_df = mean_coefficients(batch_df, trust_by_address, *group_cols)
        scored_df = coefficients_df.withColumns(weighted_yields(col("weight_coef")))
        append_batch(warehouse, SCORED_POOLS, scored_df, batch_id)

    return start(
        pool_rewards_df.select(*group_cols, "rew_token_addr"),
        warehouse,
        SCORED_POOLS,
        write_batch,
        every,
    )


def track_token_models(
    staged_tokens: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the cluster centres of the six features after every micro-batch.

    Each model also stores a bounded-size weighted histogram of all values seen so far. Every batch
    is merged into the histogram and the centres are refitted from scratch, so they don't get stuck
    in a local optimum set by the first batch.
    """
    exploded_features = features.explode_features(value=features.VALUE_EXPRS)
    values_df = staged_tokens.select(
        exploded_features, lit(1).cast("bigint").alias("weight")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        models_df = warehouse.read(TOKEN_MODELS)
        if models_df.filter(col("batch_id") >= batch_id).isEmpty():
            training_df = batch_df.unionByName(
                models_df.select("feature", inline("summary"))
            )
            updated_df = solve_on_bins(
                training_df,
                ["feature"],
                _fit_centres_and_summary,
                to_ddl(_MODEL_COLUMNS),
            )
            warehouse.replace(
                TOKEN_MODELS, updated_df.withColumn("batch_id", lit(batch_id))
            )

    return start(values_df, warehouse, TOKEN_MODELS, write_batch, every)


def _fit_centres_and_summary(_: dict[str, Any], bins: Bins) -> Solution:
    clusters, too_wide = solve_kmeans(bins, [RATING_LEVELS], misplaced_share=1.0)
    model = {
        "centres": [cluster["centre"] for cluster in clusters],
        "rows_seen": int(bins.weight.sum()),
        "summary": list(zip(bins.mean.tolist(), bins.weight.tolist())),
    }
    return Solution([model], too_wide)


def stream_weighted_apy(spark: SparkSession, location: str) -> DataFrame:
    """Replay all staged pool rows and return the risk-weighted yield of each."""
    pools_df, tokens_df, ratings_df = read_tables(
        spark, location, STAGED_POOLS, TOKENS, SCALED_RATINGS
    )
    trust_by_address = materialize(
        address_trust(tokens_df, ratings_df), "address-trust"
    )
    job = partial(score_pools, trust_by_address=trust_by_address)
    return replay(pools_df, "id", job).read(SCORED_POOLS)


def stream_token_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Replay all staged token rows and return the cluster centres of the six rating models."""
    tokens_df = read_table(spark, location, STAGED_TOKENS)
    models_df = replay(tokens_df, "id", track_token_models).read(TOKEN_MODELS)
    return models_df.select(
        "*", posexplode("centres").alias("index", "centre")
    ).selectExpr("feature", "index + 1 as cluster_no", "centre", "rows_seen")
