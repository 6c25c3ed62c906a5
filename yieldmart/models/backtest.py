"""Backtest of ratings as a risk predictor, using each token's price move after it was rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    last,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
)

from yieldmart.functions import trust
from yieldmart.operators.keyed import first_per_key, last_per_key
from yieldmart.operators.ranking import median_from_ranks, rank_distinct_values
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import read_tables
from yieldmart.tables import RATING_COLUMNS, RATINGS, TOKEN_RATINGS, TOKENS

_LEVEL_KEY = ["feature", "rating"]


def build_backtest_cases(tokens: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the latest snapshot's ratings and their ``outcome`` per address and rating date.

    The outcome is the daily price change in the address's next snapshot, or null if there is none
    yet. Both join inputs are first deduplicated to one row per address and day, so each window
    partition is bounded by the number of days.
    """
    key = ["contract_addr", "date_"]
    snapshots = tokens.selectExpr(
        "id as rew_token_id", "contract_addr", "date_ as snapshot_date"
    )
    rated = last_per_key(ratings, ["rew_token_id", "date_"], "id").join(
        snapshots, "rew_token_id"
    )
    cases = last_per_key(rated, key, "snapshot_date", "id").select(*key, *RATINGS)
    price_changes = tokens.selectExpr(*key, "id", "double(price_change_24h) as change")
    daily = cases.withColumn("is_case", lit(True)).join(
        first_per_key(price_changes, key, "id"), key, "full"
    )
    window = Window.partitionBy("contract_addr").orderBy(desc("date_"))
    outcome = last("change", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily.withColumn("outcome", outcome)
        .filter("is_case")
        .select(*key, *RATINGS, "outcome")
    )


def summarize_moves_by_rating(cases: DataFrame) -> DataFrame:
    """Summarize subsequent price moves per feature and rating, with Spearman's correlation.

    Medians and ranks use a distributed sort, so no rating level is collected into a single task.
    Average ranks are centred as ``below - above``, which is twice the offset from the middle rank.
    """
    cases = materialize(cases.withColumn("move", F.abs("outcome")), "rating-cases")
    labels = {
        **{f: col(name) for f, name in RATING_COLUMNS.items()},
        "blend": trust.blended_rating(),
    }
    rating_map = map_from_arrays(lit(list(labels)), array(*labels.values()))
    unpivoted = cases.select(explode(rating_map).alias(*_LEVEL_KEY), "outcome", "move")
    ranks = rank_distinct_values(cases, [], "move").selectExpr(
        "move", "double(below - above) as rank"
    )
    rank_stats = (
        rank_distinct_values(unpivoted, _LEVEL_KEY, "move")
        .join(ranks, "move")
        .groupBy(*_LEVEL_KEY)
        .agg(
            median_from_ranks("move").alias("median_move"),
            expr("sum(ties * rank) as ranks"),
            expr("sum(ties * rank * rank) as squares"),
        )
    )
    level_stats = unpivoted.groupBy(*_LEVEL_KEY).agg(
        count("*").alias("cases"),
        count("move").alias("followed"),
        avg("move").alias("mean_move"),
        F.min("outcome").alias("worst_change"),
    )
    window = Window.partitionBy("feature")
    running_count, total_count = (
        F.sum("followed").over(w) for w in (window.orderBy("rating"), window)
    )
    level_rank = col("level_rank")
    level_count = col("followed")
    sum_sq_product = F.sum(level_count * level_rank * level_rank).over(window) * F.sum(
        "squares"
    ).over(window)
    correlation = try_divide(
        F.sum(level_rank * col("ranks")).over(window), sqrt(sum_sq_product)
    )
    return (
        level_stats.join(rank_stats, _LEVEL_KEY, "left")
        .withColumn(
            "level_rank", (2 * running_count - level_count - total_count).cast("double")
        )
        .select(
            *_LEVEL_KEY,
            "cases",
            "followed",
            "mean_move",
            "median_move",
            "worst_change",
            correlation.alias("rank_correlation"),
        )
    )


def backtest_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Report token price moves after each rating run, per feature and rating level."""
    return summarize_moves_by_rating(
        build_backtest_cases(*read_tables(spark, location, TOKENS, TOKEN_RATINGS))
    )
