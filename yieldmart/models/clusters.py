"""One-dimensional k-means analyses: choosing the number of levels and keeping them stable."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    try_divide,
    when,
)

from yieldmart.models import features
from yieldmart.operators.kmeans import assign_to_nearest, fit_kmeans, refit_kmeans
from yieldmart.sources.warehouse import read_table, read_tables
from yieldmart.tables import STAGED_HISTORY, TOKEN_RATINGS, TOKENS


def assign_tvl_tiers(points: DataFrame, num_tiers: int = 5) -> DataFrame:
    """Cluster rows into tiers by the logarithm of their total value locked (TVL)."""
    log_tvl = features.log_size("tvlusd")
    values = points.selectExpr(
        "'tvlusd' as feature", f"{log_tvl} as value", "tvlusd as measure"
    )
    return fit_kmeans(values, ["feature"], [num_tiers]).selectExpr(
        "cluster_no as tier",
        "measure_min as min_tvl",
        "measure_max as max_tvl",
        "members as points",
        "centre",
        "squared_error",
    )


def variance_explained(
    tokens: DataFrame, k_values: Sequence[int] = range(2, 11)
) -> DataFrame:
    """Return the centroids and explained variance ratio per feature and cluster count."""
    values = tokens.select(features.explode_features(value=features.VALUE_EXPRS))
    # The squared error at k=1 is the total sum of squares, so it needs no extra scan.
    baseline_error = when(col("k") == 1, col("squared_error"))
    unexplained = coalesce(try_divide("squared_error", "total_error"), lit(0.0))
    return (
        assign_to_nearest(
            values, ["feature"], fit_kmeans(values, ["feature"], sorted({1, *k_values}))
        )
        .groupBy("feature", "k")
        .agg(
            sort_array(collect_list("centre")).alias("centres"),
            F.sum("squared_error").alias("squared_error"),
        )
        .withColumn(
            "total_error", F.max(baseline_error).over(Window.partitionBy("feature"))
        )
        .filter(col("k").isin(list(k_values)))
        .select("feature", "k", "centres", "total_error", "squared_error")
        .withColumn("explained", 1 - unexplained)
    )


def refit_from_labels(tokens: DataFrame, ratings: DataFrame) -> DataFrame:
    """Refit each feature with Lloyd's algorithm, warm-started from the mean per stored label."""
    labelled = features.with_latest_ratings(tokens, ratings).select(
        features.explode_features(
            label=features.LABEL_COLUMNS, value=features.VALUE_EXPRS
        )
    )
    # Clamp the mean so it is exact for identical values. Otherwise rounding error looks like a
    # centroid shift in the first iteration.
    mean = expr("least(greatest(avg(value), min(value)), max(value))")
    initial_centroids = defaultdict(dict)
    for feature, label, centroid in (
        labelled.groupBy("feature", "label").agg(mean).collect()
    ):
        initial_centroids[feature][label] = centroid
    values = tokens.select(features.explode_features(value=features.VALUE_EXPRS))
    return refit_kmeans(values, "feature", initial_centroids).withColumnRenamed(
        "iterations", "rounds"
    )


def kmeans_1d(spark: SparkSession, location: str) -> DataFrame:
    """Cluster all staged history points into five TVL tiers."""
    return assign_tvl_tiers(read_table(spark, location, STAGED_HISTORY))


def cluster_count_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Sweep k from 2 to 10 to evaluate the choice of five rating levels."""
    return variance_explained(read_table(spark, location, TOKENS))


def warm_start_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Warm-start the six rating models from earlier clusters to keep ratings stable across runs."""
    return refit_from_labels(*read_tables(spark, location, TOKENS, TOKEN_RATINGS))
