"""Token risk segmentation using multivariate k-means on all six features."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, sqrt, transform

from yieldmart.models import features
from yieldmart.operators.keyed import last_per_key
from yieldmart.session import run_together
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import read_table
from yieldmart.tables import RATING_COLUMNS, TOKENS

_AXIS_COLUMNS = {feature: f"axis_{feature}" for feature in RATING_COLUMNS}
# A fit has converged if no segment is empty and at least this fraction of tokens is nearest to its
# own segment's centroid. Otherwise it is retried with new seeds and a tighter tolerance.
_CONVERGED_FRACTION = 0.95
_TOLERANCES = (0.01, 1e-4, 0.0)


def fit_risk_segments(
    tokens: DataFrame, num_segments: int = 5, num_seeds: int = 4
) -> DataFrame:
    """Cluster each address's latest snapshot, keeping the best of ``num_seeds`` initializations.

    ``segment`` is numbered from 1 by ascending market cap. ``distance`` is the token's distance
    from its segment's centroid, in standard deviations.
    """
    points = _standardize_features(last_per_key(tokens, ["contract_addr"], "date_"))
    # The estimator fails if k exceeds the number of distinct points.
    num_segments = (
        points.select(*_AXIS_COLUMNS.values()).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return points.selectExpr(
            "contract_addr", "date_", "1 as segment", "0d as distance"
        )
    for attempt, tolerance in enumerate(_TOLERANCES):
        seeds = range(attempt * num_seeds, (attempt + 1) * num_seeds)
        assignments = _with_centroid_distances(
            _fit_best_model(points, num_segments, seeds, tolerance).transform(points)
        )
        num_nonempty, converged_fraction = assignments.selectExpr(
            "max(segment)", "avg(int(is_nearest))"
        ).first()
        if num_nonempty == num_segments and converged_fraction >= _CONVERGED_FRACTION:
            return assignments.drop("is_nearest")
    raise RuntimeError(f"No fit settled on {num_segments} segments")


def _with_centroid_distances(clustered: DataFrame) -> DataFrame:
    cluster_stats = clustered.groupBy("prediction").agg(
        F.round(avg(_AXIS_COLUMNS[features.SIZE_FEATURE]), 12),
        F.min("contract_addr"),
        array(*(avg(axis) for axis in _AXIS_COLUMNS.values())),
    )
    cluster_ids, _, _, centroids = zip(
        *sorted(cluster_stats.collect(), key=lambda row: row[1:3])
    )
    segment = array_position(lit(list(cluster_ids)), col("prediction")).cast("int")

    def distance_to(centroid: Column) -> Column:
        return sqrt(
            sum(
                (col(axis) - centroid[i]) ** 2
                for i, axis in enumerate(_AXIS_COLUMNS.values())
            )
        )

    distances = transform(lit(list(centroids)), distance_to)
    return clustered.withColumns(
        {"segment": segment, "distances": distances}
    ).selectExpr(
        "contract_addr",
        "date_",
        "segment",
        "distances[segment - 1] as distance",
        "distances[segment - 1] = array_min(distances) as is_nearest",
    )


def _standardize_features(tokens: DataFrame) -> DataFrame:
    """Log-transform features and scale to zero mean and unit variance. Constant ones become 0."""
    log_exprs = [
        f"{expr if feature == features.SIZE_FEATURE else f'log1p({expr})'} as {_AXIS_COLUMNS[feature]}"
        for feature, expr in features.VALUE_EXPRS.items()
    ]
    points = materialize(
        tokens.selectExpr("contract_addr", "date_", *log_exprs), "token-features"
    )
    axes = list(_AXIS_COLUMNS.values())
    moments = points.selectExpr(
        *(
            f"array(avg({a}), if(min({a}) < max({a}), stddev_pop({a}), 0D))"
            for a in axes
        )
    ).first()
    scaled = {
        axis: (col(axis) - mean) / stddev if stddev else lit(0.0)
        for axis, (mean, stddev) in zip(axes, moments)
    }
    return points.withColumns(scaled).withColumn(
        "features", array_to_vector(array(*axes))
    )


def _fit_best_model(
    points: DataFrame, num_segments: int, seeds: range, tolerance: float
) -> KMeansModel:
    # An initialization step may sample only a single outlier, so run one step per segment.
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            initSteps=num_segments,
            maxIter=100,
            tol=tolerance,
        )
        for seed in seeds
    ]
    models = run_together(
        points.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def token_risk_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster tokens into five segments by risk profile."""
    return fit_risk_segments(read_table(spark, location, TOKENS))
