"""Supervised models, each evaluated with a time-based train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    struct,
    to_date,
    when,
)

from yieldmart.functions.trust import RATING_LEVELS
from yieldmart.models import features
from yieldmart.operators.keyed import max_subquery
from yieldmart.operators.ranking import exact_medians
from yieldmart.operators.regression import fit_least_squares
from yieldmart.operators.series import with_row_lags
from yieldmart.reports.history import series_with_symbol
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import read_tables
from yieldmart.tables import LAGS, STAGED_HISTORY, STAGED_POOLS, TOKEN_RATINGS, TOKENS

# Number of grid steps between the medians of adjacent labels. Each is a candidate threshold.
_THRESHOLD_STEPS = 64


def predict_ratings(tokens: DataFrame, ratings: DataFrame) -> DataFrame:
    """Train on each feature's stored labels and predict a label for every snapshot.

    Each label maps to one range of feature values; see ``fit_label_thresholds``. The latest rated
    day is held out as 'test'. Without training data, the middle rating is predicted.
    """
    labelled = materialize(
        features.with_latest_ratings(tokens, ratings, "left"), "labelled-tokens"
    )
    is_rated = col("mcap_rating").isNotNull()
    is_latest = col("date_") == max_subquery(labelled.filter(is_rated), "date_")
    split = when(~is_rated, "unrated").when(is_latest, "test").otherwise("train")
    examples = labelled.withColumn("split", split)

    value_exprs = features.VALUE_EXPRS
    label_cols = features.LABEL_COLUMNS
    training = examples.filter(col("split") == "train")
    training = training.select(
        features.explode_features(label=label_cols, value=value_exprs)
    )
    thresholds = fit_label_thresholds(training).orderBy(desc("median")).collect()
    prediction_exprs = {
        name: _label_sql(value_expr, [row for row in thresholds if row.feature == name])
        for name, value_expr in value_exprs.items()
    }
    return examples.select(
        "id",
        "split",
        features.explode_features(label=label_cols, predicted=prediction_exprs),
    ).selectExpr("id as rew_token_id", "feature", "split", "label", "predicted")


def fit_label_thresholds(examples: DataFrame) -> DataFrame:
    """Return the ``median`` and lower threshold (``border``) per ``feature`` and ``label``.

    Labels are ordered by median ``value``, which is robust to label noise and heavy tails. If
    medians tie, the lowest label is kept. The first label has no threshold. The others use the
    midpoint between their median and the previous one, unless the best split classifies more
    examples correctly by over two standard deviations of a sign test.
    """
    window = Window.partitionBy("feature").orderBy("median")
    intervals = materialize(
        exact_medians(examples, ["feature", "label"], "value")
        .groupBy("feature", "median")
        .agg(F.min("label").alias("label"))
        .withColumn("low", F.lag("median").over(window))
        .withColumn("low_label", F.lag("label").over(window)),
        "label-gaps",
    )
    return intervals.join(
        _find_best_splits(examples, intervals), ["feature", "label"], "left"
    ).selectExpr(
        "feature",
        "label",
        "median",
        f"low + (median - low) * coalesce(step, {_THRESHOLD_STEPS // 2}) / {_THRESHOLD_STEPS} as border",
    )


def _find_best_splits(examples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each interval's best ``step`` if it significantly outperforms the midpoint.

    Ties go to the step closest to the midpoint.
    """
    midpoint = _THRESHOLD_STEPS // 2
    bin_idx = expr(f"floor((value - low) / (median - low) * {_THRESHOLD_STEPS})").alias(
        "cell"
    )
    is_above = col("cell") >= midpoint
    distance = F.abs(col("step") - midpoint)
    window = Window.partitionBy("feature", "label", is_above).orderBy(distance)
    return (
        examples.withColumnRenamed("label", "given")
        .join(intervals, "feature")
        .filter("value >= low and value < median and given in (low_label, label)")
        .groupBy("feature", "label", bin_idx)
        .agg(
            expr("sum(if(given = label, 1, -1))").alias("lead"),
            count("*").alias("votes"),
        )
        # Moving the threshold outwards past a bin reassigns its examples to the other label.
        .withColumn("step", col("cell") + is_above.cast("int"))
        .filter(distance < midpoint)
        .withColumn(
            "gain", F.sum(when(is_above, -1).otherwise(1) * col("lead")).over(window)
        )
        .withColumn("moved", F.sum("votes").over(window))
        .groupBy("feature", "label")
        .agg(
            F.max(struct("gain", (-distance).alias("nearness"), "step", "moved")).alias(
                "best"
            )
        )
        .filter("best.gain > 2 * sqrt(best.moved)")
        .select("feature", "label", "best.step")
    )


def _label_sql(value_expr: str, thresholds: list[Row]) -> str:
    """Build SQL that maps a value to its label, given thresholds in descending order."""
    if not thresholds:
        return f"{(1 + RATING_LEVELS) // 2}S"
    cases = (
        f"if({value_expr} >= {row.border!r}D, {row.label}S, null), "
        for row in thresholds[:-1]
    )
    return f"coalesce({''.join(cases)}{thresholds[-1].label}S)"


def fit_lag_regressions(
    series: DataFrame, end_date: Column, test_days: int = 30
) -> DataFrame:
    """Regress pool APY on its lags per symbol, testing on the ``test_days`` up to ``end_date``."""
    lag_cols = {f"w{lag}": f"apylag{lag}d" for lag in LAGS}
    examples = (
        with_row_lags(series.withColumn("apy", col("apy").cast("double")), "pool_id")
        .dropna(subset=list(lag_cols.values()))
        .withColumn("held_out", datediff(end_date, "date_") < test_days)
    )
    naive_rmse = expr(
        f"sqrt(avg(pow(apy - apylag{LAGS[0]}d, 2)) filter (where held_out))"
    )
    return fit_least_squares(
        examples, ["symbol"], lag_cols, "apy", "held_out", naive_rmse=naive_rmse
    )


def predict_stored_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Predict ratings for all token snapshots, including unrated ones, on earlier runs' scale."""
    return predict_ratings(*read_tables(spark, location, TOKENS, TOKEN_RATINGS))


def apy_lag_regression(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate how well the mart's lag columns predict pool APY, holding out the latest month."""
    points, pools = read_tables(spark, location, STAGED_HISTORY, STAGED_POOLS)
    return fit_lag_regressions(
        series_with_symbol(points, pools), to_date(max_subquery(points, "ts"))
    )
