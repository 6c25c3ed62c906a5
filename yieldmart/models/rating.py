"""The rating model, which clusters each feature into ranges ranked from worst to best."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, when

from yieldmart.functions import trust
from yieldmart.models import features
from yieldmart.operators.keyed import union_all
from yieldmart.operators.kmeans import assign_to_nearest, fit_kmeans
from yieldmart.sources.scratch import new_scratch_path
from yieldmart.sources.warehouse import read_table, read_tables
from yieldmart.tables import RATING_COLUMNS, RATINGS, STAGED_TOKENS, TOKENS

_LEVEL_COLUMNS = ("feature", "rating", "low", "high", "centre", "members")


def rank_groups(statistic: Column, tiebreaker: str, by: Sequence[str] = ()) -> Column:
    """Rank a feature's few clusters from 1, by descending price change or ascending market cap.

    The statistic is the absolute value of a cluster's mean, not its mean absolute value, so a
    cluster whose large gains and losses cancel out counts as stable.
    """
    sort_key = when(col("feature") == features.SIZE_FEATURE, statistic).otherwise(
        -statistic
    )
    window = Window.partitionBy(*by, "feature").orderBy(sort_key, tiebreaker)
    return row_number().over(window).cast("smallint")


@dataclass(frozen=True)
class RatingModel:
    """Rating levels for the six features, fitted on all tokens or per ``by`` group.

    ``levels`` has one row per group, feature and level, with its ``rating``, range (``low`` to
    ``high``), centroid (``centre``) and size (``members``). ``scale`` is the maximum rating.
    """

    levels: DataFrame
    by: tuple[str, ...] = ()
    scale: int = trust.RATING_LEVELS

    @classmethod
    def fit(
        cls,
        tokens: DataFrame,
        by: Sequence[str] = (),
        scale: int = trust.RATING_LEVELS,
        nearest: bool = False,
    ) -> RatingModel:
        """Fit ``scale`` levels per feature, sharing scans across all features.

        If ``nearest`` is set, an extra scan assigns every token to its nearest centroid, so that
        ``rate`` and ``score`` agree on the training data.
        """
        if not 2 <= scale <= trust.MAX_LEVELS:
            raise ValueError(f"A scale has from 2 to {trust.MAX_LEVELS} levels")
        exploded = features.explode_features(
            value=features.VALUE_EXPRS, measure=features.MEASURE_EXPRS
        )
        values = tokens.select(*by, exploded)
        group_cols = [*by, "feature"]
        clusters = fit_kmeans(values, group_cols, [scale])
        if nearest:
            clusters = assign_to_nearest(values, group_cols, clusters)
        rating = rank_groups(F.abs("measure_mean"), "cluster_no", by)
        return cls(
            clusters.withColumn("rating", rating).select(*by, *_LEVEL_COLUMNS),
            tuple(by),
            scale,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load a saved model."""
        saved = spark.read.parquet(path)
        levels = saved.drop("scale")
        scale = saved.agg(F.max("scale")).first()[0]
        by = tuple(name for name in levels.columns if name not in _LEVEL_COLUMNS)
        return cls(levels, by, scale or trust.RATING_LEVELS)

    def save(self, path: str) -> None:
        """Save the model to a new directory, with ``scale``, as small fits may have fewer levels."""
        self.levels.withColumn("scale", lit(self.scale)).write.parquet(path)

    def rate(self, tokens: DataFrame) -> DataFrame:
        """Add the six ratings to the training tokens by range lookup, plus a ``levels`` column."""
        rating_exprs = [
            f"{_rating_by_range_sql(feature, self.scale)} as {column}"
            for feature, column in RATING_COLUMNS.items()
        ]
        levels_expr = f"{self.scale} as levels"
        return self._beside(tokens).selectExpr(
            "* except (model)", *rating_exprs, levels_expr
        )

    def score(self, tokens: DataFrame, *key_cols: str) -> DataFrame:
        """Rate any tokens by nearest centroid, returning one row per key and feature.

        Ties go to the lower centroid.
        """
        levels = {feature: f"model.`{feature}`" for feature in features.VALUE_EXPRS}
        nearest = [
            _nearest_level_field_sql(field, self.scale)
            for field in ("centre", "rating")
        ]
        return (
            self._beside(tokens)
            .select(
                *key_cols,
                features.explode_features(
                    feature_value=features.VALUE_EXPRS, levels=levels
                ),
            )
            .selectExpr(*key_cols, "feature", "feature_value", *nearest)
        )

    def _beside(self, tokens: DataFrame) -> DataFrame:
        """Add a ``model`` struct column holding each feature's levels in ascending value order."""
        level_arrays = ", ".join(
            f"sort_array(collect_list((high, centre, rating)) filter (where feature = '{feature}'))"
            f" as `{feature}`"
            for feature in RATING_COLUMNS
        )
        models = self.levels.groupBy(*self.by).agg(
            expr(f"struct({level_arrays}) as model")
        )
        if self.by:
            return tokens.join(models, list(self.by))
        return tokens.withColumn("model", models.scalar())


def _level_exprs(levels_expr: str, scale: int) -> list[str]:
    return [f"get({levels_expr}, {index})" for index in range(scale)]


def _rating_by_range_sql(feature: str, scale: int) -> str:
    value_expr = features.VALUE_EXPRS[feature]
    levels = _level_exprs(f"model.`{feature}`", scale)
    cases = (
        f"when {value_expr} <= {level}.high then {level}.rating" for level in levels
    )
    return f"case {' '.join(cases)} end"


def _nearest_level_field_sql(field: str, scale: int) -> str:
    """Build SQL for ``field`` of the ``levels`` entry whose centroid is nearest ``feature_value``."""
    levels = _level_exprs("levels", scale)
    cases = (
        f"when {upper}.centre - feature_value < feature_value - {lower}.centre then {upper}.{field}"
        for upper, lower in pairwise(reversed(levels))
    )
    return f"case {' '.join(cases)} else {levels[0]}.{field} end as {field}"


def rating_levels(spark: SparkSession, location: str) -> DataFrame:
    """Fit on all snapshots and return the range of feature values for each rating level."""
    return RatingModel.fit(read_table(spark, location, TOKENS)).levels


def rate_tokens_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Rate each token snapshot against others from the same day, so later data never changes it."""
    tokens = read_table(spark, location, TOKENS)
    return (
        RatingModel.fit(tokens, by=["date_"])
        .rate(tokens)
        .select(
            col("id").alias("rew_token_id"),
            "date_",
            *RATINGS,
            trust.rew_token_coef("float"),
        )
    )


def score_staged_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Fit on the stored snapshots, save the model, and score stored and staged tokens with it."""
    stored, staged = read_tables(spark, location, TOKENS, STAGED_TOKENS)
    model_path = new_scratch_path(spark, "rating-model")
    RatingModel.fit(stored, nearest=True).save(model_path)
    tokens = union_all(
        df.drop("chain", "date_").withColumn("origin", lit(origin))
        for origin, df in (("stored", stored), ("staged", staged))
    )
    return RatingModel.load(spark, model_path).score(tokens, "origin", "id")
