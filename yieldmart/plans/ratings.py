"""The rating task: fit the rating model to the token snapshots and store the run's ratings."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yieldmart.functions import trust
from yieldmart.models.rating import RatingModel
from yieldmart.operators.keyed import anti_join, union_all
from yieldmart.session import run_together
from yieldmart.settings import DEFAULTS, Settings
from yieldmart.sources.warehouse import Warehouse
from yieldmart.tables import RATINGS, SCALED_RATINGS, TOKENS


def store_ratings(
    warehouse: Warehouse, run_day: date, settings: Settings = DEFAULTS
) -> None:
    """Fit the model on all token snapshots, then rate either all of them or only the run day's.

    Ratings from earlier runs are preserved. Those dated ``run_day`` are overwritten, so a rerun
    doesn't double-count that day in the pool coefficients.
    """
    tokens = warehouse.read(TOKENS).withColumnRenamed("id", "rew_token_id")
    retained_ratings = None
    model = RatingModel.fit(tokens, scale=settings.rating_levels)
    if not settings.revisit_old_snapshots:
        tokens = tokens.filter(col("date_") == run_day)
        existing_ratings = warehouse.read_partitions(SCALED_RATINGS, [run_day])
        retained_ratings = anti_join(existing_ratings, tokens, ["rew_token_id"])
    warehouse.replace_day(SCALED_RATINGS, run_day, model.rate(tokens), retained_ratings)


def _run_rating_trial(
    spark: SparkSession, location: str, settings: Settings
) -> DataFrame:
    warehouse = Warehouse(spark, location).branch([TOKENS, SCALED_RATINGS])
    run_day = warehouse.read(TOKENS).select(F.max("date_")).first()[0]
    if run_day is not None:
        store_ratings(warehouse, run_day, settings)
    levels = col("levels").cast("int")
    return (
        warehouse.read(SCALED_RATINGS)
        .filter(col("date_") == run_day)
        .select(
            levels, "rew_token_id", *RATINGS, trust.rew_token_coef("float"), "date_"
        )
    )


def rate_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Run the rating task on a branch, as of the latest snapshot date, and return its ratings."""
    return _run_rating_trial(spark, location, DEFAULTS).drop("levels")


def rate_tokens_at_levels(spark: SparkSession, location: str) -> DataFrame:
    """Run the rating task on a coarser three-level scale and a finer seven-level scale."""
    trials = [
        partial(_run_rating_trial, spark, location, Settings(rating_levels=n))
        for n in (3, 7)
    ]
    return union_all(run_together(spark, trials)).drop("date_")
