"""Combine a token's six ratings into a trust coefficient from 0 to 1.

Price stability and market size are weighted equally. The score is held as integer *trust points*
until the final division, so sums are exact and independent of partitioning. Each row is normalised
by ``levels``, its maximum rating, so rows from runs with different scales can be averaged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide

from yieldmart.tables import RATING_COLUMNS

RATING_LEVELS = 5
MAX_LEVELS = 11

# Weight of each horizon's stability rating. Long-term stability has the highest weight.
STABILITY_WEIGHTS = {"24h": 1, "7d": 2, "30d": 3, "60d": 4, "200d": 5}

_TOTAL_WEIGHT = sum(STABILITY_WEIGHTS.values())
# Use the LCM so that one rating step is an integer number of points on every supported scale.
_POINTS_PER_SCALE = math.lcm(*range(1, MAX_LEVELS))
_POINTS_PER_STEP = f"({_POINTS_PER_SCALE} div (coalesce(levels, {RATING_LEVELS}) - 1))"
_POINTS_PER_HALF = _TOTAL_WEIGHT * _POINTS_PER_SCALE
_STABILITY_STEPS = " + ".join(
    f"{weight} * ({RATING_COLUMNS[horizon]} - 1)"
    for horizon, weight in STABILITY_WEIGHTS.items()
)
_STABILITY_POINTS = f"({_STABILITY_STEPS}) * {_POINTS_PER_STEP}"
_SIZE_POINTS = f"{_TOTAL_WEIGHT} * (mcap_rating - 1) * {_POINTS_PER_STEP}"


def stability_score() -> Column:
    """Return the weighted mean of the five stability ratings, normalised to [0, 1]."""
    return expr(_STABILITY_POINTS) / _POINTS_PER_HALF


def size_score() -> Column:
    """Return the market size rating, normalised to [0, 1]."""
    return expr(_SIZE_POINTS) / _POINTS_PER_HALF


def blended_rating() -> Column:
    """Return the blended score on the original rating scale, rounded half up to an integer."""
    weighted_steps = f"{_STABILITY_STEPS} + {_TOTAL_WEIGHT} * (mcap_rating - 1)"
    return F.round(1 + expr(weighted_steps) / (2 * _TOTAL_WEIGHT)).cast("smallint")


def trust_points() -> Column:
    """Return a row's blended score in integer points, where the lowest possible ratings give 0."""
    return expr(f"{_STABILITY_POINTS} + {_SIZE_POINTS}")


def mean_trust_coefficient(total_points: Column, row_count: Column | int = 1) -> Column:
    """Return the mean coefficient from summed trust points, or null if ``row_count`` is 0."""
    return try_divide(total_points, lit(2 * _POINTS_PER_HALF) * row_count)


def rew_token_coef(data_type: str = "double") -> Column:
    """Return a rating row's trust coefficient, aliased to the column name used in the marts."""
    return (
        mean_trust_coefficient(trust_points()).cast(data_type).alias("rew_token_coef")
    )
