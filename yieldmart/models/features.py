"""The six token risk features: price change over five horizons, and market cap."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from yieldmart.operators.keyed import last_per_key
from yieldmart.tables import HORIZONS, RATING_COLUMNS

SIZE_FEATURE = "mcap"


def log_size(usd_amount: str) -> str:
    """Build SQL for ln(usd_amount + 1). Unknown amounts, stored as negatives, are treated as 0."""
    return f"ln(double(greatest({usd_amount}, 0)) + 1)"


# SQL for each feature's raw market metric: a signed price change or a USD amount.
MEASURE_EXPRS = {
    **{horizon: f"double(price_change_{horizon})" for horizon in HORIZONS},
    SIZE_FEATURE: "double(greatest(mcap, 0))",
}
# SQL for the value each feature is clustered on.
VALUE_EXPRS = {
    **{horizon: f"abs({MEASURE_EXPRS[horizon]})" for horizon in HORIZONS},
    SIZE_FEATURE: log_size("mcap"),
}
# Each feature's label column in the ratings table.
LABEL_COLUMNS = RATING_COLUMNS


def explode_features(**columns: Mapping[str, str]) -> Column:
    """Build a generator expression that emits one row per feature, with its name and ``columns``.

    Each keyword names an output column and maps every feature to its SQL expression.
    """

    def build_struct(feature: str) -> str:
        fields = ", ".join(
            f"{exprs[feature]} as {name}" for name, exprs in columns.items()
        )
        return f"struct('{feature}' as feature, {fields})"

    return expr(f"inline(array({', '.join(map(build_struct, VALUE_EXPRS))}))")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating row for each token snapshot."""
    return last_per_key(ratings, ["rew_token_id"], "date_", "id")


def with_latest_ratings(
    tokens: DataFrame, ratings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each token snapshot to its latest ratings for the six features."""
    latest = get_latest_ratings(ratings).selectExpr(
        "rew_token_id as id", *RATING_COLUMNS.values()
    )
    return tokens.join(latest, "id", how)
