"""Linear regression on a few predictors, for any number of groups in one aggregation.

The least-squares fit and its test error are both derived from means and covariances, which Spark
computes with partial aggregation. No group's rows are ever shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Predictors are treated as collinear if their correlation matrix has a determinant below this.
_SINGULARITY_TOLERANCE = 1e-13
# A variance below this is treated as rounding noise in a constant column.
_ZERO_VARIANCE_TOLERANCE = 1e-24


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    predictors: Mapping[str, str],
    target: str,
    test_condition: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Fit a linear model with an intercept for each group and evaluate it on the test rows.

    Args:
        df: Input rows with no nulls in the predictors or the target.
        group_cols: The columns to group by.
        predictors: A mapping from output coefficient name to predictor column.
        target: The column to predict.
        test_condition: A SQL predicate that selects the test rows. The rest are used for training.
        extra_aggs: Additional aggregates to compute for each group.

    Returns:
        One row per group with ``train_rows``, ``test_rows``, ``intercept``, the coefficients,
        ``test_rmse`` and the extra aggregates. If there is no unique solution, the columns that
        depend on the fit are null.
    """
    columns = list(predictors.values())
    casts = {name: col(name).cast("double") for name in [*columns, target]}
    grouped = df.withColumns(casts).groupBy(*group_cols)
    moments = grouped.agg(
        _moments([*columns, target], f"not ({test_condition})").alias("train"),
        _moments([*columns, target], test_condition).alias("test"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    coef_exprs = [
        f"{_weight(columns, predictor, target)} as {name}"
        for name, predictor in predictors.items()
    ]

    residual = {
        **{column: f"-{coef}" for coef, column in predictors.items()},
        target: "1",
    }
    intercept, test_mean = (
        " + ".join(
            f"{factor} * {split}.{column}" for column, factor in residual.items()
        )
        for split in ("train", "test")
    )
    test_variance = " + ".join(
        f"{residual[a]} * {residual[b]} * test.{_covariance_name(a, b)}"
        for a, b in product(residual, repeat=2)
    )
    return moments.selectExpr("*", *coef_exprs).selectExpr(
        *group_cols,
        "train.size as train_rows",
        "test.size as test_rows",
        f"{intercept} as intercept",
        *predictors,
        f"sqrt(abs({test_variance}) + pow({test_mean} - ({intercept}), 2)) as test_rmse",
        *extra_aggs,
    )


def _covariance_name(a: str, b: str) -> str:
    return "_with_".join(sorted([a, b]))


def _moments(columns: Sequence[str], condition: str) -> Column:
    """Aggregate matching rows into a struct of row count (``size``), means and covariances."""
    aggregates = {"size": "count(*)", **{name: f"avg({name})" for name in columns}}
    for a, b in combinations_with_replacement(columns, 2):
        aggregates[_covariance_name(a, b)] = f"covar_pop({a}, {b})"
    fields = (
        f"{sql} filter (where {condition}) as {name}"
        for name, sql in aggregates.items()
    )
    return expr(f"struct({', '.join(fields)})")


def _weight(columns: Sequence[str], predictor: str, target: str) -> str:
    """Build SQL that solves the normal equations for one coefficient using Cramer's rule."""
    denominator = _determinant(columns, columns)
    numerator = _determinant(
        columns, [target if column == predictor else column for column in columns]
    )
    variances = [f"train.{_covariance_name(column, column)}" for column in columns]
    full_rank_checks = [
        f"train.size > {len(columns)}",
        *(f"{variance} > {_ZERO_VARIANCE_TOLERANCE}" for variance in variances),
        f"{denominator} > {_SINGULARITY_TOLERANCE} * {' * '.join(variances)}",
    ]
    return f"if({' and '.join(full_rank_checks)}, try_divide({numerator}, {denominator}), null)"


def _determinant(rows: Sequence[str], columns: Sequence[str]) -> str:
    """Build SQL for the training covariance determinant, expanded along the first row."""
    if not rows:
        return "1"
    terms = []
    for index, column in enumerate(columns):
        minor = _determinant(rows[1:], [*columns[:index], *columns[index + 1 :]])
        terms.append(
            f"{(-1) ** index} * train.{_covariance_name(rows[0], column)} * {minor}"
        )
    return f"({' + '.join(terms)})"
