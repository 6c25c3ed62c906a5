"""Column expressions for a pool's base/reward APY split and risk-adjusted yield."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from yieldmart.tables import MISSING, PERCENT


def is_apy_split_incomplete() -> Column:
    """Return whether ``apybase`` or ``apyreward`` equals the ``MISSING`` sentinel."""
    return (col("apybase") == MISSING) | (col("apyreward") == MISSING)


def impute_apy_split() -> dict[str, Column]:
    """Return expressions that impute missing ``apybase`` and ``apyreward`` values.

    If both are missing, the entire APY is attributed to reward, the riskier component. If only one
    is missing, it is set to 0 rather than the remainder, so the components may not sum to ``apy``.
    """
    reward_expr = f"if(apybase = {MISSING} and apyreward = {MISSING}, apy, apyreward)"
    return {
        name: expr(f"if({component} = {MISSING}, cast(0 as {PERCENT}), {component})")
        for name, component in (("apybase", "apybase"), ("apyreward", reward_expr))
    }


def weighted_yields(coefficient: Column) -> dict[str, Column]:
    """Return yield columns with the reward APY scaled by ``coefficient``, treating null as 0."""
    coefficient = coalesce(coefficient, lit(0.0))
    weighted_reward = col("apyreward") * coefficient
    return {
        "apyreward_coef": coefficient,
        "apyreward_weighted": weighted_reward,
        "apy_weighted": col("apybase") + weighted_reward,
    }


def total_value_locked() -> Column:
    """Sum ``tvlusd`` as a decimal to avoid overflow."""
    return F.sum(col("tvlusd").cast("decimal(38,0)"))


def value_weighted_mean(column_name: str) -> Column:
    """Return the mean of a yield column weighted by ``tvlusd``, or null if total TVL is 0."""
    weighted_sum = F.sum(col(column_name) * col("tvlusd"))
    return try_divide(weighted_sum.cast("double"), total_value_locked().cast("double"))
