"""Realised returns with daily compounding, compared with the advertised APY."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    lit,
    log1p,
    min_by,
    sequence,
    trunc,
)

from yieldmart.functions.yields import impute_apy_split
from yieldmart.operators.series import daily_series
from yieldmart.sources.warehouse import read_table
from yieldmart.tables import STAGED_HISTORY

_DAYS_PER_YEAR = 365


def monthly_growth(series: DataFrame) -> DataFrame:
    """Compute a deposit's growth factor per pool and calendar month from a daily series.

    Each APY is forward-filled until the next point. Intervals are split only at month boundaries,
    so a gap produces one row per month, not per day. An APY of -100 or less is a total loss.
    """
    pool_window = Window.partitionBy("pool_id")
    valid_to = coalesce(
        date_sub(lead("date_").over(pool_window.orderBy("date_")), 1), "date_"
    )
    months = sequence(trunc("date_", "month"), col("until"), expr("interval 1 month"))
    start = greatest("date_", "month_start")
    end = least("until", last_day("month_start"))
    return (
        series.withColumn("until", valid_to)
        .withColumn("month_start", explode(months))
        .withColumn("held", datediff(end, start) + 1)
        .groupBy("pool_id", "month_start")
        .agg(
            F.sum("held").cast("int").alias("days"),
            count_if(col("date_") >= col("month_start")).cast("int").alias("points"),
            min_by("apy", "date_").alias("advertised_apy"),
            _log_growth("apy").alias("gain"),
            _log_growth("apybase").alias("base_gain"),
        )
        .select(
            "pool_id",
            "month_start",
            "days",
            (col("days") - col("points")).alias("filled_days"),
            "advertised_apy",
            exp("gain").alias("growth"),
            exp("base_gain").alias("base_growth"),
            exp(col("gain") * _DAYS_PER_YEAR / col("days")).alias("yearly_growth"),
            exp(F.sum("gain").over(pool_window.orderBy("month_start"))).alias(
                "total_growth"
            ),
        )
    )


def _log_growth(apy_col: str) -> Column:
    annual_log_return = log1p(col(apy_col).cast("double") / 100)
    return (
        F.sum(col("held") * coalesce(annual_log_return, lit(float("-inf"))))
        / _DAYS_PER_YEAR
    )


def realised_yields(spark: SparkSession, location: str) -> DataFrame:
    """Compute realised returns per pool and month, with and without rewards."""
    points = read_table(spark, location, STAGED_HISTORY)
    return monthly_growth(daily_series(points).withColumns(impute_apy_split()))
