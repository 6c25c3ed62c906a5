"""Daily time series of total value locked (TVL) and yield (APY).

A daily series has at most one row per calendar day (``date_``). However often a pool reports, its
series has at most a few thousand rows, so a window partitioned by series is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    last,
    lit,
    map_from_entries,
    shiftright,
    struct,
    to_date,
    try_element_at,
    unix_date,
)

from yieldmart.operators.keyed import first_per_key
from yieldmart.tables import LAGS

# Maps each lag column prefix to its source measure column.
LAGGED_MEASURES = {"tvl": "tvlusd", "apy": "apy"}


def truncate_to_day(df: DataFrame) -> DataFrame:
    """Replace the timestamp column ``ts`` with its date, ``date_``."""
    return df.withColumn("date_", to_date("ts")).drop("ts")


def daily_series(df: DataFrame) -> DataFrame:
    """Deduplicate staged data points, keeping the first one written for each pool and day."""
    return first_per_key(truncate_to_day(df), ["pool_id", "date_"], "id")


def with_row_lags(series: DataFrame, key: str, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add row-based lags of each measure. Gaps in a series make a lag span more calendar days."""
    window = Window.partitionBy(key).orderBy("date_")
    return series.withColumns(
        {
            f"{prefix}lag{lag}d": F.lag(measure, lag).over(window)
            for lag in lags
            for prefix, measure in LAGGED_MEASURES.items()
        }
    )


def point_lags_on(
    series: DataFrame, key: str, day: Column, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Return the rows dated ``day``, with the same lag columns as ``with_row_lags``.

    Ranking backwards from that day lets Spark prune each series to its last ``max(lags) + 1`` rows
    before the shuffle, instead of computing lags over years of history to keep a single day.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(desc("date_")))
    recent_df = (
        series.filter(col("date_") <= day)
        .withColumn("place", row_number)
        .filter(col("place") <= max(lags) + 1)
    )

    def value_at_lag(name: str, lag: int) -> Column:
        return expr(f"max({name}) filter (where place = {lag + 1})")

    latest_cols = [
        value_at_lag(name, 0).alias(name)
        for name in ("date_", *LAGGED_MEASURES.values())
    ]
    lag_cols = [
        value_at_lag(measure, lag).alias(f"{prefix}lag{lag}d")
        for lag in lags
        for prefix, measure in LAGGED_MEASURES.items()
    ]
    return (
        recent_df.groupBy(key).agg(*latest_cols, *lag_cols).filter(col("date_") == day)
    )


def with_calendar_lags(
    series: DataFrame, key: str, lags: Sequence[int] = LAGS
) -> DataFrame:
    """For each lag, add the date and measures of the latest row at least that many days older."""
    window = Window.partitionBy(key).orderBy("day_number")
    source_cols = {
        "asof": "date_",
        **{f"{p}lag": name for p, name in LAGGED_MEASURES.items()},
    }
    lag_cols = {
        f"{prefix}{lag}d": last(name).over(
            window.rangeBetween(Window.unboundedPreceding, -lag)
        )
        for lag in lags
        for prefix, name in source_cols.items()
    }
    numbered_df = series.withColumn("day_number", unix_date("date_"))
    return numbered_df.withColumns(lag_cols).drop("day_number")


def build_day_bitmaps(series: DataFrame, key: str) -> DataFrame:
    """Encode each series' dates as a bitmap: one row per 64-day ``word``, with a ``bits`` mask.

    Joining on the bitmap shuffles one row in place of up to 64 daily rows.
    """
    return series.groupBy(key, _day_word_index().alias("word")).agg(
        bit_or(_day_bit_mask()).alias("bits")
    )


def collect_day_bitmaps(bitmaps: DataFrame, key: str) -> DataFrame:
    """Aggregate the output of ``build_day_bitmaps`` into one ``days_held`` map per series."""
    entries = collect_list(struct("word", "bits"))
    return bitmaps.groupBy(key).agg(map_from_entries(entries).alias("days_held"))


def is_new_day() -> Column:
    """Check whether ``date_`` is absent from the ``days_held`` bitmap, which may be null."""
    bits = coalesce(try_element_at("days_held", _day_word_index()), lit(0))
    return bits.bitwiseAND(_day_bit_mask()) == 0


def _day_word_index() -> Column:
    return shiftright(unix_date("date_"), 6)


def _day_bit_mask() -> Column:
    return expr("shiftleft(1L, unix_date(date_) & 63)")
