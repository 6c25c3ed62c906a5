"""Time series reports on pool history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lead,
    lit,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from yieldmart.functions.yields import total_value_locked, value_weighted_mean
from yieldmart.operators.keyed import max_subquery, last_per_key
from yieldmart.operators.ranking import median_from_ranks, rank_distinct_values
from yieldmart.operators.series import (
    truncate_to_day,
    daily_series,
    point_lags_on,
    with_calendar_lags,
    with_row_lags,
)
from yieldmart.operators.skew import salted_join
from yieldmart.plans.core import history_by_pool, prune_history_by_min_id
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import read_table, read_tables
from yieldmart.tables import HISTORY, LAGS, POOLS, STAGED_HISTORY, STAGED_POOLS


def series_with_symbol(staged_points: DataFrame, staged_pools: DataFrame) -> DataFrame:
    """Join each staged pool's daily series to its most recently staged symbol."""
    symbols = last_per_key(
        staged_pools.select("pool_id", "id", "symbol"), ["pool_id"], "id"
    )
    return daily_series(staged_points).join(symbols.drop("id"), "pool_id")


def rolling_yield(series: DataFrame, days: int = 30) -> DataFrame:
    """Compute each pool's APY range, mean and volatility over a trailing window of ``days``."""
    window = (
        Window.partitionBy("pool_id").orderBy("day_number").rangeBetween(1 - days, 0)
    )
    return series.withColumn("day_number", unix_date("date_")).select(
        "pool_id",
        "date_",
        "apy",
        count("*").over(window).cast("int").alias("points"),
        F.min("apy").over(window).alias("min_apy"),
        F.max("apy").over(window).alias("max_apy"),
        avg(col("apy").cast("double")).over(window).alias("mean_apy"),
        stddev_samp(col("apy").cast("double")).over(window).alias("stddev_apy"),
    )


def max_drawdowns(series: DataFrame) -> DataFrame:
    """Compute each pool's maximum TVL drawdown, with its peak, trough and recovery dates."""
    pool_window = Window.partitionBy("pool_id")
    running_window = pool_window.orderBy("date_").rowsBetween(
        Window.unboundedPreceding, 0
    )
    day = col("date_")
    tvl = col("tvlusd")
    peak = col("peak")
    decline = (peak.cast("decimal(20,0)") - tvl).cast("double")
    drawdown = when(peak > 0, decline / peak).otherwise(0.0)
    trough = struct((-drawdown).alias("depth"), "date_", "peak")
    worst = col("worst")
    return (
        series.withColumn("peak", F.max(tvl).over(running_window))
        .withColumn("worst", F.min(when(drawdown > 0, trough)).over(pool_window))
        .groupBy("pool_id", "worst")
        .agg(
            coalesce(-worst["depth"], lit(0.0)).alias("max_drawdown"),
            F.min(when(tvl == worst["peak"], day)).alias("peak_date"),
            worst["peak"].alias("peak_tvl"),
            worst["date_"].alias("trough_date"),
            F.min(when((day > worst["date_"]) & (tvl >= worst["peak"]), day)).alias(
                "recovered_on"
            ),
        )
        .drop("worst")
    )


def find_date_gaps(staged_points: DataFrame) -> DataFrame:
    """Find the ranges of missing calendar days within each pool's series."""
    next_day = lead("date_").over(Window.partitionBy("pool_id").orderBy("date_"))
    days = truncate_to_day(staged_points).select("pool_id", "date_").distinct()
    return days.select(
        "pool_id",
        date_add("date_", 1).alias("gap_start"),
        date_sub(next_day, 1).alias("gap_end"),
        (datediff(next_day, "date_") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def reconcile_staged_history(
    staged_points: DataFrame, snapshots: DataFrame, history: DataFrame
) -> DataFrame:
    """Reconcile each pool's staged days against the stored history of its latest snapshot."""
    latest = last_per_key(
        snapshots.select("pool_id", "id", "date_"), ["pool_id"], "date_"
    )
    measures = struct("tvlusd", "apy")
    stored = history_by_pool(history, latest).select(
        "pool_id", "date_", measures.alias("stored")
    )
    staged = daily_series(staged_points).select(
        "pool_id", "date_", measures.alias("staged")
    )

    is_stored = col("stored").isNotNull()
    watermark = F.max(when(is_stored, col("date_"))).over(Window.partitionBy("pool_id"))
    is_before_watermark = (col("date_") < col("stored_until")).eqNullSafe(True)
    return (
        staged.join(stored, ["pool_id", "date_"], "full")
        .withColumn("stored_until", watermark)
        .filter(col("staged").isNotNull())
        .groupBy("pool_id", "stored_until")
        .agg(
            count_if(~is_stored & ~is_before_watermark).alias("new_days"),
            count_if(~is_stored & is_before_watermark).alias("late_days"),
            count_if(col("staged") != col("stored")).alias("revised_days"),
            count_if(col("staged") == col("stored")).alias("known_days"),
        )
    )


def growth_ranks(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the latest snapshots' APY change and TVL growth per lag, ranked by TVL growth."""
    run_day = max_subquery(snapshots, "date_")
    current = snapshots.filter(col("date_") == run_day)
    series = history_by_pool(prune_history_by_min_id(history, current), current)
    horizons = []
    for lag in LAGS:
        lagged_tvl = col(f"tvllag{lag}d")
        tvl_change = (col("tvlusd").cast("decimal(20,0)") - lagged_tvl).cast("double")
        horizons.append(
            struct(
                lit(lag).alias("horizon"),
                (col("apy") - col(f"apylag{lag}d")).alias("apy_change"),
                when(lagged_tvl > 0, tvl_change / lagged_tvl).alias("tvl_growth"),
            )
        )
    changes = materialize(
        point_lags_on(series, "pool_id", run_day)
        .select("pool_id", inline(array(*horizons)))
        .filter(col("apy_change").isNotNull()),
        "momentum",
    )
    ranks = rank_distinct_values(changes, ["horizon"], "tvl_growth")
    return salted_join(changes, ranks, ["horizon", "tvl_growth"], "left").selectExpr(
        *changes.columns, "above + 1 as growth_rank"
    )


def market_index(series: DataFrame) -> DataFrame:
    """Aggregate ``series_with_symbol`` by symbol and day: TVL, weighted mean and median APY."""
    group_cols = ["symbol", "date_"]
    apy_ranks = rank_distinct_values(
        series, group_cols, "apy", tvlusd=total_value_locked()
    )
    return apy_ranks.groupBy(*group_cols).agg(
        F.sum("ties").alias("pools"),
        total_value_locked().alias("tvlusd"),
        value_weighted_mean("apy").alias("mean_apy"),
        median_from_ranks("apy").alias("median_apy"),
    )


def _snapshot_series(spark: SparkSession, location: str) -> DataFrame:
    history = read_table(spark, location, HISTORY)
    return history.selectExpr("pool_id as snapshot_id", "date_", "tvlusd", "apy")


def history_lags(spark: SparkSession, location: str) -> DataFrame:
    """Return every stored point with TVL and APY lagged by 7, 30 and 90 rows."""
    return with_row_lags(_snapshot_series(spark, location), "snapshot_id")


def calendar_day_lags(spark: SparkSession, location: str) -> DataFrame:
    """Return TVL and APY as of 7, 30 and 90 calendar days before every stored point."""
    series = _snapshot_series(spark, location)
    return with_calendar_lags(series, "snapshot_id").drop("tvlusd", "apy")


def rolling_apy_stats(spark: SparkSession, location: str) -> DataFrame:
    """Report the 30-day rolling mean, range and volatility of each staged pool's APY."""
    return rolling_yield(daily_series(read_table(spark, location, STAGED_HISTORY)))


def tvl_drawdown(spark: SparkSession, location: str) -> DataFrame:
    """Report each staged pool's maximum TVL drawdown and recovery date."""
    return max_drawdowns(daily_series(read_table(spark, location, STAGED_HISTORY)))


def history_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Report gaps in the staged series, which silently lengthen the mart's row-based lags."""
    return find_date_gaps(read_table(spark, location, STAGED_HISTORY))


def late_and_revised_points(spark: SparkSession, location: str) -> DataFrame:
    """Count each pool's staged days that are new, late-arriving, revised or unchanged."""
    return reconcile_staged_history(
        *read_tables(spark, location, STAGED_HISTORY, POOLS, HISTORY)
    )


def pool_momentum(spark: SparkSession, location: str) -> DataFrame:
    """Rank the current pools by TVL growth over 7, 30 and 90 points."""
    return growth_ranks(*read_tables(spark, location, POOLS, HISTORY))


def daily_yield_index(spark: SparkSession, location: str) -> DataFrame:
    """Build a daily market index per stablecoin, counting each pool once per day."""
    staged = read_tables(spark, location, STAGED_HISTORY, STAGED_POOLS)
    return market_index(series_with_symbol(*staged))
