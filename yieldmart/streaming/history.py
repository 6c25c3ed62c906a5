"""Streaming jobs over staged history points.

Per-pool state is kept in Spark's state store (see ``pool_state``), so a micro-batch processes only
the pools it contains and never reads the stored history.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yieldmart.functions.yields import impute_apy_split
from yieldmart.session import configured
from yieldmart.sources.warehouse import Warehouse, read_table
from yieldmart.streaming.pool_state import (
    SMALL_ARROW_BATCH_CONFIG,
    compute_lag_updates,
    new_days,
)
from yieldmart.streaming.replay import replay
from yieldmart.streaming.sinks import append_batch, overwrite_by_key, start
from yieldmart.tables import (
    LAG_COLUMNS,
    PERCENT,
    POINT_MEASURES,
    STAGED_HISTORY,
    Table,
    key_buckets,
)

DAILY_HISTORY = Table(
    "live_pool_history",
    "live",
    {"pool_id": "string", "date_": "date", "source_id": "bigint", **POINT_MEASURES},
    key=("pool_id", "date_"),
)
CURRENT_LAGS = Table(
    "live_pool_lags",
    "live",
    {
        "pool_id": "string",
        "points": "bigint",
        "date_": "date",
        "tvlusd": "bigint",
        "apy": PERCENT,
        **LAG_COLUMNS,
    },
    key=("pool_id",),
    nullable=tuple(LAG_COLUMNS),
    partitioning=key_buckets("pool_id"),
)


def ingest_history(
    points: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the first point received per pool and day, however late, and ignore revisions."""
    new_points_df = (
        new_days(points)
        .withColumnRenamed("id", "source_id")
        .withColumns(impute_apy_split())
    )
    write_batch = partial(append_batch, warehouse, DAILY_HISTORY)
    with configured(points.sparkSession, SMALL_ARROW_BATCH_CONFIG):
        return start(new_points_df, warehouse, DAILY_HISTORY, write_batch, every)


def track_lags(
    points: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each pool's latest point and lags, rewriting only the buckets of changed pools."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        overwrite_by_key(warehouse, CURRENT_LAGS, batch_df)

    lags_df = compute_lag_updates(points)
    with configured(points.sparkSession, SMALL_ARROW_BATCH_CONFIG):
        return start(
            lags_df, warehouse, CURRENT_LAGS, write_batch, every, mode="update"
        )


def stream_history_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Replay all staged points in insertion order and return each pool's daily series."""
    points_df = read_table(spark, location, STAGED_HISTORY)
    return replay(points_df, "id", ingest_history).read(DAILY_HISTORY)


def stream_history_lags(spark: SparkSession, location: str) -> DataFrame:
    """Replay all staged points and return each pool's latest point and lags."""
    points_df = read_table(spark, location, STAGED_HISTORY)
    return replay(points_df, "id", track_lags).read(CURRENT_LAGS)
