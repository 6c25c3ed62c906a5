"""Streaming jobs over raw responses. Their output is independent of arrival order and batching.

State from earlier micro-batches is kept in Spark's state store, so each batch processes only its
own rows. Responses are accepted however late they arrive, so no watermark ever evicts that state.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from yieldmart.functions.yields import impute_apy_split
from yieldmart.operators.keyed import first_per_key
from yieldmart.operators.validation import get_valid_rows, apply_rules
from yieldmart.plans.core import PROJECT
from yieldmart.plans.staging import (
    POOL_RULES,
    filter_pool_entries,
    build_quarantine_rows,
)
from yieldmart.session import cached
from yieldmart.settings import DEFAULTS, Settings
from yieldmart.sources import feeds
from yieldmart.sources.warehouse import Warehouse, read_table
from yieldmart.streaming.replay import StreamingJob, replay
from yieldmart.streaming.sinks import append_batch, start, upsert
from yieldmart.tables import (
    BY_DAY,
    FEED_RESPONSES,
    POOL_MEASURES,
    REJECTED_ROWS,
    Partitioning,
    Table,
    key_buckets,
)

_HEALTH_STATUSES = ("ok", "throttled", "failed")
_MARKET_METRICS = ("mcap", "price_change_24h", "price_change_200d")
_LINEAGE_COLUMNS = {"response_id": "bigint", "pos": "int"}
_MIN_SALT_COUNT = 8

POOL_SNAPSHOTS = Table(
    "live_pool_snapshots",
    "live",
    {
        "pool_id": "string",
        "date_": "date",
        "chain": "string",
        "project": "string",
        "symbol": "string",
        **POOL_MEASURES,
        **_LINEAGE_COLUMNS,
    },
    key=("pool_id", "date_"),
    partitioning=BY_DAY,
)
REJECTED_ENTRIES = replace(REJECTED_ROWS, name="rejected_live_entries")
TOKEN_MARKET = Table(
    "live_token_market",
    "live",
    {
        "platform": "string",
        "address": "string",
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "symbol": "string",
        **dict.fromkeys(_MARKET_METRICS, "double"),
    },
    key=("platform", "address"),
    nullable=("symbol", *_MARKET_METRICS),
    partitioning=key_buckets("platform", "address"),
)
FEED_HEALTH = Table(
    "feed_health",
    "live",
    {
        "feed": "string",
        "window_start": "timestamp_ntz",
        **dict.fromkeys(("responses", *_HEALTH_STATUSES), "bigint"),
    },
    key=("feed", "window_start"),
    partitioning=Partitioning("fetch_day", "to_date(window_start)"),
)
TRACKED_SERIES = Table(
    "kept_series",
    "live",
    {
        "response_id": "bigint",
        "pool_id": "string",
        "fetch_day": "date",
        "points": "int",
    },
    key=("response_id",),
    partitioning=Partitioning("fetch_day"),
)


def track_pool_snapshots(
    responses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert the first valid entry per pool and fetch day, and quarantine invalid entries."""
    rules = [PROJECT.rule if rule.column == "project" else rule for rule in POOL_RULES]
    warehouse.create([REJECTED_ENTRIES])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as checked_df:
            valid_df = get_valid_rows(checked_df).withColumns(
                {"date_": col("fetch_day"), **impute_apy_split()}
            )
            upsert(
                warehouse,
                POOL_SNAPSHOTS,
                valid_df,
                *_LINEAGE_COLUMNS,
                pick=first_per_key,
            )
            rejected_df = build_quarantine_rows({POOL_SNAPSHOTS: checked_df})
            append_batch(warehouse, REJECTED_ENTRIES, rejected_df, batch_id)

    entries_df = apply_rules(
        filter_pool_entries(responses, settings, exact=True), rules
    )
    return start(entries_df, warehouse, POOL_SNAPSHOTS, write_batch, every)


def track_token_market(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the market data from each token's most recently fetched document."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        documents_df = feeds.extract_token_documents(batch_df).dropna(
            subset=list(TOKEN_MARKET.key)
        )
        upsert(warehouse, TOKEN_MARKET, documents_df, "fetched_at", "response_id")

    return start(responses, warehouse, TOKEN_MARKET, write_batch, every)


def track_feed_health(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count each feed's successful, throttled and failed responses in ten-minute windows."""
    status = (
        when(col("outcome") == "ok", "ok")
        .when(col("outcome") == "throttled", "throttled")
        .otherwise("failed")
    )
    status_counts = [count_if(status == name).alias(name) for name in _HEALTH_STATUSES]
    windowed_df = (
        feeds.with_outcome(responses)
        .select("response_id", "feed", "fetched_at", "outcome")
        .transform(feeds.landed_once)
        .groupBy("feed", window("fetched_at", "10 minutes"))
        .agg(count("*").alias("responses"), *status_counts)
        .withColumn("window_start", col("window.start"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert(warehouse, FEED_HEALTH, batch_df, "responses")

    return start(windowed_df, warehouse, FEED_HEALTH, write_batch, every, mode="update")


def match_kept_series(
    responses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Append history responses that join to a tracked pool on their fetch day.

    Either side of the stream-stream join may arrive first.
    """
    join_keys = ["fetch_day", "pool_id"]
    salt_count = _compute_state_salt_count(warehouse)
    tracked_pools_df = (
        filter_pool_entries(responses, settings)
        .select(*join_keys)
        .dropDuplicates(join_keys)
        .withColumn("salt", explode(sequence(lit(0), lit(salt_count - 1))))
    )
    history_df = (
        feeds.with_outcome(feeds.filter_by_feed(responses, "history"))
        .filter("outcome = 'ok'")
        .selectExpr("response_id", *join_keys, "data_size as points")
        .transform(feeds.landed_once)
        .withColumn("salt", pmod(F.hash("response_id"), lit(salt_count)))
    )
    write_batch = partial(append_batch, warehouse, TRACKED_SERIES)
    return start(
        history_df.join(tracked_pools_df, [*join_keys, "salt"]),
        warehouse,
        TRACKED_SERIES,
        write_batch,
        every,
    )


def _compute_state_salt_count(warehouse: Warehouse) -> int:
    """Return the number of salts used to spread a frequently polled pool across state keys.

    Every tracked pool is replicated once per salt, so the count scales with the square root of the
    number of state partitions. Like that number, it is fixed when the job first starts.
    """
    journal = warehouse.journal(f"_streams/{TRACKED_SERIES.name}-salts")
    if journal.newest().content is None:
        num_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
        journal.record(
            {"salts": max(_MIN_SALT_COUNT, 2 * math.isqrt(num_partitions))}, after=0
        )
    return journal.newest().content["salts"]


def _replay_responses(
    spark: SparkSession, location: str, job: StreamingJob
) -> Warehouse:
    return replay(read_table(spark, location, FEED_RESPONSES), "response_id", job)


def stream_pool_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Replay all stored responses and return the daily pool snapshots."""
    return (
        _replay_responses(spark, location, track_pool_snapshots)
        .read(POOL_SNAPSHOTS)
        .drop(*_LINEAGE_COLUMNS)
    )


def stream_latest_token_market(spark: SparkSession, location: str) -> DataFrame:
    """Replay all stored responses and return each token's latest market data."""
    return _replay_responses(spark, location, track_token_market).read(TOKEN_MARKET)


def stream_feed_health(spark: SparkSession, location: str) -> DataFrame:
    """Replay all stored responses and return windowed health metrics for the four feeds."""
    return _replay_responses(spark, location, track_feed_health).read(FEED_HEALTH)


def stream_history_of_kept_pools(spark: SparkSession, location: str) -> DataFrame:
    """Replay all stored responses and return the history responses of tracked pools."""
    return _replay_responses(spark, location, match_kept_series).read(TRACKED_SERIES)
