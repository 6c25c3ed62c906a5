"""Registry of the queries that can be run by name.

A query takes a SparkSession and the path of a warehouse, or of a directory of ``<table>.parquet``
exports, and returns a DataFrame. It never writes to that path: a query that loads or updates
tables does so in a branch under ``spark.checkpoint.dir``, which makes it a dry run of its job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yieldmart.models import backtest, clusters, prediction, rating, segments
from yieldmart.plans import (
    archive,
    core,
    daily,
    maintenance,
    marts,
    publish,
    ratings,
    rollback,
    setup,
    staging,
)
from yieldmart.reports import drift, earnings, history, pools, quality, sketches, tokens
from yieldmart.reports import feeds as feed_reports
from yieldmart.sources import feeds, landing
from yieldmart.streaming import history as history_streams
from yieldmart.streaming import ratings as rating_streams
from yieldmart.streaming import responses as response_streams

Query = Callable[[SparkSession, str], DataFrame]

_ALL_QUERIES: tuple[Query, ...] = (
    daily.daily_run,
    daily.daily_run_latest_only,
    daily.daily_run_restart,
    daily.refuse_unsafe_runs,
    daily.first_load,
    daily.backlog_to_mart,
    setup.create_warehouse,
    setup.clear_staging,
    staging.load_staging,
    staging.stage_pools,
    staging.stage_pool_history,
    staging.stage_reward_tokens,
    staging.platform_map,
    staging.token_requests,
    core.load_core,
    core.load_dimensions,
    core.load_pool_snapshots,
    core.load_token_snapshots,
    core.load_pool_history,
    core.load_pool_token_bridge,
    ratings.rate_tokens,
    ratings.rate_tokens_at_levels,
    marts.pool_yield_mart,
    marts.reward_token_mart,
    marts.pool_coefficient,
    publish.publish_marts_to_database,
    maintenance.repair_apy_split,
    maintenance.compact_history,
    maintenance.compact_ratings,
    maintenance.upsert_history_revisions,
    maintenance.sync_pool_token_bridge,
    archive.archive_old_snapshots,
    rollback.roll_back_runs,
    feeds.read_pool_feed,
    feeds.read_history_feed,
    feeds.read_platform_feed,
    feeds.read_token_feed,
    landing.read_landed_files,
    feed_reports.filter_pools,
    feed_reports.history_of_kept_pools,
    feed_reports.resolve_token_documents,
    feed_reports.route_responses,
    feed_reports.pool_filter_funnel,
    feed_reports.enforce_column_rules,
    feed_reports.fetch_retry_report,
    drift.feed_schema_drift,
    quality.check_keys,
    quality.distinct_token_rows,
    quality.apy_split_audit,
    quality.reconcile_snapshots_with_history,
    quality.mart_coverage,
    pools.current_pool_yields,
    pools.weighted_apy_as_of,
    pools.top_pools_by_weighted_apy,
    pools.yield_cube,
    pools.pool_churn,
    tokens.token_coefficient,
    tokens.pool_token_ratings,
    tokens.reward_token_exposure,
    tokens.token_address_conflicts,
    tokens.shared_token_groups,
    tokens.rank_clusters,
    tokens.rating_transitions,
    history.history_lags,
    history.calendar_day_lags,
    history.rolling_apy_stats,
    history.tvl_drawdown,
    history.history_gaps,
    history.late_and_revised_points,
    history.pool_momentum,
    history.daily_yield_index,
    earnings.realised_yields,
    sketches.approx_apy_quantiles,
    sketches.approx_active_pools,
    sketches.approx_frequent_reward_tokens,
    rating.rating_levels,
    rating.rate_tokens_by_day,
    rating.score_staged_tokens,
    clusters.kmeans_1d,
    clusters.cluster_count_sweep,
    clusters.warm_start_ratings,
    segments.token_risk_segments,
    prediction.predict_stored_ratings,
    prediction.apy_lag_regression,
    backtest.backtest_ratings,
    response_streams.stream_pool_snapshots,
    response_streams.stream_latest_token_market,
    response_streams.stream_feed_health,
    response_streams.stream_history_of_kept_pools,
    history_streams.stream_history_ingest,
    history_streams.stream_history_lags,
    rating_streams.stream_weighted_apy,
    rating_streams.stream_token_clusters,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _ALL_QUERIES}
