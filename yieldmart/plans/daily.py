"""The daily run: load one day's responses into the warehouse and refresh the marts.

Every step is idempotent, and progress is checkpointed after each one. An interrupted run can
therefore be restarted and resumes at the unfinished step. The run day is always passed in and is
never read from the system clock.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from yieldmart.operators.keyed import max_subquery, row_counts, union_all
from yieldmart.operators.skew import salted_join
from yieldmart.plans.core import (
    build_core_steps,
    merge_staging,
    get_staged_run_day,
    with_dimension_names,
)
from yieldmart.plans.marts import (
    pool_coefficients,
    refresh_marts,
    refresh_pool_yield_mart,
)
from yieldmart.plans.ratings import store_ratings
from yieldmart.plans.setup import control_totals, copy_tables, set_up
from yieldmart.plans.staging import empty_staging, stage_feeds
from yieldmart.settings import DEFAULTS, Settings
from yieldmart.sources.feeds import (
    list_fetch_days,
    filter_by_fetch_day,
    filter_by_feed,
    with_outcome,
)
from yieldmart.sources.landing import read_landing_zone
from yieldmart.sources.warehouse import Warehouse
from yieldmart.tables import (
    POOL_TOKEN_BRIDGE,
    CORE_TABLES,
    FEED_RESPONSES,
    HISTORY,
    MART_TABLES,
    POOL_MEASURES,
    POOL_YIELD_MART,
    POOLS,
    REWARD_TOKEN_MART,
    STAGED_HISTORY,
    STAGING_TABLES,
    TOKEN_RATINGS,
    TOKENS,
    Table,
)

log = logging.getLogger(__name__)

STEPS = (
    "staging",
    "dimensions",
    "snapshots",
    "history",
    "clearing",
    "ratings",
    "marts",
)
_RUN_LOG = "_runs"


class RunRejectedError(ValueError):
    """Raised if a run would corrupt the warehouse. ``reason`` is 'older_day' or 'no_pool_list'."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(message)
        self.reason = reason


def run_day(
    spark: SparkSession,
    location: str,
    day: date,
    landing: str | None = None,
    settings: Settings = DEFAULTS,
    until: str = STEPS[-1],
    resume: bool = True,
    force: bool = False,
) -> None:
    """Load the responses fetched on ``day`` into the warehouse at ``location``.

    Args:
        spark: The Spark session.
        location: The warehouse location. A new warehouse is initialized first.
        day: The fetch day to load, and the date of the run's snapshots and ratings.
        landing: The landing zone from which the day's responses are copied into
            ``feed_responses``. If omitted, the responses must already be in that table.
        settings: The business rules.
        until: The last of ``STEPS`` to run.
        resume: If the last run was for this day and was interrupted, skip its completed steps.
            A completed day always reruns from the start, to pick up late-arriving data.
        force: Skip the safety checks that could reject the run.

    Raises:
        RunRejectedError: A later day is already loaded, so the ratings would have look-ahead bias
            and the marts would revert to an earlier day; or the day has no usable pool list, so
            the run would empty the main mart. No staging, core or mart table is changed.
    """
    warehouse = Warehouse(spark, location)
    set_up(warehouse)
    steps: dict[str, Callable[[], object]] = {
        "staging": partial(_stage_day, warehouse, day, settings),
        **build_core_steps(warehouse, day, settings.revisit_old_snapshots),
        "clearing": partial(empty_staging, warehouse),
        "ratings": partial(store_ratings, warehouse, day, settings),
        "marts": partial(refresh_marts, warehouse, day),
    }
    run_log = warehouse.journal(_RUN_LOG)
    last_run = run_log.newest().content
    finished = last_run and last_run.get("finished") or ""

    def record_progress(completed_steps: int) -> None:
        latest_finished_day = (
            max(finished, str(day)) if completed_steps == len(STEPS) else finished
        )
        entry = {
            "day": str(day),
            "done": STEPS[:completed_steps],
            "finished": latest_finished_day,
        }
        run_log.record(entry, after=run_log.newest().number)

    if (
        resume
        and last_run
        and last_run["day"] == str(day)
        and len(last_run["done"]) < len(STEPS)
    ):
        start_index = len(last_run["done"])
    else:
        if not force:
            _reject_out_of_order_run(warehouse, day, finished)
        if landing:
            # Staging reads the request columns repeatedly; in JSON, each read scans the bodies too.
            responses = filter_by_fetch_day(read_landing_zone(spark, landing), day)
            warehouse.append(FEED_RESPONSES, responses, f"fetched {day}")
        if not force:
            _require_pool_list(warehouse, day)
        # Reset progress: staging is about to be truncated, so no earlier run may resume from it.
        start_index = 0
        record_progress(start_index)
    for step_index in range(start_index, STEPS.index(until) + 1):
        log.info("%s: %s", day, STEPS[step_index])
        steps[STEPS[step_index]]()
        record_progress(step_index + 1)


def delete_runs_after(warehouse: Warehouse, day: date) -> None:
    """Reset the run log to ``day``, so later runs cannot be resumed or block an earlier day."""
    run_log = warehouse.journal(_RUN_LOG)
    entry_number, last_run = run_log.newest()
    finished = last_run and last_run.get("finished") or ""
    if last_run and max(last_run["day"], finished) > str(day):
        entry = {"day": str(day), "done": STEPS, "finished": min(finished, str(day))}
        run_log.record(entry, after=entry_number)


def _reject_out_of_order_run(warehouse: Warehouse, day: date, finished: str) -> None:
    later_snapshot = (
        warehouse.read(POOLS).filter(col("date_") > day).select("date_").first()
    )
    if later_snapshot or finished > str(day):
        later_day = later_snapshot.date_ if later_snapshot else finished
        raise RunRejectedError(
            "older_day", f"{day} is older than the run of {later_day}"
        )


def _require_pool_list(warehouse: Warehouse, day: date) -> None:
    pool_responses = filter_by_feed(
        warehouse.read_partitions(FEED_RESPONSES, [day]), "pools"
    )
    if (
        with_outcome(pool_responses)
        .filter("outcome = 'ok' and data_size > 0")
        .isEmpty()
    ):
        raise RunRejectedError(
            "no_pool_list", f"No usable pool list was fetched on {day}"
        )


def _stage_day(warehouse: Warehouse, day: date, settings: Settings) -> None:
    # Rows left by an interrupted run would be loaded twice, and its tokens with the wrong date.
    empty_staging(warehouse)
    responses = warehouse.read_partitions(FEED_RESPONSES, [day])
    stage_feeds(warehouse, responses, settings, batch=f"fetched {day}")


def recover_backlog(warehouse: Warehouse) -> None:
    """Merge the batches that failed runs left in staging and refresh the main mart.

    Ratings are not recomputed. Without staged pools there is no run day: history points are still
    merged, but the undated tokens remain in staging and the mart is not refreshed.
    """
    day = get_staged_run_day(warehouse)
    merge_staging(warehouse, day)
    if day is None:
        warehouse.truncate(STAGED_HISTORY)
    else:
        empty_staging(warehouse)
        refresh_pool_yield_mart(warehouse, day)


def snapshot_contents(warehouse: Warehouse) -> DataFrame:
    """Return pool snapshots with dimension names and counts of history points and reward tokens."""
    history_counts = (
        warehouse.read(HISTORY)
        .groupBy(col("pool_id").alias("id"))
        .agg(count("*").alias("history_points"))
    )
    quoted_addresses = warehouse.read(TOKENS).selectExpr(
        "contract_addr as rew_token_addr", "true as quoted"
    )
    address_counts = (
        salted_join(
            warehouse.read(POOL_TOKEN_BRIDGE),
            quoted_addresses.distinct(),
            ["rew_token_addr"],
            "left",
        )
        .groupBy("pool_id")
        .agg(
            count("*").alias("reward_addresses"),
            count("quoted").alias("quoted_addresses"),
        )
    )
    count_columns = ["history_points", "reward_addresses", "quoted_addresses"]
    return (
        with_dimension_names(warehouse, warehouse.read(POOLS), how="left")
        .join(history_counts, "id", "left")
        .join(address_counts, "pool_id", "left")
        .select(
            "pool_id",
            "date_",
            "chain",
            "project_name",
            "symbol",
            *POOL_MEASURES,
            *count_columns,
        )
        .fillna(0, count_columns)
    )


def _branch_for_runs(
    spark: SparkSession, location: str, tables: Sequence[Table] = CORE_TABLES
) -> tuple[Warehouse, list[date]]:
    source = Warehouse(spark, location)
    warehouse = source.branch(tables)
    warehouse.create([*STAGING_TABLES, *CORE_TABLES, *MART_TABLES])
    # Copy the responses into a partitioned table once, to avoid a full scan in every daily run.
    copy_tables(source, warehouse, [FEED_RESPONSES])
    return warehouse, list_fetch_days(warehouse.read(FEED_RESPONSES))


def daily_run(spark: SparkSession, location: str) -> DataFrame:
    """Run every fetch day on a branch of the core tables and return the final main mart."""
    warehouse, days = _branch_for_runs(spark, location)
    for day in days:
        run_day(spark, warehouse.location, day, force=True)
    return warehouse.read(POOL_YIELD_MART)


def daily_run_latest_only(spark: SparkSession, location: str) -> DataFrame:
    """Run every fetch day on a branch without adding history or ratings to older snapshots.

    Returns the final main mart with each pool's history and rating row counts.
    """
    warehouse, days = _branch_for_runs(spark, location)
    settings = Settings(revisit_old_snapshots=False)
    for day in days:
        run_day(spark, warehouse.location, day, settings=settings, force=True)
    history_counts = warehouse.read(HISTORY).groupBy(col("pool_id").alias("id")).count()
    by_pool = history_counts.join(warehouse.read(POOLS), "id").groupBy("pool_id")
    return (
        warehouse.read(POOL_YIELD_MART)
        .join(by_pool.agg(F.sum("count").alias("history_rows")), "pool_id")
        .join(pool_coefficients(warehouse).select("pool_id", "rating_rows"), "pool_id")
    )


def refuse_unsafe_runs(spark: SparkSession, location: str) -> DataFrame:
    """Exercise the safety checks and return the outcome and row counts of each attempted run.

    Runs every fetch day, then attempts a day with no responses and a rerun of the first day.
    """
    warehouse, days = _branch_for_runs(spark, location)
    refresh_marts(warehouse, max_subquery(warehouse.read(POOLS), "date_"))
    if not days:
        return _row_counts_after_run(warehouse, 0, None, "").limit(0)
    run_summaries = []
    for attempt, day in enumerate([*days, days[-1] + timedelta(days=1), days[0]], 1):
        try:
            run_day(spark, warehouse.location, day)
            outcome = "done"
        except RunRejectedError as error:
            outcome = error.reason
        run_summaries.append(_row_counts_after_run(warehouse, attempt, day, outcome))
    return union_all(run_summaries)


def _row_counts_after_run(
    warehouse: Warehouse, attempt: int, day: date | None, outcome: str
) -> DataFrame:
    mart = warehouse.read(POOL_YIELD_MART)
    return row_counts(
        pool_snapshots=warehouse.read(POOLS),
        history_rows=warehouse.read(HISTORY),
        rating_rows=warehouse.read(TOKEN_RATINGS),
        pool_mart_rows=mart,
        token_mart_rows=warehouse.read(REWARD_TOKEN_MART),
    ).select(
        lit(attempt).alias("attempt"),
        lit(day).cast("date").alias("run_day"),
        lit(outcome).alias("outcome"),
        "*",
        mart.selectExpr("sum(cast(tvllag7d as decimal(38,0)))")
        .scalar()
        .alias("lag_total"),
    )


def daily_run_restart(spark: SparkSession, location: str) -> DataFrame:
    """Simulate restarts and return control totals, which must match an uninterrupted ``daily_run``.

    The last day's run is interrupted after staging, midway through the core load and after
    rating, and is resumed each time. After it completes, it is rerun once more.
    """
    warehouse, days = _branch_for_runs(spark, location)
    for day in days:
        stop_steps = (
            ["staging", "snapshots", "ratings", "marts"] if day == days[-1] else []
        )
        for until in [*stop_steps, "marts"]:
            run_day(spark, warehouse.location, day, until=until, force=True)
    tables = [*STAGING_TABLES, *CORE_TABLES, *MART_TABLES]
    return control_totals({table.name: warehouse.read(table) for table in tables})


def first_load(spark: SparkSession, location: str) -> DataFrame:
    """Backfill a new warehouse from the responses alone, day by day, and return its snapshots."""
    warehouse, days = _branch_for_runs(spark, location, tables=[])
    for day in days:
        run_day(spark, warehouse.location, day, until="clearing", force=True)
    return snapshot_contents(warehouse)


def backlog_to_mart(spark: SparkSession, location: str) -> DataFrame:
    """Recover the staged backlog on a branch of the warehouse and return the main mart."""
    warehouse = Warehouse(spark, location).branch([*STAGING_TABLES, *CORE_TABLES])
    warehouse.create([POOL_YIELD_MART])
    recover_backlog(warehouse)
    return warehouse.read(POOL_YIELD_MART)
