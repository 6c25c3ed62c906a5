"""Tests for the daily run from raw responses to marts, including failure recovery."""

from __future__ import annotations
from decimal import Decimal
from functools import partial
from unittest.mock import Mock

import pytest

from tests.support.builders import (
    BASE_DATE,
    InputTableBuilder,
    day,
    make_success_response,
)
from tests.support.compare import (
    assert_same_rows,
    records,
    collect_sorted_tuples,
)
from tests.support.scenario import build_scenario
from yieldmart import tables as t
from yieldmart.plans import daily
from yieldmart.reports.quality import check_key_constraints
from yieldmart.session import run_together
from yieldmart.settings import Settings
from yieldmart.sources.warehouse import Warehouse

COUNTED_TABLES = (
    t.POOLS,
    t.HISTORY,
    t.TOKENS,
    t.POOL_TOKEN_BRIDGE,
    t.TOKEN_RATINGS,
    *t.MART_TABLES,
)


def counts(warehouse: Warehouse, tables=COUNTED_TABLES) -> list[int]:
    return [warehouse.read(table).count() for table in tables]


@pytest.fixture(scope="module")
def first_day(spark, tmp_path_factory) -> Warehouse:
    location = build_scenario().export(tmp_path_factory.mktemp("scenario"))
    daily.run_day(spark, location, BASE_DATE)
    return Warehouse(spark, location)


@pytest.fixture
def second_day(first_day) -> Warehouse:
    """Return an isolated warehouse branch ready for the second day's run."""
    return first_day.branch(
        [t.FEED_RESPONSES, *t.CORE_TABLES, *t.MART_TABLES, t.UNRESOLVED_TOKENS]
    )


def test_first_day_loads_core_and_truncates_staging(first_day):
    assert counts(first_day) == [6, 150, 6, 9, 6, 4, 6]
    assert counts(first_day, t.STAGING_TABLES) == [0, 0, 0]


def test_ratings_rank_by_signed_mean_so_opposite_price_changes_cancel(first_day):
    mart_df = first_day.read(t.REWARD_TOKEN_MART)
    assert collect_sorted_tuples(mart_df, "contract_addr", *t.RATINGS) == [
        ("A", 4, 5, 5, 5, 5, 5),
        ("B", 3, 4, 4, 4, 2, 4),
        ("C", 2, 3, 3, 3, 3, 3),
        ("D", 1, 2, 2, 2, 4, 2),
        ("E", 5, 1, 1, 1, 1, 1),
        ("F", 5, 1, 1, 1, 1, 1),
    ]
    scores = [
        120 * coef
        for _, coef in collect_sorted_tuples(mart_df, "contract_addr", "rew_token_coef")
    ]
    assert scores == pytest.approx([119, 79, 59, 39, 4, 4])


def test_pool_mart_discounts_rewards_and_uses_row_based_lags(first_day):
    mart_df = first_day.read(t.POOL_YIELD_MART)
    assert_same_rows(
        collect_sorted_tuples(
            mart_df, "pool_id", "apyreward_coef", "apyreward_weighted", "apy_weighted"
        ),
        [
            ("ordinary", 0.825, 3.3, 5.3),
            ("unsplit", 59 / 120, 590 / 120, 590 / 120),
            ("unrated", 0.0, 0.0, 3.0),
            ("risky", 47 / 360, 47 / 120, 47 / 120),
        ],
    )
    lags = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(mart_df, "pool_id", *t.LAG_COLUMNS)
    }
    assert lags["ordinary"][::2] == (2_000_007, 2_000_030, 2_000_090)
    assert lags["unsplit"] == (
        2_000_014,
        Decimal("1.14"),
        2_000_060,
        Decimal("1.6"),
        None,
        None,
    )
    assert set(lags["unrated"]) == {None}


def test_latest_only_does_not_reprocess_earlier_snapshots(spark, second_day):
    settings = Settings(revisit_old_snapshots=False)
    daily.run_day(spark, second_day.location, day(1), settings=settings)
    assert counts(second_day) == [12, 305, 12, 9, 12, 4, 12]


def test_run_recovers_from_commit_failure_on_each_table(spark, second_day, monkeypatch):
    existing_rows = {
        table: set(collect_sorted_tuples(second_day.read(table)))
        for table in t.CORE_TABLES
    }
    daily.set_up(second_day)
    pending_failures = {
        t.UNRESOLVED_TOKENS.name,
        t.CHAINS.name,
        *(table.name for table in COUNTED_TABLES),
    }
    original_publish = Warehouse._publish

    def publish_or_fail(self, table, *args):
        if table.name in pending_failures:
            pending_failures.remove(table.name)
            raise OSError("lost the file system")
        original_publish(self, table, *args)

    monkeypatch.setattr(Warehouse, "_publish", publish_or_fail)
    while pending_failures:
        with pytest.raises(OSError, match="lost the file system"):
            daily.run_day(spark, second_day.location, day(1))
        assert counts(second_day, t.MART_TABLES) == [4, 6]

    for _ in ("finish the stopped run", "repeat the finished day"):
        daily.run_day(spark, second_day.location, day(1))
        assert counts(second_day) == [12, 310, 12, 9, 18, 8, 18]
        assert counts(second_day, [*t.STAGING_TABLES, t.UNRESOLVED_TOKENS]) == [
            0,
            0,
            0,
            2,
        ]
        for table, rows in existing_rows.items():
            assert rows <= set(collect_sorted_tuples(second_day.read(table)))
        existing_rows.update(
            {
                table: set(collect_sorted_tuples(second_day.read(table)))
                for table in t.MERGED_CORE_TABLES
            }
        )
    assert {
        row["violations"] for row in records(check_key_constraints(second_day))
    } == {0}


@pytest.mark.parametrize(
    ("stopped_day", "resume"), [(BASE_DATE, True), (day(1), False)]
)
def test_restart_discards_stale_staging_rows(spark, second_day, stopped_day, resume):
    daily.run_day(spark, second_day.location, stopped_day, until="staging")
    daily.run_day(spark, second_day.location, day(1), until="staging", resume=resume)
    assert counts(second_day, t.STAGING_TABLES) == [6, 155, 6]


def test_run_does_not_resume_from_staging_truncated_by_another_run(
    spark, second_day, monkeypatch
):
    daily.run_day(spark, second_day.location, day(1), until="staging")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "stage_feeds", Mock(side_effect=OSError))
        daily.run_day(spark, second_day.location, day(2), force=True)
    daily.run_day(spark, second_day.location, day(1), until="staging")
    assert counts(second_day, t.STAGING_TABLES) == [6, 155, 6]


def test_unsafe_runs_are_rejected_without_side_effects(spark, tmp_path):
    attempts = sorted(
        collect_sorted_tuples(
            daily.refuse_unsafe_runs(spark, build_scenario().export(tmp_path))
        )
    )
    two_day_totals = (12, 310, 18, 8, 18, 2 * (2_000_006 + 2_000_012))
    assert attempts == [
        (1, BASE_DATE, "done", 6, 150, 6, 4, 6, 2_000_007 + 2_000_014),
        (2, day(1), "done", *two_day_totals),
        (3, day(2), "no_pool_list", *two_day_totals),
        (4, BASE_DATE, "older_day", *two_day_totals),
    ]


def test_no_run_is_attempted_without_responses(spark, empty):
    assert collect_sorted_tuples(daily.refuse_unsafe_runs(spark, empty)) == []


def test_run_rejects_failed_malformed_and_empty_pool_lists(spark, tmp_path):
    builder = InputTableBuilder()
    builder.add(t.STAGED_POOLS)
    for body in (
        {"status": "error"},
        '{"status": "success", "data": [{',
        make_success_response([]),
        None,
    ):
        builder.respond("pools", body)
    warehouse = Warehouse(spark, builder.export(tmp_path))
    with pytest.raises(daily.RunRejectedError, match="pool list"):
        daily.run_day(spark, warehouse.location, BASE_DATE)
    assert counts(warehouse, [t.STAGED_POOLS]) == [1]


def test_latest_only_mart_counts_source_rows_per_pool(spark, tmp_path):
    mart_df = daily.daily_run_latest_only(spark, build_scenario().export(tmp_path))
    assert collect_sorted_tuples(
        mart_df, "pool_id", "date_", "history_rows", "rating_rows"
    ) == [
        ("ordinary", day(1), 100 + 101, 4),
        ("risky", day(1), 1 + 2, 6),
        ("unrated", day(1), 5 + 6, 0),
        ("unsplit", day(1), 40 + 41, 2),
    ]


def test_daily_run_is_deterministic(spark, small_sample):
    first_df, second_df = run_together(
        spark, [partial(daily.daily_run, spark, small_sample)] * 2
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df) != []
