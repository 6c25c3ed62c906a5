"""Test the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from tests.support.builders import (
    BASE_DATE,
    InputTableBuilder,
    day,
    make_pool_entry,
    make_history_point,
    make_success_response,
)
from tests.support.compare import assert_same_table, expected_table
from yieldmart import tables as t
from yieldmart.catalog import QUERIES
from yieldmart.operators.series import daily_series
from yieldmart.operators.validation import get_valid_rows
from yieldmart.plans import core, marts, staging
from yieldmart.sources import feeds
from yieldmart.sources.landing import land_responses, read_landing_zone
from yieldmart.sources.warehouse import Warehouse, read_table, read_tables


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_json_parses(plan: str) -> int:
    """Count JSON body parses in a plan, excluding fallbacks that run only on schema mismatches."""
    return plan.count("from_json(StructField(seal")


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, from the root down to the scans."""
    return re.findall(r"(?m)^[\s:+-]*(\w+)", get_physical_plan(df))


def test_body_is_parsed_once_across_multiple_filters(spark, sample):
    filtered_df = staging.filter_pool_entries(
        read_table(spark, sample, t.FEED_RESPONSES)
    )
    assert count_json_parses(get_physical_plan(filtered_df)) == 1
    assert "EqualTo(feed,pools)" in get_physical_plan(filtered_df)


def test_landing_zone_scan_prunes_partitions_by_day_and_feed(spark, awkward, tmp_path):
    land_responses(read_table(spark, awkward, t.FEED_RESPONSES), str(tmp_path))
    entries_df = feeds.extract_pool_entries(
        feeds.filter_by_fetch_day(read_landing_zone(spark, str(tmp_path)), BASE_DATE)
    )
    partition_filters = re.search(
        r"PartitionFilters: \[(.*?)PushedFilters", get_physical_plan(entries_df)
    )[1]
    assert "feed" in partition_filters and "fetch_day" in partition_filters


def test_history_bodies_are_shuffled_and_parsed_once(spark, sample, many_partitions):
    responses_df = read_table(spark, sample, t.FEED_RESPONSES)
    history_df = staging.parse_history(
        responses_df, staging.filter_pool_entries(responses_df)
    )
    # The first scan reads the bodies, so every operator that processes them is printed above it.
    downstream_plan, scans = get_physical_plan(
        staging.validate_history(history_df)
    ).split("FileScan", 1)
    assert "body#" in scans.splitlines()[0] and "body#" not in scans.split("\n", 1)[1]
    assert (downstream_plan.count("Exchange"), count_json_parses(downstream_plan)) == (
        1,
        1,
    )


def test_highly_compressible_history_bodies_are_parsed_across_all_partitions(spark):
    builder = InputTableBuilder()
    builder.respond("pools", make_success_response([make_pool_entry("busy")]))
    for _ in range(200):
        builder.respond(
            "history", make_success_response([make_history_point(0)]), pool_id="busy"
        )
        builder.land_again()
    responses_df = builder.frame(spark, t.FEED_RESPONSES)
    history_df = staging.parse_history(
        responses_df, staging.filter_pool_entries(responses_df)
    )
    partition_ids = [
        row.task
        for row in history_df.selectExpr("spark_partition_id() as task").collect()
    ]
    assert len(partition_ids) == 200
    assert len(set(partition_ids)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_history_points_are_cast_once_for_staging_and_quarantine(
    spark, awkward, warehouse, monkeypatch
):
    responses_df = read_table(spark, awkward, t.FEED_RESPONSES)
    history_df = staging.parse_history(
        responses_df, staging.filter_pool_entries(responses_df)
    )
    assert (
        get_physical_plan(get_valid_rows(staging.validate_history(history_df))).count(
            "regexp_extract("
        )
        == 1
    )

    monkeypatch.setattr(warehouse, "append", Mock(wraps=warehouse.append))
    staging.stage_feeds(warehouse, responses_df, tables=[t.STAGED_HISTORY])
    appended_by_table = dict(call.args for call in warehouse.append.call_args_list)
    assert count_json_parses(get_physical_plan(appended_by_table[t.REJECTED_ROWS])) == 0
    assert not warehouse.read(t.REJECTED_ROWS).isEmpty()


def test_stored_response_scan_prunes_partitions_by_day_and_feed(
    spark, awkward, warehouse
):
    warehouse.append(t.FEED_RESPONSES, read_table(spark, awkward, t.FEED_RESPONSES))
    responses_df = warehouse.read_partitions(t.FEED_RESPONSES, [BASE_DATE])
    assert {
        f"/fetch_day={BASE_DATE}/" in file for file in responses_df.inputFiles()
    } == {True}
    assert re.search(
        r"PartitionFilters: \[[^]]*= pools",
        get_physical_plan(feeds.extract_pool_entries(responses_df)),
    )


def test_snapshot_scan_prunes_partitions_by_date(spark, sample, warehouse):
    warehouse.append(t.POOLS, read_table(spark, sample, t.POOLS))
    single_day_df = warehouse.read(t.POOLS).filter(f"date_ = '{day(-4)}'")
    assert re.search(
        r"PartitionFilters: \[[^]]*date_", get_physical_plan(single_day_df)
    )


def test_daily_series_uses_partial_aggregation_before_shuffle(spark, sample):
    operators = get_plan_operators(
        daily_series(read_table(spark, sample, t.STAGED_HISTORY))
    )
    assert operators[1:4] == ["HashAggregate", "Exchange", "HashAggregate"]


def test_history_load_avoids_shuffling_stored_points_and_join_output(
    spark, sample, many_partitions
):
    missing_df = core.find_missing_points(
        *read_tables(spark, sample, t.STAGED_HISTORY, t.POOLS, t.HISTORY)
    )
    operators = get_plan_operators(missing_df)
    assert "Exchange" not in operators[: operators.index("SortMergeJoin")]
    assert "partial_bit_or" in get_physical_plan(missing_df)
    assert "ReadSchema: struct<pool_id:bigint,date_:date>" in get_physical_plan(
        missing_df
    )


def test_pool_mart_limits_each_series_before_shuffle(spark, sample):
    plan = get_physical_plan(marts.build_pool_mart(Warehouse(spark, sample), BASE_DATE))
    assert re.search(r"WindowGroupLimit .*91, Partial", plan)
    assert f"LessThanOrEqual(date_,{BASE_DATE})" in plan


@pytest.mark.parametrize("name", ["history_lags", "calendar_day_lags"])
def test_all_lags_share_one_shuffle_sort_and_window(spark, sample, name):
    operators = get_plan_operators(QUERIES[name](spark, sample))
    assert [
        operators.count(operator) for operator in ("Exchange", "Sort", "Window")
    ] == [1, 1, 1]


@pytest.mark.parametrize(
    "name",
    [
        "current_pool_yields",
        "daily_yield_index",
        "fetch_retry_report",
        "load_staging",
        "mart_coverage",
        "pool_churn",
        "pool_momentum",
        "pool_token_ratings",
        "resolve_token_documents",
        "reward_token_exposure",
        "shared_token_groups",
        "top_pools_by_weighted_apy",
        "weighted_apy_as_of",
        "yield_cube",
    ],
)
def test_results_match_reference_with_salting_and_without_broadcasts(
    spark, awkward, many_partitions, name
):
    result_df = QUERIES[name](spark, awkward)
    assert not re.search("Broadcast|Cartesian|Python", get_physical_plan(result_df))
    assert_same_table(result_df, expected_table(awkward, name))
