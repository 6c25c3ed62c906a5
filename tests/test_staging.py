"""Test ID assignment, quarantine and strict mode in the staging layer."""

from __future__ import annotations

import json

import pytest

from tests.support.builders import (
    BASE_DATE,
    InputTableBuilder,
    document,
    make_pool_entry,
    make_history_point,
    make_success_response,
)
from tests.support.compare import expected_table, records, collect_sorted_tuples
from yieldmart import tables as t
from yieldmart.plans import daily, staging
from yieldmart.settings import Settings
from yieldmart.sources import feeds
from yieldmart.sources.landing import land_responses, read_landing_zone
from yieldmart.sources.warehouse import Warehouse, read_table


@pytest.fixture(scope="module")
def staged(spark, awkward) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    staging.stage_feeds(warehouse, read_table(spark, awkward, t.FEED_RESPONSES))
    return warehouse


def test_ids_follow_fetch_order_across_partitions(spark, sample, many_partitions):
    warehouse = Warehouse.scratch(spark)
    staging.stage_feeds(
        warehouse, read_table(spark, sample, t.FEED_RESPONSES).repartition(5)
    )
    sort_keys_by_table = {
        t.STAGED_POOLS: ("response_id", "pos"),
        t.STAGED_HISTORY: ("response_id", "pos"),
        t.STAGED_TOKENS: ("fetch_day", "chain", "contract_addr"),
    }
    for table, sort_keys in sort_keys_by_table.items():
        stored_df = warehouse.read(staging.with_lineage(table))
        ids = [
            row[-1]
            for row in sorted(collect_sorted_tuples(stored_df, *sort_keys, "id"))
        ]
        assert len(stored_df.inputFiles()) > 1
        assert ids == sorted(set(ids))


def test_rejected_rows_include_all_reasons_and_raw_values(staged):
    rows = records(staged.read(t.REJECTED_ROWS).filter("table_name = 'stg_pools'"))
    (rejected_row,) = [
        row for row in rows if json.loads(row["record"]).get("pool_id") == "bad"
    ]
    assert dict(rejected_row["reasons"]) == {
        "project": "too_long",
        "tvlUsd": "out_of_range",
        "apy": "out_of_range",
        "apyBase": "out_of_range",
    }
    assert json.loads(rejected_row["record"])["apy"] == "999.999995"


def test_unusable_responses_are_quarantined_with_raw_body(staged, awkward):
    columns = ("response_id", "outcome", "body")
    classified = collect_sorted_tuples(
        expected_table(awkward, "judged_responses"), *columns
    )
    expected = [row for row in classified if row[1] != "ok"]
    assert (
        collect_sorted_tuples(staged.read(t.QUARANTINED_RESPONSES), *columns)
        == expected
    )


def test_tokens_without_a_document_are_reported(staged):
    outcomes = dict(
        collect_sorted_tuples(staged.read(t.UNRESOLVED_TOKENS), "address", "outcome")
    )
    assert outcomes.pop("0xgone") == "unknown"
    assert outcomes.pop("0xbusy") == "throttled"
    assert outcomes == dict.fromkeys(["", " 0xc ", "0xA", "0xunasked"], "unanswered")


def test_rounding_uses_source_digits_beyond_double_precision(spark):
    literals = ["1.234565", "1.2345649999999999999", "-0.000005", "1234565e-6"]
    builder = InputTableBuilder()
    for literal in literals:
        body = json.dumps(
            make_success_response(
                [make_pool_entry(literal, apyBase="BASE", tvlUsd="TVL")]
            )
        )
        tvl = "9223372036854775807.4" if len(literal) > 20 else "1000000.5"
        builder.respond("pools", body.replace('"BASE"', literal).replace('"TVL"', tvl))
    filtered_df = staging.filter_pool_entries(
        builder.frame(spark, t.FEED_RESPONSES), exact=True
    )
    rows = records(staging.validate_pools(filtered_df).select("apybase", "tvlusd"))
    assert [str(row["apybase"]) for row in rows] == [
        "1.23457",
        "1.23456",
        "-0.00001",
        "1.23457",
    ]
    assert [row["tvlusd"] for row in rows] == [
        1_000_001,
        2**63 - 1,
        1_000_001,
        1_000_001,
    ]


def test_large_body_is_staged_without_truncation(spark, warehouse, tmp_path):
    builder = InputTableBuilder()
    builder.respond("pools", make_success_response([make_pool_entry("busy")]))
    builder.respond(
        "history",
        make_success_response([make_history_point(0)] * 250_000),
        pool_id="busy",
    )
    responses_df = read_table(
        spark, builder.export(tmp_path / "input"), t.FEED_RESPONSES
    )
    staging.stage_feeds(warehouse, responses_df, tables=[t.STAGED_HISTORY])
    assert warehouse.read(t.STAGED_HISTORY).count() == 250_000


def test_rejects_token_with_out_of_range_ratio(spark, warehouse):
    builder = InputTableBuilder()
    builder.respond(
        "pools",
        make_success_response([make_pool_entry("p", rewardTokens=["huge", "fine"])]),
    )
    for address, ratio in (("huge", -1e39), ("fine", 1e38)):
        builder.respond(
            "token", document(mcap_to_tvl_ratio=ratio), platform="", address=address
        )
    staging.stage_feeds(
        warehouse, builder.frame(spark, t.FEED_RESPONSES), tables=[t.STAGED_TOKENS]
    )
    assert collect_sorted_tuples(warehouse.read(t.STAGED_TOKENS), "contract_addr") == [
        ("fine",)
    ]
    (rejected_row,) = records(warehouse.read(t.REJECTED_ROWS))
    assert rejected_row["reasons"] == [("mcap_to_tvl_ratio", "out_of_range")]


@pytest.mark.parametrize(
    "body",
    [{"status": "error"}, make_success_response([make_pool_entry("p", apy=1000)])],
)
def test_strict_mode_fails_on_error_response_or_rejected_row(spark, warehouse, body):
    builder = InputTableBuilder()
    builder.respond("pools", make_success_response([make_pool_entry("fine")]))
    builder.respond("pools", "<html>")
    kwargs = {"settings": Settings(strict=True), "tables": [t.STAGED_POOLS]}
    staging.stage_feeds(warehouse, builder.frame(spark, t.FEED_RESPONSES), **kwargs)

    builder.respond("pools", body)
    with pytest.raises(staging.StrictModeError):
        staging.stage_feeds(warehouse, builder.frame(spark, t.FEED_RESPONSES), **kwargs)


def test_settings_control_pool_filters_and_platform_overrides(spark):
    builder = InputTableBuilder()
    builder.respond(
        "pools",
        make_success_response(
            [make_pool_entry("a"), make_pool_entry("b", symbol="EURC", tvlUsd=11)]
        ),
    )
    builder.respond("platforms", [{"name": "BSC", "id": "listed"}])
    responses_df = builder.frame(spark, t.FEED_RESPONSES)
    settings = Settings(symbols=("EURC",), min_tvl_usd=10, platform_overrides={})
    assert collect_sorted_tuples(
        staging.filter_pool_entries(responses_df, settings), "pool_id"
    ) == [("b",)]
    assert collect_sorted_tuples(
        staging.platform_ids(responses_df, settings), "platform"
    ) == [("listed",)]


def test_landing_zone_round_trip_preserves_responses(spark, location, tmp_path):
    responses_df = read_table(spark, location, t.FEED_RESPONSES)
    land_responses(responses_df, str(tmp_path))
    assert collect_sorted_tuples(
        read_landing_zone(spark, str(tmp_path)), *responses_df.columns
    ) == collect_sorted_tuples(responses_df)


@pytest.mark.parametrize("reader", [feeds.route, feeds.token_answers])
def test_readers_deduplicate_landed_responses(spark, reader):
    builder = InputTableBuilder()
    for duplicate_count in (1000, 1, 0):
        builder.respond("token", document(), platform="", address=str(duplicate_count))
        for _ in range(duplicate_count):
            builder.land_again()
    responses_df = builder.frame(spark, t.FEED_RESPONSES)
    assert collect_sorted_tuples(reader(responses_df), "address") == [
        ("0",),
        ("1",),
        ("1000",),
    ]


def test_extreme_exponents_do_not_fail_run_or_drop_valid_points(spark, tmp_path):
    literals = ["1e-999999999", "0e50", "1e999999999", "-25e-1"]
    builder = InputTableBuilder()
    builder.respond("pools", make_success_response([make_pool_entry("p")]))
    points = [
        make_history_point(-days_ago, apy=apy) for days_ago, apy in enumerate(literals)
    ]
    builder.respond("history", make_success_response(points), pool_id="p")
    warehouse = Warehouse(spark, builder.export(tmp_path))
    daily.run_day(spark, warehouse.location, BASE_DATE)
    stored_rows = sorted(
        collect_sorted_tuples(warehouse.read(t.HISTORY), "tvlusd", "apy")
    )
    assert [str(apy) for _, apy in stored_rows] == ["0.00000", "0.00000", "-2.50000"]
    assert collect_sorted_tuples(warehouse.read(t.REJECTED_ROWS), "reasons") == [
        ([("apy", "out_of_range")],)
    ]


def test_body_with_trailing_garbage_is_unreadable(spark):
    # These synthetic suffixes try to close or extend any JSON wrapper placed around the body.
    suffixes = [
        '],"x":[1',
        '],"closed":true}<html>',
        ",null]}",
        ',{"status":"x"}],"x":[1',
        ",1",
        "}",
    ]
    bodies = {
        "pools": make_success_response([make_pool_entry("p")]),
        "history": make_success_response([make_history_point(0)]),
        "platforms": [{"id": "alpha", "name": "Alpha"}],
        "token": document(),
    }
    builder = InputTableBuilder()
    for suffix in [" \n", *suffixes]:
        for feed, body in bodies.items():
            builder.respond(feed, json.dumps(body) + suffix)
    responses_df = builder.frame(spark, t.FEED_RESPONSES)
    routed = sorted(
        collect_sorted_tuples(feeds.route(responses_df), "response_id", "outcome")
    )
    assert [outcome for _, outcome in routed] == ["ok"] * 4 + ["unreadable"] * 4 * len(
        suffixes
    )
    for response_id, feed in enumerate(bodies, 1):
        parsed_df = feeds.with_content(
            feeds.filter_by_feed(responses_df, feed), feed, exact=True
        )
        assert collect_sorted_tuples(
            parsed_df.filter("content is not null").select("response_id")
        ) == [(response_id,)]
