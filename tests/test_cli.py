"""End-to-end CLI tests, from the landing zone to report output."""

from __future__ import annotations

import pytest

from tests.support.builders import BASE_DATE, InputTableBuilder, day
from tests.support.compare import collect_sorted_tuples
from tests.support.scenario import build_scenario
from yieldmart import tables as t
from yieldmart.catalog import QUERIES
from yieldmart.cli import main
from yieldmart.plans.importing import StrictImportError, import_outcomes
from yieldmart.sources.landing import land_responses
from yieldmart.sources.warehouse import read_table
from yieldmart.streaming.responses import TOKEN_MARKET


def test_daily_run_from_landing_zone_to_report(spark, warehouse, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "report")
    land_responses(build_scenario().frame(spark, t.FEED_RESPONSES), landing_dir)

    main(
        [
            "run",
            warehouse.location,
            str(BASE_DATE),
            "--landing",
            landing_dir,
            "--symbols",
            "USDT",
            "DAI",
        ]
    )
    main(["query", warehouse.location, "mart_coverage", "--output", output_dir])
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir), "pool_id", "status"
    ) == [
        ("risky", "rated"),
        ("silent", "no_point_on_run_day"),
        ("unrated", "no_market_data"),
        ("unsplit", "rated"),
    ]

    assert QUERIES["route_responses"](spark, warehouse.location).count() == 15

    main(["stream", warehouse.location, "token-market", "--landing", landing_dir])
    assert warehouse.read(TOKEN_MARKET).count() == 6

    main(["unused", warehouse.location])
    assert sum("/stg/" in path for path in capsys.readouterr().out.split()) == 3


def test_init_imports_exports_only_once(spark, warehouse, small_sample):
    for _ in range(2):
        main(["init", warehouse.location, "--exports", small_sample])
    assert collect_sorted_tuples(warehouse.read(t.POOLS)) == collect_sorted_tuples(
        read_table(spark, small_sample, t.POOLS)
    )


def test_init_rejects_or_quarantines_constraint_violations(warehouse, tmp_path):
    builder = InputTableBuilder()
    cases = [
        (t.SYMBOLS, {}, "loaded"),
        (t.PROJECTS, {"project_name": "é" * 40}, "loaded"),
        (t.PROJECTS, {"project_name": "p" * 41}, "too_long"),
        (t.CHAINS, {}, "loaded"),
        (t.CHAINS, {}, "repeated"),
        (t.POOLS, {"chain_id": 2}, "dangling"),
        (t.POOLS, {}, "loaded"),
        (t.POOLS, {}, "repeated"),
        (t.POOLS, {"pool_id": "p" * 37, "symbol_id": 9}, "too_long"),
        (t.HISTORY, {"pool_id": 1}, "dangling"),
        (t.HISTORY, {"pool_id": 2}, "loaded"),
        (t.TOKENS, {}, "loaded"),
        *[(t.TOKEN_RATINGS, {}, "loaded")] * 2,
    ]
    expected = [
        (table.name, builder.add(table, **values), outcome)
        for table, values, outcome in cases
    ]
    init_args = [
        "init",
        warehouse.location,
        "--exports",
        builder.export(tmp_path / "exports"),
    ]
    with pytest.raises(StrictImportError):
        main(init_args)
    assert import_outcomes(warehouse).isEmpty()
    main([*init_args, "--lenient"])
    assert collect_sorted_tuples(import_outcomes(warehouse)) == sorted(expected)


def test_stored_snapshots_are_repaired_and_rolled_back_in_place(spark, tmp_path):
    builder = InputTableBuilder()
    for offset, base_apy in enumerate([2, -1, 2]):
        builder.add(t.POOLS, date_=day(offset), apybase=base_apy)
    location = builder.export(tmp_path)
    main(["maintain", location, "repair-yields"])
    main(["roll-back", location, str(day(1))])
    assert collect_sorted_tuples(
        read_table(spark, location, t.POOLS), "id", "apybase"
    ) == [(1, 2), (2, 0)]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in QUERIES)
