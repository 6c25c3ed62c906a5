"""Test which rows a rollback deletes or retains, and that rolled-back days can be reloaded."""

from __future__ import annotations

import pytest

from tests.support.builders import BASE_DATE, InputTableBuilder, day
from tests.support.compare import collect_sorted_tuples
from tests.support.scenario import build_scenario
from yieldmart import tables as t
from yieldmart.plans.archive import archive_snapshots
from yieldmart.plans.daily import RunRejectedError, run_day
from yieldmart.plans.rollback import roll_back
from yieldmart.sources.warehouse import Warehouse

DATED_TABLES = (t.POOLS, t.HISTORY, t.TOKENS, t.TOKEN_RATINGS)


def read_tables(warehouse: Warehouse, tables=DATED_TABLES) -> list[list[tuple]]:
    return [collect_sorted_tuples(warehouse.read(table)) for table in tables]


@pytest.fixture
def four_runs(spark, tmp_path) -> Warehouse:
    """Build a warehouse where snapshot n is dated day n, with history and ratings for days 1-4."""
    builder = InputTableBuilder()
    for run in range(1, 5):
        builder.add(t.POOLS, date_=day(run))
        builder.add(t.TOKENS, date_=day(run))
        for day_offset in range(1, 5):
            builder.add(
                t.HISTORY, id=10 * run + day_offset, pool_id=run, date_=day(day_offset)
            )
            builder.add(
                t.TOKEN_RATINGS,
                id=10 * run + day_offset,
                rew_token_id=run,
                date_=day(day_offset),
            )
    return Warehouse(spark, builder.export(tmp_path))


def ids(warehouse: Warehouse, table: t.Table, column: str = "id") -> set[int]:
    return {value for (value,) in collect_sorted_tuples(warehouse.read(table), column)}


def test_rollback_failure_at_any_table_preserves_referential_integrity(
    spark, four_runs, monkeypatch
):
    tables_to_fail = {table.name for table in (*DATED_TABLES, *t.MART_TABLES)}
    original_publish = Warehouse._publish

    def publish_or_fail(self, table, *version):
        if table.name in tables_to_fail:
            tables_to_fail.remove(table.name)
            raise OSError("lost the file system")
        original_publish(self, table, *version)

    monkeypatch.setattr(Warehouse, "_publish", publish_or_fail)
    while tables_to_fail:
        with pytest.raises(OSError, match="lost the file system"):
            roll_back(spark, four_runs.location, day(2))
        for foreign_key in t.SNAPSHOT_DEPENDENTS:
            assert ids(four_runs, foreign_key.table, foreign_key.column) <= ids(
                four_runs, foreign_key.target
            )
    for _ in ("finish it", "repeat it"):
        roll_back(spark, four_runs.location, day(2))
        assert [ids(four_runs, table) for table in DATED_TABLES] == [
            {1, 2},
            {11, 12, 21, 22},
        ] * 2


def test_rollback_deletes_archived_rows_after_target_date(spark, four_runs):
    archive_snapshots(four_runs, retention_days=0)
    roll_back(spark, four_runs.location, day(1))
    assert [ids(four_runs, t.ARCHIVE_TABLES[table.name]) for table in DATED_TABLES] == [
        {1},
        {11},
    ] * 2


def test_rollback_restores_previous_state_and_allows_reload(spark, tmp_path):
    warehouse = Warehouse(spark, build_scenario().export(tmp_path))
    run_day(spark, warehouse.location, BASE_DATE)
    baseline = read_tables(warehouse, (*DATED_TABLES, *t.MART_TABLES))
    run_day(spark, warehouse.location, day(1))
    expected_counts = [len(rows) for rows in read_tables(warehouse)]
    # A partial rerun of the bad day must not be resumed after the rollback.
    run_day(spark, warehouse.location, day(1), until="snapshots")
    with pytest.raises(RunRejectedError):
        run_day(spark, warehouse.location, BASE_DATE)

    roll_back(spark, warehouse.location, BASE_DATE)
    assert read_tables(warehouse, (*DATED_TABLES, *t.MART_TABLES)) == baseline
    run_day(spark, warehouse.location, day(1))
    assert [len(rows) for rows in read_tables(warehouse)] == expected_counts
    roll_back(spark, warehouse.location, day(-1))
    run_day(spark, warehouse.location, BASE_DATE, until="snapshots")
    assert warehouse.read(t.POOLS).count() == len(baseline[0])
