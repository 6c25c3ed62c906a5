"""Tests for the core load and maintenance jobs, verified against the stored tables."""

from __future__ import annotations

import json

import pytest

from tests.support.builders import BASE_DATE, InputTableBuilder, day
from tests.support.compare import records, collect_sorted_tuples
from yieldmart import tables as t
from yieldmart.plans import archive, core, daily
from yieldmart.reports.quality import check_key_constraints
from yieldmart.sources.warehouse import Warehouse


@pytest.fixture
def branch(spark, awkward) -> Warehouse:
    return Warehouse(spark, awkward).branch([*t.STAGING_TABLES, *t.CORE_TABLES])


def read_tables(warehouse: Warehouse, tables) -> dict[str, list[tuple]]:
    return {
        table.name: collect_sorted_tuples(warehouse.read(table)) for table in tables
    }


def collect_key_violations(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_tuples(
        check_key_constraints(warehouse), "table_name", "check_name", "violations"
    )


def test_load_is_idempotent_and_preserves_existing_rows_and_keys(branch):
    existing = read_tables(branch, t.CORE_TABLES)
    initial_violations = collect_key_violations(branch)
    core.merge_staging(branch, BASE_DATE)
    loaded = read_tables(branch, [*t.CORE_TABLES, t.REJECTED_ROWS])
    assert all(set(rows) <= set(loaded[name]) for name, rows in existing.items())
    assert collect_key_violations(branch) == initial_violations

    core.merge_staging(branch, BASE_DATE)
    assert read_tables(branch, [*t.CORE_TABLES, t.REJECTED_ROWS]) == loaded


def test_rows_with_long_names_are_quarantined(branch):
    core.quarantine_long_names(branch, BASE_DATE)
    quarantined = {
        (row["table_name"], *row["reasons"], json.loads(row["record"]).get("pool_id"))
        for row in records(branch.read(t.REJECTED_ROWS))
    }
    assert quarantined == {
        ("dds_pools", ("project", "too_long"), "fresh"),
        ("dds_pools", ("symbol", "too_long"), "wrapped"),
        ("dds_reward_tokens", ("chain", "too_long"), None),
    }


def test_batch_without_reward_pairs_is_a_noop(spark, tmp_path):
    builder = InputTableBuilder()
    builder.add(t.POOL_TOKEN_BRIDGE)
    for reward_tokens in ("None", "[]"):
        builder.add(t.STAGED_POOLS, rewardtokens=reward_tokens)
    warehouse = Warehouse(spark, builder.export(tmp_path))
    core.add_reward_pairs(warehouse)
    assert collect_sorted_tuples(warehouse.read(t.POOL_TOKEN_BRIDGE)) == [(1, "x", "x")]


def test_failed_recovery_preserves_staging(branch, monkeypatch):
    def fail(*_):
        raise OSError("lost the file system")

    staged = read_tables(branch, t.STAGING_TABLES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(core, "add_history", fail)
        daily.recover_backlog(branch)
    assert read_tables(branch, t.STAGING_TABLES) == staged

    daily.recover_backlog(branch)
    assert not any(read_tables(branch, t.STAGING_TABLES).values())


def test_backlog_without_pools_merges_history_and_leaves_tokens_staged(spark, tmp_path):
    builder = InputTableBuilder()
    for table in (t.POOLS, t.STAGED_HISTORY, t.STAGED_TOKENS):
        builder.add(table)
    warehouse = Warehouse(spark, builder.export(tmp_path))
    daily.recover_backlog(warehouse)
    checked_tables = (t.HISTORY, t.STAGED_HISTORY, t.TOKENS, t.STAGED_TOKENS)
    assert [warehouse.read(table).count() for table in checked_tables] == [1, 0, 0, 1]


def test_archive_retry_does_not_lose_or_duplicate_rows(branch, monkeypatch):
    tables = (t.POOLS, t.HISTORY, t.TOKENS, t.SCALED_RATINGS)
    before = read_tables(branch, tables)
    original_replace = Warehouse.replace_partitions

    def replace_or_fail(self, table, *args):
        if table in (t.POOLS, t.SCALED_RATINGS):
            raise OSError("lost the file system")
        original_replace(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "replace_partitions", replace_or_fail)
        archive.archive_snapshots(branch, retention_days=3)
    archive.archive_snapshots(branch, retention_days=3)
    for table in tables:
        archived_df = branch.read(t.ARCHIVE_TABLES[table.name])
        assert (
            collect_sorted_tuples(archived_df)
            and collect_sorted_tuples(branch.read(table).union(archived_df))
            == before[table.name]
        )
