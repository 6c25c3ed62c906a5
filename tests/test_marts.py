"""Check that the pool mart processes history only for the snapshots in its output."""

from __future__ import annotations

from unittest.mock import Mock

from tests.support.builders import BASE_DATE, InputTableBuilder, day
from tests.support.compare import collect_sorted_tuples
from yieldmart import tables as t
from yieldmart.plans import core, marts
from yieldmart.sources.warehouse import Warehouse


def test_history_is_ranked_only_for_snapshots_in_mart(spark, tmp_path, monkeypatch):
    builder = InputTableBuilder()
    for dimension in (t.SYMBOLS, t.CHAINS, t.PROJECTS):
        builder.add(dimension)
    builder.add(t.POOL_TOKEN_BRIDGE, pool_id="paying")
    for pool_id, snapshot_offset, latest_offset in (
        ("paying", -2, 0),
        ("paying", -1, -1),
        ("plain", 0, 0),
    ):
        snapshot_id = builder.add(t.POOLS, pool_id=pool_id, date_=day(snapshot_offset))
        for lag in range(10):
            builder.add(
                t.HISTORY,
                pool_id=snapshot_id,
                date_=day(latest_offset - 2 * lag),
                tvlusd=lag,
            )
    monkeypatch.setattr(marts, "point_lags_on", Mock(wraps=marts.point_lags_on))
    mart_df = marts.build_pool_mart(
        Warehouse(spark, builder.export(tmp_path)), BASE_DATE
    )
    assert collect_sorted_tuples(mart_df, "pool_id", "date_", "tvllag7d") == [
        ("paying", day(-2), 7)
    ]
    assert (
        collect_sorted_tuples(marts.point_lags_on.call_args.args[0], "pool_id")
        == [(1,)] * 10
    )


def test_snapshot_history_filter_is_exact_for_boundary_ids(spark):
    snapshot_ids = [-(2**63), -65, -1, 0, 63, 64, 2**40 + 31, 2**63 - 1]
    stored_ids = sorted({*snapshot_ids, *range(-130, 130), 2**40 + 63})
    history_df = spark.createDataFrame(zip(stored_ids), "pool_id long")
    snapshots_df = spark.createDataFrame(zip(snapshot_ids * 2), "id long")
    assert sorted(
        collect_sorted_tuples(core.get_snapshot_history(history_df, snapshots_df))
    ) == list(zip(snapshot_ids))
