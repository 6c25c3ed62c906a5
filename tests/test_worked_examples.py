"""Tests for how reports handle ties, nulls and gaps, using small hand-calculated examples."""

from __future__ import annotations

from tests.support.builders import BASE_DATE, InputTableBuilder, day, noon, make_ratings
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from yieldmart import tables as t
from yieldmart.models.backtest import backtest_ratings
from yieldmart.reports import drift, earnings, history, pools


def test_drawdown_uses_earliest_peak_and_trough_on_ties(spark, tmp_path):
    tables = InputTableBuilder()
    series = {
        "twice": [8, 8, 4, 8, 4],
        "sunk": [2, 4, 1, 3],
        "rising": [1, 2],
        "empty": [0, -5],
    }
    for pool, values in series.items():
        for offset, tvl in enumerate(values):
            tables.add(t.STAGED_HISTORY, pool_id=pool, ts=noon(offset), tvlusd=tvl)
    tables.add(t.STAGED_HISTORY, pool_id="rising", ts=noon(1), tvlusd=0)
    assert collect_sorted_tuples(
        history.tvl_drawdown(spark, tables.export(tmp_path))
    ) == [
        ("empty", 0.0, None, None, None, None),
        ("rising", 0.0, None, None, None, None),
        ("sunk", 0.75, day(1), 4, day(2), None),
        ("twice", 0.5, BASE_DATE, 8, day(2), day(3)),
    ]


def test_churn_compares_run_dates_and_uses_previous_tvl_for_churned_pools(
    spark, tmp_path
):
    tables = InputTableBuilder()
    tvl_by_pool = {
        "stays": {0: 1, 1: 2, 5: 3},
        "returns": {0: 10, 5: 30},
        "passes": {1: 200},
    }
    for pool, values in tvl_by_pool.items():
        for offset, tvl in values.items():
            tables.add(t.POOLS, pool_id=pool, date_=day(offset), tvlusd=tvl)
    assert sorted(
        collect_sorted_tuples(pools.pool_churn(spark, tables.export(tmp_path)))
    ) == [
        (BASE_DATE, "new", 2, 11),
        (day(1), "left", 1, 10),
        (day(1), "new", 1, 200),
        (day(1), "stayed", 1, 2),
        (day(5), "left", 1, 200),
        (day(5), "returned", 1, 30),
        (day(5), "stayed", 1, 3),
    ]


def test_weighted_apy_uses_latest_rating_as_of_snapshot_date(spark, tmp_path):
    tables = InputTableBuilder()
    for offset in (0, 1, 3):
        tables.add(t.POOLS, pool_id="p", date_=day(offset), apybase=1, apyreward=8)
    tables.add(t.POOLS, pool_id="tokenless", date_=day(3), apybase=2)
    for address in ("a", "b", "A"):
        tables.add(t.POOL_TOKEN_BRIDGE, pool_id="p", rew_token_addr=address)
    old, new = (tables.add(t.TOKENS, contract_addr="a", date_=day(n)) for n in (0, 1))
    other = tables.add(t.TOKENS, contract_addr="b")
    for token, offset, level in [
        (new, 1, 5),
        (new, 1, 3),
        (old, 1, 1),
        (other, 2, 5),
        (new, 4, 1),
    ]:
        tables.add(
            t.TOKEN_RATINGS,
            rew_token_id=token,
            date_=day(offset),
            **make_ratings(level),
        )
    assert_same_rows(
        collect_sorted_tuples(pools.weighted_apy_as_of(spark, tables.export(tmp_path))),
        [
            ("p", BASE_DATE, 0, None, 0.0, 1.0),
            ("p", day(1), 1, day(1), 0.5, 5.0),
            ("p", day(3), 2, day(1), 0.75, 7.0),
            ("tokenless", day(3), 0, None, 0.0, 2.0),
        ],
    )


def test_top_pools_breaks_ties_by_id_and_ranks_before_limiting(spark, tmp_path):
    tables = InputTableBuilder()
    tables.add(t.CHAINS)
    tables.add(t.SYMBOLS)
    for pool in "kjihgfedcba":
        tables.add(t.POOLS, pool_id=pool, apy=3, apybase=4 if pool == "k" else 3)
    tables.add(t.POOLS, pool_id="all reward", apy=50, apybase=0, apyreward=50)
    tables.add(t.POOLS, pool_id="old", date_=day(-1), apy=99, apybase=99)
    tables.add(t.POOLS, pool_id="chainless", chain_id=9, apy=99, apybase=99)
    top_pools_df = pools.top_pools_by_weighted_apy(spark, tables.export(tmp_path))
    assert sorted(
        collect_sorted_tuples(top_pools_df, "place", "pool_id", "advertised_place")
    ) == [
        (1, "k", 12),
        *zip(range(2, 11), "abcdefghi", range(2, 11)),
    ]


def test_classifies_staged_days_as_new_late_revised_or_unchanged(spark, tmp_path):
    tables = InputTableBuilder()
    old, latest = (tables.add(t.POOLS, pool_id="p", date_=day(n)) for n in (-1, 0))
    for snapshot, offset in [(old, -3), (latest, -4), (latest, -2), (latest, -1)]:
        tables.add(t.HISTORY, pool_id=snapshot, date_=day(offset))
    changes = [
        (-4, "apybase"),
        (-4, "apy"),
        (-3, "apy"),
        (-2, "apy"),
        (-1, "tvlusd"),
        (0, "apy"),
    ]
    for offset, changed_column in changes:
        tables.add(
            t.STAGED_HISTORY, pool_id="p", ts=noon(offset), **{changed_column: 2}
        )
    tables.add(t.STAGED_HISTORY, pool_id="unknown")
    assert collect_sorted_tuples(
        history.late_and_revised_points(spark, tables.export(tmp_path))
    ) == [
        ("p", day(-1), 1, 1, 2, 1),
        ("unknown", None, 1, 0, 0, 0),
    ]


def test_schema_drift_treats_quoted_values_as_strings_and_uses_last_duplicate_key(
    spark,
):
    tables = InputTableBuilder()
    payload = r'[{"id": 1, "id": "{\"1\\", "ID": null}, {"id": true, "name": [{}]}, "{}", 7, {}]'
    tables.respond("platforms", payload)
    tables.land_again()
    profile_df = drift.profile_field_types(tables.frame(spark, t.FEED_RESPONSES))
    assert collect_sorted_tuples(
        profile_df, "field", "json_type", "expected", "objects"
    ) == [
        ("ID", "null", False, 1),
        ("id", "absent", True, 1),
        ("id", "boolean", True, 1),
        ("id", "string", True, 1),
        ("name", "absent", True, 2),
        ("name", "array", True, 1),
    ]


def test_realised_yields_forward_fill_apy_across_gaps_and_months_until_total_loss(
    spark, tmp_path
):
    tables = InputTableBuilder()
    for offset, apy, base_apy in (
        (0, 5, -1),
        (0, 900, 900),
        (32, -1, 2),
        (62, -150, 0),
    ):
        tables.add(t.STAGED_HISTORY, ts=noon(offset), apy=apy, apybase=base_apy)
    gain, loss = 1.05 ** (1 / 365), 0.99 ** (1 / 365)
    march = gain * loss**30
    assert_same_rows(
        collect_sorted_tuples(
            earnings.realised_yields(spark, tables.export(tmp_path)).drop("pool_id")
        ),
        [
            (day(-29), 2, 1, 5, gain**2, 1.0, 1.05, gain**2),
            (day(2), 29, 29, 5, gain**29, 1.0, 1.05, gain**31),
            (
                day(31),
                31,
                30,
                5,
                march,
                1.02 ** (30 / 365),
                march ** (365 / 31),
                gain**31 * march,
            ),
            (day(62), 1, 0, -150, 0.0, 1.0, 0.0, 0.0),
        ],
    )


def test_backtest_evaluates_rating_against_next_snapshot_price_change(spark, tmp_path):
    tables = InputTableBuilder()
    cases = [(1, -8), (1, 4), (3, 4), (3, 0), (3, None), (5, None)]
    for address, (rating, next_change) in zip("abcdef", cases):
        old, rated = (
            tables.add(t.TOKENS, contract_addr=address, date_=day(n)) for n in (-1, 0)
        )
        for snapshot, level in ((rated, 2), (rated, rating), (old, 4)):
            tables.add(
                t.TOKEN_RATINGS, rew_token_id=snapshot, **make_ratings(*[2] * 5, level)
            )
        for offset, change in (
            () if next_change is None else ((2, next_change), (3, 99))
        ):
            tables.add(
                t.TOKENS,
                contract_addr=address,
                date_=day(offset),
                price_change_24h=change,
            )
    result_df = backtest_ratings(spark, tables.export(tmp_path))
    assert_same_rows(
        collect_sorted_tuples(result_df.filter("feature in ('mcap', '7d', 'blend')")),
        [
            ("7d", 2, 6, 4, 4.0, 4.0, -8.0, None),
            ("mcap", 1, 2, 2, 6.0, 6.0, -8.0, -(0.5**0.5)),
            ("mcap", 3, 3, 2, 2.0, 2.0, 0.0, -(0.5**0.5)),
            ("mcap", 5, 1, 0, None, None, None, -(0.5**0.5)),
            ("blend", 2, 2, 2, 6.0, 6.0, -8.0, -(0.5**0.5)),
            ("blend", 3, 3, 2, 2.0, 2.0, 0.0, -(0.5**0.5)),
            ("blend", 4, 1, 0, None, None, None, -(0.5**0.5)),
        ],
    )
