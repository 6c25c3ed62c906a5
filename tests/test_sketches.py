"""Test that approximate reports match exact counts within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tests.support.compare import (
    run_duckdb_query,
    expected_table,
    records,
    collect_sorted_tuples,
)
from yieldmart.reports import sketches


def test_monthly_percentiles_are_observed_values_within_rank_tolerance(spark, location):
    months = records(
        run_duckdb_query(
            location,
            """SELECT date_trunc('month', ts)::DATE AS start, list(apy::DOUBLE) AS apy,
                list(tvlusd::DOUBLE) AS tvlusd FROM stg_pool_history GROUP BY ALL""",
        )
    )
    values = {
        (m["start"], name): np.array(m[name])
        for m in months
        for name in ("apy", "tvlusd")
    }
    estimates = sorted(
        collect_sorted_tuples(sketches.approx_apy_quantiles(spark, location))
    )
    assert len(estimates) == 6 * len(values)
    for (month_start, measure, pct, point_count, estimate), previous_row in zip(
        estimates, [None, *estimates]
    ):
        month_values = values[month_start, measure]
        min_rank = (month_values < estimate).sum() + 1
        max_rank = (month_values <= estimate).sum()
        tolerance = point_count / 500
        assert point_count == len(month_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance - 1
            <= point_count * pct / 100
            <= max_rank + tolerance + 1
        )
        assert pct == 5 or estimate >= previous_row[-1]


def test_approx_active_pools_matches_exact_counts_within_tolerance(spark, location):
    exact_counts = run_duckdb_query(
        location,
        """WITH seen AS (SELECT ts::DATE AS day, pool_id, count(*) AS n
            FROM stg_pool_history GROUP BY ALL)
        SELECT day, sum(n)::BIGINT AS points, count(*) AS pools, (SELECT count(DISTINCT pool_id)
            FROM seen WHERE seen.day BETWEEN s.day - 29 AND s.day) AS recent_pools
        FROM seen AS s GROUP BY day""",
    )
    estimates = sorted(
        collect_sorted_tuples(sketches.approx_active_pools(spark, location))
    )
    for estimate, expected in zip(
        estimates, sorted(collect_sorted_tuples(exact_counts)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert np.allclose(estimate[2:], expected[2:], rtol=0.02)


def test_reports_all_frequent_tokens_and_no_rare_tokens(spark, location):
    mentions = Counter(
        expected_table(location, "reward_mentions")["rew_token_addr"].to_pylist()
    )
    total = mentions.total()
    reported = collect_sorted_tuples(
        sketches.approx_frequent_reward_tokens(spark, location)
    )
    assert {a for a, n in mentions.items() if n >= 0.005 * total} <= {
        row[0] for row in reported
    }
    for address, estimate, total_mentions in reported:
        assert total_mentions == total and mentions[address] >= 0.004 * total
        assert abs(estimate - mentions[address]) <= 0.001 * total


def test_finds_frequent_tokens_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "if(id % 200 = 0, 'borderline', if(id % 251 = 1, 'rare', 'a' || id))"
    pools_df = spark.range(200_000).selectExpr(
        "'p' as pool_id", f"{address_expr} as rewardtokens"
    )
    ((address, mentions, total),) = collect_sorted_tuples(
        sketches.find_frequent_addresses(pools_df)
    )
    assert (address, total) == ("borderline", 200_000) and abs(mentions - 1000) <= 200
