"""Two days of test feeds, small enough to calculate the expected ratings and marts by hand."""

from __future__ import annotations

from tests.support.builders import (
    InputTableBuilder,
    document,
    make_pool_entry,
    make_history_point,
    make_success_response,
)

# Market cap and price changes. Each feature has five distinct values, so clusters are unambiguous.
TOKENS = {
    "A": (1e10, (1, 1, 1, 1, 1)),
    "B": (1e8, (-5, 5, 5, 5, 20)),
    "C": (1e6, (10, 10, 10, 10, 10)),
    "D": (1e4, (20, 20, 20, 20, 5)),
    "E": (0, (50, 50, 50, 50, 50)),
    "F": (None, (-50, 50, 50, 50, 50)),
}

POOLS = [
    make_pool_entry("ordinary", rewardTokens=["A", "B"]),
    make_pool_entry(
        "unsplit",
        symbol="DAI",
        apy=10,
        apyBase=None,
        apyReward=None,
        rewardTokens=["C", "X"],
    ),
    make_pool_entry(
        "unrated", symbol="USDT", apy=5, apyBase=3, apyReward=2, rewardTokens=["X"]
    ),
    make_pool_entry("rewardless", apy=4, apyBase=4, apyReward=None),
    make_pool_entry(
        "risky",
        symbol="USDT",
        apy=7,
        apyBase=None,
        apyReward=3,
        rewardTokens=["D", "E", "F"],
    ),
    make_pool_entry("silent", symbol="DAI", rewardTokens=["A"]),
    make_pool_entry("small", tvlUsd=1e6, rewardTokens=["A"]),
    make_pool_entry("volatile", symbol="WETH", rewardTokens=["A"]),
    make_pool_entry("idle", apy=0, rewardTokens=["A"]),
]

# The ages, in days before the first run, of each pool's history points.
HISTORY_AGES = {
    "ordinary": range(100),
    "unsplit": range(0, 79, 2),
    "unrated": range(5),
    "rewardless": range(1),
    "risky": range(1),
    "silent": range(1, 4),
}


def build_scenario() -> InputTableBuilder:
    """Build two days of feeds. Day two repeats day one, plus one point per pool still reporting."""
    builder = InputTableBuilder()
    for offset in (0, 1):
        builder.respond("pools", make_success_response(POOLS), offset)
        builder.respond("platforms", [{"name": "Alpha", "id": "alpha"}], offset)
        for pool_id, ages in HISTORY_AGES.items():
            new_points = (
                [make_history_point(1)] if offset and pool_id != "silent" else []
            )
            points = [make_history_point(-age) for age in ages] + new_points
            builder.respond(
                "history", make_success_response(points), offset, pool_id=pool_id
            )
        for address, market_data in TOKENS.items():
            builder.respond(
                "token",
                document(*market_data),
                offset,
                platform="alpha",
                address=address,
            )
        builder.respond(
            "token", {"error": "unknown"}, offset, platform="alpha", address="X"
        )
    return builder
