"""A small synthetic warehouse of edge-case rows for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from tests.support.builders import (
    InputTableBuilder,
    day,
    document,
    make_pool_entry,
    noon,
    make_history_point,
    make_ratings,
    make_success_response,
)
from yieldmart import tables as t

MAX_BIGINT = 2**63 - 1

# This time doesn't exist in the test session's time zone, where DST skips from 2:00 to 3:00.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 999_999)

_VALID_BODY = json.dumps(
    make_success_response([make_pool_entry("hidden", rewardTokens=["0xa"])])
)

# Synthetic response bodies that are deliberately malformed.
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "null",
    "7",
    _VALID_BODY[:-1],
    _VALID_BODY[:-2],
    _VALID_BODY[:40],
    _VALID_BODY + " trailing",
    _VALID_BODY + _VALID_BODY,
    f"{_VALID_BODY},{_VALID_BODY}",
    _VALID_BODY.replace('"', "'"),
]


def build_edge_case_tables() -> InputTableBuilder:
    """Populate all twelve input tables with edge-case rows."""
    tables = InputTableBuilder()
    for populate in (
        _add_pool_responses,
        _add_history_responses,
        _add_market_responses,
        _add_core_rows,
        _add_staging_rows,
    ):
        populate(tables)
    return tables


def _add_pool_responses(tables: InputTableBuilder) -> None:
    for feed in ("pools", "history", "platforms", "token", "weather"):
        for body in [
            *MALFORMED_BODIES,
            {},
            [],
            {"status": "Success"},
            {"status": {"code": 429}},
        ]:
            tables.respond(
                feed, body, pool_id="plain", platform="alpha", address="0xbroken"
            )
    entries = [
        make_pool_entry(
            "plain", rewardTokens=["0xa", "0xb", "0xa", None, "", " 0xc ", "0xA"]
        ),
        make_pool_entry("plain", tvlUsd=7e6, rewardTokens=[]),
        make_pool_entry(
            "quoted", apy="1.234565", apyBase=None, apyReward=None, chain="BSC"
        ),
        make_pool_entry(
            "negative",
            apy=-2.000005,
            tvlUsd=1_000_000.5,
            rewardTokens=["0xgone", "0xbusy"],
        ),
        make_pool_entry(
            "tiny",
            apy=0.000004,
            tvlUsd=1_000_000.4,
            chain="Nowhere",
            rewardTokens=["0xa"],
        ),
        make_pool_entry(
            "limit", apy=999.99999, tvlUsd=MAX_BIGINT, project="é" * 40, chain="𝔸" * 30
        ),
        make_pool_entry(
            "too-long-for-core", project="p" * 41, rewardTokens=["0xrank", "0xnameless"]
        ),
        make_pool_entry("too-long-for-core", project="o'clock"),
        make_pool_entry(
            "bad", apy=999.999995, tvlUsd=MAX_BIGINT + 1, apyBase=-1e3, project="p" * 51
        ),
        make_pool_entry("p" * 37, chain="c" * 31, rewardTokens=["0xa"]),
        make_pool_entry(None, chain=None, project=None, rewardTokens=["0xa"]),
        make_pool_entry(None, rewardTokens=["0xunasked"]),
        *(
            make_pool_entry("other-coin", symbol=symbol)
            for symbol in ("usdc", "USDC ", "USDC-DAI", None)
        ),
        *(make_pool_entry("small", tvlUsd=tvl) for tvl in (1_000_000, None)),
        *(
            make_pool_entry("idle", apy=apy)
            for apy in (0, "0.0", -0.0, None, "n/a", "NaN", "1d", "")
        ),
        None,
        "not an entry",
        {},
    ]
    tables.respond("pools", json.dumps(make_success_response(entries), indent=2))
    tables.land_again()
    for data in (None, [], {"pool": "not a list"}):
        tables.respond("pools", make_success_response(data))
    tables.respond("pools", {"status": "error", "data": [make_pool_entry("refused")]})
    tables.respond("pools", [make_success_response([make_pool_entry("wrapped")])])
    later_entries = [
        make_pool_entry("plain", rewardTokens=["0xb"], apyBase=-1, apyReward=None),
        make_pool_entry("new"),
    ]
    tables.respond(
        "pools", make_success_response(later_entries), fetched_at=DST_GAP_TIMESTAMP
    )


def _add_history_responses(tables: InputTableBuilder) -> None:
    timestamps = [
        "2024-01-28T23:59:59.123-05:00",
        "2024-01-28T01:00:00",
        "2024-03-10T02:30:00Z",
        "2024-02-30T00:00:00Z",
        "2024",
        "pending",
        None,
    ]
    points = [
        *(make_history_point(-1, timestamp=timestamp) for timestamp in timestamps),
        make_history_point(0, apy="2.5", apyBase=None, apyReward=None),
        make_history_point(0, tvlUsd=9),
        make_history_point(-3, tvlUsd=-0.5, apy=-1, apyBase=None, apyReward=None),
        make_history_point(-4, tvlUsd=None, apy="n/a"),
        make_history_point(-5, tvlUsd=3.5e19, apyReward=52000.5),
        None,
    ]
    for pool in ("plain", "quoted", "bad", "p" * 37, "small", "new", None):
        tables.respond("history", make_success_response(points), pool_id=pool)
        tables.land_again()
    for body in (
        make_success_response([]),
        {"status": "success"},
        make_success_response(
            [make_history_point(0, tvlUsd=1), make_history_point(-9)]
        ),
    ):
        tables.respond("history", body, pool_id="plain")
    revised_body = make_success_response(
        [make_history_point(0, tvlUsd=2), make_history_point(40)]
    )
    tables.respond(
        "history", revised_body, pool_id="plain", fetched_at=DST_GAP_TIMESTAMP
    )


def _add_market_responses(tables: InputTableBuilder) -> None:
    platforms = [
        ("Alpha", "old"),
        ("Alpha", "alpha"),
        ("Alpha", ""),
        ("BSC", "bsc"),
        (None, "none"),
    ]
    tables.respond("platforms", [{"name": "Outdated", "id": "outdated"}])
    tables.respond(
        "platforms",
        [{"name": name, "id": platform_id} for name, platform_id in platforms]
        + [{}, None],
    )
    tables.respond("platforms", {"status": {"code": 429}, "error": "and an error"})

    def add_token_response(
        address: str | None, body: dict, platform: str | None = "alpha", **kwargs
    ) -> None:
        tables.respond("token", body, platform=platform, address=address, **kwargs)

    throttled = {"status": {"error_code": 429}}
    add_token_response(
        "0xa", throttled, fetched_at=datetime(2024, 1, 30, 11, 59, 59, 999_999)
    )
    add_token_response(
        "0xa", {**document(2.5, total_value_locked={}, error="deep"), "status": None}
    )
    for _ in range(60):
        tables.land_again()
    add_token_response("0xa", document(9e9), fetched_at=datetime(2024, 1, 30, 12, 10))
    add_token_response(
        "0xa",
        document(None, (None,) * 5, fully_diluted_valuation={"eur": 1}),
        platform="",
    )
    add_token_response("0xb", {"symbol": "bare"})
    add_token_response("None", document(market_cap_rank=32767))
    add_token_response("0xrank", document(4.2e21, market_cap_rank=32768))
    add_token_response("0xnameless", {**document(), "symbol": "elevenchars"})
    add_token_response("0xgone", {"error": None, **throttled})
    add_token_response("0xbusy", throttled)
    add_token_response(None, document())
    add_token_response("0xa", document(), platform=None)
    add_token_response(
        "0xb", throttled, platform="", fetched_at=datetime(2024, 3, 10, 1, 59)
    )
    add_token_response(
        "0xb", document(), platform="", fetched_at=datetime(2024, 3, 10, 3, 1)
    )


def _add_core_rows(tables: InputTableBuilder) -> None:
    tables.add(t.SYMBOLS, symbol="USDC")
    tables.add(t.CHAINS, chain="Alpha")
    tables.add(t.PROJECTS, project_name="lend")
    snapshot_offsets = {
        "steady": (-9, -5, -4),
        "returning": (-9, -4),
        "gone": (-9,),
        "twin": (-4,),
    }
    for pool, offsets in snapshot_offsets.items():
        for offset in offsets:
            snapshot_id = tables.add(
                t.POOLS, pool_id=pool, date_=day(offset), tvlusd=MAX_BIGINT, apy=3
            )
            for age in range(3, 130, 1 if pool != "returning" else 3):
                metrics = {
                    "tvlusd": age % 11 * (1 + (age == 20) * offset),
                    "apy": age / 8,
                }
                tables.add(t.HISTORY, pool_id=snapshot_id, date_=day(-age), **metrics)
    for pool in ("tokenless", "unquoted", "unrated"):
        snapshot_id = tables.add(t.POOLS, pool_id=pool, date_=day(-4))
        tables.add(t.HISTORY, pool_id=snapshot_id, date_=day(-4))
    tables.add(t.POOLS, pool_id="empty", date_=day(-20), tvlusd=0)
    # Each dangling foreign key equals the next id that the referenced table would assign.
    last_id = tables.add(
        t.POOLS, pool_id="nameless", date_=day(-4), chain_id=2, project_id=2
    )
    tables.add(t.HISTORY, pool_id=last_id, date_=day(-4))
    tables.add(t.HISTORY, pool_id=last_id + 1, date_=day(-1))

    old_id = tables.add(
        t.TOKENS, contract_addr="0xa", date_=day(-9), price_change_24h=-50
    )
    new_id = tables.add(
        t.TOKENS, contract_addr="0xa", date_=day(-5), mcap=-1, price_change_24h=50
    )
    other_id = tables.add(
        t.TOKENS, contract_addr="0xb", date_=day(-5), mcap=MAX_BIGINT, chain=3
    )
    last_id = tables.add(t.TOKENS, contract_addr="0xunrated", date_=day(-1), mcap=0)
    rating_rows = [
        (old_id, -9, 1),
        (new_id, -5, 4),
        (new_id, -5, 2),
        (old_id, -5, 5),
        (other_id, -3, 3),
    ]
    for token_id, offset, rating in [
        *rating_rows,
        (other_id, -3, 3),
        (last_id + 1, -3, 5),
    ]:
        tables.add(
            t.TOKEN_RATINGS,
            rew_token_id=token_id,
            date_=day(offset),
            **make_ratings(rating),
        )

    rewards = {
        "steady": ("0xa", "0xb", "None", ""),
        "twin": ("0xa", "0xb"),
        "returning": ("0xb", "0xA"),
        "unquoted": ("0xA",),
        "unrated": ("0xunrated",),
        "nameless": ("0xa",),
        "never-listed": ("None", ""),
    }
    for pool, addresses in rewards.items():
        for address in addresses:
            tables.add(t.POOL_TOKEN_BRIDGE, pool_id=pool, rew_token_addr=address)


def _add_staging_rows(tables: InputTableBuilder) -> None:
    def add_staged_pool(pool: str, offset: int, **values: object) -> None:
        defaults = {
            "chain": "Alpha",
            "project": "lend",
            "symbol": "USDC",
            "rewardtokens": "None",
        }
        tables.add(
            t.STAGED_POOLS, pool_id=pool, ts=noon(offset), **{**defaults, **values}
        )

    add_staged_pool(
        "steady",
        -1,
        rewardtokens='["0xa", " 0xc ", "0xa", None]',
        apybase=-1,
        apyreward=-1,
    )
    add_staged_pool("steady", -4, rewardtokens='["0xolder"]', tvlusd=5)
    add_staged_pool(
        "twin", -2, rewardtokens="[]", chain="alpha", project="lend ", apybase=-1
    )
    add_staged_pool(
        "fresh", -1, project="p" * 41, chain="OnlyInRejectedRow", rewardtokens='[""]'
    )
    add_staged_pool(
        "fresh", -1, apy=-1, apybase=-1, apyreward=-1, rewardtokens='["0xnew", "0xb"]'
    )
    add_staged_pool("fresh", -1, symbol="DAI", tvlusd=9, rewardtokens="[None]")
    add_staged_pool("wrapped", -1, symbol="USDCe")

    for pool in ("steady", "returning", "fresh", "nameless", "unlisted"):
        for age in (*range(0, 100), 140, 1, 5):
            metrics = {
                "tvlusd": age % 11,
                "apy": age / 8 + (age == 8),
                "apybase": -(age % 2),
            }
            ts = noon(-age)
            tables.add(
                t.STAGED_HISTORY, pool_id=pool, ts=ts, apyreward=1 - age % 3, **metrics
            )
    tables.add(t.STAGED_HISTORY, pool_id="steady", ts=noon(-5), tvlusd=777)
    for offset, tvl in ((-20_000, MAX_BIGINT), (-19_000, -MAX_BIGINT), (-200, 0)):
        tables.add(
            t.STAGED_HISTORY, pool_id="twin", ts=noon(offset), tvlusd=tvl, apy=-1
        )
    tables.add(t.STAGED_HISTORY, pool_id="", ts=DST_GAP_TIMESTAMP, tvlusd=0)

    chain_variants = [
        ("0xnew", "c" * 31),
        ("0xnew", "Beta"),
        ("0xnew", "Alpha"),
        ("0xnew", "Alpha"),
    ]
    address_variants = [
        (address, "Alpha") for address in ("0xNEW", "0xÉ", "0xé", "0xunrated", "0xa")
    ]
    for address, chain in chain_variants + address_variants:
        tables.add(t.STAGED_TOKENS, contract_addr=address, chain=chain, mcap=-1)
    for zero in (0.0, -0.0):
        tables.add(
            t.STAGED_TOKENS, contract_addr="0xflat", chain="Alpha", price_change_7d=zero
        )
