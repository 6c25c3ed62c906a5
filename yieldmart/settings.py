"""Business rules for the daily run, configurable per deployment."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from yieldmart.functions.trust import RATING_LEVELS

# Chains whose names differ between the yield service and the market service.
PLATFORM_OVERRIDES = {
    "Arbitrum": "arbitrum-one",
    "Polygon": "polygon-pos",
    "BSC": "binance-smart-chain",
    "Tron": "tron",
}


@dataclass(frozen=True)
class Settings:
    """Pool selection and processing options for a run.

    Attributes:
        symbols: The stablecoins whose pools are tracked.
        min_tvl_usd: The TVL in USD that a pool must exceed to be tracked.
        platform_overrides: Platform ids that take precedence over the market service's list.
        strict: Fail staging on an error response or a rejected row, after quarantining it.
        revisit_old_snapshots: Extend the history of every earlier pool snapshot and re-rate every
            earlier token snapshot on each run. Both tables then grow quadratically with the number
            of runs. If disabled, a run adds rows only for that day's snapshots.
        rating_levels: The number of levels in each of a token's six ratings.
    """

    symbols: tuple[str, ...] = ("USDT", "USDC", "DAI")
    min_tvl_usd: float = 1_000_000
    platform_overrides: Mapping[str, str] = field(
        default_factory=PLATFORM_OVERRIDES.copy
    )
    strict: bool = False
    revisit_old_snapshots: bool = True
    rating_levels: int = RATING_LEVELS


DEFAULTS = Settings()
