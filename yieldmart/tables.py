"""Schemas, keys and partitioning of the warehouse tables.

Rows flow through the layers ``raw`` (landed responses), ``stg`` (one typed batch), ``dds`` (the
normalised core) and ``cdm`` (marts). Records that a job cannot process go to ``quarantine``. The
streaming jobs declare their own tables in the ``live`` layer.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


class Partitioning(NamedTuple):
    """A table's partition spec. Each partition can be read and overwritten independently.

    Attributes:
        column: The partition column: a date or numeric table column, or the alias of ``formula``.
        formula: SQL expression that derives the partition value from a row's columns.
        within: Subpartition columns.
        hashed: Hash key columns for bucketed tables. Buckets split as the table grows.
    """

    column: str
    formula: str | None = None
    within: tuple[str, ...] = ()
    hashed: tuple[str, ...] = ()

    @property
    def sql(self) -> str:
        """The SQL expression for a row's partition value."""
        return self.formula or self.column


BY_DAY = Partitioning("date_")


def key_buckets(*key_columns: str, count: int = 1) -> Partitioning:
    """Build a hash partition spec for tables with no suitable time or range column.

    ``count`` must be a power of two. Bucket ids start at ``count``, so the bucket count can be
    inferred from any id.
    """
    formula = f"{count} + pmod(xxhash64({', '.join(key_columns)}), {count})"
    return Partitioning("bucket", formula, hashed=key_columns)


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a warehouse table.

    Attributes:
        name: The table's name, unique across layers.
        layer: The warehouse layer (directory) that contains the table.
        columns: Spark types by column name, in order.
        key: The natural key columns, as opposed to the surrogate ``id``.
        nullable: The columns that may be null. A write with a null in any other column fails.
        partitioning: The partition spec, if any.
        notes: Metadata columns stored with the rows and read only when requested.
    """

    name: str
    layer: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    notes: Mapping[str, str] = field(default_factory=dict)

    def with_notes(self, **metadata_columns: str) -> Table:
        """Return a copy of this definition with extra metadata columns, such as row lineage."""
        return replace(self, notes={**self.notes, **metadata_columns})


class ForeignKey(NamedTuple):
    """A column that references the ``id`` of another table."""

    table: Table
    column: str
    target: Table


PERCENT = "decimal(8,5)"

# Sentinel used instead of null in staging and core for an unknown yield or market metric.
MISSING = -1

HORIZONS = ("24h", "7d", "30d", "60d", "200d")
LAGS = (7, 30, 90)

POINT_MEASURES = {
    "tvlusd": "bigint",
    "apy": PERCENT,
    "apybase": PERCENT,
    "apyreward": PERCENT,
}
POOL_MEASURES = {
    "tvlusd": "bigint",
    "apybase": PERCENT,
    "apyreward": PERCENT,
    "apy": PERCENT,
}
TOKEN_METRICS = {
    "tvl": "bigint",
    "mcap_to_tvl": "float",
    "fdv_to_tvl": "float",
    "mcap": "bigint",
    "market_cap_rank": "smallint",
    "fdv": "bigint",
    **{f"price_change_{horizon}": "float" for horizon in HORIZONS},
}

# Maps each of the six risk features to its rating column.
RATING_COLUMNS = {
    **{horizon: f"stability_{horizon}" for horizon in HORIZONS},
    "mcap": "mcap_rating",
}
RATINGS = dict.fromkeys(RATING_COLUMNS.values(), "smallint")

LAG_COLUMNS = {
    f"{measure}lag{lag}d": data_type
    for lag in LAGS
    for measure, data_type in (("tvl", "bigint"), ("apy", PERCENT))
}

FEED_RESPONSES = Table(
    "feed_responses",
    "raw",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "feed": "string",
        "pool_id": "string",
        "platform": "string",
        "address": "string",
        "body": "string",
    },
    nullable=("pool_id", "platform", "address", "body"),
    partitioning=Partitioning("fetch_day", "to_date(fetched_at)", within=("feed",)),
)

STAGED_POOLS = Table(
    "stg_pools",
    "stg",
    {
        "id": "bigint",
        "ts": "timestamp_ntz",
        "chain": "string",
        "project": "string",
        "symbol": "string",
        **POOL_MEASURES,
        "rewardtokens": "string",
        "pool_id": "string",
    },
)
STAGED_HISTORY = Table(
    "stg_pool_history",
    "stg",
    {"id": "bigint", "pool_id": "string", "ts": "timestamp_ntz", **POINT_MEASURES},
)
STAGED_TOKENS = Table(
    "stg_reward_tokens",
    "stg",
    {
        "id": "bigint",
        "symbol": "string",
        "chain": "string",
        "contract_addr": "string",
        **TOKEN_METRICS,
    },
)

SYMBOLS = Table(
    "dds_stable_symbols", "dds", {"id": "bigint", "symbol": "string"}, key=("symbol",)
)
CHAINS = Table("dds_chains", "dds", {"id": "bigint", "chain": "string"}, key=("chain",))
PROJECTS = Table(
    "dds_projects",
    "dds",
    {"id": "bigint", "project_name": "string"},
    key=("project_name",),
)
POOLS = Table(
    "dds_pools",
    "dds",
    {
        "id": "bigint",
        "pool_id": "string",
        "date_": "date",
        "chain_id": "bigint",
        "project_id": "bigint",
        "symbol_id": "bigint",
        **POOL_MEASURES,
    },
    key=("pool_id", "date_"),
    partitioning=BY_DAY,
)
# Here pool_id references a pool snapshot's id. One load spans hundreds of history dates, so the
# table is partitioned by snapshot id range rather than by date.
HISTORY = Table(
    "dds_pool_history",
    "dds",
    {"id": "bigint", "pool_id": "bigint", "date_": "date", **POINT_MEASURES},
    key=("pool_id", "date_"),
    partitioning=Partitioning("snapshots", "shiftright(pool_id, 16)"),
)
TOKENS = Table(
    "dds_reward_tokens",
    "dds",
    {
        "id": "bigint",
        "symbol": "string",
        "chain": "bigint",
        "contract_addr": "string",
        **TOKEN_METRICS,
        "date_": "date",
    },
    key=("contract_addr", "date_"),
    partitioning=BY_DAY,
)
POOL_TOKEN_BRIDGE = Table(
    "dds_pool_tokens",
    "dds",
    {"id": "bigint", "pool_id": "string", "rew_token_addr": "string"},
    key=("pool_id", "rew_token_addr"),
)
TOKEN_RATINGS = Table(
    "dds_token_ratings",
    "dds",
    {"id": "bigint", "rew_token_id": "bigint", **RATINGS, "date_": "date"},
    partitioning=BY_DAY,
)
# Adds the maximum of each row's rating scale, which is null for rows rated on the default scale.
SCALED_RATINGS = TOKEN_RATINGS.with_notes(levels="smallint")

POOL_YIELD_MART = Table(
    "pool_yield_mart",
    "cdm",
    {
        "pool_id": "string",
        "project_name": "string",
        "symbol": "string",
        "chain": "string",
        **POINT_MEASURES,
        "apyreward_coef": "double",
        "apyreward_weighted": "double",
        "apy_weighted": "double",
        "date_": "date",
        **LAG_COLUMNS,
    },
    key=("pool_id", "date_"),
    nullable=tuple(LAG_COLUMNS),
)
REWARD_TOKEN_MART = Table(
    "reward_token_mart",
    "cdm",
    {**TOKENS.columns, "rew_token_id": "bigint", **RATINGS, "rew_token_coef": "float"},
)

QUARANTINED_RESPONSES = Table(
    "set_aside_responses",
    "quarantine",
    {**FEED_RESPONSES.columns, "outcome": "string"},
    key=("response_id",),
    nullable=FEED_RESPONSES.nullable,
)
REJECTED_ROWS = Table(
    "rejected_rows",
    "quarantine",
    {
        "date_": "date",
        "table_name": "string",
        "reasons": "map<string,string>",
        "record": "string",
    },
    nullable=("date_",),
)
REJECTED_IMPORTS = Table(
    "rejected_imports",
    "quarantine",
    {"table_name": "string", "id": "bigint", "outcome": "string", "record": "string"},
)
UNRESOLVED_TOKENS = Table(
    "unresolved_tokens",
    "quarantine",
    {
        "fetch_day": "date",
        "chain": "string",
        "address": "string",
        "platform": "string",
        "outcome": "string",
    },
    key=("fetch_day", "chain", "address"),
)
RULE_VIOLATIONS = Table(
    "rule_violations",
    "quarantine",
    {
        "response_id": "bigint",
        "pos": "int",
        "field": "string",
        "feed": "string",
        "reason": "string",
    },
    key=("response_id", "pos", "field"),
)

STAGING_TABLES = (STAGED_POOLS, STAGED_HISTORY, STAGED_TOKENS)
MERGED_CORE_TABLES = (
    SYMBOLS,
    CHAINS,
    PROJECTS,
    POOLS,
    HISTORY,
    TOKENS,
    POOL_TOKEN_BRIDGE,
)
CORE_TABLES = (*MERGED_CORE_TABLES, TOKEN_RATINGS)
MART_TABLES = (POOL_YIELD_MART, REWARD_TOKEN_MART)

# Archive tables for superseded rows, keyed by source table name.
ARCHIVE_TABLES = {
    table.name: replace(table, name=f"archived_{table.name}", layer="archive")
    for table in (POOLS, HISTORY, TOKENS, SCALED_RATINGS)
}

FOREIGN_KEYS = (
    ForeignKey(POOLS, "chain_id", CHAINS),
    ForeignKey(POOLS, "project_id", PROJECTS),
    ForeignKey(POOLS, "symbol_id", SYMBOLS),
    ForeignKey(HISTORY, "pool_id", POOLS),
    ForeignKey(TOKENS, "chain", CHAINS),
    ForeignKey(TOKEN_RATINGS, "rew_token_id", TOKENS),
)
# Cascading foreign keys: child rows are moved together with their parent snapshot.
SNAPSHOT_DEPENDENTS = (
    ForeignKey(HISTORY, "pool_id", POOLS),
    ForeignKey(SCALED_RATINGS, "rew_token_id", TOKENS),
)
