"""Builders for small test responses and tables. All pools, tokens and addresses are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from yieldmart.tables import (
    CORE_TABLES,
    FEED_RESPONSES,
    HORIZONS,
    PERCENT,
    RATINGS,
    STAGING_TABLES,
    Table,
    to_ddl,
)

BASE_DATE = date(2024, 1, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    PERCENT: pa.decimal128(8, 5),
}
_DEFAULT_VALUES = {
    "string": "x",
    "date": BASE_DATE,
    "timestamp_ntz": datetime(2024, 1, 30, 12),
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``BASE_DATE``."""
    return BASE_DATE + timedelta(days=offset)


def noon(offset: int = 0) -> datetime:
    """Return the timestamp for noon on ``day(offset)``."""
    return datetime.combine(day(offset), time(12))


def make_pool_entry(pool: str | None, **overrides: object) -> dict:
    """Build a pool list entry whose defaults pass the filter and all validation rules."""
    defaults = {
        "pool": pool,
        "chain": "Alpha",
        "project": "lend",
        "symbol": "USDC",
        "tvlUsd": 5e6,
    }
    return {
        **defaults,
        "apy": 6,
        "apyBase": 2,
        "apyReward": 4,
        "rewardTokens": None,
        **overrides,
    }


def make_history_point(offset: int, **overrides: object) -> dict:
    """Build a history point for ``day(offset)``, with TVL and APY derived from the offset."""
    metrics = {"tvlUsd": 2_000_000 - offset, "apy": round(1 - offset / 100, 2)}
    timestamp = f"{day(offset)}T00:00:00.000Z"
    return {
        "timestamp": timestamp,
        **metrics,
        "apyBase": 1,
        "apyReward": 0,
        **overrides,
    }


def make_success_response(data: object) -> dict:
    """Wrap ``data`` in a successful yield API response."""
    return {"status": "success", "data": data}


def document(
    mcap: float | None = 1e6, changes: tuple = (1, 1, 1, 1, 1), **market_data: object
) -> dict:
    """Build a market data response body for a token."""
    price_changes = {
        f"price_change_percentage_{h}": change for h, change in zip(HORIZONS, changes)
    }
    return {
        "symbol": "tok",
        "market_data": {"market_cap": {"usd": mcap}, **price_changes, **market_data},
    }


def make_ratings(*values: int) -> dict[str, int]:
    """Build the six rating columns from six values, or from one value applied to all."""
    return dict(zip(RATINGS, values if len(values) > 1 else values * len(RATINGS)))


class InputTableBuilder:
    """Builds rows for the input tables, filling unspecified columns with defaults."""

    def __init__(self) -> None:
        self.rows: dict[Table, list[dict]] = defaultdict(list)

    def add(self, table: Table, **values: object) -> int:
        """Add a row and return its id, which is auto-incremented unless provided."""
        assert set(values) <= set(table.columns), set(values) - set(table.columns)
        id_column = next(iter(table.columns))
        values.setdefault(id_column, len(self.rows[table]) + 1)
        row = {}
        for name, dtype in table.columns.items():
            value = values.get(
                name, None if name in table.nullable else _DEFAULT_VALUES.get(dtype, 1)
            )
            row[name] = (
                Decimal(str(value)) if dtype == PERCENT and value is not None else value
            )
        self.rows[table].append(row)
        return row[id_column]

    def respond(
        self, feed: str, body: object, offset: int = 0, **request: object
    ) -> int:
        """Add a feed response. Dicts and lists are serialized to JSON; strings are stored as is."""
        text = json.dumps(body) if isinstance(body, (dict, list)) else body
        request.setdefault("fetched_at", noon(offset))
        return self.add(FEED_RESPONSES, feed=feed, body=text, **request)

    def land_again(self) -> None:
        """Append an exact duplicate of the last feed response."""
        self.rows[FEED_RESPONSES].append(self.rows[FEED_RESPONSES][-1])

    def frame(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return a table's rows as a DataFrame."""
        return spark.createDataFrame(self._arrow(table), to_ddl(table.columns))

    def export(self, output_dir: Path) -> str:
        """Write all input tables, including empty ones, as Parquet and return the directory path."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for table in (FEED_RESPONSES, *STAGING_TABLES, *CORE_TABLES):
            pq.write_table(self._arrow(table), output_dir / f"{table.name}.parquet")
        return str(output_dir)

    def _arrow(self, table: Table) -> pa.Table:
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
        )
        return pa.Table.from_pylist(self.rows[table], schema)
