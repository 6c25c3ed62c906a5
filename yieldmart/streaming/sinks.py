"""Idempotent sinks that write micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yieldmart.operators.keyed import anti_join, last_per_key
from yieldmart.sources.mutations import merge_into
from yieldmart.sources.warehouse import Warehouse
from yieldmart.tables import Table


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: Table,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    ``every`` is the trigger interval. Without it, the query processes all available data and stops.
    The checkpoint is stored inside the warehouse, so batch ids always stay with the table they were
    written to.
    """
    warehouse.create([target])
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{target.name}")
        .trigger(**trigger)
        .start()
    )


def append_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch idempotently: a retried batch replaces its previous attempt."""
    warehouse.append(table, rows, f"batch {batch_id}")


def overwrite_by_key(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Upsert ``rows``, always replacing matching rows. ``rows`` must be unique on the table's key."""

    def replace_matching_rows(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return anti_join(existing_df, incoming_df, table.key).unionByName(incoming_df)

    merge_into(warehouse, table, rows.select(*table.columns), replace_matching_rows)


def upsert(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    *order_cols: str,
    pick: Callable[..., DataFrame] = last_per_key,
) -> None:
    """Upsert ``rows``, keeping one row per key.

    ``pick`` chooses among the existing and incoming rows, ordered by ``order_cols``.
    """

    def merge_and_deduplicate(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return pick(existing_df.unionByName(incoming_df), table.key, *order_cols)

    merge_into(warehouse, table, rows.select(*table.columns), merge_and_deduplicate)
