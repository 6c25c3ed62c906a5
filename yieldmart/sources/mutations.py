"""Row-level changes to warehouse tables. Each is a single write, so it is safe to retry."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from yieldmart.operators.keyed import anti_join
from yieldmart.session import cached
from yieldmart.sources.warehouse import Warehouse, repartition_for_write
from yieldmart.tables import Table, key_buckets

_LEAST_BUCKET_ROWS, _BUCKETS_PER_ROOT = 96, 4


def insert_if_absent(
    warehouse: Warehouse, table: Table, df: DataFrame, within: Column | None = None
) -> None:
    """Insert rows whose key is not yet in the table. ``df`` must be unique on the table's key.

    ``within`` is a predicate used for partition pruning. Every row of ``df`` must satisfy it.
    """
    target = warehouse.read(table)
    pruned_target = target if within is None else target.filter(within)
    warehouse.insert(table, anti_join(df, pruned_target, table.key))


def update_where(
    warehouse: Warehouse, table: Table, condition: Column, values: Mapping[str, Column]
) -> None:
    """Update rows matching ``condition`` with ``values``, all evaluated against the original row.

    One scan of the condition's columns finds the affected partitions, and only those are
    rewritten. A row whose partition value changes moves to its new partition.
    """
    updates = {
        name: when(condition, new).otherwise(col(name)) for name, new in values.items()
    }
    matches = warehouse.read(table).filter(condition)
    _rewrite_matching_partitions(
        warehouse, table, matches, lambda df: df.withColumns(updates)
    )


def delete_where(
    warehouse: Warehouse, table: Table, condition: Column, keys: DataFrame | None = None
) -> None:
    """Delete rows that satisfy ``condition`` or match a row of ``keys``.

    Only the affected partitions are rewritten. A null condition is treated as false.
    """
    target = warehouse.read(table)
    is_match = condition.eqNullSafe(True)
    matches = target.filter(is_match)
    if keys is not None:
        matches = matches.unionByName(target.join(keys, keys.columns, "left_semi"))

    def drop_matches(df: DataFrame) -> DataFrame:
        df = df.filter(~is_match)
        return df if keys is None else anti_join(df, keys, keys.columns)

    _rewrite_matching_partitions(warehouse, table, matches, drop_matches)


def _rewrite_matching_partitions(
    warehouse: Warehouse,
    table: Table,
    matches: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite partitions containing ``matches``. An unpartitioned table counts as one partition."""
    if table.partitioning is None:
        if not matches.isEmpty():
            warehouse.replace(table, transform(warehouse.read(table)))
    elif affected_partitions := get_affected_partitions(table, matches):
        transformed = transform(warehouse.read_partitions(table, affected_partitions))
        warehouse.replace_partitions(table, affected_partitions, transformed)


def get_affected_partitions(table: Table, df: DataFrame) -> list:
    """Return the distinct partition values of ``df`` under the table's partitioning."""
    return [
        value for (value,) in df.selectExpr(table.partitioning.sql).distinct().collect()
    ]


def merge_into(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by ``df`` with ``merge(existing rows, df)``.

    Other partitions are neither read nor written, unless the table needs more buckets. In that
    case the whole table is rebucketed, at an amortized constant cost per row.
    """
    with cached(df) as source:
        num_buckets = _get_stored_bucket_count(warehouse, table)
        table = _with_bucket_count(table, num_buckets)
        partition_counts = dict(
            source.groupBy(expr(table.partitioning.sql)).count().collect()
        )
        if not partition_counts:
            return
        target = warehouse.read_partitions(table, list(partition_counts))
        # Estimate the table size from the affected buckets, which are a representative sample.
        estimated_rows = num_buckets and max(
            target.count() * num_buckets // len(partition_counts),
            sum(partition_counts.values()),
        )
        if num_buckets and compute_bucket_count(estimated_rows) > num_buckets:
            rebucketed = _with_bucket_count(table, compute_bucket_count(estimated_rows))
            warehouse.replace(
                rebucketed,
                repartition_for_write(rebucketed, merge(warehouse.read(table), source)),
            )
        else:
            warehouse.replace_partitions(
                table, list(partition_counts), merge(target, source)
            )


def compute_bucket_count(num_rows: int) -> int:
    """Return a power-of-two bucket count that balances file count against write amplification.

    Bucket count and size grow together, so a batch of k keys rewrites O(k * sqrt(num_rows)) rows.
    """
    target_count = min(
        num_rows // _LEAST_BUCKET_ROWS, _BUCKETS_PER_ROOT * math.isqrt(num_rows)
    )
    return 1 << max(target_count.bit_length() - 1, 0)


def _get_stored_bucket_count(warehouse: Warehouse, table: Table) -> int | None:
    if not table.partitioning.hashed:
        return None
    return 1 << int(min(warehouse.partitions(table), default=1)).bit_length() - 1


def _with_bucket_count(table: Table, num_buckets: int | None) -> Table:
    key = table.partitioning.hashed
    return (
        replace(table, partitioning=key_buckets(*key, count=num_buckets))
        if key
        else table
    )
