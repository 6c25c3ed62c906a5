"""Deduplication, surrogate ID and upsert helpers for keyed DataFrames.

Deduplication uses aggregation rather than a window, so each task partially aggregates its rows
before the shuffle and a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword."""
    origins = union_all(
        rows.select(lit(name).alias("origin")) for name, rows in dfs.items()
    )
    return origins.select(
        *(count_if(col("origin") == name).alias(name) for name in dfs)
    )


def first_per_key(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order``. Only identical rows may tie."""
    return _select_row_per_key(rows, key, "min_by", order)


def last_per_key(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row by ``order``. Only identical rows may tie."""
    return _select_row_per_key(rows, key, "max_by", order)


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], agg_func: str, order: Sequence[str]
) -> DataFrame:
    # Aggregate each column separately: Spark can hash-aggregate numeric types, but not structs.
    order_sql = ", ".join(order)
    agg_exprs = [
        f"{agg_func}({name}, ({order_sql})) as {name}"
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*map(expr, agg_exprs))


def max_subquery(rows: DataFrame, column: str) -> Column:
    """Return the column's maximum as a scalar subquery, which is null if there are no rows."""
    return rows.select(F.max(column)).scalar()


def surrogate_id_after(last_id: int) -> Column:
    """Generate monotonically increasing surrogate IDs greater than ``last_id``.

    Each partition uses its own range, so IDs have gaps but need no shuffle. They are
    nondeterministic until written, so read the table back before referencing them.
    """
    return expr(f"monotonically_increasing_id() + {last_id + 1}L")


def anti_join(rows: DataFrame, existing_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``."""
    return rows.join(existing_df.select(*key), list(key), "left_anti")


def get_rows_to_upsert(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str], last_id: int
) -> DataFrame:
    """Return the rows of ``incoming_df`` that are new or changed relative to ``existing_df``.

    Both inputs must be unique by ``key`` and contain no nulls. Rows with ``action`` 'updated' keep
    their existing ``id``, and 'inserted' rows get an ID greater than ``last_id``.
    """
    values = struct(*(name for name in incoming_df.columns if name not in key))
    action = when(col("old").isNull(), "inserted").otherwise("updated").alias("action")
    return (
        incoming_df.select(*key, values.alias("new"))
        .join(existing_df.select(*key, "id", values.alias("old")), list(key), "left")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            coalesce("id", surrogate_id_after(last_id)).alias("id"),
            *key,
            "new.*",
            action,
        )
    )
