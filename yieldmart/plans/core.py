"""Load staged rows into the dimension, daily snapshot, history and pool-token bridge tables.

Every step is insert-only: it adds missing keys and deduplicates by lowest staging id. Existing
rows and ids never change, so the load is idempotent and can be rerun after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, shiftright, to_date, when

from yieldmart.functions.reward_lists import parse_reward_list
from yieldmart.functions.yields import impute_apy_split, is_apy_split_incomplete
from yieldmart.operators.keyed import (
    anti_join,
    first_per_key,
    max_subquery,
    row_counts,
    union_all,
)
from yieldmart.operators.series import (
    truncate_to_day,
    daily_series,
    build_day_bitmaps,
    is_new_day,
    collect_day_bitmaps,
)
from yieldmart.operators.validation import (
    Rule,
    get_valid_rows,
    apply_rules,
    get_invalid_rows,
)
from yieldmart.session import run_together
from yieldmart.sources.mutations import insert_if_absent, update_where
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import Warehouse, repartition_for_write
from yieldmart.tables import (
    POOL_TOKEN_BRIDGE,
    CHAINS,
    HISTORY,
    MERGED_CORE_TABLES,
    POINT_MEASURES,
    POOL_MEASURES,
    POOLS,
    PROJECTS,
    REJECTED_ROWS,
    STAGED_HISTORY,
    STAGED_POOLS,
    STAGED_TOKENS,
    STAGING_TABLES,
    SYMBOLS,
    TOKEN_METRICS,
    TOKENS,
    Table,
)


class Dimension(NamedTuple):
    """A dimension table, the rule for its staging column, and its foreign key column in pools."""

    table: Table
    rule: Rule
    id_column: str
    sources: tuple[Table, ...] = (STAGED_POOLS,)

    @property
    def name_column(self) -> str:
        """The natural key column of the dimension table."""
        return self.table.key[0]

    def lookup(self, warehouse: Warehouse, name: str | None = None) -> DataFrame:
        """Read the dimension with columns ``id_column`` and ``name`` (default ``name_column``)."""
        return warehouse.read(self.table).toDF(self.id_column, name or self.name_column)


SYMBOL = Dimension(SYMBOLS, Rule("symbol", "symbol", max_length=4), "symbol_id")
CHAIN = Dimension(
    CHAINS,
    Rule("chain", "chain", max_length=30),
    "chain_id",
    (STAGED_POOLS, STAGED_TOKENS),
)
PROJECT = Dimension(PROJECTS, Rule("project", "project", max_length=40), "project_id")
DIMENSIONS = (SYMBOL, CHAIN, PROJECT)

_SNAPSHOT_TABLE_BY_STAGING = {STAGED_POOLS: POOLS, STAGED_TOKENS: TOKENS}


def with_dimension_names(
    warehouse: Warehouse,
    snapshots: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    how: str = "inner",
) -> DataFrame:
    """Join the dimension names onto the snapshots. Spark auto-broadcasts small dimensions."""
    for dimension in dimensions:
        snapshots = snapshots.join(
            dimension.lookup(warehouse), dimension.id_column, how
        )
    return snapshots


def prune_history_by_min_id(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter out history rows whose snapshot id is below the minimum id in ``snapshots``.

    Ids increase with each load, so for recent snapshots the scan skips nearly all files.
    """
    return history.filter(col("pool_id") >= snapshots.select(F.min("id")).scalar())


def get_snapshot_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the history rows of the given snapshots.

    The snapshot ids are materialized as a bitmap, 64 per row. Spark then knows its size and
    broadcasts it if it is small enough, so other snapshots' rows are filtered out as they are read.
    """
    by_word = snapshots.groupBy(shiftright("id", 6).alias("word"))
    bitmap = materialize(
        by_word.agg(expr("bit_or(shiftleft(1L, int(id & 63))) as bits")), "ids"
    )
    is_in_bitmap = expr(
        "shiftright(pool_id, 6) = word and bit_get(bits, int(pool_id & 63)) = 1"
    )
    return history.join(bitmap, is_in_bitmap, "left_semi")


def history_by_pool(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join history points to their snapshot's string ``pool_id`` and ``snapshot_date``."""
    snapshot_keys = snapshots.selectExpr(
        "id as snapshot_id", "pool_id", "date_ as snapshot_date"
    )
    return history.withColumnRenamed("pool_id", "snapshot_id").join(
        snapshot_keys, "snapshot_id"
    )


def explode_reward_tokens(staged_pools: DataFrame) -> DataFrame:
    """Explode each staged pool row into one row per distinct address in its reward list."""
    addresses = explode(parse_reward_list(col("rewardtokens")))
    return staged_pools.select("pool_id", addresses.alias("rew_token_addr"))


def find_missing_points(
    staged: DataFrame, snapshots: DataFrame, history: DataFrame
) -> DataFrame:
    """Return, for each snapshot, its pool's staged daily points that are missing from its history.

    Each batch refetches the full series, so nearly every (point, snapshot) pair already exists.
    The pairs are checked against a bitmap inside the join to avoid shuffling them.
    """
    day_bitmaps = collect_day_bitmaps(
        build_day_bitmaps(history, "pool_id"), "pool_id"
    ).toDF("snapshot_id", "days_held")
    targets = snapshots.selectExpr("id as snapshot_id", "pool_id").join(
        day_bitmaps, "snapshot_id", "left"
    )
    return (
        daily_series(staged)
        .withColumns(impute_apy_split())
        .join(targets, "pool_id")
        .filter(is_new_day())
        .selectExpr("snapshot_id as pool_id", "date_", *POINT_MEASURES)
    )


def get_staged_run_day(warehouse: Warehouse) -> date | None:
    """Return the date of the latest staged batch, or None if no pools are staged."""
    return warehouse.read(STAGED_POOLS).select(to_date(F.max("ts"))).first()[0]


def _validate_staged(warehouse: Warehouse, staged: Table) -> DataFrame:
    rules = [dimension.rule for dimension in DIMENSIONS if staged in dimension.sources]
    return apply_rules(warehouse.read(staged), rules)


def quarantine_long_names(warehouse: Warehouse, run_day: date | None) -> None:
    """Quarantine staged rows that get no snapshot because a name exceeds its length limit."""
    warehouse.create([REJECTED_ROWS])
    # A restaged batch gets new ids, so drop the id to deduplicate against earlier rejections.
    record_without_id = col("record").dropFields("id")
    rejected = union_all(
        get_invalid_rows(
            _validate_staged(warehouse, staged).withColumn("record", record_without_id)
        ).select(
            lit(run_day).cast("date").alias("date_"),
            lit(target.name).alias("table_name"),
            "reasons",
            "record",
        )
        for staged, target in _SNAPSHOT_TABLE_BY_STAGING.items()
    )
    existing = warehouse.read(REJECTED_ROWS).filter(col("date_").eqNullSafe(run_day))
    warehouse.append(
        REJECTED_ROWS, anti_join(rejected, existing, ["table_name", "record"])
    )


def add_names(warehouse: Warehouse, dimension: Dimension) -> None:
    """Insert new staged names that pass the length check into the dimension."""
    staged = (
        warehouse.read(table).select(dimension.rule.column)
        for table in dimension.sources
    )
    valid_names = get_valid_rows(
        apply_rules(union_all(staged).distinct(), [dimension.rule])
    )
    insert_if_absent(
        warehouse, dimension.table, valid_names.toDF(dimension.name_column)
    )


def add_pool_snapshots(warehouse: Warehouse) -> None:
    """Insert one snapshot per staged pool and load day. The dimensions must be loaded first."""
    staged = truncate_to_day(
        get_valid_rows(_validate_staged(warehouse, STAGED_POOLS))
    ).drop("rewardtokens")
    snapshots = (
        first_per_key(staged, POOLS.key, "id")
        .drop("id")
        .withColumns(impute_apy_split())
    )
    for dimension in DIMENSIONS:
        snapshots = snapshots.join(
            dimension.lookup(warehouse, dimension.rule.column), dimension.rule.column
        )
    first_day = staged.select(F.min("date_")).scalar()
    insert_if_absent(warehouse, POOLS, snapshots, within=col("date_") >= first_day)


def add_token_snapshots(warehouse: Warehouse, run_day: date | None) -> None:
    """Insert one snapshot dated ``run_day`` per staged address. The chains must be loaded first.

    Staged tokens have no date, so without a run day they remain in staging.
    """
    if run_day is None:
        return
    snapshots = (
        first_per_key(
            get_valid_rows(_validate_staged(warehouse, STAGED_TOKENS)),
            ["contract_addr"],
            "id",
        )
        .join(CHAIN.lookup(warehouse), "chain")
        .withColumns({"chain": col("chain_id"), "date_": lit(run_day)})
    )
    insert_if_absent(warehouse, TOKENS, snapshots, within=col("date_") == run_day)


def add_history(warehouse: Warehouse, snapshot_day: date | None = None) -> None:
    """Insert missing staged points for all snapshots, or only for those dated ``snapshot_day``."""
    snapshots = warehouse.read(POOLS)
    history = warehouse.read(HISTORY)
    if snapshot_day is not None:
        snapshots = snapshots.filter(col("date_") == snapshot_day)
        history = prune_history_by_min_id(history, snapshots)
    missing = find_missing_points(warehouse.read(STAGED_HISTORY), snapshots, history)
    warehouse.insert(HISTORY, repartition_for_write(HISTORY, missing))


def add_reward_pairs(warehouse: Warehouse) -> None:
    """Insert new staged (pool, reward address) pairs into the bridge table."""
    insert_if_absent(
        warehouse,
        POOL_TOKEN_BRIDGE,
        explode_reward_tokens(warehouse.read(STAGED_POOLS)).distinct(),
    )


def add_dimensions(
    warehouse: Warehouse,
    run_day: date | None,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Insert new names into the dimensions and quarantine rows whose names are too long."""
    writes = [partial(add_names, warehouse, dimension) for dimension in dimensions]
    run_together(
        warehouse.spark, [*writes, partial(quarantine_long_names, warehouse, run_day)]
    )


def build_core_steps(
    warehouse: Warehouse, run_day: date | None, revisit_old_snapshots: bool = True
) -> dict[str, Callable[[], object]]:
    """Return the core load steps by name. Each depends on ids written by the previous step."""
    snapshot_tasks = [
        partial(add_pool_snapshots, warehouse),
        partial(add_token_snapshots, warehouse, run_day),
        partial(add_reward_pairs, warehouse),
    ]
    return {
        "dimensions": partial(add_dimensions, warehouse, run_day),
        "snapshots": partial(run_together, warehouse.spark, snapshot_tasks),
        "history": partial(
            add_history, warehouse, None if revisit_old_snapshots else run_day
        ),
    }


def merge_staging(warehouse: Warehouse, run_day: date | None) -> None:
    """Merge all staged data into the core tables."""
    for step in build_core_steps(warehouse, run_day).values():
        step()


def _branch_warehouse(
    spark: SparkSession, location: str
) -> tuple[Warehouse, Warehouse]:
    before = Warehouse(spark, location)
    return before, before.branch([*STAGING_TABLES, *MERGED_CORE_TABLES])


def _with_is_new_flag(before: Warehouse, after: Warehouse, table: Table) -> DataFrame:
    is_existing = col("id") <= max_subquery(before.read(table), "id")
    return after.read(table).withColumn("is_new", ~is_existing.eqNullSafe(True))


def load_core(spark: SparkSession, location: str) -> DataFrame:
    """Merge staging into the core tables on a branch and return row counts before and after."""
    before, after = _branch_warehouse(spark, location)
    merge_staging(after, get_staged_run_day(after))
    return union_all(
        row_counts(rows_before=before.read(table), rows_after=after.read(table)).select(
            lit(table.name).alias("table_name"),
            "rows_before",
            (col("rows_after") - col("rows_before")).alias("rows_added"),
            "rows_after",
        )
        for table in MERGED_CORE_TABLES
    )


def load_dimensions(spark: SparkSession, location: str) -> DataFrame:
    """Load the dimensions on a branch and return every name with its id before and after."""
    before, after = _branch_warehouse(spark, location)
    add_dimensions(after, get_staged_run_day(after))
    return union_all(
        _with_is_new_flag(before, after, dimension.table).select(
            lit(dimension.rule.field).alias("dimension"),
            col(dimension.name_column).alias("name"),
            when(~col("is_new"), col("id")).alias("stored_id"),
            "id",
        )
        for dimension in DIMENSIONS
    )


def load_pool_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Load pool snapshots on a branch and return all rows with dimension names and ``is_new``."""
    before, after = _branch_warehouse(spark, location)
    add_dimensions(after, get_staged_run_day(after))
    update_where(after, POOLS, is_apy_split_incomplete(), impute_apy_split())
    add_pool_snapshots(after)
    return with_dimension_names(
        after, _with_is_new_flag(before, after, POOLS), how="left"
    ).select(
        "id",
        "pool_id",
        "date_",
        "chain",
        "project_name",
        "symbol",
        *POOL_MEASURES,
        "is_new",
    )


def load_token_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Load token snapshots on a branch and return all rows with an ``is_new`` flag."""
    before, after = _branch_warehouse(spark, location)
    run_day = get_staged_run_day(after)
    add_dimensions(after, run_day, [CHAIN])
    add_token_snapshots(after, run_day)
    return (
        _with_is_new_flag(before, after, TOKENS)
        .withColumnRenamed("chain", "chain_id")
        .join(CHAIN.lookup(after, "chain_name"), "chain_id", "left")
        .select(
            "id",
            "symbol",
            "chain_name",
            "contract_addr",
            *TOKEN_METRICS,
            "date_",
            "is_new",
        )
    )


def load_pool_history(spark: SparkSession, location: str) -> DataFrame:
    """Load history on a branch and return it by pool and snapshot day, with an ``is_new`` flag."""
    before, after = _branch_warehouse(spark, location)
    add_dimensions(after, get_staged_run_day(after))
    add_pool_snapshots(after)
    update_where(after, HISTORY, is_apy_split_incomplete(), impute_apy_split())
    add_history(after)
    history = history_by_pool(
        _with_is_new_flag(before, after, HISTORY), after.read(POOLS)
    )
    return history.select(
        "pool_id", "snapshot_date", "date_", *POINT_MEASURES, "is_new"
    )


def load_pool_token_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Load the pool-token bridge on a branch and return all pairs with an ``is_new`` flag."""
    before = Warehouse(spark, location)
    after = before.branch([STAGED_POOLS, POOL_TOKEN_BRIDGE])
    add_reward_pairs(after)
    return _with_is_new_flag(before, after, POOL_TOKEN_BRIDGE).drop("id")
