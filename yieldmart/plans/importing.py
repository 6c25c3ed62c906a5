"""Import core table exports into a new warehouse, enforcing length, unique and foreign key rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    struct,
    to_json,
    when,
)

from yieldmart.operators.keyed import union_all
from yieldmart.plans.setup import set_up
from yieldmart.session import run_together
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import Warehouse
from yieldmart.tables import (
    POOL_TOKEN_BRIDGE,
    CHAINS,
    CORE_TABLES,
    FOREIGN_KEYS,
    HISTORY,
    POOLS,
    PROJECTS,
    REJECTED_IMPORTS,
    SYMBOLS,
    TOKEN_RATINGS,
    TOKENS,
    Table,
)

# Each table's length-constrained column and its maximum length in characters.
_MAX_LENGTHS = {
    SYMBOLS: ("symbol", 4),
    CHAINS: ("chain", 30),
    PROJECTS: ("project_name", 40),
    POOLS: ("pool_id", 36),
    TOKENS: ("symbol", 10),
}
# Dependency order: foreign keys only reference tables in earlier tiers.
_LOAD_ORDER = (
    (SYMBOLS, CHAINS, PROJECTS, POOL_TOKEN_BRIDGE),
    (POOLS, TOKENS),
    (HISTORY, TOKEN_RATINGS),
)


class StrictImportError(ValueError):
    """Raised if a strict import finds rows that violate a constraint."""


def import_core(
    warehouse: Warehouse, exports: Mapping[Table, DataFrame], strict: bool = False
) -> None:
    """Load exported rows into empty core tables, preserving ids and quarantining invalid rows.

    A row is 'too_long' if its name exceeds the length limit, 'dangling' if it references a row
    that is not loaded, or 'repeated' if it duplicates the key of a loaded row with a lower id. With
    ``strict``, any violation aborts the whole import. Non-empty tables are skipped, so an
    interrupted import can be rerun.
    """
    set_up(warehouse)
    warehouse.create([REJECTED_IMPORTS])
    loaded = {table: warehouse.read(table) for table in CORE_TABLES}
    rejected: dict[Table, DataFrame] = {}

    def validate_table(table: Table) -> None:
        validated = materialize(_with_outcome(table, exports[table], loaded), "import")
        loaded[table] = validated.filter("outcome = 'loaded'")
        record = to_json(struct(*table.columns)).alias("record")
        rejected[table] = validated.filter("outcome != 'loaded'").select(
            lit(table.name).alias("table_name"), "id", "outcome", record
        )

    for tier in _LOAD_ORDER:
        pending_tables = [
            table
            for table in tier
            if table in exports and not warehouse.folder_count(table)
        ]
        run_together(
            warehouse.spark,
            [partial(validate_table, table) for table in pending_tables],
        )
    if strict and rejected and (row := union_all(rejected.values()).first()):
        raise StrictImportError(
            f"A row of {row.table_name} is {row.outcome}: {row.record}"
        )
    for table, df in rejected.items():
        warehouse.append(REJECTED_IMPORTS, df, label=table.name)
    run_together(
        warehouse.spark, [partial(warehouse.append, t, loaded[t]) for t in rejected]
    )


def import_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the import outcome of each exported row, by ``table_name`` and ``id``."""
    loaded = [
        warehouse.read(table).selectExpr(
            f"'{table.name}' as table_name", "id", "'loaded' outcome"
        )
        for table in CORE_TABLES
    ]
    return union_all([*loaded, warehouse.read(REJECTED_IMPORTS).drop("record")])


def _with_outcome(
    table: Table, export: DataFrame, loaded: Mapping[Table, DataFrame]
) -> DataFrame:
    df = export.select(*table.columns)
    is_dangling = lit(False)
    for _, column, target in (key for key in FOREIGN_KEYS if key.table is table):
        # Look up each distinct id once. Spark broadcasts the unmatched ids if there are few.
        parent_ids = loaded[target].select(col("id").alias(column))
        unmatched_ids = (
            export.select(column).distinct().join(parent_ids, column, "left_anti")
        )
        unmatched_ids = materialize(
            unmatched_ids.withColumn(f"no_{column}", lit(True)), "unknown-ids"
        )
        df = df.join(unmatched_ids, column, "left")
        is_dangling |= col(f"no_{column}")
    name_column, max_length = _MAX_LENGTHS.get(table, (None, None))
    is_too_long = length(name_column) > max_length if name_column else lit(False)
    df = df.withColumn(
        "outcome", when(is_too_long, "too_long").when(is_dangling, "dangling")
    )
    if table.key:
        by_key = df.filter("outcome is null").groupBy(*table.key)
        first_ids = by_key.agg(F.min("id").alias("first_id"), count("*").alias("rows"))
        first_ids = materialize(
            first_ids.filter("rows > 1").drop("rows"), "repeated-keys"
        )
        duplicate_outcome = when(col("id") > col("first_id"), "repeated")
        df = df.join(first_ids, list(table.key), "left")
        df = df.withColumn("outcome", coalesce("outcome", duplicate_outcome))
    return df.select(*table.columns, "outcome").fillna({"outcome": "loaded"})
