"""Archive superseded snapshots to keep the live tables small.

Rows are deleted only after they are copied to the archive, and dependent rows are deleted before
their snapshots. A job that fails at any point therefore loses no data, leaves no orphaned rows and
is safe to rerun.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from yieldmart.operators.keyed import anti_join, union_all
from yieldmart.plans.setup import copy_tables
from yieldmart.session import run_together
from yieldmart.sources.mutations import get_affected_partitions
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import Warehouse, repartition_for_write
from yieldmart.tables import (
    ARCHIVE_TABLES,
    POOLS,
    SNAPSHOT_DEPENDENTS,
    ForeignKey,
    Table,
)


def archive_snapshots(warehouse: Warehouse, retention_days: int) -> None:
    """Archive snapshots dated more than ``retention_days`` before the last run.

    Dependent rows move with them. Every pool and token keeps its latest snapshot regardless of age.
    """
    warehouse.create(ARCHIVE_TABLES.values())
    if latest_date := warehouse.read(POOLS).select(F.max("date_")).first()[0]:
        cutoff = latest_date - timedelta(days=retention_days)
        jobs = [
            partial(_move_to_archive, warehouse, link, cutoff)
            for link in SNAPSHOT_DEPENDENTS
        ]
        run_together(warehouse.spark, jobs)


def _move_to_archive(warehouse: Warehouse, link: ForeignKey, cutoff: date) -> None:
    snapshots = warehouse.read(link.target)
    entity_key = link.target.key[0]
    latest_dates = snapshots.groupBy(entity_key).agg(F.max("date_").alias("last_day"))
    expired_df = (
        snapshots.filter(col("date_") < cutoff)
        .join(latest_dates, entity_key)
        .filter("date_ < last_day")
    )
    expired_ids = materialize(expired_df.select("id"), "old-snapshots")
    table_keys = [
        (link.target, expired_ids),
        (link.table, expired_ids.toDF(link.column)),
    ]
    copied = [
        (table, keys, _copy_to_archive(warehouse, table, keys))
        for table, keys in table_keys
    ]
    for table, keys, partitions in reversed(copied):
        retained_df = anti_join(
            warehouse.read_partitions(table, partitions), keys, keys.columns
        )
        warehouse.replace_partitions(table, partitions, retained_df)


def _copy_to_archive(warehouse: Warehouse, table: Table, keys: DataFrame) -> list:
    """Idempotently copy the rows matching ``keys`` to the archive and return their partitions."""
    matched_df = warehouse.read(table).join(keys, keys.columns, "left_semi")
    archive = ARCHIVE_TABLES[table.name]
    partitions = get_affected_partitions(table, matched_df)
    archived_df = warehouse.read_partitions(archive, partitions)
    warehouse.append(
        archive,
        repartition_for_write(archive, anti_join(matched_df, archived_df, ["id"])),
    )
    return partitions


def archive_old_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Apply three-day retention to a scratch copy and report whether each row was archived."""
    tables = [
        table for link in SNAPSHOT_DEPENDENTS for table in (link.target, link.table)
    ]
    warehouse = Warehouse.scratch(spark)
    copy_tables(Warehouse(spark, location), warehouse, tables)
    archive_snapshots(warehouse, retention_days=3)
    return union_all(
        warehouse.read(source_table).select(
            lit(table.name).alias("table_name"),
            "id",
            lit(is_archived).alias("archived"),
        )
        for table in tables
        for source_table, is_archived in (
            (table, False),
            (ARCHIVE_TABLES[table.name], True),
        )
    )
