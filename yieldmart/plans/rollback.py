"""Roll back bad runs so that their days can be reloaded.

Loads never overwrite existing rows, so rerunning a day cannot correct its data. The rollback
deletes child rows before the snapshots they reference. An interrupted rollback therefore leaves no
orphaned rows, has deleted only rows it was meant to, and can be rerun.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from yieldmart.operators.keyed import max_subquery, union_all
from yieldmart.plans.daily import delete_runs_after
from yieldmart.plans.marts import refresh_marts
from yieldmart.plans.setup import copy_tables
from yieldmart.session import run_together
from yieldmart.sources.mutations import delete_where
from yieldmart.sources.warehouse import Warehouse
from yieldmart.tables import (
    ARCHIVE_TABLES,
    CORE_TABLES,
    MART_TABLES,
    POOLS,
    SNAPSHOT_DEPENDENTS,
    ForeignKey,
)


def roll_back(spark: SparkSession, location: str, good_day: date) -> None:
    """Delete data dated after ``good_day`` from the warehouse and refresh both marts.

    This covers live and archived snapshots, history points and ratings, and cascades to all points
    and ratings of the deleted snapshots. Dimensions and the bridge are undated and left unchanged.
    """
    warehouse = Warehouse(spark, location)
    delete_runs_after(warehouse, good_day)
    run_together(
        spark,
        [
            partial(_roll_back_snapshots, warehouse, link, good_day)
            for link in SNAPSHOT_DEPENDENTS
        ],
    )
    refresh_marts(warehouse, max_subquery(warehouse.read(POOLS), "date_"))


def _roll_back_snapshots(
    warehouse: Warehouse, link: ForeignKey, good_day: date
) -> None:
    is_after_cutoff = col("date_") > good_day
    live_tables = (link.table, link.target)
    for child_table, snapshot_table in (
        live_tables,
        [ARCHIVE_TABLES[table.name] for table in live_tables],
    ):
        if warehouse.exists(snapshot_table):
            ids_to_delete = (
                warehouse.read(snapshot_table)
                .filter(is_after_cutoff)
                .select(col("id").alias(link.column))
            )
            delete_where(warehouse, child_table, is_after_cutoff, ids_to_delete)
            delete_where(warehouse, snapshot_table, is_after_cutoff)


def _sum_existing_columns(df: DataFrame, data_type: str, *column_names: str) -> Column:
    """Sum the first of ``column_names`` that exists in ``df``, or return null if none does."""
    column = next((col(name) for name in column_names if name in df.columns), lit(None))
    return F.sum(column.cast(data_type))


def roll_back_runs(spark: SparkSession, location: str) -> DataFrame:
    """Roll back the last two runs in a scratch copy of the warehouse and return table totals."""
    warehouse = Warehouse.scratch(spark)
    copy_tables(Warehouse(spark, location), warehouse, CORE_TABLES)
    snapshots = warehouse.read(POOLS)
    refresh_marts(warehouse, max_subquery(snapshots, "date_"))
    before = {table: warehouse.read(table) for table in (*CORE_TABLES, *MART_TABLES)}
    for (good_day,) in (
        snapshots.select("date_").distinct().orderBy(desc("date_")).take(3)[2:]
    ):
        roll_back(spark, warehouse.location, good_day)
    after = {table: warehouse.read(table) for table in before}
    return union_all(
        df.select(
            lit(table.name).alias("table_name"),
            before[table].select(count("*")).scalar().alias("rows_before"),
            count("*").alias("rows_after"),
            _sum_existing_columns(df, "decimal(38,0)", "id").alias("id_total"),
            _sum_existing_columns(df, "decimal(38,0)", "tvlusd", "mcap").alias(
                "usd_total"
            ),
            _sum_existing_columns(
                df, "double", "apyreward_coef", "rew_token_coef"
            ).alias("coef_total"),
        )
        for table, df in after.items()
    )
