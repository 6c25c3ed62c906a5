"""Publish the marts to the relational database that serves the dashboards."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from yieldmart.operators.keyed import max_subquery
from yieldmart.plans.marts import refresh_marts
from yieldmart.plans.setup import control_totals
from yieldmart.sources.database import Database
from yieldmart.sources.scratch import is_local
from yieldmart.sources.warehouse import Warehouse
from yieldmart.tables import (
    CORE_TABLES,
    MART_TABLES,
    POOL_YIELD_MART,
    POOLS,
    REWARD_TOKEN_MART,
)

SETTING_PREFIX = "spark.yieldmart.jdbc."


def get_configured_database(spark: SparkSession) -> Database:
    """The database named by the settings ``spark.yieldmart.jdbc.url``, ``.user`` and so on."""
    options = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTING_PREFIX)
    }
    if "url" not in options:
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    return Database(spark, options.pop("url"), options)


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded in-memory Derby database for testing on a local session."""
    return Database(spark, f"jdbc:derby:memory:marts{uuid.uuid4().hex};create=true")


def publish_marts(warehouse: Warehouse, database: Database) -> None:
    """Overwrite both marts in the database with the warehouse versions, in a single transaction."""
    database.replace({mart.name: warehouse.read(mart) for mart in MART_TABLES})


def publish_marts_to_database(spark: SparkSession, location: str) -> DataFrame:
    """Refresh both marts on a branch, publish them, and return control totals from the database.

    A local session with no JDBC URL configured falls back to an embedded database.
    """
    warehouse = Warehouse(spark, location).branch(CORE_TABLES)
    use_embedded = is_local(spark) and not spark.conf.get(f"{SETTING_PREFIX}url", None)
    database = (
        create_embedded_database(spark)
        if use_embedded
        else get_configured_database(spark)
    )
    refresh_marts(warehouse, max_subquery(warehouse.read(POOLS), "date_"))
    publish_marts(warehouse, database)
    partition_columns = {POOL_YIELD_MART.name: "tvlusd", REWARD_TOKEN_MART.name: "id"}
    return control_totals(
        {
            name: database.read(name, column)
            for name, column in partition_columns.items()
        }
    )
