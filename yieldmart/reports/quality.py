"""Data quality checks on stored tables: key constraints, duplicates and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from yieldmart.functions.yields import impute_apy_split
from yieldmart.operators.keyed import max_subquery, last_per_key, union_all
from yieldmart.operators.series import truncate_to_day
from yieldmart.operators.skew import salted_join
from yieldmart.sources.warehouse import Warehouse, read_table, read_tables
from yieldmart.tables import (
    POOL_TOKEN_BRIDGE,
    CORE_TABLES,
    FOREIGN_KEYS,
    HISTORY,
    MERGED_CORE_TABLES,
    MISSING,
    POOLS,
    STAGED_HISTORY,
    STAGED_POOLS,
    STAGED_TOKENS,
    STAGING_TABLES,
    TOKEN_RATINGS,
    TOKENS,
)


def _check_result(violations_sql: str) -> list[str]:
    metrics = {"rows_checked": "count", "violations": violations_sql}
    return [f"coalesce(sum({expr}), 0) as {name}" for name, expr in metrics.items()]


def count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with ``rows_checked`` and ``violations``, the rows beyond each key's first.

    Keys ending in a bigint or date are aggregated into bitmaps of 64 consecutive values per row.
    """
    *prefix_cols, last_col = key_cols
    ordinal = {"bigint": last_col, "date": f"unix_date({last_col})"}.get(
        dict(df.dtypes)[last_col]
    )
    if ordinal is None:
        return df.groupBy(*key_cols).count().selectExpr(*_check_result("count - 1"))
    bitmaps = df.groupBy(*prefix_cols, F.expr(f"shiftright({ordinal}, 6)")).agg(
        F.expr("count(*) as count"),
        F.expr(f"bit_or(shiftleft(1L, {ordinal} & 63)) as bits"),
    )
    return bitmaps.selectExpr(*_check_result("count - bit_count(bits)"))


def count_orphaned_foreign_keys(
    df: DataFrame, fk_col: str, parent: DataFrame
) -> DataFrame:
    """Return one row with ``rows_checked`` and ``violations``, the rows with no ``parent`` id."""
    parent_ids = parent.selectExpr("id", "true as known").distinct()
    fk_counts = (
        df.groupBy(col(fk_col).alias("id")).count().join(parent_ids, "id", "left")
    )
    return fk_counts.selectExpr(*_check_result("if(known, 0, count)"))


def check_key_constraints(warehouse: Warehouse) -> DataFrame:
    """Count violations of id, natural key and foreign key constraints, which Parquet lacks.

    Staging tables have no natural keys, so they are checked against their core tables' keys.
    """
    dfs = {table: warehouse.read(table) for table in (*STAGING_TABLES, *CORE_TABLES)}
    dfs.update(
        {table: truncate_to_day(dfs[table]) for table in (STAGED_POOLS, STAGED_HISTORY)}
    )
    natural_keys = {
        STAGED_POOLS: POOLS.key,
        STAGED_HISTORY: HISTORY.key,
        STAGED_TOKENS: ["contract_addr"],
        **{table: table.key for table in MERGED_CORE_TABLES},
    }
    results = {}
    for table, key_cols in natural_keys.items():
        results[table, "id"] = count_duplicate_keys(dfs[table], ["id"])
        results[table, "natural"] = count_duplicate_keys(dfs[table], key_cols)
    for table, fk_col, parent in FOREIGN_KEYS:
        results[table, fk_col] = count_orphaned_foreign_keys(
            dfs[table], fk_col, dfs[parent]
        )
    return union_all(
        result.select(
            lit(table.name).alias("table_name"), lit(check).alias("check_name"), "*"
        )
        for (table, check), result in results.items()
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ``id``, adding ``first_id`` and the number of ``copies``."""
    value_cols = [name for name in df.columns if name != "id"]
    return (
        df.groupBy(*value_cols)
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .select("first_id", *value_cols, "copies")
    )


def summarize_missing_yield_components(
    staged_points: DataFrame, staged_pools: DataFrame
) -> DataFrame:
    """Summarize missing yield components and the post-imputation ``apy`` residual per project."""
    no_base = col("apybase") == MISSING
    no_reward = col("apyreward") == MISSING
    pattern = (
        when(no_base & no_reward, "both_missing")
        .when(no_base, "base_missing")
        .when(no_reward, "reward_missing")
        .otherwise("complete")
    )
    residual = F.abs(col("apy") - sum(impute_apy_split().values()))
    pool_stats = staged_points.groupBy("pool_id", pattern.alias("pattern")).agg(
        count("*").alias("points"),
        count_if(residual > 0).alias("mismatched"),
        F.sum(residual).alias("residual"),
    )
    projects = last_per_key(
        staged_pools.select("pool_id", "id", "project"), ["pool_id"], "id"
    )
    return (
        pool_stats.join(projects, "pool_id", "left")
        .groupBy("project", "pattern")
        .agg(
            F.sum("points").alias("points"),
            count("*").alias("pools"),
            F.sum("mismatched").alias("mismatched"),
            (F.sum("residual").cast("double") / F.sum("points")).alias("mean_residual"),
        )
    )


def compare_snapshots_to_history(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each snapshot's TVL and APY with its history point for the same day."""
    # Most points predate every snapshot, so filter them out at the scan.
    recent = history.filter(col("date_") >= snapshots.select(F.min("date_")).scalar())
    points = recent.selectExpr(
        "pool_id as id", "date_", "tvlusd as point_tvl", "apy as point_apy"
    )
    tvl_diff = (col("tvlusd").cast("decimal(19,0)") - col("point_tvl")).cast(
        "decimal(20,0)"
    )
    apy_diff = col("apy") - col("point_apy")
    status = (
        when(tvl_diff.isNull(), "no_point")
        .when((tvl_diff == 0) & (apy_diff == 0), "equal")
        .otherwise("different")
    )
    return snapshots.join(points, ["id", "date_"], "left").select(
        "pool_id",
        "date_",
        tvl_diff.alias("tvl_diff"),
        apy_diff.alias("apy_diff"),
        status.alias("status"),
    )


def check_snapshot_coverage(warehouse: Warehouse) -> DataFrame:
    """Report the first missing input that each pool snapshot needs for a weighted reward."""
    snapshots = warehouse.read(POOLS)
    history_stats = (
        warehouse.read(HISTORY)
        .withColumn("on_run_day", col("date_") == max_subquery(snapshots, "date_"))
        .groupBy(col("pool_id").alias("id"))
        .agg(
            count("*").alias("points"),
            F.max("date_").alias("last_point"),
            F.max("on_run_day").alias("on_run_day"),
        )
    )
    rated_ids = warehouse.read(TOKEN_RATINGS).selectExpr(
        "rew_token_id as id", "true as rated"
    )
    token_status = (
        warehouse.read(TOKENS)
        .join(rated_ids.distinct(), "id", "left")
        .groupBy(col("contract_addr").alias("rew_token_addr"))
        .agg((count("rated") > 0).alias("rated"))
    )
    reward_stats = (
        salted_join(
            warehouse.read(POOL_TOKEN_BRIDGE), token_status, ["rew_token_addr"], "left"
        )
        .groupBy("pool_id")
        .agg(count("*").alias("addresses"), F.max("rated").alias("rated"))
    )
    status = (
        when(col("points").isNull(), "no_history")
        .when(~col("on_run_day"), "no_point_on_run_day")
        .when(col("addresses").isNull(), "no_reward_tokens")
        .when(col("rated").isNull(), "no_market_data")
        .when(~col("rated"), "unrated")
        .otherwise("rated")
    )
    return (
        snapshots.join(history_stats, "id", "left")
        .join(reward_stats, "pool_id", "left")
        .select("pool_id", "date_", "points", "last_point", status.alias("status"))
        .fillna({"points": 0})
    )


def check_keys(spark: SparkSession, location: str) -> DataFrame:
    """Check the warehouse's key constraints, including duplicate keys still in staging."""
    return check_key_constraints(Warehouse(spark, location))


def distinct_token_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return staged token rows without the duplicates left by batch reruns."""
    return deduplicate_with_counts(read_table(spark, location, STAGED_TOKENS))


def apy_split_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report how often each project omits base or reward yield, and the imputation residual."""
    return summarize_missing_yield_components(
        *read_tables(spark, location, STAGED_HISTORY, STAGED_POOLS)
    )


def reconcile_snapshots_with_history(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the pool list with the history feed, as both report daily pool metrics."""
    return compare_snapshots_to_history(*read_tables(spark, location, POOLS, HISTORY))


def mart_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Report why a snapshot is missing from the main mart, or why its reward has zero weight."""
    return check_snapshot_coverage(Warehouse(spark, location))
