"""Exact ranks and medians within groups that are too large for one task.

A window or ``median`` shuffles an entire group to one task. This module range-partitions the
distinct values across all tasks instead, and combines only one count per partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from yieldmart.sources.scratch import materialize


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **extra_aggs: Column
) -> DataFrame:
    """Rank each distinct non-null value within its group. ``group_cols`` must not contain nulls.

    ``below``, ``ties`` and ``above`` count the group's rows with a smaller, equal and greater
    value. ``extra_aggs`` are additional aggregates over the rows with the same value.
    """
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    value_counts = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(
            count("*").alias("ties"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        .repartitionByRange(*group_cols, value_col)
        .withColumn("slice", spark_partition_id()),
        "sorted-values",
    )
    group_window = Window.partitionBy(*group_cols)
    row_count = F.sum("ties")
    offsets = value_counts.groupBy(*group_cols, "slice").agg(
        (F.sum(row_count).over(group_window.orderBy("slice")) - row_count).alias(
            "offset"
        ),
        F.sum(row_count).over(group_window).alias("total"),
    )
    running_count = col("offset") + F.sum("ties").over(
        Window.partitionBy(*group_cols, "slice").orderBy(value_col)
    )
    return value_counts.join(offsets, [*group_cols, "slice"]).select(
        *group_cols,
        value_col,
        (running_count - col("ties")).alias("below"),
        "ties",
        (col("total") - running_count).alias("above"),
        *extra_aggs,
    )


def median_from_ranks(value_col: str) -> Column:
    """Aggregate a group's ``rank_distinct_values`` output into its median.

    For an even row count, this is the mean of the two middle values.
    """
    return expr(f"double(avg({value_col}) filter (where abs(below - above) <= ties))")


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` for each group."""
    return (
        rank_distinct_values(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(median_from_ranks(value_col).alias("median"))
    )
