"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from yieldmart.sources.scratch import new_scratch_path
from yieldmart.sources.warehouse import Warehouse

StreamingJob = Callable[[DataFrame, Warehouse], StreamingQuery]


def replay(
    df: DataFrame, order_col: str, job: StreamingJob, batches: int = 3
) -> Warehouse:
    """Replay ``df`` through ``job`` into a new warehouse, in batches of ascending ``order_col``.

    Each batch is written to a file source. The job then processes all available data and stops, so
    every batch after the first resumes from the job's checkpoint.
    """
    spark = df.sparkSession
    warehouse = Warehouse.scratch(spark)
    source_path = new_scratch_path(spark, "arrivals")
    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles = df.select(percentile_approx(order_col, fractions, 100)).first()[0] or []
    boundaries = sorted(set(quantiles[:-1]))
    for lower_bound, upper_bound in zip([None, *boundaries], [*boundaries, None]):
        batch_df = (
            df if lower_bound is None else df.filter(col(order_col) > lower_bound)
        )
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(col(order_col) <= upper_bound)
        )
        batch_df.write.mode("append").parquet(source_path)
        job(
            spark.readStream.schema(df.schema).parquet(source_path), warehouse
        ).awaitTermination()
    return warehouse
