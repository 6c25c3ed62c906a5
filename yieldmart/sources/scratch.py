"""Scratch directories that are shared by all executors and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = _local_temp_dir()
    return f"{base_dir.rstrip('/')}/yieldmart/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="yieldmart-")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
