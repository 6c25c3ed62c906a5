"""Shared Spark helpers for the corpus operators: inputs, folds and Arrow kernels."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from yieldmart.llm.arrays import byte_sizes, slice_by_budget
from yieldmart.llm.memory import release_freed_memory
from yieldmart.sources.scratch import materialize

Kernel = Callable[[pa.Array], pa.Array]

# Approximate text size per kernel call, to bound memory use. A single text is never split.
MAX_SLICE_BYTES = 2 << 20
_TASKS_PER_PARTITION = 8


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def fold_id(num_folds: int) -> Column:
    """Return a row's zero-based fold index, which depends only on its ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in the given fold. Rows with a null id belong to no fold."""
    return fold_id(num_folds).eqNullSafe(fold)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def num_parts(total: int | None, part_size: int) -> int:
    """Return the number of parts of ``part_size`` needed to hold ``total`` (at least one)."""
    return max(1, math.ceil((total or 0) / part_size))


def costly_groups(rows: DataFrame, groups: int, *key: str) -> GroupedData:
    """Repartition and group compute-heavy rows, since Spark would size the tasks by bytes alone."""
    num_tasks = min(groups, _TASKS_PER_PARTITION * get_shuffle_partitions(rows))
    return rows.repartition(num_tasks, *key).groupBy(*key)


def salt_skewed_keys(
    rows: DataFrame, hash_col: str, weight: Column, max_weight: int
) -> tuple[DataFrame, int]:
    """Salt hot keys in the partitioning column ``hash_col``; return the rows and total ``weight``.

    A content hash cannot separate duplicate rows. When their combined weight exceeds
    ``max_weight``, each gets its own hash. The salted rows are materialized so that task retries
    partition them the same way.
    """
    is_hot_key = (count("*") > 1) & (F.sum(weight) > max_weight)
    key_weights = materialize(
        rows.groupBy(hash_col)
        .agg(F.sum(weight).alias("weight"), is_hot_key.alias("is_flood"))
        .groupBy(when(col("is_flood"), col(hash_col)).alias(hash_col))
        .agg(F.sum("weight").alias("weight")),
        "floods",
    )
    total_weight, num_hot_keys = key_weights.agg(
        F.sum("weight"), count(hash_col)
    ).first()
    if num_hot_keys:
        skewed = rows.join(key_weights.select(hash_col), hash_col, "left_semi")
        skewed = skewed.withColumn(hash_col, xxhash64(monotonically_increasing_id()))
        non_skewed = rows.join(key_weights.select(hash_col), hash_col, "left_anti")
        rows = non_skewed.unionByName(materialize(skewed, "spread-copies"))
    return rows, total_weight or 0


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices that each hold a bounded amount of ``text``."""
    release_freed_memory()
    for batch in batches:
        for row_slice in slice_by_budget(byte_sizes(batch["text"]), slice_bytes):
            yield batch[row_slice]
    release_freed_memory()


def apply_text_kernel(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    column: str = "text",
    slice_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Compute one value per text in Arrow batches, creating the kernel once per task."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        kernel = None
        for texts in batches:
            kernel = kernel or kernel_factory()
            for row_slice in slice_by_budget(byte_sizes(texts), slice_bytes):
                yield kernel(texts[row_slice])
        release_freed_memory()

    # Kernels are deterministic; the flag only stops the optimizer from duplicating them in filters.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id`` and ``label`` row per document whose binary labels all agree."""
    return (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter("label = highest")
        .drop("highest")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``sample_size`` documents, sampled by id hash.

    Labels with no matching document do not count toward the limit, and duplicates count once. The
    sampled ids are broadcast, so text outside the sample is not shuffled.
    """
    matched_labels = get_consistent_labels(labels, label_col).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(sanitize_text().alias("text"), "label")
        .distinct()
    )


def build_prediction_report(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    """Build a classifier report with ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
