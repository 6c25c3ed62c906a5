"""Salted joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when, xxhash64

# Number of keys the top-k sketch tracks per shuffle partition, and Spark's limits on the total.
_TRACKED_PER_PARTITION = 16
_FEWEST_TRACKED = 10_000
_MOST_TRACKED = 1_000_000


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key``, salting each hot key in ``df`` across as many partitions as it would fill.

    Hot keys are detected in one pass with a top-k sketch. Only their ``lookup_df`` rows are
    replicated, once per salt. The salt is a hash of the row, so it is deterministic across task
    retries. The join key must have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )
    hot_keys = _find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, list(key), how)
    df, lookup_df = _add_salt(df, lookup_df, key, hot_keys, "_salt")
    return df.join(lookup_df, [*key, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join on ``key``, salting keys that are hot on either or both sides.

    Small inputs can produce a very large result, so the salted join sets its partition count
    explicitly instead of letting Spark derive it from the input size.
    """
    left_hot_keys = _find_hot_keys(left, key)
    right_hot_keys = _find_hot_keys(right, key)
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, list(key))
    salt_cols = ["_left_salt", "_right_salt"]
    left, right = _add_salt(left, right, key, left_hot_keys, salt_cols[0])
    right, left = _add_salt(right, left, key, right_hot_keys, salt_cols[1])
    left, right = (
        df.repartition(_get_shuffle_partitions(df), *key, *salt_cols)
        for df in (left, right)
    )
    return left.join(right, [*key, *salt_cols]).drop(*salt_cols)


def _add_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    hot_keys: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    entries = ", ".join(
        f"{key_hash}L, {count}L" for key_hash, count in hot_keys.items()
    )
    salt_counts = expr(f"map({entries})").cast("map<long,long>")
    key_hash = xxhash64(*key)
    num_salts = when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    return (
        df.withColumn(salt_col, pmod(xxhash64(*df.columns), num_salts)),
        lookup_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of evenly sized shuffle partitions it would fill.

    A key is hot if it exceeds one such partition, so there cannot be more hot keys than partitions.
    """
    num_partitions = _get_shuffle_partitions(df)
    sketch_size = min(
        max(_TRACKED_PER_PARTITION * num_partitions, _FEWEST_TRACKED), _MOST_TRACKED
    )
    total_rows, top_keys = (
        df.select(xxhash64(*key).alias("key_hash"))
        .selectExpr(
            "count(*)",
            f"approx_top_k(key_hash, {min(num_partitions, sketch_size)}, {sketch_size})",
        )
        .first()
    )
    salt_counts = {
        key_hash: math.ceil(count * num_partitions / total_rows)
        for key_hash, count in top_keys or []
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}
