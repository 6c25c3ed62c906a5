"""Exact top-k inner product search with term-at-a-time scoring.

Queries are partitioned into blocks and candidates into shards, both of bounded size, and each task
processes one block-shard pair. It builds an inverted index of the shard, accumulates each query
term's weighted postings into a dense score array, and selects the top k with a partial sort. Spark
merges the per-shard results. Nothing is broadcast, so the query set can scale with the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from yieldmart.llm.arrays import numbers, runs
from yieldmart.llm.frames import (
    read_corpus_table,
    costly_groups,
    num_parts,
    salt_skewed_keys,
)
from yieldmart.sources.scratch import materialize

# Number of scores accumulated per batch, sized to fit in the CPU cache.
_SCORE_BATCH_SIZE = 1 << 18
_HIT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "variant", "vec_id", "score")]
)
_INT64_MAX = np.iinfo(np.int64).max


class _Postings(NamedTuple):
    """A term's posting list of rows and weights. Long lists are dense, with one weight per row."""

    rows: np.ndarray | None
    weights: np.ndarray


def quantize(
    vectors: DataFrame, scale: int = 64, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and each vector's non-zero ``terms``, quantizing x to floor(scale * x).

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    values = col(column).cast("array<double>")
    terms = transform(
        values, lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight"))
    )
    return vectors.filter(forall(values, lambda x: F.abs(x) < float("inf"))).select(
        "vec_id", F.filter(terms, lambda entry: entry["weight"] != 0).alias("terms")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_terms: int = 1 << 19,
    shard_terms: int = 1 << 18,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``terms``, an array of distinct integer ``term`` and integer
    ``weight``. Other columns are ignored, as are rows where either is null. Ties are broken by the
    smaller id, and self-matches are excluded. Queries are deduplicated, while duplicate candidates
    are ranked separately. Scores are exact and are clamped to the range of a long.
    The result is empty if either input is empty.
    """
    queries = _prepare_vectors(queries).distinct()
    candidates = _prepare_vectors(candidates)
    row_size = F.size("terms") + 1
    num_blocks = num_parts(queries.agg(F.sum(row_size)).first()[0], block_terms)
    candidates, total_size = salt_skewed_keys(candidates, "lot", row_size, shard_terms)
    num_shards = num_parts(total_size, shard_terms)
    query_blocks = queries.select(
        "*",
        _assign_partition("block", num_blocks),
        _explode_partitions("shard", num_shards),
    )
    query_blocks = query_blocks.withColumnRenamed("lot", "variant")
    candidate_shards = candidates.select(
        "vec_id",
        "terms",
        _explode_partitions("block", num_blocks),
        _assign_partition("shard", num_shards),
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search(block, shard.sort_by("vec_id"), k)

    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    query_blocks, candidate_shards = (
        costly_groups(df, num_blocks * num_shards, "block", "shard")
        for df in (query_blocks, candidate_shards)
    )
    return (
        query_blocks.cogroup(candidate_shards)
        .applyInArrow(
            search_shard, ", ".join(f"{name} long" for name in _HIT_SCHEMA.names)
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        col("vec_id").cast("long").alias("vec_id"), col("terms").alias("terms")
    )
    return vectors.dropna().withColumn("lot", xxhash64("vec_id", "terms"))


def _assign_partition(name: str, num_partitions: int) -> Column:
    return pmod("lot", lit(num_partitions)).cast("int").alias(name)


def _explode_partitions(name: str, num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1))).alias(name)


def _entries_by_term(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, row index and weight of every entry, sorted by term."""
    column = vectors["terms"].combine_chunks()
    terms, weights = (
        numbers(column.flatten().field(name)) for name in ("term", "weight")
    )
    rows = np.repeat(np.arange(len(column)), numbers(column.value_lengths()))
    order = np.argsort(terms, kind="stable")
    return terms[order], rows[order], weights[order]


def _longest(rows: np.ndarray, weights: np.ndarray) -> float:
    return float(np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=1)))


def _search(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _HIT_SCHEMA.empty_table()
    ids = numbers(shard["vec_id"])
    terms, rows, weights = _entries_by_term(shard)
    # No partial sum exceeds the product of the vectors' L2 norms (Cauchy-Schwarz).
    score_bound = 2 * _longest(rows, weights) * _longest(*_entries_by_term(block)[1:])
    score_dtype = next(
        (t for t in (np.int16, np.int32, np.int64) if score_bound < np.iinfo(t).max),
        object,
    )
    index = {
        term: _build_postings(
            rows[term_slice], weights[term_slice].astype(score_dtype), len(ids)
        )
        for term, term_slice in runs(terms)
    }
    hits = []
    batch_size = max(1, _SCORE_BATCH_SIZE // len(ids))
    for batch_start in range(0, len(block), batch_size):
        queries = block.slice(batch_start, batch_size)
        scores = _accumulate_scores(
            queries, index, np.zeros((len(queries), len(ids)), score_dtype)
        )
        query_idx, candidate_idx = _select_top_k(
            scores, numbers(queries["vec_id"])[:, None] == ids, k
        )
        query_keys = [queries[name].take(query_idx) for name in ("vec_id", "variant")]
        hits.append(
            pa.table(
                [*query_keys, ids[candidate_idx], scores[query_idx, candidate_idx]],
                schema=_HIT_SCHEMA,
            )
        )
    return pa.concat_tables(hits).combine_chunks()


def _build_postings(rows: np.ndarray, weights: np.ndarray, size: int) -> _Postings:
    if 16 * len(rows) < size:
        return _Postings(rows, weights)
    dense_weights = np.zeros(size, weights.dtype)
    dense_weights[rows] = weights
    return _Postings(None, dense_weights)


def _accumulate_scores(
    queries: pa.Table, index: dict[int, _Postings], scores: np.ndarray
) -> np.ndarray:
    terms, rows, weights = _entries_by_term(queries)
    weights = weights.astype(scores.dtype)
    for term, term_slice in runs(terms):
        if postings := index.get(term):
            score_idx = (
                rows[term_slice]
                if postings.rows is None
                else np.ix_(rows[term_slice], postings.rows)
            )
            scores[score_idx] += weights[term_slice, None] * postings.weights
    return (
        scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _select_top_k(
    scores: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    scores[is_self_match] = np.iinfo(scores.dtype).min
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        (
            is_above
            | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
        & ~is_self_match
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    vectors = materialize(
        quantize(read_corpus_table(spark, location, "embeddings")), "vectors"
    )
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)
