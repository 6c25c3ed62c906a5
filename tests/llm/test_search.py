"""Test exact top-k search against SQL and brute-force references."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.corpus import export, sort_rows, run_reference_query
from yieldmart.llm.search import nearest_vectors, top_k

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<struct<term: int, weight: long>>"


def write_embeddings(output_dir, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return export(
        output_dir, embeddings=pa.table(columns, names=["vec_id", "embedding"])
    )


def test_generated_embeddings_match_sql(spark, sample):
    result_df = nearest_vectors(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sort_rows(result_df.collect()) == sort_rows(
        run_reference_query(sample, "nearest_vectors")
    )


def test_sparse_vectors_in_many_shards_match_brute_force(spark):
    rng = random.Random(3)
    vectors = {
        vec_id: {
            term: rng.randint(-3, 3) for term in [0, *rng.sample(range(1, 150), 3)]
        }
        for vec_id in range(200)
    }
    vectors |= {vec_id: vectors[0] for vec_id in range(200, 300)}
    vectors_df = spark.createDataFrame(
        [(n, list(v.items())) for n, v in vectors.items()], SPARSE_VECTOR_SCHEMA
    )
    vectors_df = vectors_df.coalesce(2).withColumns(
        {"shard": lit("mine"), "score": lit(None)}
    )
    expected = []
    for query_id in range(0, 300, 25):
        scores = {
            vec_id: sum(
                weight * vector.get(term, 0)
                for term, weight in vectors[query_id].items()
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_hits = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:7]
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    result_df = top_k(
        vectors_df.filter("vec_id % 25 = 0"),
        vectors_df,
        7,
        block_terms=30,
        shard_terms=500,
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_handles_edge_case_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, None),
        (2, [None, 1.0]),
        (3, [float("nan"), 1.0]),
        (20, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
        (5, []),
        (6, [0.5]),
        (6, [0.5]),
        (7, [0.0, 1.0] + [1.0] * 20_000),
        (8, [3e38, 0.0]),
        (9, [2.0**40, 0.0]),
    ]
    assert sort_rows(
        nearest_vectors(spark, write_embeddings(tmp_path, rows)).collect()
    ) == [
        (0, 1, 8, 2**63 - 1),
        (0, 2, 9, 2**52),
        (0, 3, 6, 2048),
        (0, 4, 6, 2048),
        (0, 5, 5, 0),
        (0, 6, 7, -64),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert nearest_vectors(spark, write_embeddings(tmp_path, [])).collect() == []
