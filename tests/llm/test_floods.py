"""Data skew tests: heavily duplicated rows are spread across tasks and each still gets a result."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from tests.llm.corpus import make_documents_df, sort_rows, generate_prose
from yieldmart.llm import packing, repeats, search
from yieldmart.llm.frames import costly_groups, salt_skewed_keys


@pytest.fixture
def grouping(monkeypatch) -> Mock:
    """Spy on ``costly_groups`` to capture the rows and group keys sent to Python workers."""
    spy = Mock(wraps=costly_groups)
    for module in (repeats, search):
        monkeypatch.setattr(module, "costly_groups", spy)
    return spy


def max_group_size(df: DataFrame, key: str) -> int:
    return max(Counter(df.select(key).collect()).values())


def test_salts_only_skewed_keys(spark, many_partitions):
    rows = [(1, 1)] * 30 + [(2, 1)] * 10 + [(3, 500)]
    df = spark.createDataFrame(rows, "lot long, weight int").coalesce(2)
    salted_df, total_weight = salt_skewed_keys(
        df.withColumn("was", col("lot")), "lot", col("weight"), 10
    )
    actual = salted_df.collect()
    assert total_weight == 540
    assert sorted((row.was, row.weight) for row in actual) == rows
    assert len({row.lot for row in actual if row.was == 1}) == 30
    assert all(row.lot == row.was for row in actual if row.was != 1)
    assert sort_rows(salted_df.repartition(3).collect()) == sort_rows(actual)


def test_substring_dedup_bounds_block_size_under_skew(spark, grouping):
    first_passage = generate_prose(1, 30)
    second_passage = generate_prose(2, 30)
    rows = [
        (1, f"({first_passage})"),
        (3, f"<{second_passage}>"),
        *[(2, f"[{first_passage}]{second_passage}"), (None, None)] * 300,
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "lot", create_map(lit("mine"), lit(7))
    )
    actual = repeats.deduplicate_substrings(
        docs, repeats.RepeatSearchConfig(block_bytes=12_000)
    ).collect()
    assert Counter((row.doc_id, row.text, row.lot["mine"]) for row in actual) == {
        (1, f"({first_passage})", 7): 1,
        (2, f"[]{second_passage}", 7): 300,
        (3, "<>", 7): 1,
        (None, "", 7): 300,
    }
    assert max_group_size(grouping.call_args_list[0].args[0], "block") < 100


def test_top_k_ranks_duplicates_and_bounds_shard_size_under_skew(spark, grouping):
    weights = [(0, 1), (1, 9), (3, 2), *[(2, 5)] * 300]
    rows = [(vec_id, [(0, weight)]) for vec_id, weight in weights]
    schema = "vec_id long, terms array<struct<term: int, weight: long>>"
    vectors_df = spark.createDataFrame(rows, schema).coalesce(2)
    result_df = search.top_k(
        vectors_df.filter("vec_id = 0"), vectors_df, 4, shard_terms=80
    )
    assert sort_rows(result_df.collect()) == [
        (0, 1, 1, 9),
        (0, 2, 2, 5),
        (0, 3, 2, 5),
        (0, 4, 2, 5),
    ]
    assert max_group_size(grouping.call_args_list[1].args[0], "shard") < 80


def test_packs_identical_chunks_without_gaps_or_temporary_columns(spark):
    packed_df = packing.pack(
        spark.range(70_000).select(lit(4).alias("length")), capacity=8
    )
    assert packed_df.columns == ["length", "sequence_id", "offset"]
    global_offsets = (
        packed_df.select(col("sequence_id") * 8 + col("offset"))
        .toArrow()[0]
        .to_pylist()
    )
    assert sorted(global_offsets) == list(range(0, 280_000, 4))
