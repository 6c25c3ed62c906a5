"""Check that each deterministic query matches its DuckDB reference query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, when

from tests.support.compare import assert_same_table, expected_table, records
from yieldmart.catalog import QUERIES
from yieldmart.plans import core


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since query planning dominates on small tables."""

    def compare(name: str, location: str) -> None:
        assert_same_table(
            QUERIES[name](spark, location), expected_table(location, name)
        )

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["location"]),
        )
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    thread_pool = ThreadPoolExecutor(max_workers=5)
    yield {case: thread_pool.submit(compare, *case) for case in cases}
    thread_pool.shutdown(cancel_futures=True)


def test_new_dimension_rows_get_ids_above_existing_max(spark, location):
    loaded_df = core.load_dimensions(spark, location)
    assert_same_table(loaded_df.drop("id"), expected_table(location, "merged_names"))
    rows = records(loaded_df)
    assert len({(row["dimension"], row["id"]) for row in rows}) == len(rows)
    for row in rows:
        stored_ids = [
            r["stored_id"] or 0 for r in rows if r["dimension"] == row["dimension"]
        ]
        assert (
            row["id"] == row["stored_id"]
            if row["stored_id"]
            else row["id"] > max(stored_ids)
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (core.load_pool_snapshots, "merged_pool_snapshots"),
        (core.load_token_snapshots, "merged_token_snapshots"),
    ],
)
def test_snapshot_load_preserves_stored_ids_and_assigns_unique_ids(
    spark, location, query, statement
):
    loaded_df = query(spark, location)
    stored_ids_df = loaded_df.withColumn("id", when(~col("is_new"), col("id")))
    assert_same_table(stored_ids_df, expected_table(location, statement))
    ids = [row["id"] for row in records(loaded_df)]
    assert len(set(ids)) == len(ids)
