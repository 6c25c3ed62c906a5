"""Test that streaming jobs are independent of arrival order and idempotent on batch replay."""

from __future__ import annotations

import gc
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, get_json_object, lit
from pyspark.sql.streaming import DataStreamWriter

from tests.support.clustering import (
    feature_values,
    optimal_squared_error,
    squared_error,
)
from tests.support.compare import (
    assert_same_table,
    run_duckdb_query,
    expected_table,
    collect_sorted_tuples,
)
from yieldmart import tables as t
from yieldmart.plans.marts import address_trust
from yieldmart.sources.warehouse import read_table, read_tables
from yieldmart.streaming import history, pool_state, ratings, responses, sinks
from yieldmart.streaming.replay import replay


@pytest.fixture
def crashing(monkeypatch):
    """Yield a wrapper that restarts a job after one injected crash, with batch 2 written but uncommitted."""
    crashes = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 2 and not crashes:
                crashes.append(batch_id)
                raise OSError("lost the application")

        return original_foreach_batch(writer, write_then_crash)

    def restart_on_failure(job):
        def run(stream, warehouse):
            query = job(stream, warehouse)
            try:
                query.awaitTermination()
            except StreamingQueryException:
                return job(stream, warehouse)
            return query

        return run

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    yield restart_on_failure
    assert crashes


def with_shuffled_arrival(df, copies=1):
    """Replicate rows and add a pseudorandom ``arrival``, so duplicates may span batches."""
    replicated_df = df.withColumn("copy", explode(lit(list(range(copies)))))
    return replicated_df.withColumn("arrival", F.hash(df.columns[0], "copy")).drop(
        "copy"
    )


def without_arrival(job):
    return lambda stream, warehouse: job(stream.drop("arrival"), warehouse)


def assert_matches_reference(warehouse, target, location, statement):
    actual_df = warehouse.read(target)
    expected = expected_table(location, statement)
    assert_same_table(actual_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "target", "statement"),
    [
        (
            responses.track_pool_snapshots,
            responses.POOL_SNAPSHOTS,
            "stream_pool_snapshots",
        ),
        (
            responses.track_token_market,
            responses.TOKEN_MARKET,
            "stream_latest_token_market",
        ),
        (responses.track_feed_health, responses.FEED_HEALTH, "stream_feed_health"),
        (
            responses.match_kept_series,
            responses.TRACKED_SERIES,
            "stream_history_of_kept_pools",
        ),
    ],
)
def test_handles_duplicate_and_out_of_order_responses(
    spark, sample, crashing, job, target, statement
):
    landed_df = with_shuffled_arrival(
        read_table(spark, sample, t.FEED_RESPONSES), copies=2
    )
    warehouse = replay(landed_df, "arrival", crashing(without_arrival(job)))
    assert_matches_reference(warehouse, target, sample, statement)


def test_invalid_entries_are_quarantined_once(spark, awkward, crashing):
    landed_df = with_shuffled_arrival(
        read_table(spark, awkward, t.FEED_RESPONSES), copies=5
    )
    warehouse = replay(
        landed_df, "arrival", crashing(without_arrival(responses.track_pool_snapshots))
    )
    positions_df = warehouse.read(responses.REJECTED_ENTRIES).select(
        get_json_object("record", "$.pos")
    )
    assert sorted(int(pos) for (pos,) in collect_sorted_tuples(positions_df)) == [
        6,
        8,
        9,
        10,
        11,
    ]


def test_lags_include_late_arriving_points(spark, sample, crashing):
    points_df = with_shuffled_arrival(read_table(spark, sample, t.STAGED_HISTORY))
    warehouse = replay(
        points_df, "arrival", crashing(without_arrival(history.track_lags)), batches=4
    )
    assert_matches_reference(
        warehouse, history.CURRENT_LAGS, sample, "stream_history_lags"
    )


def test_history_ingestion_is_idempotent_on_batch_replay(spark, awkward, crashing):
    points_df = read_table(spark, awkward, t.STAGED_HISTORY)
    warehouse = replay(points_df, "id", crashing(history.ingest_history), batches=5)
    assert_matches_reference(
        warehouse, history.DAILY_HISTORY, awkward, "stream_history_ingest"
    )


def test_pool_scoring_is_idempotent_on_batch_replay(spark, awkward, crashing):
    pools_df, *trust_inputs = read_tables(
        spark, awkward, t.STAGED_POOLS, t.TOKENS, t.SCALED_RATINGS
    )
    job = partial(ratings.score_pools, trust_by_address=address_trust(*trust_inputs))
    warehouse = replay(pools_df, "id", crashing(job))
    assert_matches_reference(
        warehouse, ratings.SCORED_POOLS, awkward, "stream_weighted_apy"
    )


def test_batch_replay_does_not_double_count_tokens(spark, awkward, crashing):
    tokens_df = read_table(spark, awkward, t.STAGED_TOKENS)
    models_df = replay(tokens_df, "id", crashing(ratings.track_token_models)).read(
        ratings.TOKEN_MODELS
    )
    assert collect_sorted_tuples(models_df, "rows_seen") == [(tokens_df.count(),)] * 6


def test_streaming_cluster_centres_are_near_optimal(spark, location):
    tokens_pdf = run_duckdb_query(location, "FROM stg_reward_tokens").to_pandas()
    models_pdf = (
        ratings.stream_token_clusters(spark, location)
        .toPandas()
        .sort_values("cluster_no")
    )
    for feature, values in feature_values(tokens_pdf).items():
        model = models_pdf[models_pdf["feature"] == feature]
        centres = model["centre"].to_numpy()
        assert list(model["cluster_no"]) == list(range(1, min(5, len(set(values))) + 1))
        assert (
            list(centres) == sorted(set(centres))
            and (model["rows_seen"] == len(tokens_pdf)).all()
        )
        error = (
            ((values[:, None] - centres) ** 2).min(axis=1, initial=float("inf")).sum()
        )
        assert error <= optimal_squared_error(values, 5) + 0.001 * squared_error(values)


def test_upsert_does_not_read_or_write_unaffected_partitions(spark, warehouse):
    columns = {"key": "bigint", "n": "bigint"}
    partitioning = t.Partitioning("tens", "key div 10")
    table = t.Table("live", "live", columns, key=("key",), partitioning=partitioning)
    warehouse.create([table])
    sinks.upsert(
        warehouse,
        table,
        spark.sql("values (1, 5), (2, 1), (11, 1)").toDF(*columns),
        "n",
    )

    (unaffected_file,) = Path(urlparse(warehouse.location).path).glob(
        "live/live/*/tens=1/*.parquet"
    )
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"made unreadable for this test")
    sinks.upsert(
        warehouse, table, spark.sql("values (1, 3), (2, 4), (3, 1)").toDF(*columns), "n"
    )
    unaffected_file.write_bytes(original_bytes)

    assert sorted(collect_sorted_tuples(warehouse.read(table))) == [
        (1, 5),
        (2, 4),
        (3, 1),
        (11, 1),
    ]
    assert [
        folder.rpartition("/")[2] for folder in warehouse.unused_folders(table)
    ] == ["tens=0"]


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a helper that appends rows to a file source and runs a job on them as one batch."""

    def run(job, df):
        source_path = str(tmp_path / "arrivals")
        df.write.mode("append").parquet(source_path)
        query = job(spark.readStream.schema(df.schema).parquet(source_path), warehouse)
        query.awaitTermination()
        return query.lastProgress

    return run


def staged_points(spark, ids: range, pool: str, day: str = "id"):
    return spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id",
        f"string({pool}) as pool_id",
        f"timestamp_ntz '2024-01-01' + make_dt_interval({day}) as ts",
        "id as tvlusd",
        *(
            f"cast(id % 7 as {t.PERCENT}) as {name}"
            for name in ("apy", "apybase", "apyreward")
        ),
    )


def token_responses(spark, ids: range, address: str):
    return spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id as response_id",
        "timestamp_ntz '2024-01-01' as fetched_at",
        "'token' as feed",
        "'' as platform",
        f"string({address}) as address",
        "to_json(named_struct('symbol', string(id))) as body",
    )


@pytest.mark.parametrize(
    ("job", "target", "rows"),
    [
        (responses.track_token_market, responses.TOKEN_MARKET, token_responses),
        (history.track_lags, history.CURRENT_LAGS, staged_points),
    ],
    ids=["token market", "lags"],
)
def test_sparse_update_has_bounded_write_amplification(
    spark, warehouse, feed, job, target, rows
):
    key_count = 100_000
    version_column = "tvlusd" if "tvlusd" in target.columns else "response_id"
    feed(job, rows(spark, range(key_count), "id"))
    existing_files = set(warehouse.read(target).inputFiles())
    feed(job, rows(spark, range(key_count, 2 * key_count, 1_000), f"id - {key_count}"))
    stored_df = warehouse.read(target)
    new_files = set(stored_df.inputFiles()) - existing_files
    assert (
        sum(pq.read_metadata(urlparse(file).path).num_rows for file in new_files)
        < key_count / 8
    )
    expected = [key + key_count * (key % 1_000 == 0) for key in range(key_count)]
    assert sorted(stored_df.select(version_column).toArrow()[0].to_pylist()) == sorted(
        expected
    )


def test_buckets_split_as_table_grows_and_keep_one_row_per_key(spark, warehouse, feed):
    bucket_counts = []
    for start, stop in ((0, 50), (50, 500), (500, 2_500), (2_500, 2_502)):
        feed(
            responses.track_token_market,
            token_responses(spark, range(start, stop), "id % 2000"),
        )
        bucket_counts.append(len(warehouse.partitions(responses.TOKEN_MARKET)))
    assert bucket_counts == [1, 4, 16, 16]
    stored_rows = collect_sorted_tuples(
        warehouse.read(responses.TOKEN_MARKET), "response_id"
    )
    assert sorted(stored_rows) == [(response_id,) for response_id in range(502, 2_502)]


@pytest.mark.parametrize("job", [history.ingest_history, history.track_lags])
def test_batch_updates_state_only_for_pools_with_new_points(spark, feed, job):
    feed(job, staged_points(spark, range(3_000), "id % 100", "id div 100"))
    # Three of the 100 pools get a new day. The rest repeat a day, and one of those is a hot key.
    pool = "if(id < 3100, id % 100, 50)"
    day = "if(id < 3003, 40, id % 30)"
    (state_metrics,) = feed(
        job, staged_points(spark, range(3_000, 60_000), pool, day)
    ).stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (100, 3)


@pytest.mark.parametrize(
    ("job", "target"),
    [
        (history.ingest_history, history.DAILY_HISTORY),
        (history.track_lags, history.CURRENT_LAGS),
    ],
    ids=["ingest", "lags"],
)
def test_worker_does_not_leak_dataframes_across_pools(
    spark, warehouse, feed, monkeypatch, request, job, target
):
    pool_count = 3_000
    original_by_pool = pool_state._by_pool

    def by_pool_with_leak_check(points_df, update, *schemas):
        def count_then_update(key, pdf_iter, state):
            if int(key[0]) % 200 == 0:
                live_frame_count = sum(
                    type(obj) is pd.DataFrame for obj in gc.get_objects()
                )
                if live_frame_count > pool_count:
                    raise MemoryError(f"a worker holds {live_frame_count} frames")
            return update(key, pdf_iter, state)

        return original_by_pool(points_df, count_then_update, *schemas)

    monkeypatch.setattr(pool_state, "_by_pool", by_pool_with_leak_check)
    partitions_conf = "spark.sql.shuffle.partitions"
    batch_size_conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    request.addfinalizer(
        partial(spark.conf.set, partitions_conf, spark.conf.get(partitions_conf))
    )
    spark.conf.set(partitions_conf, "1")
    original_batch_size = spark.conf.get(batch_size_conf)
    # The first batch updates every pool's state; the second updates none.
    for start in (0, pool_count):
        feed(
            job,
            staged_points(
                spark, range(start, start + pool_count), f"id % {pool_count}", "0"
            ),
        )
    assert sorted(collect_sorted_tuples(warehouse.read(target), "tvlusd")) == [
        (n,) for n in range(pool_count)
    ]
    assert spark.conf.get(batch_size_conf) == original_batch_size
