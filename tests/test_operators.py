"""Test the generic operators against brute-force references on edge-case inputs."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from tests.support.builders import day
from tests.support.clustering import (
    assert_near_optimal_clusters,
    optimal_squared_error,
    lloyd_kmeans,
    squared_error,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from yieldmart.operators import series, skew
from yieldmart.operators.components import connected_components
from yieldmart.operators.histogram import Bins, Solution, solve_on_bins
from yieldmart.operators.kmeans import solve_kmeans, fit_kmeans, refit_kmeans
from yieldmart.operators.ranking import exact_medians, rank_distinct_values


def frame(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def edge_case_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    return {
        "heavy tail": rng.pareto(0.8, 900),
        "one first-pass bin": 20 + rng.random(600) * 1e-6,
        "huge outlier": np.append(rng.random(300), 1e30),
        "tiny gaps": np.array([0, 1e-30, 2e-30, 3e-30, 1000]),
        "neighbouring doubles": 1 + np.arange(5) * np.finfo(float).eps,
        "a third alike": np.append(rng.normal(50, 9, 600), [50.0] * 300),
        "both signs": rng.normal(0, 0.01, 700),
        "three values": np.array([4.0, 4, 9, 1]),
        "constant": np.full(7, 0.1),
    }


def make_grouped_df(spark, values: dict[str, np.ndarray]):
    names = [name for name, group in values.items() for _ in group]
    return frame(spark, name=names, value=np.concatenate(list(values.values())))


@settings(deadline=None)
@given(st.lists(st.integers(-40, 40), min_size=1, max_size=60), st.integers(1, 8))
def test_solve_kmeans_minimizes_squared_error(numbers, k):
    values, counts = np.unique(np.array(numbers, float), return_counts=True)
    bins = Bins(
        values, values, counts, values, 0 * values, values, values, values * counts
    )
    clusters, _ = solve_kmeans(bins, [k], misplaced_share=0)
    error = sum(cluster["squared_error"] for cluster in clusters)
    assert len(clusters) == min(k, len(values))
    assert error == pytest.approx(
        optimal_squared_error(np.array(numbers, float), k), abs=1e-8
    )


def test_kmeans_refines_bins_until_clusters_are_near_optimal(spark, many_partitions):
    values = edge_case_distributions()
    fitted_pdf = fit_kmeans(make_grouped_df(spark, values), ["name"], [5]).toPandas()
    assert set(fitted_pdf["name"]) == set(values)
    for name, clusters in fitted_pdf.sort_values("cluster_no").groupby("name"):
        labels = np.searchsorted(clusters["high"], values[name])
        assert_near_optimal_clusters(values[name], labels)
        for index, cluster in enumerate(clusters.itertuples()):
            members = values[name][labels == index]
            assert cluster.members == len(members)
            assert cluster.centre == pytest.approx(members.mean(), rel=1e-12)
            expected_error = pytest.approx(squared_error(members), rel=1e-6, abs=1e-25)
            assert cluster.squared_error == expected_error


def test_kmeans_is_independent_of_partitioning(spark):
    df = make_grouped_df(
        spark, {"one": np.random.default_rng(1).lognormal(0, 1, 50_000)}
    )
    fits = [fit_kmeans(df.repartition(n), ["name"], [5]) for n in (1, 7)]
    assert collect_sorted_tuples(
        fits[0], "low", "high", "members"
    ) == collect_sorted_tuples(fits[1], "low", "high", "members")


def test_bins_per_task_do_not_grow_with_row_count(spark):
    def count_bins(_, bins):
        return Solution(
            [{"bins": len(bins.low)}], solve_kmeans(bins, range(1, 11), 0.025)[1]
        )

    groups = [
        spark.range(size).selectExpr(
            f"{size} as size", f"20 + id / {size} / 2 as value"
        )
        for size in (100_000, 2_000_000)
    ]
    bin_counts_df = solve_on_bins(
        groups[0].union(groups[1]), ["size"], count_bins, "bins int"
    )
    small_group_bins, large_group_bins = (
        bins for _, bins in sorted(collect_sorted_tuples(bin_counts_df))
    )
    assert 1_000 < large_group_bins <= 1.05 * small_group_bins


def test_refit_kmeans_matches_row_level_lloyds_algorithm(spark):
    values = {
        "dense": np.random.default_rng(3).normal(20, 2, 40_000),
        "tie": np.array([0.0, 1, 2]),
    }
    centres_by_group = {
        "dense": {1: 25.0, 2: 24.0, 4: 23.0, 5: 900.0},
        "tie": {1: 2.0, 2: 0.0},
    }
    refitted_df = refit_kmeans(make_grouped_df(spark, values), "name", centres_by_group)
    expected = []
    for name, initial_centres in centres_by_group.items():
        centres, labels, iterations = lloyd_kmeans(
            values[name], np.array(list(initial_centres.values()))
        )
        for index, cluster_no in enumerate(initial_centres):
            member_count = int((labels == index).sum())
            expected.append(
                (
                    name,
                    cluster_no,
                    initial_centres[cluster_no],
                    centres[index, 0],
                    member_count,
                    iterations,
                )
            )
    assert_same_rows(collect_sorted_tuples(refitted_df), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, many_partitions, how):
    keys = ["hot"] * 400 + ["unmatched"] * 300 + [None] * 300 + list("abcdef")
    skewed_df = frame(spark, key=keys, n=range(len(keys)))
    lookup_df = frame(spark, key=["hot", "hot", "a", "z", None], label=range(5))
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


def test_many_to_many_join_matches_plain_join(spark, many_partitions):
    left = spark.range(90).selectExpr(
        "array('both', 'left', string(id))[id % 3] as key", "id as a"
    )
    right = spark.range(90).selectExpr(
        "array('both', '2', string(id))[id % 3] as key", "id as b"
    )
    right = right.union(spark.sql("select 'left', 0L"))
    assert collect_sorted_tuples(
        skew.many_to_many_join(left, right, ["key"])
    ) == collect_sorted_tuples(left.join(right, "key"))


def test_many_to_many_join_distributes_high_fanout_output_across_tasks(spark):
    hot_key_df = spark.range(300, numPartitions=1).selectExpr("0 as key", "id as a")
    for other_df in (
        hot_key_df.toDF("key", "b"),
        spark.range(100).selectExpr("int(id) as key"),
    ):
        joined_df = skew.many_to_many_join(hot_key_df, other_df, ["key"])
        rows_per_task = [
            n
            for _, n in collect_sorted_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
        assert (
            sum(rows_per_task)
            == hot_key_df.join(other_df, "key").count()
            > 2 * max(rows_per_task)
        )


def test_salted_join_distributes_hot_key_across_tasks(spark, many_partitions):
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) as key", "id")
    joined_df = skew.salted_join(skewed_df, spark.range(9000).toDF("key"), ["key"])
    assert (
        max(
            n
            for _, n in collect_sorted_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 2000
    )


def test_find_hot_keys_does_not_cap_key_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(20_000, numPartitions=2).selectExpr("id % 100 as key")
    assert list(skew._find_hot_keys(df, ["key"]).values()) == [20] * 100


def test_ranks_and_medians_are_exact_across_partitions(spark, many_partitions):
    rng = random.Random(5)
    groups = {
        "large": [rng.randrange(300) for _ in range(1001)],
        "even": [1, 2, 9, 9],
        "one": [4],
    }
    pairs = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = frame(
        spark, name=[name for name, _ in pairs], value=[value for _, value in pairs]
    )
    expected = {
        (
            name,
            v,
            sum(o < v for o in values),
            values.count(v),
            sum(o > v for o in values),
        )
        for name, values in groups.items()
        for v in values
    }
    assert_same_rows(
        collect_sorted_tuples(rank_distinct_values(df, ["name"], "value")), expected
    )
    medians = {name: statistics.median(values) for name, values in groups.items()}
    assert dict(collect_sorted_tuples(exact_medians(df, ["name"], "value"))) == medians


def test_connected_components_on_long_chains_stars_and_random_graphs(
    spark, many_partitions
):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(200, 400), 200)
    edges = [
        *zip(range(150), range(1, 151)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        *((rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)),
        *[(2000, 2000), (2001, 2002), (2002, 2001)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    edges_df = spark.createDataFrame(
        pa.Table.from_pandas(pd.DataFrame(edges, columns=["a", "b"]))
    )
    assert_same_rows(collect_sorted_tuples(connected_components(edges_df)), expected)


def test_day_bitmap_membership_is_exact(spark):
    offsets = [*range(-200, 200), *range(-19_900, -19_600)]
    stored_offsets = random.Random(4).sample(offsets, 300)
    stored_df, candidates_df = (
        frame(spark, date_=list(map(day, days))) for days in (stored_offsets, offsets)
    )
    bitmaps_df = series.collect_day_bitmaps(
        series.build_day_bitmaps(stored_df.withColumn("key", lit(1)), "key"), "key"
    )
    new_days_df = (
        candidates_df.withColumn("key", lit(1))
        .join(bitmaps_df, "key")
        .where(series.is_new_day())
    )
    assert set(collect_sorted_tuples(new_days_df, "date_")) == {
        (day(offset),) for offset in set(offsets) - set(stored_offsets)
    }
