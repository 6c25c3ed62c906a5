"""Tests for hard negative mining against brute-force pairwise scoring."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import sort_rows
from yieldmart.llm.anchor_tree import INT64_MAX, Anchor, TreeWalk, minimum_spanning_tree
from yieldmart.llm.hard_negatives import MiningConfig, quantize_vectors, mine_negatives

SMALL_TASK_CONFIG = MiningConfig(block_components=12 * 64, shard_components=70 * 64)


def make_clustered_vectors(
    seed: int, size: int, noise: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and integer vectors clustered around one centroid per label."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 6, size)
    centroids = rng.normal(20, 60, (6, 12))
    return labels, (centroids[labels] + rng.normal(0, noise, (size, 12))).astype(
        np.int64
    )


def make_vectors_df(spark, rows, label_type: str = "int"):
    schema = f"vec_id long, label {label_type}, weights array<long>"
    return spark.createDataFrame(rows, schema).coalesce(2)


def brute_force_triplets(
    anchors: list, candidates: list, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    def drop_rows_with_nulls(rows: list) -> list:
        return [
            (*r[:2], tuple(r[2])) for r in rows if None not in r and None not in r[2]
        ]

    triplets = []
    for anchor_id, anchor_label, weights in set(drop_rows_with_nulls(anchors)):
        dot_products = (
            (sum(map(int.__mul__, weights, w)), vec_id, label)
            for vec_id, label, w in drop_rows_with_nulls(candidates)
        )
        ranked = sorted(
            (-max(-INT64_MAX, min(INT64_MAX, s)), vec_id, label)
            for s, vec_id, label in dot_products
        )
        positives = [
            (vec_id, -s)
            for s, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in positives[: config.positives]:
            lower, upper = (
                config.least_percent * positive_score,
                config.greatest_percent * positive_score,
            )
            negatives = (
                (vec_id, -s) for s, vec_id, label in ranked if label != anchor_label
            )
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if lower <= 100 * score <= upper
            ]
            for rank, (negative_id, score) in enumerate(
                hard_negatives[: config.negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sort_rows(triplets)


def test_spanning_tree_is_minimal_and_topologically_ordered():
    _, points = make_clustered_vectors(1, 60, 15)
    order, parents, distances = minimum_spanning_tree(list(points))
    distance_matrix = np.linalg.norm(points[:, None] - points, axis=2)
    components, mst_weight = np.arange(60), 0.0
    for src, dst in zip(*np.divmod(np.argsort(distance_matrix, axis=None), 60)):
        mst_weight += distance_matrix[src, dst] * (components[src] != components[dst])
        components[components == components[src]] = components[dst]
    assert sorted(order) == list(range(60)) and (parents < np.arange(60)).all()
    assert distances[1:] == pytest.approx(
        distance_matrix[order[1:], order[parents[1:]]]
    )
    assert distances.sum() == pytest.approx(mst_weight)


@pytest.mark.parametrize(("noise", "share"), [(1, 0.2), (80, 1.0)], ids=["near", "far"])
def test_pruning_reduces_scoring_without_changing_results(noise, share):
    _, points = make_clustered_vectors(2, 300, noise)
    candidates = np.random.default_rng(3).integers(-100, 100, (2_000, 12))
    order, parents, distances = minimum_spanning_tree(list(points))
    score_ranges = [(8_000, 24_000), (-INT64_MAX, INT64_MAX), (5, 4)]
    anchors = list(map(Anchor, points[order], parents, distances, repeat(score_ranges)))
    walk = TreeWalk(anchors, candidates)
    allowed_mask = np.arange(2_000) % 3 > 0
    for anchor_idx, range_idx, indices, scores in walk.best(repeat(allowed_mask), 10):
        exact_scores, (lower, upper) = (
            candidates @ points[order[anchor_idx]],
            score_ranges[range_idx],
        )
        in_range = np.flatnonzero(
            allowed_mask & (exact_scores >= lower) & (exact_scores <= upper)
        )
        assert list(indices) == list(
            in_range[np.argsort(-exact_scores[in_range], kind="stable")][:10]
        )
        assert list(scores) == list(exact_scores[indices])
    assert walk.rescored < share * 300 * 2_000


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), SMALL_TASK_CONFIG, MiningConfig(2, 3, 0, 100)],
    ids=range(3),
)
def test_mining_matches_brute_force(spark, many_partitions, mining):
    labels, points = make_clustered_vectors(4, 400, 3)
    # Skew a third of the rows to one label, and quantize coarsely to produce many tied scores.
    labels[::3] = 0
    rows = list(zip(range(400), labels.tolist(), (points // 16).tolist()))
    result_df = mine_negatives(
        make_vectors_df(spark, rows[::10]), make_vectors_df(spark, rows), mining
    )
    expected = brute_force_triplets(rows[::10], rows, mining)
    assert len(expected) > 200 and sort_rows(result_df.collect()) == expected


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *[(1, "a", [10, 0])] * 2,
        (1, "b", [6, 1]),
        *[(2, "a", [10, 3, 7])] * 2,
        *[(3, "b", [5])] * 200,
        (4, "c", [9, *[1] * 20_000]),
        (5, "a", []),
        (6, "c", [0, 0]),
        (7, "d", [3, -9]),
        (8, "d", [-3, 9]),
        (9, "alone", [3, 3]),
        (10, "e", [INT64_MAX, INT64_MAX]),
        (11, "e", [2**40 + 1, -5]),
        (12, "f", [2**39 + 1, 1]),
        (13, "f", [2**20 + 1, 1]),
        (None, "b", [8, 0]),
        (14, None, [8, 0]),
        (15, "b", None),
        (16, "b", [8, None]),
    ]
    conflicting_columns = dict.fromkeys(
        ("lot", "block", "shard", "score", "rank"), lit("mine")
    )
    input_df = make_vectors_df(spark, rows, "string").withColumns(conflicting_columns)
    assert sort_rows(
        mine_negatives(input_df, input_df, SMALL_TASK_CONFIG).collect()
    ) == brute_force_triplets(rows, rows)


def test_quantization_rounds_down_and_drops_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    rows = [(vec_id, 0, embedding) for vec_id, embedding in enumerate(embeddings)]
    input_df = spark.createDataFrame(
        rows, "vec_id long, label int, embedding array<float>"
    )
    assert sort_rows(quantize_vectors(input_df).collect()) == [
        (0, 0, [128, -1]),
        (1, 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, 1, [1]), (2, 1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        mine_negatives(empty_df, vectors_df).isEmpty()
        and mine_negatives(vectors_df, empty_df).isEmpty()
    )
