"""One-dimensional k-means for many groups at once.

In one dimension the optimal clusters are contiguous ranges, which dynamic programming finds without
random initialization (Wang and Song 2011; Groenlund et al. 2017). The algorithm runs on the bins
from ``histogram``, so the result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    map_from_arrays,
    transform,
    var_pop,
)

from yieldmart.operators.histogram import Bins, Solution, solve_on_bins
from yieldmart.session import cached

CLUSTER_SCHEMA = (
    "k int, cluster_no int, low double, high double, members bigint, centre double, "
    "squared_error double, measure_min {measure}, measure_max {measure}, measure_mean double"
)

# If within-bin variance is at most this fraction of the total, the optimal clustering of the bins
# differs from the optimal clustering of the rows by at most 2% of the variance.
_MAX_BIN_VARIANCE_FRACTION = 1e-4
# Maximum fraction of a group's rows that may be closer to another centroid than to their own.
_MAX_MISASSIGNED_FRACTION = 0.025
# Number of bins to split on each side of a cluster boundary.
_NEIGHBOURS = 12


def fit_kmeans(
    df: DataFrame, group_cols: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Cluster each group's values into ranges that minimize squared error, once for each k.

    Bins are refined based only on their fraction of the rows and of the variance, so the number of
    bins per task depends on the shape of the distribution rather than on the row count.

    Args:
        df: Input rows in the format expected by ``solve_on_bins``.
        group_cols: The columns to group by.
        k_values: The cluster counts to fit. A group gets fewer than k clusters only if it has
            fewer than k distinct values.

    Returns:
        One row per group, ``k`` and ``cluster_no``. Clusters are numbered from 1 in ascending
        order of value.
    """
    measure_type = dict(df.dtypes).get("measure", "double")

    def solver(_: dict[str, Any], bins: Bins) -> Solution:
        return solve_kmeans(bins, k_values, _MAX_MISASSIGNED_FRACTION)

    return solve_on_bins(
        df, group_cols, solver, CLUSTER_SCHEMA.format(measure=measure_type)
    )


def assign_to_nearest(
    df: DataFrame, group_cols: Sequence[str], clusters: DataFrame
) -> DataFrame:
    """Assign each row to its nearest ``fit_kmeans`` centroid and recompute cluster statistics.

    Centroids are unchanged, and ties go to the lower one. This takes one aggregation over the rows.
    """
    centroids = clusters.groupBy(*group_cols, "k").agg(
        expr("sort_array(collect_list(centre)) as centres")
    )
    measure_col = "measure" if "measure" in df.columns else "value"
    return (
        df.join(centroids, list(group_cols))
        .withColumn("cluster_no", _nearest_centroid_position())
        .groupBy(
            *group_cols, "k", "cluster_no", expr("centres[cluster_no - 1] as centre")
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("members"),
            expr("sum(pow(value - centres[cluster_no - 1], 2)) as squared_error"),
            avg(measure_col).alias("measure_mean"),
        )
    )


def refit_kmeans(
    df: DataFrame,
    group_col: str,
    initial_centroids: Mapping[str, Mapping[int, float]],
    tolerance: float = 1e-4,
    max_iterations: int = 300,
) -> DataFrame:
    """Run Lloyd's algorithm on the ``value`` of all rows, starting from the given centroids.

    ``initial_centroids`` holds each group's centroids by cluster number. Ties go to the lower
    number, and an empty cluster keeps its centroid. A group converges once its squared centroid
    shifts sum to at most ``tolerance`` times its variance. Each iteration runs one aggregation for
    all unconverged groups and collects only per-cluster aggregates to the driver.
    """
    seeds = {
        name: dict(sorted(seed.items())) for name, seed in initial_centroids.items()
    }
    active = {name: np.array(list(seed.values())) for name, seed in seeds.items()}
    fitted = []
    with cached(
        df.groupBy(group_col, "value").agg(F.count("*").alias("weight"))
    ) as value_counts:
        variances = dict(df.groupBy(group_col).agg(var_pop("value")).collect())
        for iteration in range(1, max_iterations + 1):
            for name, (sizes, shift) in _lloyd_step(
                value_counts, group_col, active
            ).items():
                active[name] = active[name] + shift
                converged = (shift**2).sum() <= tolerance * variances.get(name, 0)
                if converged or iteration == max_iterations:
                    clusters = zip(
                        seeds[name].items(), active.pop(name).tolist(), sizes.tolist()
                    )
                    fitted += [
                        (name, *seed, centroid, n, iteration)
                        for seed, centroid, n in clusters
                    ]
    schema = "cluster_no int, start_centre double, centre double, members bigint, iterations int"
    return df.sparkSession.createDataFrame(
        fitted, f"{group_col} string, {schema}"
    ).coalesce(1)


def _nearest_centroid_position() -> Column:
    """Return the 1-based position of the first entry in ``centres`` nearest to ``value``."""
    distances = transform("centres", lambda centroid: F.abs(col("value") - centroid))
    return array_position(distances, array_min(distances)).cast("int")


def _lloyd_step(
    df: DataFrame, group_col: str, centroids: Mapping[str, np.ndarray]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Run one Lloyd iteration and return each group's cluster sizes and centroid shifts."""
    updates = {
        name: (np.zeros(len(coords), int), np.zeros(len(coords)))
        for name, coords in centroids.items()
    }
    if not centroids:
        return updates
    arrays = (
        f"array({', '.join(f'{c!r}D' for c in coords.tolist())})"
        for coords in centroids.values()
    )
    centroid_map = map_from_arrays(
        lit(list(centroids)), expr(f"array({', '.join(arrays)})")
    )
    stats_df = (
        df.filter(col(group_col).isin(list(centroids)))
        .withColumn("centres", centroid_map[col(group_col)])
        .withColumn("place", _nearest_centroid_position() - 1)
        .groupBy(group_col, "place")
        .agg(
            F.sum("weight"),
            expr("sum(weight * (value - centres[place])) / sum(weight)"),
        )
    )
    for name, index, count, shift in stats_df.collect():
        sizes, shifts = updates[name]
        sizes[index], shifts[index] = count, shift
    return updates


def solve_kmeans(
    bins: Bins, k_values: Sequence[int], misplaced_share: float
) -> Solution:
    """Cluster one group's bins for ``fit_kmeans`` and flag the bins that need refining."""
    variance_bounds = (bins.high - bins.low) ** 2 / 4
    threshold = _MAX_BIN_VARIANCE_FRACTION * _variance(bins)
    too_wide = (variance_bounds > threshold) & (
        np.average(variance_bounds, weights=bins.weight) > threshold
    )
    too_wide |= len(bins.low) < max(k_values)

    rows, tracker = [], _BoundaryTracker(bins)
    splits_by_k = _find_optimal_splits(bins, min(max(k_values), len(bins.low)))
    for k in k_values:
        splits = splits_by_k[min(k, len(bins.low))]
        clusters = [
            _cluster_stats(bins, slice(*bounds)) for bounds in zip(splits, splits[1:])
        ]
        rows += [
            {"k": k, "cluster_no": n, **cluster}
            for n, cluster in enumerate(clusters, 1)
        ]
        centroids = np.array([cluster["centre"] for cluster in clusters])
        tracker.check(np.repeat(np.arange(len(clusters)), np.diff(splits)), centroids)
    return Solution(rows, too_wide | tracker.bins_to_split(misplaced_share))


class _BoundaryTracker:
    """Tracks boundary bins and the fraction of rows that bin-level clustering may misassign."""

    def __init__(self, bins: Bins) -> None:
        self._bins = bins
        self._at_border = np.zeros(len(bins.low), bool)
        self._doubtful_share = 0.0

    def check(self, labels: np.ndarray, centroids: np.ndarray) -> None:
        """Flag boundary bins, including any with an edge closer to another cluster's centroid."""
        low = self._bins.low
        high = self._bins.high
        weight = self._bins.weight
        ambiguous = (_nearest_centroid_indices(low, centroids) != labels) | (
            _nearest_centroid_indices(high, centroids) != labels
        )
        self._doubtful_share = max(
            self._doubtful_share, weight[ambiguous].sum() / weight.sum()
        )
        self._at_border |= ambiguous | (np.diff(labels, prepend=labels[0]) != 0)

    def bins_to_split(self, max_fraction: float) -> np.ndarray:
        """Return a mask of bins to split if more than ``max_fraction`` of rows may be misassigned.

        Splitting shifts every boundary slightly, so neighbouring bins are split in the same scan.
        """
        near_boundary = np.convolve(self._at_border, np.ones(2 * _NEIGHBOURS + 1))
        return (near_boundary[_NEIGHBOURS:-_NEIGHBOURS] > 0) & (
            self._doubtful_share > max_fraction
        )


def _cluster_stats(bins: Bins, bin_slice: slice) -> dict[str, Any]:
    weight = bins.weight[bin_slice]
    mean = bins.mean[bin_slice]
    centroid = np.clip(np.average(mean, weights=weight), mean[0], mean[-1])
    statistics = {
        "low": bins.low[bin_slice][0],
        "high": bins.high[bin_slice][-1],
        "members": weight.sum(),
        "centre": centroid,
        "squared_error": (
            bins.squared_error[bin_slice] + weight * (mean - centroid) ** 2
        ).sum(),
        "measure_min": bins.measure_min[bin_slice].min(),
        "measure_max": bins.measure_max[bin_slice].max(),
        "measure_mean": bins.measure_sum[bin_slice].sum() / weight.sum(),
    }
    return {name: value.item() for name, value in statistics.items()}


def _variance(bins: Bins) -> float:
    stats = _cluster_stats(bins, slice(None))
    return stats["squared_error"] / stats["members"]


def _nearest_centroid_indices(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.abs(values[:, None] - centroids).argmin(axis=1)


def _find_optimal_splits(bins: Bins, max_k: int) -> dict[int, list[int]]:
    """Map each k up to ``max_k`` to its clusters' start indices, followed by the bin count."""
    num_bins = len(bins.mean)
    shifted = bins.mean - bins.mean[0]
    weights, sums, squares = (
        np.concatenate([[0.0], np.cumsum(bins.weight * shifted**power)])
        for power in range(3)
    )

    def segment_cost(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = sums[end] - sums[start]
        return (
            squares[end]
            - squares[start]
            - total * total / (weights[end] - weights[start])
        )

    min_costs = np.concatenate(
        [[np.inf], segment_cost(np.zeros(num_bins, int), np.arange(1, num_bins + 1))]
    )
    backpointers = []
    splits = {1: [0, num_bins]}
    for k in range(2, max_k + 1):
        min_costs, last_start = _add_cluster(min_costs, segment_cost, k)
        backpointers.append(last_start)
        path = [num_bins]
        for starts in reversed(backpointers):
            path.append(int(starts[path[-1]]))
        splits[k] = [0, *reversed(path)]
    return splits


def _add_cluster(
    prev_costs: np.ndarray,
    segment_cost: Callable[[np.ndarray, np.ndarray], np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix's minimum cost with ``k`` clusters and its last cluster's start index.

    That index never decreases as the prefix grows, which allows divide and conquer: the middle
    prefix of a span is solved first and bounds the search on both sides. All spans at the same
    depth are solved in one vectorized step.
    """
    num_bins = len(prev_costs) - 1
    min_costs = np.full(num_bins + 1, np.inf)
    last_start = np.zeros(num_bins + 1, int)
    spans = np.array([[k, num_bins, k - 1, num_bins - 1]])
    while len(spans):
        min_end, max_end, min_start, max_start = spans.T
        end = (min_end + max_end) // 2
        lengths = np.minimum(max_start, end - 1) - min_start + 1
        offsets = np.cumsum(lengths) - lengths
        span = np.repeat(np.arange(len(spans)), lengths)
        start = np.arange(len(span)) - offsets[span] + min_start[span]
        costs = prev_costs[start] + segment_cost(start, end[span])
        min_costs[end] = np.minimum.reduceat(costs, offsets)
        best = np.minimum.reduceat(
            np.where(costs == min_costs[end][span], start, num_bins), offsets
        )
        last_start[end] = best
        left = [min_end, end - 1, min_start, best]
        right = [end + 1, max_end, best, max_start]
        spans = np.vstack([np.column_stack(left), np.column_stack(right)])
        spans = spans[spans[:, 0] <= spans[:, 1]]
    return min_costs, last_start
