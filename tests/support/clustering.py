"""Naive NumPy k-means implementations used as a reference for the fitted models."""

from __future__ import annotations

import numpy as np
import pandas as pd

from yieldmart.tables import HORIZONS


def feature_values(tokens: pd.DataFrame) -> dict[str, np.ndarray]:
    """Return the clustering features: absolute price changes and log market cap."""
    changes = {h: np.abs(tokens[f"price_change_{h}"].to_numpy(float)) for h in HORIZONS}
    return {
        **changes,
        "mcap": np.log(np.maximum(tokens["mcap"].to_numpy(float), 0) + 1),
    }


def squared_error(values: np.ndarray) -> float:
    """Return the sum of squared errors (SSE) of one cluster around its mean."""
    return float(((values - values.mean()) ** 2).sum()) if len(values) else 0.0


def optimal_squared_error(values: np.ndarray, k: int) -> float:
    """Return the minimum SSE for ``k`` clusters, using dynamic programming over split points."""
    distinct, counts = np.unique(values, return_counts=True)
    size = len(distinct)
    cost = np.full((size + 1, size + 1), np.inf)
    for start in range(size):
        shifted = distinct[start:] - distinct[start]
        weights = counts[start:]
        sums = np.cumsum(weights * shifted)
        squares = np.cumsum(weights * shifted**2)
        cost[start, start + 1 :] = squares - sums**2 / np.cumsum(weights)
    np.fill_diagonal(cost, 0)
    min_cost = cost[0]
    for _ in range(k - 1):
        min_cost = (min_cost[:, None] + cost).min(axis=0)
    return float(min_cost[-1])


def assert_near_optimal_clusters(
    values: np.ndarray, labels: np.ndarray, k: int = 5
) -> None:
    """Assert ``min(k, distinct values)`` disjoint ranges, near-optimal and nearly converged."""
    clusters = sorted(
        (values[labels == label] for label in np.unique(labels)), key=np.min
    )
    assert len(clusters) == min(k, len(np.unique(values)))
    assert all(
        lower.max() < upper.min() for lower, upper in zip(clusters, clusters[1:])
    )
    excess_sse = sum(map(squared_error, clusters)) - optimal_squared_error(values, k)
    assert excess_sse <= 0.021 * squared_error(values) + 1e-20
    centroids = np.array([cluster.mean() for cluster in clusters])
    stable_count = sum(
        (np.abs(cluster[:, None] - centroids).argmin(axis=1) == cluster_id).sum()
        for cluster_id, cluster in enumerate(clusters)
    )
    assert stable_count >= 0.975 * len(values)


def lloyd_kmeans(
    values: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm in any dimension and return centroids, labels and iteration count."""
    values, centroids = values.reshape(len(values), -1), centroids.reshape(
        len(centroids), -1
    )
    for iteration in range(1, 301):
        labels = np.linalg.norm(values[:, None] - centroids, axis=2).argmin(axis=1)
        means = [
            values[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centroids)
        ]
        shift, centroids = ((means - centroids) ** 2).sum(), np.array(means)
        if shift <= 1e-4 * values.var():
            break
    return centroids, labels, iteration
