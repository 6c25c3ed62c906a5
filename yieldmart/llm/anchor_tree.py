"""Top-k inner product search within score windows, using a spanning tree of anchors for pruning.

For anchors a and b and any candidate x, the inner products differ by at most |a - b| |x|. Score
bounds at one anchor therefore give bounds at its neighbour in the tree. Only candidates whose
bounds overlap a window are rescored; the remaining bounds are propagated to the next anchor.
Closer anchors require less rescoring, but the result is always exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

INT64_MAX = np.iinfo(np.int64).max

# Maximum number of dimensions used to select edges. Edge lengths always use all dimensions.
_MAX_COMPARED_COMPONENTS = 4096
# Widen the bounds by a margin well above their floating-point rounding error.
_TOLERANCE = 1e-9


class Anchor(NamedTuple):
    """A tree node. ``windows`` holds the inclusive (min, max) score ranges to search."""

    weights: np.ndarray
    parent: int
    distance: float
    windows: Sequence[tuple[int, int]]


def minimum_spanning_tree(
    vectors: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Prim's algorithm and return the traversal order, parent positions and parent distances.

    Parent positions index into the traversal order, with -1 for the root. Smaller subtrees are
    visited first, so the traversal keeps state for at most O(log n) ancestors.
    """
    points = pad_vectors(
        vectors, min(max(map(len, vectors)), _MAX_COMPARED_COMPONENTS), np.float64
    )
    sq_norms = (points**2).sum(axis=1)
    sq_dists = sq_norms[:, None] + sq_norms - 2 * points @ points.T
    parents = np.full(len(points), -1)
    min_sq_dists = np.full(len(points), np.inf)
    unvisited = np.ones(len(points), bool)
    visited = [0]
    while len(visited) < len(points):
        unvisited[visited[-1]] = False
        is_closer = unvisited & (sq_dists[visited[-1]] < min_sq_dists)
        parents[is_closer], min_sq_dists[is_closer] = (
            visited[-1],
            sq_dists[visited[-1], is_closer],
        )
        visited.append(int(np.where(unvisited, min_sq_dists, np.inf).argmin()))

    subtree_sizes = [1] * len(points)
    children = [[] for _ in points]
    for node in reversed(visited[1:]):
        subtree_sizes[parents[node]] += subtree_sizes[node]
        children[parents[node]].append(node)
    order, stack = [], [0]
    while stack:
        order.append(stack.pop())
        stack += sorted(
            children[order[-1]], key=subtree_sizes.__getitem__, reverse=True
        )
    distances = [
        0.0,
        *(_distance(vectors[node], vectors[parents[node]]) for node in order[1:]),
    ]
    positions = np.append(np.argsort(order), -1)
    return np.array(order), positions[parents[order]], np.array(distances)


def pad_vectors(vectors: Sequence[np.ndarray], width: int, dtype: type) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each row to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:width].astype(dtype)
    return matrix


class TreeWalk:
    """A tree traversal that scores ``candidates`` against ``anchors``, ordered parents first."""

    def __init__(self, anchors: Sequence[Anchor], candidates: np.ndarray) -> None:
        self._anchors = anchors
        self._norms = np.linalg.norm(candidates.astype(float), axis=1)
        self._longest = max(
            np.linalg.norm(anchor.weights.astype(float)) for anchor in anchors
        )
        # The product of the norms bounds every partial sum, so pick a dtype that is exact up to it.
        score_bound = (self._longest + 1) * (self._norms.max(initial=0) + 1)
        dtype = (
            np.float32
            if score_bound < 2**24
            else np.float64 if score_bound < 2**53 else object
        )
        self._candidates = candidates.astype(dtype)
        self.rescored = 0

    def best(
        self, eligible_masks: Iterator[np.ndarray], k: int
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield the row indices and scores of the top ``k`` candidates per anchor and window.

        ``eligible_masks`` supplies one candidate mask per anchor. Ties go to the lowest row index.
        """
        last_child = {
            anchor.parent: anchor_idx for anchor_idx, anchor in enumerate(self._anchors)
        }
        bounds = {
            -1: (np.full(len(self._norms), -np.inf), np.full(len(self._norms), np.inf))
        }
        for anchor_idx, (anchor, mask) in enumerate(zip(self._anchors, eligible_masks)):
            low, high = bounds[anchor.parent]
            if last_child[anchor.parent] == anchor_idx:
                del bounds[anchor.parent]
            radius = (anchor.distance + _TOLERANCE * self._longest) * self._norms
            low, high = low - radius, high + radius
            is_root = anchor.parent < 0
            rows = np.flatnonzero(
                _prune_candidates(low, high, mask, anchor.windows, k) | is_root
            )
            scores = self._score(anchor.weights, rows)
            low[rows] = high[rows] = scores
            if anchor_idx in last_child:
                bounds[anchor_idx] = low, high
            rows, scores = rows[mask[rows]], _to_int64(scores[mask[rows]])
            for window_idx, (min_score, max_score) in enumerate(anchor.windows):
                matches = np.flatnonzero((scores >= min_score) & (scores <= max_score))
                matches = matches[
                    scores[matches] >= _kth_highest(scores[matches], k, min_score)
                ]
                top_k = matches[np.argsort(-scores[matches], kind="stable")[:k]]
                yield anchor_idx, window_idx, rows[top_k], scores[top_k]

    def _score(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.rescored += len(rows)
        (anchor_vector,) = pad_vectors(
            [weights], self._candidates.shape[1], self._candidates.dtype
        )
        return self._candidates.take(rows, axis=0) @ anchor_vector


def _prune_candidates(
    low: np.ndarray,
    high: np.ndarray,
    eligible_mask: np.ndarray,
    windows: Sequence,
    k: int,
) -> np.ndarray:
    """Return a mask of the eligible candidates whose score bounds overlap any window.

    If at least ``k`` candidates are guaranteed to fall within a window, its minimum is first raised
    to the k-th highest of their lower bounds.
    """
    keep = np.zeros(len(low), bool)
    for min_score, max_score in windows:
        min_score = -np.inf if min_score == -INT64_MAX else min_score
        max_score = np.inf if max_score == INT64_MAX else max_score
        guaranteed = low[eligible_mask & (low >= min_score) & (high <= max_score)]
        keep |= (high >= min(_kth_highest(guaranteed, k, min_score), INT64_MAX)) & (
            low <= max_score
        )
    return keep & eligible_mask


def _kth_highest(values: np.ndarray, k: int, default: float) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else default


def _to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-INT64_MAX, INT64_MAX) if scores.dtype == object else scores
    ).astype(np.int64)


def _distance(first: np.ndarray, second: np.ndarray) -> float:
    padded = pad_vectors([first, second], max(len(first), len(second)), np.float64)
    return float(np.linalg.norm(padded[0] - padded[1]))
