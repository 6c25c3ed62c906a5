"""Exact Jaccard similarity matching and clustering of sets within a single task.

Two sets reach a Jaccard similarity of t / b if (t + b) |A & B| >= t (|A| + |B|). Take any *centre*
set C, and represent each set by its symmetric difference with C. The condition then becomes

    2 (t + b) |(A ^ C) & (B ^ C)| + surplus(A) + surplus(B) >= 0,

where surplus(A) = (t + b) (|C| - 2 |C - A|) - 2 t |A|. A set close to the centre therefore has a
compact representation, and two sets with non-negative surpluses always match. With an empty
centre, the symmetric differences are the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import TypeVar

import numpy as np

from yieldmart.llm.arrays import sizes_to_offsets, concat_ranges, slice_by_budget
from yieldmart.llm.shingles import ShingleSets

Count = TypeVar("Count")

_PAIR_BATCH_SIZE = 1 << 20
# Elements in at least 1/N of the sets are counted by matrix product, the rest by inverted index.
_DENSE_THRESHOLD = 16


def compute_surplus(
    size: Count, centre_size: Count, n_missing: Count, threshold: Fraction
) -> Count:
    """Return the surplus of a set of ``size`` elements that lacks ``n_missing`` centre elements."""
    numerator, denominator = threshold.as_integer_ratio()
    return (numerator + denominator) * (
        centre_size - 2 * n_missing
    ) - 2 * numerator * size


def is_similar(overlap: Count, surplus_sum: Count, threshold: Fraction) -> Count:
    """Check whether two sets meet the threshold, given their symmetric differences' overlap."""
    return overlap * (2 * sum(threshold.as_integer_ratio())) >= -surplus_sum


def cluster_similar_sets(
    sets: ShingleSets,
    surplus: np.ndarray,
    weights: np.ndarray,
    split: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster similar sets, given as symmetric differences, into connected components.

    Sets before ``split`` are compared with the rest; if it is 0, all pairs are compared. Returns,
    for each set, the lowest index in its component and the sum of its neighbours' ``weights``
    (their duplicate counts).
    """
    roots = np.arange(len(surplus))
    degrees = np.zeros(len(surplus), np.int64)
    for chunk, overlaps in _iter_intersection_sizes(sets, split):
        is_match = is_similar(
            overlaps, surplus[chunk, None] + surplus[split:], threshold
        )
        if split:
            degrees[split:] += weights[chunk] @ is_match
        else:
            np.fill_diagonal(is_match[:, chunk], False)
        degrees[chunk] += is_match @ weights[split:]
        for row in np.flatnonzero(is_match.any(axis=1)).tolist():
            root = roots[chunk.start + row]
            neighbour_roots = roots[split:][is_match[row]]
            if (neighbour_roots != root).any():
                merge_mask = np.zeros(len(roots), bool)
                merge_mask[neighbour_roots] = merge_mask[root] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
    return roots, degrees


def _iter_intersection_sizes(
    sets: ShingleSets, split: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk of left sets and its intersection sizes with the right sets.

    The entry for a set paired with itself is not meaningful.
    """
    n_sets = len(sets.sizes)
    doc_freq = np.bincount(sets.columns)
    is_dense = (doc_freq > 1) & (_DENSE_THRESHOLD * doc_freq >= n_sets)
    dense_mask = is_dense[sets.columns]
    sparse_mask = ((doc_freq > 1) & ~is_dense)[sets.columns]
    matrix = np.zeros(
        (n_sets, is_dense.sum()), np.float32 if sets.sizes.max() < 1 << 24 else float
    )
    matrix[
        sets.rows[dense_mask], sizes_to_offsets(is_dense)[sets.columns[dense_mask]]
    ] = 1

    is_right = sparse_mask & (sets.rows >= split)
    n_left = split or n_sets
    n_right = n_sets - split
    postings = sets.rows[is_right] - split
    lengths = np.bincount(sets.columns[is_right], minlength=len(doc_freq))
    entries = np.flatnonzero(sparse_mask & (sets.rows < n_left))
    entries = entries[np.argsort(sets.rows[entries], kind="stable")]
    rows = sets.rows[entries]
    columns = sets.columns[entries]
    starts = sizes_to_offsets(lengths)
    pair_counts = np.bincount(rows, lengths[columns], n_left).astype(np.int64)
    for chunk in slice_by_budget(pair_counts + n_right, _PAIR_BATCH_SIZE):
        overlaps = (matrix[chunk] @ matrix[split:].T).astype(np.int64)
        span = slice(*np.searchsorted(rows, [chunk.start, chunk.stop]))
        pair_indices = postings[
            concat_ranges(starts[columns[span]], lengths[columns[span]])
        ]
        pair_indices += np.repeat(
            (rows[span] - chunk.start) * n_right, lengths[columns[span]]
        )
        np.add.at(overlaps.reshape(-1), pair_indices, 1)
        yield chunk, overlaps
