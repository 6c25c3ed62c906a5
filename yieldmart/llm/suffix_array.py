"""Find maximal repeats in one bucket of short strings using an enhanced suffix array.

The suffix array and its longest-common-prefix (LCP) array define a tree of intervals, each holding
all occurrences of a right-maximal substring. A single stack-based scan traverses the tree
(Abouelhoda, Kurtz and Ohlebusch 2004). An interval is a maximal repeat if it is also left-diverse,
meaning that the bytes preceding its occurrences are not all the same.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from yieldmart.llm.arrays import (
    chain_hashes,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    mix_hash64,
    slice_by_budget,
)

_ROW_BATCH_SIZE = 1 << 15


class Occurrences(NamedTuple):
    """Repeat occurrences as parallel arrays. ``group`` is the zero-based id of the repeat."""

    group: np.ndarray
    string: np.ndarray
    start: np.ndarray
    length: np.ndarray


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, has_duplicates: np.ndarray, min_bytes: int
) -> Occurrences:
    """Return all occurrences of each maximal repeat of at least ``min_bytes``.

    The input strings must be distinct and at least ``min_bytes`` long. A string flagged in
    ``has_duplicates`` counts as a repeat even if it occurs only once in ``data``.
    """
    sizes = np.diff(offsets)
    string_ids = np.repeat(np.arange(len(sizes)), sizes - min_bytes + 1)
    suffixes = concat_ranges(offsets[:-1], sizes - min_bytes + 1)
    # Drop suffixes with a unique prefix: they cannot belong to a deep enough LCP interval.
    is_candidate = pd.Index(window_hashes(data, suffixes, min_bytes)).duplicated(
        keep=False
    )
    string_ids = string_ids[is_candidate]
    suffixes = suffixes[is_candidate]

    order, lcp = build_enhanced_suffix_array(
        data, suffixes, offsets[string_ids + 1] - suffixes
    )
    string_ids = string_ids[order]
    suffixes = suffixes[order]
    starts = suffixes - offsets[string_ids]
    depth, first, last = lcp_intervals(np.where(lcp >= min_bytes, lcp, 0))

    left_context = np.where(starts > 0, data[suffixes - 1], -1 - string_ids)
    change_counts = sizes_to_offsets(left_context[1:] != left_context[:-1])
    is_maximal = change_counts[last] > change_counts[first]
    depth, first, counts = (
        depth[is_maximal],
        first[is_maximal],
        (last - first + 1)[is_maximal],
    )
    members = concat_ranges(first, counts)
    group_ids = row_indices(sizes_to_offsets(counts))
    repeats = Occurrences(
        group_ids, string_ids[members], starts[members], depth[group_ids]
    )

    is_unmatched_duplicate = has_duplicates.copy()
    is_unmatched_duplicate[repeats.string[repeats.length == sizes[repeats.string]]] = (
        False
    )
    ids = np.flatnonzero(is_unmatched_duplicate)
    duplicates = (len(depth) + np.arange(len(ids)), ids, np.zeros_like(ids), sizes[ids])
    return Occurrences(*map(np.concatenate, zip(repeats, duplicates)))


def build_enhanced_suffix_array(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of the given short suffixes."""
    width = int(sizes.max(initial=0))
    keys, mask = padded_rows(data, starts, sizes, width + 2)
    keys *= mask
    # Break ties by size, so that padding sorts before real zero bytes.
    keys[:, width], keys[:, width + 1] = sizes >> 8, sizes & 255
    order = np.argsort(keys.view(f"S{width + 2}").ravel(), kind="stable")
    lcp = np.zeros(len(order), np.int64)
    for first in range(1, len(order), _ROW_BATCH_SIZE):
        rows = order[first - 1 : first + _ROW_BATCH_SIZE]
        is_match = (
            (keys[rows[1:]] == keys[rows[:-1]]) & mask[rows[1:]] & mask[rows[:-1]]
        )
        lcp[first : first + _ROW_BATCH_SIZE] = is_match.argmin(axis=1)
    return order, lcp


def lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the depth, first and last index of each non-root LCP interval, in post-order."""
    lcp = np.append(lcp, 0)
    boundaries = np.flatnonzero(lcp[1:] != lcp[:-1]) + 1
    intervals, stack = [], [(0, 0)]
    for index, depth in zip(boundaries.tolist(), lcp[boundaries].tolist()):
        first = index - 1
        while depth < stack[-1][0]:
            interval_depth, first = stack.pop()
            intervals.append((interval_depth, first, index - 1))
        if depth > stack[-1][0]:
            stack.append((depth, first))
    return np.array(intervals, np.int64).reshape(-1, 3).T


def padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the ``width`` bytes at each start, and a mask of those within its size."""
    windows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    return (
        windows[starts],
        np.arange(width, dtype=np.uint16) < sizes.astype(np.uint16)[:, None],
    )


def window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte window at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    words = machine_words(data, width)
    for chunk in slice_by_budget(np.ones(len(starts), bool), _ROW_BATCH_SIZE):
        for offset in machine_word_offsets(width):
            hashes[chunk] = chain_hashes(hashes[chunk], words[starts[chunk] + offset])
    return mix_hash64(hashes)


def machine_words(data: np.ndarray, width: int) -> np.ndarray:
    """Return the ``min(width, 8)`` bytes at every position as one little-endian integer."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return words if width >= 8 else words & np.uint64((1 << 8 * width) - 1)


def machine_word_offsets(width: int) -> list[int]:
    """Return the offsets of the machine words that cover ``width`` bytes."""
    return [*range(0, width - 8, 8), max(width - 8, 0)]
