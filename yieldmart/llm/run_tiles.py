"""Split texts into overlapping tiles at each scale and find the periodic runs within a tile.

The *octave* of scale s covers the periods from s to 2s - 1. Its tiles overlap by the minimum length
of a run with such a period, so a run segment of that length always fits within one tile. Within a
tile, every s-th word is a *boundary*. A run has a boundary among its first s words, and the
Z-function from that boundary (the longest common prefix with each later position) gives how far
each period of the octave extends (Main and Lorentz 1984).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of positions sampled from a match before computing the more expensive Z-function.
_NUM_PROBES = 7
_SHORT_MATCH = 8


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Detection thresholds: a run has at least ``min_words`` words and ``min_repeats`` periods.

    ``tile_words`` is the minimum stride between tiles and only affects how work is partitioned.
    """

    min_words: int = 6
    min_repeats: int = 4
    tile_words: int = 2048

    def __post_init__(self) -> None:
        if self.min_repeats < 2 or self.tile_words < 1:
            raise ValueError(
                "A run repeats at least twice, and a tile has at least one word"
            )

    def least_length(self, period: int) -> int:
        """Return the minimum length of a run with this period."""
        return max(self.min_words, self.min_repeats * period)

    def scales(self, words: int) -> Iterator[int]:
        """Yield the smallest period of each octave whose shortest run fits in ``words`` words."""
        scale = 1
        while self.least_length(scale) <= words:
            yield scale
            scale *= 2


def find_candidate_tiles(
    words: np.ndarray, offsets: np.ndarray, scale: int, config: PeriodicRunConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and size of each tile at this scale that may overlap a run."""
    overlap = config.least_length(2 * scale - 1) - 1
    stride = max(config.tile_words, 2 * overlap)
    boundaries = _find_candidate_boundaries(words, offsets, scale, config)
    text_starts = offsets[np.searchsorted(offsets, boundaries, "right") - 1]
    # A run may start up to one boundary earlier, which can fall in the previous tile.
    starts = [
        text_starts + (boundaries - text_starts - lookback).clip(0) // stride * stride
        for lookback in (0, scale)
    ]
    starts = np.union1d(*starts)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    return (
        text_idx,
        starts - offsets[text_idx],
        np.minimum(offsets[text_idx + 1] - starts, stride + overlap),
    )


def find_tile_fragments(
    words: np.ndarray, scale: int, config: PeriodicRunConfig
) -> set[tuple[int, int, int]]:
    """Return the period, start and end of the octave's runs, treating the tile as the full text."""
    forward = _Matcher(words)
    backward = _Matcher(words[::-1])
    size = len(words)
    fragments = set()
    skip_until = -1
    for boundary in _find_candidate_boundaries(
        words, np.array([0, size]), scale, config
    ).tolist():
        if boundary <= skip_until:
            continue
        z_values = forward.z_function(boundary, 2 * scale)
        for period, forward_len in z_values.items():
            # Two runs overlap by less than the sum of their periods (Fine and Wilf 1965), so no
            # other run of the octave can start deep inside this match.
            if period <= (config.min_repeats - 2) * scale:
                skip_until = max(skip_until, boundary + forward_len - 2 * scale)
            missing_len = config.least_length(period) - period - forward_len
            if (
                period < scale
                or missing_len >= scale
                or not _is_primitive(period, z_values)
            ):
                continue
            backward_len = backward.match(size - boundary - period, size - boundary)
            if backward_len >= missing_len:
                fragments.add(
                    (period, boundary - backward_len, boundary + period + forward_len)
                )
    return fragments


def _find_candidate_boundaries(
    words: np.ndarray, offsets: np.ndarray, scale: int, config: PeriodicRunConfig
) -> np.ndarray:
    """Return the boundaries where a period of the octave may extend far enough to form a run.

    The positions one such period ahead are exactly those between the next two boundaries. Only a
    sample of each match is compared, so false positives are possible but no run start is missed.
    """
    aligned_len = len(words) // scale * scale
    blocks = words[:aligned_len].reshape(-1, scale)
    match_pos = np.flatnonzero(blocks[1:] == blocks[:-1, :1]) + scale
    if aligned_len:
        match_pos = np.append(
            match_pos,
            np.flatnonzero(words[aligned_len:] == words[aligned_len - scale])
            + aligned_len,
        )
    boundary = (match_pos // scale - 1) * scale
    period = match_pos - boundary
    max_offset = (
        np.maximum(config.min_words, config.min_repeats * period) - period - scale
    )
    is_candidate = match_pos + max_offset < len(words)
    for probe in range(_NUM_PROBES, 0, -1):
        boundary = boundary[is_candidate]
        period = period[is_candidate]
        max_offset = max_offset[is_candidate]
        probe_pos = boundary + max_offset * probe // _NUM_PROBES
        is_candidate = words[probe_pos] == words[probe_pos + period]
    is_candidate &= (
        boundary + period + max_offset
        < offsets[np.searchsorted(offsets, boundary, "right")]
    )
    return np.unique(boundary[is_candidate])


def _is_primitive(period: int, z_values: dict[int, int]) -> bool:
    """Return True if the first ``period`` words are not a repetition of a shorter sequence."""
    for shift, match_len in z_values.items():
        if period % shift == 0 and shift + match_len >= period:
            return shift == period
    return True


class _Matcher:
    """Finds common prefixes within a sequence, comparing word by word, then in growing slices."""

    def __init__(self, words: np.ndarray) -> None:
        self._array, self._list = words, words.tolist()

    def match(self, left: int, right: int) -> int:
        """Return the longest common prefix length at two positions, where ``left < right``."""
        max_len, words, match_len = len(self._list) - right, self._list, 0
        while match_len < min(max_len, _SHORT_MATCH):
            if words[left + match_len] != words[right + match_len]:
                return match_len
            match_len += 1
        while match_len < max_len:
            end = min(max_len, 8 * match_len)
            left_slice, right_slice = (
                self._array[pos + match_len : pos + end] for pos in (left, right)
            )
            mismatches = left_slice != right_slice
            if mismatches.any():
                return match_len + int(mismatches.argmax())
            match_len = end
        return match_len

    def z_function(self, start: int, shift_limit: int) -> dict[int, int]:
        """Return the non-zero Z-values of the suffix at ``start``, by shift below the limit."""
        z_values, left, right = {}, 0, 0
        matches_first_word = (
            self._array[start + 1 : start + shift_limit] == self._list[start]
        )
        for shift in (np.flatnonzero(matches_first_word) + 1).tolist():
            match_len = (
                min(z_values.get(shift - left, 0), right - shift)
                if shift < right
                else 0
            )
            if shift + match_len >= right:
                match_len += self.match(start + match_len, start + shift + match_len)
                left, right = shift, shift + match_len
            z_values[shift] = match_len
        return z_values
