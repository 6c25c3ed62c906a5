"""Directly addressable codes (Brisaboa, Ladra and Navarro 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, and each later level stores the next chunk of the values that have one. A level's
*continuation bitmap* flags those values, so a value's index in the next level is its rank: the
number of set bits before its own. The *rank directory* stores the rank at every 512th bit. Random
access therefore reads only a few words per level and does not decode neighbouring values.

Each level is stored as packed chunks, then the bitmap, then the rank directory, all in
little-endian 64-bit words. The last level contains only chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from yieldmart.llm.arrays import sizes_to_offsets

_RANK_BITS = 512
_RANK_WORDS = _RANK_BITS // 64
_VALUE_BATCH_SIZE = 1 << 16


class Level(NamedTuple):
    """Layout of one level: ``size`` chunks of ``width`` bits each."""

    width: int
    size: int

    @property
    def chunk_words(self) -> int:
        """Chunk storage in words, padded for 8-byte reads through the last group of 8 chunks."""
        return (self.size + 7) * self.width // 64 + 2

    @property
    def blocks(self) -> int:
        """The number of entries in the rank directory."""
        return self.size // _RANK_BITS + 1


def find_optimal_levels(values: np.ndarray) -> list[Level]:
    """Find the levels that minimize encoded size, using dynamic programming over bit boundaries."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    level_sizes = [
        len(values),
        *(int(np.count_nonzero(values >= 1 << bit)) for bit in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        candidates = []
        for high in range(low + 1, max_bits + 1):
            overhead = (1 + 64 / _RANK_BITS) * (high < max_bits)
            upper_cost, upper_levels = best[high]
            level = Level(high - low, level_sizes[low])
            candidates.append(
                (
                    upper_cost + level.size * (level.width + overhead),
                    [level, *upper_levels],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray, levels: Sequence[Level]) -> Iterator[np.ndarray]:
    """Encode ``values`` and yield the resulting buffers in storage order."""
    for level in levels[:-1]:
        yield _pack(values & np.uint32((1 << level.width) - 1), level)
        values = values >> np.uint32(level.width)
        has_next = values > 0
        bitmap = np.zeros((level.blocks, _RANK_WORDS), "<u8")
        packed_flags = np.packbits(has_next, bitorder="little")
        bitmap.reshape(-1).view(np.uint8)[: len(packed_flags)] = packed_flags
        yield bitmap
        yield sizes_to_offsets(np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64))[
            :-1
        ].astype("<i8")
        values = np.compress(has_next, values)
    yield _pack(values, levels[-1])


class DirectCodes:
    """Zero-copy reader for encoded values in any buffer, such as a memory-mapped file."""

    def __init__(self, words: np.ndarray, levels: Sequence[Level]) -> None:
        self._levels = levels
        self._chunks = []
        self._bitmaps = []
        self._ranks = []
        for depth, level in enumerate(levels):
            num_blocks = level.blocks if depth < len(levels) - 1 else 0
            offsets = np.cumsum(
                [level.chunk_words, num_blocks * _RANK_WORDS, num_blocks]
            )
            if offsets[-1] > len(words):
                raise ValueError("The code is cut short")
            chunks, bitmap, ranks, words = np.split(words, offsets)
            self._chunks.append(
                np.ndarray(chunks.nbytes - 7, "<u8", chunks, strides=(1,))
            )
            self._bitmaps.append(bitmap.reshape(-1, _RANK_WORDS))
            self._ranks.append(ranks.view("<i8"))

    def __len__(self) -> int:
        return self._levels[0].size

    def take(self, indices: Sequence[int]) -> np.ndarray:
        """Return the values at ``indices``, using the rank directories for random access."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"There are only {len(self)} values")
        values = np.zeros(len(indices), "<u4")
        active = np.arange(len(indices))
        shift = 0
        for depth, level in enumerate(self._levels):
            bit_offsets = indices * level.width
            chunks = self._chunks[depth][bit_offsets >> 3] >> (bit_offsets & 7).astype(
                np.uint64
            )
            values[active] |= ((chunks & (1 << level.width) - 1) << shift).astype("<u4")
            if depth < len(self._levels) - 1:
                words = self._bitmaps[depth].reshape(-1)[indices >> 6]
                has_next = (words >> (indices & 63).astype(np.uint64)) & 1 > 0
                active = active[has_next]
                indices = self._rank(depth, indices[has_next])
                shift += level.width
        return values

    def read(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode a range of values. Chunks are contiguous, so each level needs two rank lookups."""
        level = self._levels[depth]
        if not 0 <= start <= stop <= level.size:
            raise IndexError(f"There are only {level.size} values")
        values = _unpack(self._chunks[depth], level.width, start, stop)
        if depth < len(self._levels) - 1:
            packed_flags = (
                self._bitmaps[depth]
                .reshape(-1)
                .view(np.uint8)[start >> 3 : (stop >> 3) + 1]
            )
            has_next = np.unpackbits(packed_flags, bitorder="little")[start & 7 :][
                : stop - start
            ]
            high_bits = self.read(
                *self._rank(depth, np.array([start, stop])).tolist(), depth + 1
            )
            values[np.flatnonzero(has_next.view(bool))] |= high_bits << np.uint32(
                level.width
            )
        return values

    def _rank(self, depth: int, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        block, bit_offsets = np.divmod(indices, _RANK_BITS)
        prefix_bits = (
            (bit_offsets[:, None] - 64 * np.arange(_RANK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        masks = np.where(
            prefix_bits == 64, ~np.uint64(0), (np.uint64(1) << (prefix_bits & 63)) - 1
        )
        popcounts = np.bitwise_count(self._bitmaps[depth][block] & masks)
        return self._ranks[depth][block] + popcounts.sum(axis=1, dtype=np.int64)


def _pack(chunks: np.ndarray, level: Level) -> np.ndarray:
    """Bit-pack chunks in groups of eight, which fill ``width`` bytes and so stay byte-aligned."""
    packed = np.zeros(8 * level.chunk_words, np.uint8)
    for batch_start in range(0, len(chunks), _VALUE_BATCH_SIZE):
        batch = chunks[batch_start : batch_start + _VALUE_BATCH_SIZE].astype(np.uint64)
        lanes = np.pad(batch, (0, -len(batch) % 8)).reshape(-1, 8).T
        groups = np.zeros((lanes.shape[1], level.width // 8 + 1), "<u8")
        for lane_idx, lane in enumerate(lanes):
            word, bit = divmod(lane_idx * level.width, 64)
            groups[:, word] |= lane << bit
            if bit + level.width > 64:
                groups[:, word + 1] |= lane >> 64 - bit
        batch_bytes = groups.view(np.uint8)[:, : level.width].reshape(-1)
        packed[batch_start // 8 * level.width :][: len(batch_bytes)] = batch_bytes
    return packed


def _unpack(windows: np.ndarray, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack a range of chunks. ``windows[i]`` is the 64-bit integer at byte offset ``i``."""
    lane_offset = start % 8
    values = np.empty((-(-(stop - start + lane_offset) // 8), 8), "<u4")
    for first_group in range(0, len(values), _VALUE_BATCH_SIZE // 8):
        groups = values[first_group : first_group + _VALUE_BATCH_SIZE // 8]
        for lane_idx in range(8):
            byte, bit = divmod(
                (start - lane_offset + 8 * first_group + lane_idx) * width, 8
            )
            groups[:, lane_idx] = (windows[byte::width][: len(groups)] >> bit) & (
                1 << width
            ) - 1
    return values.reshape(-1)[lane_offset:][: stop - start]
