"""Word shingling for batches of texts: MinHash signatures and shingle sets for exact overlaps."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yieldmart.llm.arrays import (
    chain_hashes,
    numbers,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    mix_hash64,
    slice_by_budget,
    sliding_reduce,
)
from yieldmart.llm.words import WordBatch

_SHINGLE_BATCH_SIZE = 1 << 16


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lower-cased ``width``-word shingle, and per-text offsets.

    A text with fewer words, including an empty one, is padded to a single shingle.
    """
    words = WordBatch.of(texts)
    lower_vocab = numbers(pc.utf8_lower(words.vocabulary).cast(pa.large_binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lower_vocab), np.uint64)[
        words.ids
    ]
    sizes = np.maximum(np.diff(words.offsets), width)
    hashes = np.insert(
        hashes, np.repeat(words.offsets[1:], sizes - np.diff(words.offsets)), 0
    )
    starts = concat_ranges(sizes_to_offsets(sizes)[:-1], sizes - width + 1)
    return sliding_reduce(hashes, width, chain_hashes)[starts], sizes_to_offsets(
        sizes - width + 1
    )


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return each text's MinHash signature, with one byte per permutation."""
    multipliers = (
        mix_hash64(np.arange(1, num_perm + 2, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    min_hashes = np.empty((num_perm, len(offsets) - 1), np.uint32)
    for chunk in slice_by_budget(np.diff(offsets), _SHINGLE_BATCH_SIZE):
        batch = values[offsets[chunk.start] : offsets[chunk.stop]]
        starts = offsets[chunk] - offsets[chunk.start]
        permuted = np.empty_like(batch)
        for row, multiplier in zip(min_hashes, multipliers):
            np.minimum.reduceat(
                np.multiply(batch, multiplier, out=permuted), starts, out=row[chunk]
            )
    return np.ascontiguousarray((min_hashes.T * multipliers[-1]) >> 24, np.uint8)


class ShingleSets(NamedTuple):
    """Sparse matrix of texts (``rows``) by distinct ``shingles`` (``columns``, ascending)."""

    shingles: np.ndarray
    columns: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build one shingle set per text."""
        return cls.of_hashes(*shingle_hashes(texts, width))

    @classmethod
    def of_hashes(cls, hashes: np.ndarray, offsets: np.ndarray) -> ShingleSets:
        """Build one shingle set per row of a ragged array of hashes."""
        n_sets = len(offsets) - 1
        shingles, columns = np.unique(hashes, return_inverse=True)
        flat_indices = np.sort(columns * n_sets + row_indices(offsets))
        columns, rows = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_sets
        )
        return cls(shingles, columns, rows, np.bincount(rows, minlength=n_sets))
