"""Word and line batches, dictionary-encoded so each distinct value is processed only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yieldmart.llm.arrays import (
    to_binary_array,
    byte_sizes,
    flatten_bytes,
    to_list_array,
    numbers,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
)


class WordBatch(NamedTuple):
    """Texts stored as rows of ``ids`` into a ``vocabulary``, which may have unused entries."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
        parts = pc.ascii_split_whitespace(texts)
        encoded = parts.flatten().dictionary_encode()
        ids = numbers(encoded.indices)
        is_word = (byte_sizes(encoded.dictionary) > 0)[ids]
        return cls(
            encoded.dictionary,
            ids[is_word],
            sizes_to_offsets(is_word)[numbers(parts.offsets)],
        )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each vocabulary entry."""
        return np.bincount(self.ids, minlength=len(self.vocabulary))

    def rows(self, text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word ids of the selected texts and their offsets."""
        sizes = np.diff(self.offsets)[text_indices]
        return self.ids[
            concat_ranges(self.offsets[text_indices], sizes)
        ], sizes_to_offsets(sizes)

    def total(self, entry_counts: np.ndarray) -> np.ndarray:
        """Sum ``entry_counts``, indexed by vocabulary entry, over the words of each text."""
        return row_sums(entry_counts[self.ids], self.offsets)

    def characters(self, ascii_chars: str) -> np.ndarray:
        """Count the characters of each vocabulary entry that are in ``ascii_chars``."""
        data, offsets = flatten_bytes(self.vocabulary)
        return row_sums(byte_lookup_table(ascii_chars.encode())[data], offsets)

    def joined(self) -> pa.Array:
        """Rebuild the texts with a single space between words."""
        words = to_list_array(self.vocabulary.take(self.ids), self.offsets)
        return pc.binary_join(words, pa.scalar(" ", self.vocabulary.type))

    def in_repeated_window(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words in any n-gram that occurs more than once in the same text."""
        text_idx = row_indices(self.offsets)
        starts = np.flatnonzero(
            np.arange(len(text_idx)) + ngram_size <= self.offsets[1:][text_idx]
        )
        keys = text_idx[starts]
        base = len(self.vocabulary)
        for i in range(ngram_size):
            if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
                keys = pd.factorize(keys)[0]
            keys = keys * base + self.ids[starts + i]
        duplicate_starts = starts[pd.Index(keys).duplicated(keep=False)]
        mask = np.zeros(len(text_idx), bool)
        for i in range(ngram_size):
            mask[duplicate_starts + i] = True
        return mask


class LineBatch(NamedTuple):
    """The ``lines`` of a batch, each text's ``offsets`` into them, and each line's ``words``."""

    lines: pa.Array
    offsets: np.ndarray
    words: WordBatch

    @classmethod
    def of(cls, texts: pa.Array) -> LineBatch:
        """Split texts on line feeds. Every text yields at least one line, which may be empty."""
        parts = pc.split_pattern(texts, "\n")
        return cls(
            parts.flatten(), numbers(parts.offsets), WordBatch.of(parts.flatten())
        )

    def words_by_text(self) -> WordBatch:
        """Regroup the words into one row per text."""
        return self.words._replace(offsets=self.words.offsets[self.offsets])

    def repeats(self) -> np.ndarray:
        """Return a mask of the non-blank lines that duplicate an earlier line in the same text."""
        codes = numbers(self.lines.dictionary_encode().indices)
        keys = row_indices(self.offsets) * len(self.lines) + codes
        return pd.Index(keys).duplicated() & (np.diff(self.words.offsets) > 0)


def encode_by_word(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode: Callable[[pa.Array], pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-text offsets, given a mask of the bytes that start a word.

    ``encode`` is called once on the distinct words and must pack their ids as 32-bit integers.
    """
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()
    ids, byte_offsets = flatten_bytes(
        encode(words.dictionary.cast(pa.large_string())).take(words.indices)
    )
    return ids.view("<i4"), byte_offsets[np.searchsorted(boundaries, offsets)] // 4


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = numbers(strings.cast(pa.large_binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table for membership in ``byte_values``."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table
