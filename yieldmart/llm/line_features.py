"""Feature extraction for the line classifier, over a batch of short texts or one long text."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldmart.llm.arrays import (
    chain_hashes,
    numbers,
    sizes_to_offsets,
    row_indices,
    row_sums,
    sliding_reduce,
)
from yieldmart.llm.words import LineBatch, string_hashes

NUM_FEATURES = 13

_WINDOW_WORDS = 3
_CHUNK_BYTES = _WORDS_AT_ONCE = 1 << 16


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per line, and each text's offsets. Feature 0 is the log length."""
    lines = LineBatch.of(texts)
    words_by_text = lines.words_by_text()
    text_word_counts = np.diff(words_by_text.offsets)[row_indices(lines.offsets)]
    in_repeated_ngram = words_by_text.in_repeated_window(_WINDOW_WORDS)
    return (
        _compute_features(lines, in_repeated_ngram, lines.repeats(), text_word_counts),
        lines.offsets,
    )


def iter_line_feature_chunks(
    text: bytes, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[np.ndarray]:
    """Yield the same rows as ``line_features`` for a single text, in bounded chunks of lines.

    A first pass detects repetition across the whole text, keeping only word and line hashes.
    """
    word_hashes, line_hashes = [], []
    for lines in _iter_line_chunks(text, chunk_bytes):
        word_hashes.append(string_hashes(lines.words.vocabulary)[lines.words.ids])
        line_hashes.append(string_hashes(lines.lines.dictionary_encode().dictionary))
    word_offsets, line_offsets = (
        sizes_to_offsets(list(map(len, chunks)))
        for chunks in (word_hashes, line_hashes)
    )
    word_hashes, line_hashes = np.concatenate(word_hashes), np.concatenate(line_hashes)
    in_repeated_ngram = _in_repeated_window(word_hashes)
    was_seen = np.ones(len(line_hashes), bool)
    was_seen[np.unique(line_hashes, return_index=True)[1]] = False
    del word_hashes, line_hashes

    bounds = zip(pairwise(word_offsets), line_offsets)
    for lines, ((start, end), line_offset) in zip(
        _iter_line_chunks(text, chunk_bytes), bounds
    ):
        in_earlier_chunk = was_seen[line_offset:][
            numbers(lines.lines.dictionary_encode().indices)
        ]
        is_duplicate = lines.repeats() | in_earlier_chunk & (
            np.diff(lines.words.offsets) > 0
        )
        text_word_counts = np.full(len(is_duplicate), len(in_repeated_ngram))
        yield _compute_features(
            lines, in_repeated_ngram[start:end], is_duplicate, text_word_counts
        )


def _iter_line_chunks(text: bytes, chunk_bytes: int) -> Iterator[LineBatch]:
    start = 0
    while start <= len(text):
        end = text.find(b"\n", start + chunk_bytes) % (len(text) + 1)
        yield LineBatch.of(pa.array([text[start:end]], pa.string()))
        start = end + 1


def _in_repeated_window(hashes: np.ndarray) -> np.ndarray:
    """Flag the words covered by a repeated n-gram.

    Modifies ``hashes`` in place, replacing each word hash with that of the n-gram starting there.
    """
    ngrams = hashes[: max(len(hashes) - _WINDOW_WORDS + 1, 0)]
    for start in range(0, len(ngrams), _WORDS_AT_ONCE):
        words = hashes[start : start + _WORDS_AT_ONCE + _WINDOW_WORDS - 1]
        ngrams[start : start + _WORDS_AT_ONCE] = sliding_reduce(
            words, _WINDOW_WORDS, chain_hashes
        )
    sorted_ngrams = np.sort(ngrams)
    covered = np.zeros(len(hashes), bool)
    for start in range(0, len(ngrams), _WORDS_AT_ONCE):
        batch = ngrams[start : start + _WORDS_AT_ONCE]
        next_idx = np.searchsorted(sorted_ngrams, batch) + 1
        is_repeated = (next_idx < len(sorted_ngrams)) & (
            sorted_ngrams.take(next_idx, mode="clip") == batch
        )
        for shift in range(_WINDOW_WORDS):
            covered[start + shift :][: len(batch)] |= is_repeated
    return covered


def _compute_features(
    lines: LineBatch,
    in_repeated_ngram: np.ndarray,
    is_duplicate: np.ndarray,
    text_word_counts: np.ndarray,
) -> np.ndarray:
    words = lines.words
    line_lengths = numbers(pc.utf8_length(lines.lines)) + 1.0
    n_words = np.maximum(np.diff(words.offsets), 1)
    word_lengths = numbers(pc.utf8_length(words.vocabulary))
    equals_previous = np.zeros(len(words.ids) + 1, bool)
    equals_previous[1:-1] = words.ids[1:] == words.ids[:-1]
    equals_previous[words.offsets] = False
    features = [
        np.log(line_lengths),
        np.log1p(words.total(word_lengths) / n_words),
        words.total(numbers(pc.utf8_is_upper(words.vocabulary))) / n_words,
        words.total(words.characters("!#$%&*+<=>@^_|~{}") > 0) / n_words,
        words.total(words.characters(string.digits) > 0) / n_words,
        words.total(words.characters(".,;:?") > 0) / n_words,
        words.total(words.characters(string.punctuation) == word_lengths) / n_words,
        words.total((word_lengths > 1) & (word_lengths < 4)) / n_words,
        row_sums(equals_previous[:-1], words.offsets) / n_words,
        row_sums(in_repeated_ngram, words.offsets) / n_words,
        is_duplicate,
        np.diff(words.offsets) == 0,
        np.log(np.minimum(text_word_counts + 1, 100) / 100),
    ]
    return np.column_stack(features)
