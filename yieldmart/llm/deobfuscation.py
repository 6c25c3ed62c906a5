"""Restore words obfuscated with leetspeak, inserted spaces or repeated letters.

The observed text is treated as the output of a noisy channel, and ``lattices`` finds the most
likely original under that channel and a character model of the corpus.

Most text has only one plausible path, so a vectorised prefilter first scores every space and
doubled letter by the log-likelihood gain from removing it. Lattice decoding then covers only spans
with suspect spaces and words with a suspect letter or visible obfuscation.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from yieldmart.llm.arrays import numbers, sizes_to_offsets, concat_ranges, row_sums
from yieldmart.llm.character_model import (
    SPACE,
    CharacterModel,
    NgramCounts,
    EncodedWords,
)
from yieldmart.llm.frames import apply_text_kernel
from yieldmart.llm.lattices import (
    OBFUSCATION_LOG_PROB,
    LOOKALIKES,
    SEPARATED,
    SEPARATORS,
    STRETCHED,
    LatticeDecoder,
)
from yieldmart.llm.words import WordBatch

_LETTER_PATTERN = r"[a-z\x{C0}-\x{52F}]"
_LOOKALIKE_PATTERN = f"[{re.escape(''.join(LOOKALIKES))}]"
_OBFUSCATED_PATTERN = (
    f"{_LOOKALIKE_PATTERN}{_LETTER_PATTERN}|{_LETTER_PATTERN}{_LOOKALIKE_PATTERN.replace('!', '')}"
    f"|({_LETTER_PATTERN}|{_LOOKALIKE_PATTERN})[{re.escape(SEPARATORS)}]+({_LETTER_PATTERN}|{_LOOKALIKE_PATTERN})"
)
# Minimum gain for a space between two short fragments, which give the model little context. Indexed
# by the longer one's length. Fragments extend any adjacent span; three single letters form their own.
_FRAGMENT_GAINS = np.array([0.6, 0.6, 1e-3, 1e-3, 0]) * -OBFUSCATION_LOG_PROB
_WORD_BATCH_SIZE = 1 << 15


def fit_character_model(docs: DataFrame) -> NgramCounts:
    """Count character n-grams across all texts, skipping visibly obfuscated words."""
    return NgramCounts.of(docs, _is_obfuscated)


def deobfuscate_text(ngram_counts: NgramCounts, column: str = "text") -> Column:
    """Lowercase and deobfuscate a text column, collapsing whitespace. Nulls become empty strings."""

    def make_kernel():
        deobfuscator = Deobfuscator(ngram_counts)
        return lambda texts: deobfuscator.words(texts).joined()

    return apply_text_kernel(make_kernel, "string", column)


class Deobfuscator:
    """Decodes obfuscated text using a character model."""

    def __init__(self, ngram_counts: NgramCounts) -> None:
        self.model = CharacterModel(ngram_counts)
        self._decode = LatticeDecoder(self.model)

    def words(self, texts: pa.Array) -> WordBatch:
        """Return the deobfuscated words of the texts. A vocabulary entry may hold several words."""
        words = WordBatch.of(texts)
        words = words._replace(vocabulary=pc.utf8_lower(words.vocabulary))
        spelling = EncodedWords.of(words.vocabulary)
        is_candidate = _is_obfuscated(
            words.vocabulary, spelling
        ) | self._has_spare_letter(spelling)
        words = _merge_word_spans(words, *self._doubted_stretches(words, spelling))
        num_spans = len(words.vocabulary) - len(is_candidate)
        decode_mask = pa.array(np.append(is_candidate, np.ones(num_spans, bool)))
        decoded = self._decode(words.vocabulary.filter(decode_mask))
        return words._replace(
            vocabulary=pc.replace_with_mask(words.vocabulary, decode_mask, decoded)
        )

    def _has_spare_letter(self, spelling: EncodedWords) -> np.ndarray:
        """Flag words where the gain from dropping repeated letters offsets the obfuscation penalty."""
        code_points, symbols, offsets = spelling
        positions = (
            np.flatnonzero(
                (code_points[1:] == code_points[:-1]) & (code_points[1:] >= ord("a"))
            )
            + 1
        )
        score = partial(self.model.read_all, spelling.before(positions))
        following = spelling.after(positions)
        gains = (
            score(following)[0] - score([symbols[positions], *following])[0] + STRETCHED
        ).clip(0)
        word_indices = np.searchsorted(offsets, positions, "right") - 1
        # Add a bonus for nearby repeats: scoring each alone understates the gain from dropping both.
        gains[1:][(np.diff(positions) <= 3) & (np.diff(word_indices) == 0)] -= (
            OBFUSCATION_LOG_PROB / 2
        )
        return (
            np.bincount(word_indices, gains, len(offsets) - 1) + OBFUSCATION_LOG_PROB
            >= 0
        )

    def _doubted_stretches(
        self, words: WordBatch, spelling: EncodedWords
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and word count of each span that may contain inserted spaces."""
        space_positions = spelling.offsets - 1
        score = self.model.read_all
        end_states = spelling.before(space_positions[1:])
        prefixes = spelling.after(space_positions[:-1])
        space = np.full(len(end_states), SPACE)
        end_scores = score(end_states, [space])[0]
        start_scores = score(space, prefixes)[0]
        word_lengths = numbers(
            pc.utf8_length(pc.ascii_rtrim(words.vocabulary, ".,;:!?"))
        )
        # Log-likelihood gain from removing the space before each word.
        gains = np.zeros(len(words.ids) + 1)
        for batch_start in range(0, len(words.ids), _WORD_BATCH_SIZE):
            right = words.ids[batch_start + 1 :][:_WORD_BATCH_SIZE]
            left = words.ids[batch_start:][: len(right)]
            split_scores = end_scores.take(left) + start_scores.take(right) - SEPARATED
            joined_scores, _ = score(
                end_states.take(left),
                [step.take(right) for step in prefixes],
                split_scores,
            )
            max_lengths = np.maximum(word_lengths[left], word_lengths[right])
            model_gains = np.where(max_lengths > 1, joined_scores - split_scores, 0)
            gains[batch_start + 1 :][: len(right)] = model_gains.clip(
                _FRAGMENT_GAINS.take(max_lengths, mode="clip")
            )
        gains[words.offsets] = 0
        starts, ends = np.flatnonzero(np.diff(gains > 0)).reshape(-1, 2).T
        is_candidate = np.add.reduceat(gains, starts) + OBFUSCATION_LOG_PROB >= 0
        return starts[is_candidate], (ends - starts + 1)[is_candidate]


def _is_obfuscated(words: pa.Array, spelling: EncodedWords) -> np.ndarray:
    code_points, _, offsets = spelling
    is_triple = np.zeros(len(code_points), bool)
    is_triple[2:] = (code_points[2:] == code_points[1:-1]) & (
        code_points[2:] == code_points[:-2]
    )
    is_elongated = row_sums(is_triple & (code_points >= ord("a")), offsets) > 0
    is_number = pc.equal(pc.ascii_ltrim(words, "0123456789.,-+"), "")
    matches_pattern = pc.and_not(
        pc.match_substring_regex(words, _OBFUSCATED_PATTERN), is_number
    )
    return is_elongated | numbers(matches_pattern)


def _merge_word_spans(
    words: WordBatch, starts: np.ndarray, sizes: np.ndarray
) -> WordBatch:
    """Merge each span of words into a single entry appended to the vocabulary."""
    joined = WordBatch(
        words.vocabulary,
        words.ids[concat_ranges(starts, sizes)],
        sizes_to_offsets(sizes),
    ).joined()
    ids = words.ids.copy()
    keep_mask = np.ones(len(words.ids), bool)
    ids[starts] = len(words.vocabulary) + np.arange(len(starts))
    keep_mask[concat_ranges(starts + 1, sizes - 1)] = False
    vocabulary = pa.concat_arrays([words.vocabulary, joined])
    return WordBatch(
        vocabulary, ids[keep_mask], sizes_to_offsets(keep_mask)[words.offsets]
    )
