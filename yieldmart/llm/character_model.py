"""A character 6-gram model of the words in a corpus, interpolated with shorter n-grams.

Characters are mapped to 63 symbols, and words are modelled independently: the context resets at
each space. N-grams of up to four symbols are counted exactly, and 6-grams are counted in a
count-min sketch. Every n-gram in the corpus therefore contributes while model size stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, concat, explode

from yieldmart.llm.arrays import numbers, sizes_to_offsets
from yieldmart.llm.frames import slice_text_batches, sanitize_text
from yieldmart.llm.words import WordBatch

# Symbol ids: space, a to z, any digit, any other ASCII character, and buckets for non-ASCII. Id 0
# is unused, so an n-gram of any length packs into one integer with a base-64 digit per symbol.
SPACE = 1
_DIGIT = 28
_SIGN = 29
_FIRST_CLASS = 30
_BASE = 64
_SHORT_CONTEXT, CONTEXT = 3, 5
_SHORT_STATES = _BASE**_SHORT_CONTEXT
_STATES = _BASE**CONTEXT
# Counts are stored in cells. Short n-grams index their cells directly, and the sketch rows follow,
# each defined by a start offset and a prime width.
_SHORT_CELLS = _SHORT_STATES * _BASE
_SKETCH_CELLS = 3_400_032
_SKETCH_ROWS = ((0, 1_600_033), (1_600_033, 1_799_999))
_SMOOTHING = 4.0


class EncodedWords(NamedTuple):
    """Words encoded as code ``points`` and ``symbols``, each word followed by a space."""

    points: np.ndarray
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> EncodedWords:
        """Encode a vocabulary as code points and symbols."""
        joined = (
            WordBatch(words, np.arange(len(words)), np.array([0, len(words)]))
            .joined()[0]
            .as_py()
        )
        offsets = sizes_to_offsets(numbers(pc.utf8_length(words)) + 1)
        code_points = _to_code_points(joined + " ")[: offsets[-1]]
        return cls(code_points, _code_points_to_symbols(code_points), offsets)

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Return the state at each position: its preceding symbols, packed into one integer."""
        state = np.zeros(len(positions), np.int32)
        symbols = np.pad(self.symbols, (CONTEXT, 0))
        symbols[:CONTEXT] = SPACE
        for step in range(CONTEXT):
            symbol = symbols[step:].take(positions)
            state = state * _BASE * (symbol != SPACE) + symbol
        return state.astype(np.int64)

    def after(self, positions: np.ndarray) -> list[np.ndarray]:
        """Return the ``CONTEXT`` symbols after each position, zero-padded past the word's end."""
        following = [self.symbols.take(positions + 1, mode="wrap")]
        for lookahead in range(2, CONTEXT + 1):
            in_word = following[-1] > SPACE
            following.append(
                self.symbols.take(positions + lookahead, mode="wrap") * in_word
            )
        return following


class NgramCounts(NamedTuple):
    """Sparse n-gram counts for a corpus: the non-empty ``cells`` and their ``counts``."""

    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, should_skip: Callable) -> NgramCounts:
        """Count n-grams in lowercased words, except those flagged by ``should_skip(words, encoded)``."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, 4 << 20):
                words = WordBatch.of(batch["text"])
                vocabulary = pc.utf8_lower(words.vocabulary)
                encoded = EncodedWords.of(vocabulary)
                contexts = encoded.before(np.arange(len(encoded.symbols)))
                ngram_indices, ngrams = pd.factorize(contexts * _BASE + encoded.symbols)
                word_counts = words.counts() * ~should_skip(vocabulary, encoded)
                counts = np.bincount(
                    ngram_indices, np.repeat(word_counts, np.diff(encoded.offsets))
                )
                counts_batch = pa.record_batch(
                    {"gram": ngrams, "count": counts.astype(np.int64)}
                )
                yield counts_batch.filter(counts > 0)

        ngram = col("gram")
        suffixes = array(
            *(ngram % _BASE**length for length in range(1, _SHORT_CONTEXT + 2))
        )
        # A context's total is stored under the n-gram whose last symbol is 0.
        sketch_cells = (
            _SHORT_CELLS + cell
            for cell in _sketch_cells(ngram) + _sketch_cells(ngram - ngram % _BASE)
        )
        cells = concat(array_distinct(suffixes), array(*sketch_cells)).cast(
            "array<int>"
        )
        cell_counts = (
            docs.select(sanitize_text().alias("text"))
            .mapInArrow(count_ngrams, "gram long, count long")
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .select(explode(cells).alias("cell"), "count")
            .groupBy("cell")
            .agg(F.sum("count").cast("float"))
            .toArrow()
        )
        return cls(*map(numbers, cell_counts.columns))


class CharacterModel:
    """Estimates the probability of a symbol given its context state."""

    def __init__(self, ngram_counts: NgramCounts) -> None:
        cells, counts = ngram_counts
        is_short = cells < _SHORT_CELLS
        self._rows, self._chances = _short_context_probs(
            cells[is_short], counts[is_short]
        )
        self._sketch = np.zeros(_SKETCH_CELLS, np.float32)
        self._sketch[cells[~is_short] - _SHORT_CELLS] = counts[~is_short]
        # Subtract the collision noise that a large corpus's many rare n-grams add to a typical cell.
        noise = float(np.median(self._sketch[::101]))
        np.maximum(self._sketch - noise, 0, out=self._sketch)
        self._smoothing = _SMOOTHING + _BASE * noise

    def read_all(
        self,
        states: np.ndarray,
        steps: Sequence[np.ndarray],
        min_log_probs: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the symbols in ``steps`` from each state; return log-probabilities and final states.

        A sequence ends at symbol 0, or is pruned once its score falls below ``min_log_probs``.
        """
        log_probs, states, active = (
            np.zeros(len(states)),
            states.copy(),
            np.arange(len(states)),
        )
        for step in steps:
            active = np.compress(step.take(active) > 0, active)
            if min_log_probs is not None:
                active = np.compress(
                    log_probs.take(active) >= min_log_probs.take(active), active
                )
            if not len(active):
                break
            state = states.take(active)
            symbol = step.take(active)
            backoff_prob = self._chances.take(
                self._rows.take(state & _SHORT_STATES - 1) + symbol
            )
            context_count = self._count(state * _BASE)
            ngram_count = self._count(state * _BASE + symbol)
            smoothed_count = (
                np.minimum(ngram_count, context_count) + self._smoothing * backoff_prob
            )
            log_probs[active] += np.log(smoothed_count) - np.log(
                context_count + self._smoothing
            )
            states[active] = (state * _BASE * (symbol != SPACE) + symbol) & _STATES - 1
        return log_probs, states

    def _count(self, ngrams: np.ndarray) -> np.ndarray:
        return np.minimum(*map(self._sketch.take, _sketch_cells(ngrams)))


def _sketch_cells(ngram: np.ndarray | Column) -> list:
    """Return an n-gram's cell index in each row of the sketch."""
    return [offset + ngram % width for offset, width in _SKETCH_ROWS]


def _short_context_probs(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each short context's offset and a flat probability table, one row per seen context."""
    contexts, symbols = np.divmod(ngrams, _BASE)
    probs = np.full((1, _BASE), 1 / _BASE, np.float32)
    rows = np.zeros(1, np.int32)
    for length in range(_SHORT_CONTEXT + 1):
        # An unseen context backs off to the row of its longest seen suffix.
        rows = np.tile(rows, _BASE if length else 1)
        length_mask = (contexts >= _BASE**length // _BASE) & (contexts < _BASE**length)
        seen_contexts, context_indices = np.unique(
            contexts[length_mask], return_inverse=True
        )
        table = np.zeros((len(seen_contexts), _BASE), np.float32)
        table[context_indices, symbols[length_mask]] = counts[length_mask]
        # Witten-Bell smoothing (1991): more distinct successors make an unseen symbol more likely.
        table += (
            np.count_nonzero(table, axis=1, keepdims=True) * probs[rows[seen_contexts]]
        )
        rows[seen_contexts] = len(probs) + np.arange(len(seen_contexts))
        probs = np.vstack([probs, table / table.sum(axis=1, keepdims=True)])
    return rows * _BASE, probs.clip(1e-15).ravel()


def text_to_symbols(text: str) -> tuple[int, ...]:
    """Convert lowercase text to the model's symbol ids."""
    return tuple(_code_points_to_symbols(_to_code_points(text)).tolist())


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    ascii_symbols = np.full(128, _SIGN, np.uint8)
    ascii_symbols[ord(" ")] = SPACE
    ascii_symbols[ord("a") : ord("z") + 1] = range(SPACE + 1, _DIGIT)
    ascii_symbols[ord("0") : ord("9") + 1] = _DIGIT
    symbols = ascii_symbols.take(code_points & 127)
    non_ascii = np.flatnonzero(code_points >= 128)
    symbols[non_ascii] = _FIRST_CLASS + code_points[non_ascii] % (_BASE - _FIRST_CLASS)
    return symbols
