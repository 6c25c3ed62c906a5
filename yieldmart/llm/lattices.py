"""Lattices for obfuscated words, with batched Viterbi decoding.

Each run of a single character, including spaces, is a column with one arc per candidate decoding.
All lattices in a batch advance together, one column at a time. A path's state is the character
model's state plus a flag for whether the current word is obfuscated so far.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldmart.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    slice_by_budget,
)
from yieldmart.llm.character_model import (
    CONTEXT,
    SPACE,
    CharacterModel,
    EncodedWords,
    text_to_symbols,
)

# The letters that each digit or symbol can substitute for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"

# Noisy channel model: log probabilities of obfuscating a word, then of each edit at a position.
OBFUSCATION_LOG_PROB = math.log(0.05)
SUBSTITUTED = math.log(0.2)
SEPARATED = math.log(0.05)
STRETCHED = math.log(0.1)
# Prune a path once its log probability falls this far below that of the current best path.
BEAM_THRESHOLD = 14.0

# Long lattices are decoded in overlapping windows. Paths converge well within the margins.
_WINDOW, _MARGIN = 128, 24
_COLUMN_BATCH_SIZE = 1 << 17
_OUTER, _INNER, _CLOSING = range(3)


class Arc(NamedTuple):
    """A candidate decoding of a character run, with its channel log probability.

    The literal decoding has log probability 0. The first non-literal arc in a word also incurs
    the obfuscation penalty.
    """

    meant: str
    symbols: tuple[int, ...]
    channel: float


def column_arcs(character: str, times: int, is_inner: bool) -> list[Arc]:
    """Build the arcs for one character run. Only an interior run can be a separator."""
    candidates = (
        {" ": SEPARATED, "": SEPARATED} if is_inner and character in SEPARATORS else {}
    )
    candidates[character * times] = 0.0
    for letter in character if character.isalpha() else LOOKALIKES.get(character, ""):
        for length in range(1, min(times, 2) + 1):
            log_prob = SUBSTITUTED * (letter != character) + STRETCHED * (
                length < times
            )
            candidates[letter * length] = log_prob
    return [
        Arc(decoded, text_to_symbols(decoded), log_prob)
        for decoded, log_prob in candidates.items()
    ]


class _ArcTable:
    """The arcs of several column types, flattened into parallel arrays."""

    def __init__(self, arcs_by_type: list[list[Arc]]) -> None:
        decoded, symbols, log_probs = zip(
            *(arc for arcs in arcs_by_type for arc in arcs)
        )
        self.offsets = sizes_to_offsets(np.array(list(map(len, arcs_by_type))))
        self.meant = pa.array(decoded, pa.large_string())
        self.channel = np.array(log_probs)
        self.ends_word = np.array([seq[:1] == (SPACE,) for seq in symbols])
        # Past CONTEXT symbols a run no longer changes the state, so the rest share one probability.
        self.steps = np.array(
            [(*seq[:CONTEXT], *[0] * CONTEXT)[:CONTEXT] for seq in symbols]
        ).T
        self.further = np.array([max(len(seq) - CONTEXT, 0) for seq in symbols])


class LatticeDecoder:
    """Decodes lower-case texts using the noisy channel model and a character language model."""

    def __init__(self, model: CharacterModel, beam: float = BEAM_THRESHOLD) -> None:
        self._model, self._beam = model, beam
        self._arcs = lru_cache(1 << 12)(column_arcs)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text."""
        if not len(texts):
            return texts
        table, column_types, offsets = self._columns(EncodedWords.of(texts))
        window_counts = -(-np.diff(offsets) // _WINDOW)
        text_idx = row_indices(sizes_to_offsets(window_counts))
        starts = (
            offsets[text_idx]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * _WINDOW
        )
        ends = np.minimum(starts + _WINDOW, offsets[text_idx + 1])
        padded_starts = np.maximum(starts - _MARGIN, offsets[text_idx])
        sizes = np.minimum(ends + _MARGIN, offsets[text_idx + 1]) - padded_starts
        best_arcs = []
        for batch in slice_by_budget(sizes, _COLUMN_BATCH_SIZE):
            bounds = sizes_to_offsets(sizes[batch])
            arcs = self._viterbi(
                table,
                column_types[concat_ranges(padded_starts[batch], sizes[batch])],
                bounds,
            )
            unpadded_idx = concat_ranges(
                bounds[:-1] + starts[batch] - padded_starts[batch],
                ends[batch] - starts[batch],
            )
            best_arcs.append(arcs[unpadded_idx])
        segments = to_list_array(table.meant.take(np.concatenate(best_arcs)), offsets)
        return pc.binary_join(segments, pa.scalar("", pa.large_string())).cast(
            texts.type
        )

    def _columns(
        self, encoded: EncodedWords
    ) -> tuple[_ArcTable, np.ndarray, np.ndarray]:
        """Return the arc table, each column's type, and each text's column offsets.

        The last column of each text marks the end of a word.
        """
        code_points, _, offsets = encoded
        is_run_start = np.concatenate(
            [[True], code_points[1:] != code_points[:-1], [True]]
        )
        is_run_start[offsets] = is_run_start[offsets[1:] - 1] = True
        bounds = np.flatnonzero(is_run_start)
        offsets = np.searchsorted(bounds, offsets)
        position = np.full(len(bounds) - 1, _INNER, np.int8)
        position[offsets[:-1]] = position[offsets[1:] - 2] = _OUTER
        position[offsets[1:] - 1] = _CLOSING
        keys = np.diff(bounds) << 24 | code_points[bounds[:-1]] << 2 | position
        encoded_keys = pa.array(keys).dictionary_encode()
        arcs_by_type = [
            (
                [Arc("", (SPACE,), 0.0)]
                if key & 3 == _CLOSING
                else self._arcs(chr(key >> 2 & 0x3FFFFF), key >> 24, key & 3 == _INNER)
            )
            for key in encoded_keys.dictionary.to_pylist()
        ]
        return _ArcTable(arcs_by_type), encoded_keys.indices.to_numpy(), offsets

    def _viterbi(
        self, table: _ArcTable, column_types: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return, for each column, the arc on the best path through its lattice."""
        column = offsets[:-1]
        state, score = np.full(len(column), SPACE), np.zeros(len(column))
        is_obfuscated, is_last = np.zeros(len(column), bool), np.zeros(
            len(column_types), bool
        )
        is_last[offsets[1:] - 1] = True
        active, history = np.arange(len(column)), []
        while len(active):
            column_type = column_types[column[active]]
            start = table.offsets[column_type]
            end = table.offsets[column_type + 1]
            arc = concat_ranges(start, end - start)
            parent = np.repeat(active, end - start)
            lm_score, state = self._model.read_all(state[parent], table.steps[:, arc])
            if (extra_steps := table.further[arc]).any():
                lm_score += (
                    self._model.read_all(state, table.steps[-1:, arc])[0] * extra_steps
                )
            is_edit = table.channel[arc] < 0
            was_obfuscated = is_obfuscated[parent]
            channel_score = table.channel[arc] + OBFUSCATION_LOG_PROB * (
                is_edit & ~was_obfuscated
            )
            column, score = column[parent], score[parent] + lm_score + channel_score
            is_obfuscated = (was_obfuscated | is_edit) & ~table.ends_word[arc]

            survivors, is_best = self._survivors(
                column, state << 1 | is_obfuscated, score
            )
            column, state, score, is_obfuscated = (
                values[survivors] for values in (column, state, score, is_obfuscated)
            )
            history.append(
                (column, arc[survivors], parent[survivors], is_best & is_last[column])
            )
            active, column = np.flatnonzero(~is_last[column]), column + 1

        best_arcs = np.zeros(len(column_types), np.int32)
        path_idx = np.zeros(0, np.int64)
        for column, arc, parent, is_best_final in reversed(history):
            path_idx = np.append(path_idx, np.flatnonzero(is_best_final))
            best_arcs[column[path_idx]], path_idx = arc[path_idx], parent[path_idx]
        return best_arcs

    def _survivors(
        self, column: np.ndarray, state: np.ndarray, score: np.ndarray
    ) -> tuple:
        """Select the best path into each state within the beam, and flag the best per column."""
        order = np.lexsort((-score, column))
        is_best = np.diff(column[order], prepend=-1) > 0
        best_score = score[order[is_best]][is_best.cumsum() - 1]
        keep_mask = np.zeros(len(order), bool)
        keep_mask[
            np.unique(column[order] << 32 | state[order], return_index=True)[1]
        ] = True
        keep_mask &= score[order] >= best_score - self._beam
        return order[keep_mask], is_best[keep_mask]
