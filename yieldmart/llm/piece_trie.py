"""Batch Viterbi segmentation of words, with forward scores shared across common prefixes.

Processing words in sorted order is a depth-first traversal of their trie. Forward scores along the
current path are kept on a stack, so only the suffix not shared with the previous word is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import add

# Subtracted from the lowest piece score to score an unknown character in a unigram model.
_UNKNOWN_PENALTY = 10.0

# Trie node state: best path score, its last piece, and the longest partial piece match.
_Node = tuple[float, str, str]


class UnigramSegmenter:
    """Finds the most likely segmentation under a unigram model."""

    def __init__(
        self,
        ids: dict[str, int],
        scores: dict[str, float],
        byte_ids: dict[int, int],
        unk_id: int,
    ) -> None:
        self._codes = {piece: _pack_uint32(token_id) for piece, token_id in ids.items()}
        self._byte_codes = {
            byte: _pack_uint32(token_id) for byte, token_id in byte_ids.items()
        }
        self._scores = scores
        self._unknown = _pack_uint32(unk_id)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in ids for end in range(len(piece) + 1)
        }
        self._matches = lru_cache(1 << 18)(self._find_matches)

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its token ids packed as 32-bit integers. Expects distinct words."""
        path: list[_Node] = [(0.0, "", "")]
        prev_word = ""
        for word in sorted(words):
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for suffix_char in word[prefix_length:]:
                path.append(
                    self._arrive(path, *self._matches(path[-1][2] + suffix_char))
                )
            prev_word = word
            yield word, self._trace_back(path)

    def _find_matches(self, text: str) -> tuple[list[str], str, str]:
        """Return multi-character suffix pieces, the last character and the longest partial match."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        partial_match = next(
            suffix for suffix in suffixes if suffix in self._beginnings
        )
        return (
            [suffix for suffix in suffixes[:-2] if suffix in self._scores],
            text[-1],
            partial_match,
        )

    def _arrive(
        self, path: list[_Node], pieces: list[str], last_piece: str, partial_match: str
    ) -> _Node:
        best_score = path[-1][0] + self._scores.get(last_piece, self._unknown_score)
        for piece in reversed(pieces):
            score = path[-len(piece)][0] + self._scores[piece]
            if score >= best_score:
                best_score, last_piece = score, piece
        return best_score, last_piece, partial_match

    def _trace_back(self, path: list[_Node]) -> bytes:
        packed_ids, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            end -= len(piece)
            if packed_id := self._codes.get(piece):
                packed_ids.append(packed_id)
            elif self._byte_codes:
                packed_ids.append(b"".join(map(self._byte_codes.get, piece.encode())))
            elif packed_ids[-1:] != [self._unknown]:
                packed_ids.append(self._unknown)
        return b"".join(packed_ids[::-1])


class BpeSegmenter(UnigramSegmenter):
    """Segments words with a BPE model.

    BPE scores are merge ranks, so maximizing their sum would not reproduce the ids the model was
    trained on. The BPE result is instead the unique path where re-encoding any two adjacent pieces
    returns the same pair (Berglund and van der Merwe 2023). Transitions between such compatible
    pieces score zero and all others are invalid, leaving exactly one transition into each node.
    """

    def __init__(self, *model_args) -> None:
        super().__init__(*model_args)
        self._fits = lru_cache(1 << 18)(self._stay_apart)

    def _arrive(
        self, path: list[_Node], pieces: list[str], last_piece: str, partial_match: str
    ) -> _Node:
        for piece in pieces:
            if self._fits(path[-len(piece)][1], piece):
                return 0.0, piece, partial_match
        return 0.0, last_piece, partial_match

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        symbols = list(prev_piece + piece)
        while ranks := [
            self._scores.get(pair, -math.inf) for pair in map(add, symbols, symbols[1:])
        ]:
            merge_index = ranks.index(max(ranks))
            if ranks[merge_index] == -math.inf:
                break
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([prev_piece, piece] if prev_piece else [piece])


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")
