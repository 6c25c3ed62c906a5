"""Fast encoding with the byte-level BPE of a ``tokenizers`` file."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from yieldmart.llm.arrays import (
    to_binary_array,
    byte_sizes,
    flatten_bytes,
    to_list_array,
)
from yieldmart.llm.words import byte_lookup_table, encode_by_word

# The regex that byte-level tokenizers use to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WHITESPACE_BYTES = byte_lookup_table(b" \t\n\v\f\r")
# Adds the UTF-8 lead bytes of all non-ASCII whitespace.
_POSSIBLE_WHITESPACE_BYTES = _WHITESPACE_BYTES | byte_lookup_table(b"\xc2\xe1\xe2\xe3")
# Texts are always split inside this sequence, so no word can contain it.
_SEPARATOR = "A B"
_LONG_WORD_BYTES = 512


class WordwiseTokenizer:
    """Produces the same token ids as ``tokenizers`` at a fraction of the cost.

    The pre-tokenizer always splits before a whitespace character that precedes non-whitespace, and
    again after it unless it is a space. Texts are split at those points, and their distinct words
    are encoded in one ``tiktoken`` call using the file's merge ranks. Only very long words, on
    which ``tiktoken`` slows down or fails, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._definition = tokenizer_json
        self._tokenizer = None
        config = json.loads(tokenizer_json)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = _ranks(config, added_tokens)
        self._separator = 1 + max([*ranks.values(), *added_tokens.values()])
        special_tokens = {**added_tokens, _SEPARATOR: self._separator}
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._visible = ~(
            _POSSIBLE_WHITESPACE_BYTES
            | byte_lookup_table(token.encode()[0] for token in added_tokens)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return flat token ids with per-text offsets."""
        data, offsets = flatten_bytes(texts)
        split_points = np.flatnonzero(data[:-1] <= ord(" "))
        split_points = split_points[
            _WHITESPACE_BYTES[data[split_points]]
            & self._visible[data[split_points + 1]]
        ]
        split_points = split_points[~np.isin(split_points + 1, offsets, kind="table")]
        is_word_start = np.zeros(len(data), bool)
        is_word_start[split_points] = True
        is_word_start[split_points[data[split_points] != ord(" ")] + 1] = True
        return encode_by_word(data, offsets, is_word_start, self._encode)

    def _encode(self, words: pa.Array) -> pa.Array:
        is_long = pa.array(byte_sizes(words) > _LONG_WORD_BYTES)
        short_words = to_list_array(pc.if_else(is_long, "", words), [0, len(words)])
        joined = pc.binary_join(short_words, pa.scalar(_SEPARATOR, words.type))[
            0
        ].as_py()
        ids = self._merger.encode_to_numpy(joined + _SEPARATOR, allowed_special="all")
        ends = np.flatnonzero(ids == self._separator)[: len(words)] - np.arange(
            len(words)
        )
        packed = to_binary_array(
            ids[ids != self._separator].view(np.uint8), 4 * np.append(0, ends)
        )
        long_word_ids = map(self._encode_long, words.filter(is_long).to_pylist())
        return pc.replace_with_mask(
            packed, is_long, pa.array(long_word_ids, packed.type)
        )

    def _encode_long(self, word: str) -> bytes:
        self._tokenizer = self._tokenizer or Tokenizer.from_buffer(self._definition)
        return np.array(
            self._tokenizer.encode(word, add_special_tokens=False).ids, "<i4"
        ).tobytes()


def _ranks(config: dict, added_tokens: dict[str, int]) -> dict[bytes, int]:
    pre_tokenizer = config["pre_tokenizer"] or {}
    vocabulary = config["model"]["vocab"]
    merge_ids = (
        vocabulary["".join(pair).replace(" ", "")] for pair in config["model"]["merges"]
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(prev_id > next_id for prev_id, next_id in pairwise(merge_ids))
    ):
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE with ids in merge order"
        )
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable, 0x100))
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token not in added_tokens
    }
