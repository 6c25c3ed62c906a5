"""Text encoding with the ``tokenizers`` library, cached so each distinct word is encoded once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from yieldmart.llm.arrays import to_binary_array, byte_sizes, flatten_bytes
from yieldmart.llm.words import WordBatch

# Serialized normalizer and pre-tokenizer config of a lowercasing BPE with an end-of-word suffix.
_WORD_LEVEL_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# For plain words (Latin-1 letters), the pipeline only lowercases and splits trailing punctuation.
_PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_MARKS = ".,;:!?"
# The pipeline always splits before a digit and between these letters and punctuation marks. The
# library uses hundreds of bytes per character, so very long words are chunked at these boundaries.
_SPLIT_PATTERN = re.compile("(?=[0-9])|(?<=[A-Za-zぁ-ゖ一-龥])(?=[.,;/=。、，])")
_WORDS_AT_ONCE, _CHARACTERS_AT_ONCE = 128, 1 << 16
_MAX_CACHE_BYTES = 48 << 20


class WordTokenizer:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, for any tokenizer file.

    If the tokenizer drops whitespace and uses an end-of-word suffix, words can be encoded
    independently, so their ids are cached across batches. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        suffix = config["model"].get("end_of_word_suffix")
        self._is_wordwise = bool(
            suffix
            and all(
                config[step] == value for step, value in _WORD_LEVEL_PIPELINE.items()
            )
            and all(_is_bracketed(token["content"]) for token in config["added_tokens"])
        )
        if self._is_wordwise:
            end_ids = [
                n
                for token, n in config["model"]["vocab"].items()
                if token.endswith(suffix)
            ]
            self._ends_word = np.isin(
                np.arange(self._tokenizer.get_vocab_size()), end_ids
            )
            self._merger = Tokenizer(self._tokenizer.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            whitespace_split = pre_tokenizers.WhitespaceSplit()
            self._merger.pre_tokenizer = pre_tokenizers.Sequence(
                [whitespace_split, byte_level]
            )
            self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets."""
        if not self._is_wordwise:
            ids, byte_offsets = flatten_bytes(self._encode_each(texts))
            return ids.view("<u4"), byte_offsets // 4
        words = WordBatch.of(texts)
        parts = _split_punctuation(words.vocabulary).dictionary_encode()
        ids, byte_offsets = flatten_bytes(
            self._recall(parts.dictionary).take(parts.indices)
        )
        ids, byte_offsets = flatten_bytes(
            to_binary_array(ids, byte_offsets[::2]).take(words.ids)
        )
        return ids.view("<u4"), byte_offsets[words.offsets] // 4

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as 32-bit integers, encoding any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_idx = np.full(len(words) + 1, -1)
        input_idx = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_idx[input_idx] = np.arange(len(input_idx))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), _PLAIN), bool
        )
        plain = words.take(misses[is_plain])
        others = words.take(misses[~is_plain])
        cache_idx[np.append(misses[is_plain], misses[~is_plain])] = len(
            input_idx
        ) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, plain, others])
        self._ids = pa.concat_arrays(
            [self._ids, self._merge(plain), self._encode_each(others)]
        )
        return self._ids.take(cache_idx[:-1])

    def _merge(self, plain_words: pa.Array) -> pa.Array:
        offsets = np.append(
            np.arange(0, len(plain_words), _WORDS_AT_ONCE), len(plain_words)
        )
        lines = (
            WordBatch(plain_words, np.arange(len(plain_words)), offsets)
            .joined()
            .to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(_ids(self._merger, line) for line in lines), "<u4"
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return to_binary_array(ids.view(np.uint8), 4 * np.append(0, word_ends))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        def encode(text: str) -> bytes:
            chunks = _split_word(text) if self._is_wordwise else [text]
            return b"".join(
                np.array(_ids(self._tokenizer, chunk), "<u4") for chunk in chunks
            )

        return pa.array(map(encode, texts.to_pylist()), pa.large_binary())


def _split_word(word: str) -> Iterator[str]:
    start = 0
    while boundary := _SPLIT_PATTERN.search(word, start + _CHARACTERS_AT_ONCE):
        yield word[start : boundary.start()]
        start = boundary.start()
    yield word[start:]


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    # Avoid batch encoding, which would start one thread per core in every Python worker.
    return tokenizer.encode(text, add_special_tokens=False).ids


def _is_bracketed(token: str) -> bool:
    """Check that an added token cannot span a split boundary or occur inside a plain word."""
    return (
        token.startswith("<")
        and token.split() == [token]
        and not _SPLIT_PATTERN.search(token)
    )


def _split_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into (lowercased word, trailing punctuation) if plain, else (word, '')."""
    stripped = pc.ascii_rtrim(words, _MARKS)
    is_plain = pc.match_substring_regex(stripped, _PLAIN)
    data, offsets = flatten_bytes(pc.if_else(is_plain, pc.utf8_lower(words), words))
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += byte_sizes(pc.if_else(is_plain, stripped, words))
    return to_binary_array(data, part_offsets).view(pa.large_string())
