"""SentencePiece encoding and decoding.

No piece crosses a word-start marker, so each task segments every distinct word once, using the
shared-prefix Viterbi search in ``piece_trie``, and maps the token ids back to its texts.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from yieldmart.llm.arrays import (
    to_binary_array,
    byte_sizes,
    flatten_bytes,
    to_list_array,
    numbers,
    sizes_to_offsets,
    concat_ranges,
    slice_by_budget,
    to_struct_array,
)
from yieldmart.llm.frames import (
    read_corpus_table,
    apply_text_kernel,
    with_struct_fields,
)
from yieldmart.llm.piece_trie import BpeSegmenter, UnigramSegmenter
from yieldmart.llm.vocabularies import broadcast_vocabulary
from yieldmart.llm.words import encode_by_word

SPACE_MARKER = "▁"

# Protobuf field numbers that store the model type, and the segmenter for each type.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_SEGMENTERS = {1: UnigramSegmenter, 2: BpeSegmenter}
_WORD_CACHE_SIZE = 600_000
_SLICE_BYTES = 4 << 20


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Tokenize ``text``, adding ``ids``, ``n_tokens`` and ``lossless`` (whether it round-trips).

    The model must be a unigram or BPE model without user-defined symbols. Null or empty text has no
    ids, and long texts are encoded in full. Each row is encoded independently, including
    duplicates, and empty input returns no rows. Existing columns with these names are overwritten.
    """
    model_broadcast = _definition(docs, model_file)

    def make_kernel():
        model = SentencePieceModel(model_broadcast.value)

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids, offsets = model.encode(texts)
            lossless = pc.equal(
                model.decode(ids, offsets), texts.cast(pa.large_binary())
            )
            return to_struct_array(
                ids=to_list_array(ids, offsets),
                n_tokens=np.diff(offsets),
                lossless=lossless,
            )

        return encode_texts

    output_schema = "ids array<int>, n_tokens long, lossless boolean"
    return with_struct_fields(
        docs, apply_text_kernel(make_kernel, output_schema, slice_bytes=_SLICE_BYTES)
    )


def decode(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, overwriting that column if it exists.

    A null array decodes to an empty string. A null or out-of-range id decodes to the unknown piece,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_broadcast = _definition(df, model_file)

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceModel(model_broadcast.value)
        for batch in batches:
            sizes = numbers(batch.value_lengths().fill_null(0))
            for row_slice in slice_by_budget(sizes, _SLICE_BYTES):
                ids = numbers(batch[row_slice].flatten().fill_null(-1))
                yield model.decode(ids, sizes_to_offsets(sizes[row_slice])).cast(
                    pa.binary()
                )

    return df.withColumn("text", make_valid_utf8(decode_ids("ids").cast("string")))


def _definition(df: DataFrame, model_file: str | None) -> Broadcast[bytes]:
    return broadcast_vocabulary(df.sparkSession, model_file, "piece_bpe_32k.model")


class SentencePieceModel:
    """Tokenizer for a model file. ``sentencepiece`` only parses the file and normalises text."""

    def __init__(self, model_proto: bytes) -> None:
        self._file = processor = SentencePieceProcessor(model_proto=model_proto)
        tokens = processor.id_to_piece(list(range(len(processor))))
        self._unknown = processor.unk_id()
        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for token_id, token in enumerate(tokens):
            if processor.is_byte(token_id):
                byte_ids[int(token[1:-1], 16)] = token_id
                surfaces.append(bytes([int(token[1:-1], 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                ids[token], scores[token] = token_id, processor.get_score(token_id)
                surfaces.append(token.replace(SPACE_MARKER, " ").encode())
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ids):
            raise ValueError("The model has pieces that reach across words")

        self._surfaces = pa.array(surfaces, pa.large_binary())
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        self._has_added_mark = np.array(
            [adds_dummy_prefix and token[0] == SPACE_MARKER for token in tokens]
        )
        self._may_lead = byte_sizes(self._surfaces) == 0
        if SPACE_MARKER in ids and processor.normalize(" a") == processor.normalize(
            "a"
        ):
            self._may_lead[ids[SPACE_MARKER]] = True
        # Without byte fallback, adjacent unknown characters share one id and must not be split.
        self._is_cut = _build_safe_split_table(scores) & bool(byte_ids)
        model_type = _read_protobuf_field(
            _read_protobuf_field(model_proto, _TRAINER_SPEC, b""), _MODEL_TYPE, 1
        )
        if model_type not in _SEGMENTERS:
            raise ValueError("The model must be a unigram or a BPE model")
        self._segmenter = _SEGMENTERS[model_type](ids, scores, byte_ids, self._unknown)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        normalized = pa.array(
            map(self._file.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = flatten_bytes(normalized)
        byte0, byte1, byte2 = SPACE_MARKER.encode()
        marker_positions = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = self._is_cut[_byte_pairs(data)]
        is_word_start[marker_positions[np.diff(marker_positions, prepend=-4) > 3]] = (
            True
        )
        return encode_by_word(data, offsets, is_word_start, self._ids_of)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to bytes, stripping the leading space added during encoding."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, token_offsets = flatten_bytes(self._surfaces.take(ids))
        content_idx = np.append(np.flatnonzero(~self._may_lead[ids]), len(ids))
        first_idx = np.minimum(
            content_idx[np.searchsorted(content_idx, offsets[:-1])], offsets[1:]
        )
        has_dummy_prefix = np.append(self._has_added_mark[ids], False)[first_idx] & (
            first_idx < offsets[1:]
        )
        row_offsets = token_offsets[offsets]
        prefix_sizes = token_offsets[first_idx] - row_offsets[:-1] + has_dummy_prefix
        return to_binary_array(
            np.delete(data, concat_ranges(row_offsets[:-1], prefix_sizes)),
            row_offsets - sizes_to_offsets(prefix_sizes),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        words = numbers(words)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        self._known.update(
            self._segmenter.segment(filterfalse(self._known.__contains__, words))
        )
        return pa.array(list(map(self._known.get, words)), pa.large_binary())


def _read_protobuf_field(
    message: bytes, field_number: int, value: bytes | int
) -> bytes | int:
    """Read a protobuf field, defaulting to ``value``. The library doesn't expose the model type."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        payload = (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
        value = payload if field == field_number else value
    return value


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_safe_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that span a character boundary and occur in no piece."""
    is_safe = np.arange(1 << 16) & 0xC0 != 0x80
    is_safe[
        _byte_pairs(np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8))
    ] = False
    return is_safe


def piece_encodings(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode(
        read_corpus_table(spark, location, "documents").select("doc_id", "text")
    ).drop("text")
