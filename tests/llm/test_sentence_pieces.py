"""Test that token IDs match the SentencePiece library and decode back to the original text."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    read_corpus_rows,
)
from yieldmart.llm.piece_trie import UnigramSegmenter
from yieldmart.llm.sentence_pieces import (
    SentencePieceModel,
    decode,
    encode,
    piece_encodings,
)

FRAGMENTS = [*" \n\r\0abc.”é漢🦩▁", "   ", "the", "ing"]


def make_unigram_model(steps: int = 256) -> bytes:
    """Build a synthetic unigram model protobuf with pieces, scores and an empty normalizer."""

    def serialize_piece(token: str, score: float, piece_type: int = 1) -> bytes:
        payload = b"\x0a%c%s\x15%s\x18%c" % (
            len(token.encode()),
            token.encode(),
            pack_float(score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(payload), payload)

    rng = random.Random(7)
    pack_float = struct.Struct("<f").pack
    vocab = "▁ a b c t h e ab bc abc ca ▁a ▁ab ▁the th he ing aa".split()
    serialized_pieces = (
        serialize_piece(token, -rng.randrange(steps, 16 * steps) / steps)
        for token in vocab
    )
    return serialize_piece("<unk>", 0.0, 2) + b"".join(serialized_pieces) + b"\x1a\x00"


@pytest.fixture(scope="module")
def bpe_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram with whole scores"])
def both(request, bpe_model) -> tuple[SentencePieceModel, SentencePieceProcessor]:
    models = {"bpe": bpe_model, "unigram": make_unigram_model()}
    model_proto = models.get(request.param) or make_unigram_model(steps=1)
    return SentencePieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
)
def test_encode_and_decode_match_sentencepiece(both, texts):
    model, reference = both
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference.encode(text) for text in texts]
    assert model.decode(ids, offsets).to_pylist() == [
        reference.decode(row).encode() for row in actual
    ]


def test_common_prefix_is_scored_once():
    segmenter = UnigramSegmenter(
        {"a": 1, "b": 2, "ab": 3}, {"a": -1.0, "b": -1.0, "ab": -1.5}, {}, 0
    )
    with patch.object(segmenter, "_arrive", wraps=segmenter._arrive) as scoring_spy:
        actual = {
            word: list(ids[::4])
            for word, ids in segmenter.segment(["abb", "b", "aba", "ab"])
        }
    assert actual == {"ab": [3], "aba": [3, 1], "abb": [3, 2], "b": [2]}
    assert scoring_spy.call_count == 5


def test_generated_document_encodings_match_sentencepiece(spark, sample, bpe_model):
    reference = SentencePieceProcessor(model_proto=bpe_model)
    token_ids_by_doc = {
        row["doc_id"]: reference.encode(row["text"])
        for row in read_corpus_rows(sample, "documents")
    }
    expected = [
        (doc_id, row, len(row), True) for doc_id, row in token_ids_by_doc.items()
    ]
    assert sort_rows(piece_encodings(spark, sample).collect()) == sort_rows(expected)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_encode_decode_round_trip_is_lossless(spark, rows):
    encoded_df = encode(make_documents_df(spark, rows).withColumn("ids", lit("mine")))
    decoded_df = decode(encoded_df.withColumn("text", lit(0))).select(
        "doc_id", "text", "lossless"
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (doc_id, text or "", True) for doc_id, text in rows
    )


def test_decode_handles_invalid_token_ids(spark):
    rows = [(0, None), (1, [1, 272, 2]), (2, [None, 10**6]), (3, [3 + 0xC3])]
    decoded = decode(
        spark.createDataFrame(rows, "n int, ids array<int>").coalesce(1)
    ).collect()
    assert [row.text for row in decoded] == [
        "",
        "the",
        " ⁇  ⁇ ",
        "\N{REPLACEMENT CHARACTER}",
    ]
