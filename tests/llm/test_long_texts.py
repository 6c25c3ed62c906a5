"""Tests that multi-megabyte texts aren't truncated. Other operators cover this in their own tests."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, sort_rows, generate_prose
from yieldmart.llm import (
    near_duplicates,
    packing,
    quality_rules,
    repeats,
    sentence_pieces,
)
from yieldmart.llm.context_mixing import ByteModel
from yieldmart.llm.lm_scoring import WordModel, score_documents

LONG_TEXT_WORDS = 400_000


@pytest.fixture(scope="module")
def long() -> str:
    text = generate_prose(1, LONG_TEXT_WORDS)
    assert len(text) > 2 << 20
    return text


def vocabulary(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def test_quality_metrics_cover_full_text(spark, long):
    row = quality_rules.with_quality_metrics(
        make_documents_df(spark, [(1, long + "\n#" * 500_000)])
    ).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines) == (
        LONG_TEXT_WORDS + 500_000,
        500_000,
        499_999,
    )


def test_language_model_score_includes_last_word(spark, long):
    train_df = make_documents_df(spark, [(0, generate_prose(0, 3_000))])
    docs = make_documents_df(spark, [(1, long), (2, f"{long} xyzzy")])
    scored_df = score_documents(docs, ByteModel.fit(train_df), WordModel.fit(train_df))
    original, extended = sorted(scored_df.collect())
    assert (original.n_tokens, extended.n_tokens) == (
        LONG_TEXT_WORDS + 1,
        LONG_TEXT_WORDS + 2,
    )
    assert (
        extended.n_known == original.n_known
        and 5 < original.score - extended.score < 100
    )


def test_all_tokens_are_packed(spark, long):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    token_ids = np.array(
        [*tokenizer.encode(long, add_special_tokens=False).ids, 0], "<u4"
    )
    packed_df = packing.build_packing_list(
        make_documents_df(spark, [(1, long)])
    ).select("start", "ids_crc32")
    expected = [
        (start, zlib.crc32(token_ids[start:][:1024]))
        for start in range(0, len(token_ids), 1024)
    ]
    assert sort_rows(packed_df.collect()) == sort_rows(expected)


def test_encoding_matches_sentencepiece_library(spark, long):
    row = sentence_pieces.encode(make_documents_df(spark, [(1, long)])).first()
    assert row.lossless
    assert row.ids == SentencePieceProcessor(vocabulary("piece_bpe_32k.model")).encode(
        long
    )


def test_near_duplicate_similarity_uses_full_text(spark, long):
    text_length = len(long)
    texts = [
        long,
        long[text_length // 10 :],
        long[: text_length * 8 // 10] + generate_prose(2, LONG_TEXT_WORDS // 5),
    ]
    result_df = near_duplicates.cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts))
    )
    assert sort_rows(result_df.collect()) == [(0, 0, 1), (1, 0, 1), (2, 2, 0)]


def test_removes_duplicate_substring_at_end_of_text(spark, long):
    unique_text = generate_prose(2, LONG_TEXT_WORDS)
    docs = make_documents_df(spark, [(1, long), (2, f"{unique_text}<{long[-3_000:]}>")])
    assert (
        repeats.deduplicate_substrings(docs).filter("doc_id = 2").first().text
        == f"{unique_text}<>"
    )
