"""Test that sequence packing preserves all tokens, respects capacity and needs little padding."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    read_corpus_rows,
)
from yieldmart.llm import packing
from yieldmart.llm.byte_pairs import WordwiseTokenizer
from yieldmart.llm.packing import Placement, plan_packs

FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\x1c\x85!aé7",
    "  ",
    "'s",
    "A B",
    "<|endoftext|>",
    "xy" * 300,
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module")
def by_word(tokenizer) -> WordwiseTokenizer:
    return WordwiseTokenizer(tokenizer.to_str().encode())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_packed_sequences(tokenizer, rows, chunks) -> list[int]:
    """Assert that chunks match the tokenized rows and are contiguous; return the sequence lengths."""
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode_text(tokenizer, text), 0], "<u4")
        doc_chunks = (
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        )
        expected += [
            (doc_id, offset, len(chunk_ids), zlib.crc32(chunk_ids), len(ids))
            for offset, chunk_ids in doc_chunks
        ]
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= 1024
    return list(sequence_lengths.values())


def reference_worst_fit_packing(lengths, capacity: int) -> list[list[int]]:
    """Pack by worst-fit decreasing; if no pack has room, open enough for all chunks left of that length."""
    pending, packs = sorted(lengths), []
    while pending:
        length = pending[-1]
        if all(sum(pack) + length > capacity for pack in packs):
            packs += [[] for _ in range(0, pending.count(length), capacity // length)]
        min(packs, key=sum).append(pending.pop())
    return packs


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 40)))
def test_histogram_plan_matches_reference_packing(histogram):
    packs = defaultdict(list)
    for placement in plan_packs(histogram, 16):
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.pieces
        ):
            packs[sequence_id].append(placement.length)
    assert packs == dict(
        enumerate(reference_worst_fit_packing(Counter(histogram).elements(), 16))
    )


def test_emptiest_pack_is_filled_first():
    assert plan_packs({7: 1, 6: 2, 3: 1, 1: 2}, 10) == [
        Placement(7, 0, 1, first_sequence=0, offset=0),
        Placement(6, 0, 2, first_sequence=1, offset=0),
        Placement(3, 0, 1, first_sequence=1, offset=6),
        Placement(1, 0, 1, first_sequence=2, offset=6),
        Placement(1, 1, 1, first_sequence=0, offset=7),
    ]


def test_plan_size_does_not_grow_with_chunk_count():
    plan = plan_packs({256: 4 * 10**12}, 1024)
    assert [(placement.pieces, placement.offset) for placement in plan] == [
        (10**12, 256 * n) for n in range(4)
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 40)))
def test_each_chunk_is_assigned_exactly_once(histogram):
    sequence_lengths = Counter()
    assigned_counts = Counter()
    for placement in plan_packs(histogram, 16):
        assert placement.first_rank == assigned_counts[placement.length]
        assigned_counts[placement.length] += placement.pieces
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.pieces
        ):
            assert (
                sequence_lengths[sequence_id]
                == placement.offset
                <= 16 - placement.length
            )
            sequence_lengths[sequence_id] += placement.length
    assert assigned_counts == histogram


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_wordwise_tokenization_matches_full_text_tokenization(
    tokenizer, by_word, texts
):
    ids, offsets = by_word(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_generated_documents_are_packed_efficiently(spark, sample, tokenizer):
    rows = [
        (row["doc_id"], row["text"]) for row in read_corpus_rows(sample, "documents")
    ]
    chunks = packing.packing_list(spark, sample).sort("offset").collect()
    packs = defaultdict(list)
    for chunk in chunks:
        packs[chunk.sequence_id].append(chunk.length)
    assert packs == dict(
        enumerate(reference_worst_fit_packing((chunk.length for chunk in chunks), 1024))
    )
    sequence_lengths = validate_packed_sequences(tokenizer, rows, chunks)
    assert sum(sequence_lengths) / (1024 * len(sequence_lengths)) > 0.995


def test_packs_edge_cases_and_equal_length_documents(spark, tokenizer, many_partitions):
    rows = edge_case_rows() + [(doc_id, "the same short text") for doc_id in range(600)]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"length": lit("mine"), "start": lit(None)}
    )
    validate_packed_sequences(
        tokenizer, rows, packing.build_packing_list(docs_df).collect()
    )


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    chunks = [
        (0, 2, 1, b"\3\0\0\0"),
        (0, 0, 2, b"\1\0\0\0\2\0\0\0"),
        (1, 0, 2, b"\4\0\0\0" * 2),
    ]
    packed_df = spark.createDataFrame(
        chunks, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(
        packing.assemble_sequences(packed_df, capacity=8, pad_id=9).collect()
    )
    assert [
        (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ] == [
        ([0, 2], [1, 2, 3, 9, 9, 9, 9, 9]),
        ([0], [4, 4]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert packing.build_packing_list(make_documents_df(spark, [])).collect() == []
