"""Tests for token files: lossless round trips, random access and parity with the tokenizer library."""

from __future__ import annotations

import os
import zlib
from functools import cache
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    generate_prose,
    read_corpus_rows,
)
from yieldmart.llm import token_files, word_pairs
from yieldmart.llm.direct_codes import DirectCodes, find_optimal_levels, encode
from yieldmart.llm.token_files import (
    Shard,
    read_documents,
    read_index,
    read_tokens_at,
    write_tokens,
)
from yieldmart.llm.word_pairs import WordTokenizer

FRAGMENTS = [*" \n\t\xa0 .,!'sSJIÄßÿ×İΣ7漢̌̇\x00", "<|endoftext|>", "</w>", "ll", "the"]


def tokenizer_file(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers(name: str = "word_bpe_49k.json") -> tuple[Tokenizer, WordTokenizer]:
    definition = tokenizer_file(name).read_bytes()
    return Tokenizer.from_buffer(definition), WordTokenizer(definition)


def encode_text(text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def make_skewed_values(seed: int, size: int, bits: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.integers(0, 1 << bits, size) >> rng.integers(0, bits + 1, size)).astype(
        "<u4"
    )


def encode_values(values: np.ndarray) -> tuple[np.ndarray, list]:
    levels = find_optimal_levels(values)
    return np.frombuffer(bytearray(b"".join(encode(values, levels))), "<u8"), levels


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.integers(0, 999),
    st.sampled_from([0, 1, 7, 511, 512, 513, 70_001]),
    st.integers(0, 32),
)
def test_values_round_trip_by_index_and_range(seed, size, bits):
    values = make_skewed_values(seed, size, bits)
    codes = DirectCodes(*encode_values(values))
    rng = np.random.default_rng(seed)
    indices, (start, stop) = rng.permutation(size), sorted(
        rng.integers(0, size + 1, 2).tolist()
    )
    assert np.array_equal(codes.take(indices), values[indices])
    assert np.array_equal(codes.read(start, stop), values[start:stop])
    assert np.array_equal(codes.read(0, size), values)
    with pytest.raises(IndexError):
        codes.take([size])


def test_max_width_values_fit_in_one_level():
    values = np.full(20, 0xFFFFFFFF, "<u4") - np.arange(20, dtype="<u4")
    codes = DirectCodes(*encode_values(values))
    assert list(codes.read(3, 20)) == list(codes.take(range(3, 20))) == list(values[3:])


def test_optimal_levels_minimize_encoded_size():
    values = make_skewed_values(1, 5_000, 12)

    def count_bits(boundaries) -> float:
        level_sizes = (
            np.sum(values >> low > 0) if low else len(values) for low in boundaries
        )
        widths = (
            high - low + 1.125 * (high < 12) for low, high in pairwise(boundaries)
        )
        return sum(width * size for width, size in zip(widths, level_sizes))

    candidates = (
        [0, *splits, 12]
        for size in range(12)
        for splits in combinations(range(1, 12), size)
    )
    chosen = [0, *accumulate(level.width for level in find_optimal_levels(values))]
    assert len(chosen) > 2 and count_bits(chosen) == min(map(count_bits, candidates))


def test_random_access_skips_preceding_chunks_and_bitmap_words():
    values = make_skewed_values(2, 100_000, 16)
    words, levels = encode_values(values)
    # Deliberately corrupt the first half of the lowest level's chunks and bitmap.
    first_level = levels[0]
    words[: first_level.chunk_words // 2] = words[first_level.chunk_words :][
        : first_level.size // 128
    ] = 0
    assert np.array_equal(
        DirectCodes(words, levels).take(range(60_000, 100_000)), values[60_000:]
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_cached_word_tokenizer_matches_library_ids(name, texts):
    reference_tokenizer, word_tokenizer = tokenizers(name)
    with patch.object(word_pairs, "_CHARACTERS_AT_ONCE", 2):
        ids, offsets = word_tokenizer(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_documents_round_trip_in_order(spark, sample):
    rows = sorted(read_corpus_rows(sample, "documents"), key=lambda row: row["doc_id"])
    ids = [encode_text(row["text"]) for row in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        (row["doc_id"] for row in rows), starts, map(len, ids), map(zlib.crc32, ids)
    )
    assert sort_rows(token_files.stored_tokens(spark, sample).collect()) == sort_rows(
        expected
    )


def test_edge_case_rows_are_ordered_deterministically_across_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_TASK_BYTES", 300_000)
    monkeypatch.setattr(token_files, "_STRIPE_PARTS", 2)
    rows = (
        edge_case_rows()
        + [(n % 50 - 5, generate_prose(n)) for n in range(100)]
        + [(3, generate_prose(0, 350_000))]
    )
    rows += [(60, generate_prose(5, 30))] * 2_000
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(("lot", "digest"), lit("mine"))
    )
    output_dir = str(tmp_path / "tokens")
    write_tokens(docs_df, output_dir, shard_tokens=9_000)

    rows.sort(
        key=lambda row: (row[0] is None, row[0], zlib.crc32((row[1] or "").encode()))
    )
    ids = [encode_text(text) for _, text in rows]
    actual = (
        token_files.with_global_offset(read_documents(spark, output_dir), output_dir)
        .sort("start")
        .collect()
    )
    assert [(row.doc_id, row.ids) for row in actual] == [
        (r[0], bytes(i)) for r, i in zip(rows, ids)
    ]
    assert [row.start for row in actual] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )

    all_tokens = np.concatenate(ids)
    index = read_index(spark, output_dir).sort("start").collect()
    assert len(index) > 15 and sum(shard.n_docs for shard in index) == len(rows)
    for entry in index:
        shard = Shard.open(f"{output_dir}/shards/{entry.file}")
        assert shard.offsets[-2] < 9_000
        assert (
            shard.tokens.take([entry.n_tokens // 2])
            == all_tokens[entry.start + entry.n_tokens // 2]
        )

    positions = [0, len(all_tokens) - 1, *range(0, len(all_tokens), 1_777)]
    positions_df = spark.createDataFrame(
        zip([*positions, None, -1, len(all_tokens)]), "position long"
    )
    expected = sort_rows(
        (position, int(all_tokens[position])) for position in positions
    )
    assert sort_rows(read_tokens_at(positions_df, output_dir).collect()) == expected


def test_rejects_existing_output_dir_and_truncated_shard(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, generate_prose(1))])
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        docs_df, output_dir, str(tokenizer_file("byte_bpe_50k.json")), end_id=50_256
    )
    with pytest.raises(AnalysisException):
        write_tokens(docs_df, output_dir)
    content = Path(
        output_dir, "shards", read_index(spark, output_dir).first().file
    ).read_bytes()
    tokens = Shard(content).tokens
    assert tokens.take([len(tokens) - 1]) == [50_256]
    with pytest.raises(ValueError, match="cut short"):
        Shard(content[:-20])


def test_empty_input_writes_empty_index(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_tokens(make_documents_df(spark, []), output_dir)
    assert (
        read_index(spark, output_dir).isEmpty()
        and read_documents(spark, output_dir).isEmpty()
    )
