"""Tests that the byte model learns a valid distribution and the word model's counts are exact."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import corpus
from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    export,
    edge_case_rows,
    generate_prose,
    run_reference_query,
)
from tests.support.compare import assert_same_rows
from yieldmart.llm.bit_mixer import Mixer, extract_events
from yieldmart.llm.context_mixing import ByteModel, CodeLengthTable, build_shard_mixer
from yieldmart.llm.frames import in_fold
from yieldmart.llm.lm_scoring import WordModel, language_model_scores, score_documents

TRAINING_TEXTS = [generate_prose(seed, 300) for seed in range(100)]
SHARD_EVENTS = 8_000


def build_full_mixer(model: ByteModel) -> Mixer:
    """Build a single mixer from the counts of all shards."""
    return build_shard_mixer(
        model.events.toArrow(), model.short.value, model.parameters
    )


def text_code_length(mixer: Mixer, text: str | None) -> float:
    return mixer.code_lengths(extract_events(pa.array([text or ""]))[0]).sum(
        dtype=float
    )


@pytest.fixture(scope="module")
def model(spark) -> ByteModel:
    return ByteModel.fit(
        make_documents_df(spark, enumerate(TRAINING_TEXTS)), shard_events=SHARD_EVENTS
    )


def test_events_encode_each_byte_with_context_from_same_text():
    events, offsets = extract_events(pa.array(["Ab", "", "c"]))
    decoded = [
        int(event).to_bytes(6, "little").replace(b"\xff", b"_") for event in events
    ]
    assert decoded == [b"_____a", b"____ab", b"___ab_", b"______", b"_____c", b"____c_"]
    assert offsets.tolist() == [0, 3, 4, 6]


def test_predictor_counts_bits_per_context(spark):
    model = ByteModel.fit(make_documents_df(spark, enumerate(["xab", "xab", "yac"])))
    counts = build_full_mixer(model).counts(extract_events(pa.array(["xab"]))[0][2:3])
    # "b" and "c" differ only in their last bit, and only the shortest context precedes both.
    assert counts[:, 7, 0].tolist() == [[2, 1], [2, 0], [2, 0], [2, 0], [2, 0]]


@pytest.mark.parametrize("context", [b"\xff" * 5, b"e sol", b"\0\1\2\3\4"])
def test_byte_probabilities_sum_to_one(model, context):
    events = [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    code_lengths = build_full_mixer(model).code_lengths(np.array(events))
    assert np.exp2(-code_lengths).sum() == pytest.approx(1, abs=1e-4)


def test_training_mixer_reduces_code_length_of_unseen_text(model):
    text = generate_prose(1000, 2000)
    mixer = build_full_mixer(model)
    untrained_mixer = build_shard_mixer(model.events.toArrow(), model.short.value)
    trained_bits = text_code_length(mixer, text)
    assert trained_bits < text_code_length(
        untrained_mixer, text
    ) and 2 * trained_bits < text_code_length(mixer, text[::-1])
    assert trained_bits / len(text) < 2.2


def test_model_is_independent_of_partitioning(spark, model):
    docs = make_documents_df(spark, enumerate(TRAINING_TEXTS)).repartition(5)
    repartitioned_model = ByteModel.fit(docs, shard_events=SHARD_EVENTS)
    assert sorted(repartitioned_model.events.collect()) == sorted(
        model.events.collect()
    )
    assert repartitioned_model.parameters == pytest.approx(model.parameters)


@pytest.mark.parametrize("size", [0, 1, 2, 5_000])
def test_code_length_table_finds_only_stored_events(size):
    events = np.random.default_rng(size).choice(1 << 48, size + 100, replace=False)
    table = CodeLengthTable(events[:size], np.arange(size))
    assert table.bits(events).tolist() == [*range(size), *[-1] * 100]


def test_events_over_broadcast_limit_match_unsharded_scores(spark, model):
    train_df = make_documents_df(spark, enumerate(TRAINING_TEXTS))
    capped_model = ByteModel.fit(train_df, max_common=5_000, shard_events=SHARD_EVENTS)
    assert (
        capped_model.shards > 2
        and 0 < len(capped_model.common.value) <= 5_000 < capped_model.events.count()
    )
    texts = dict(edge_case_rows())
    full_mixer = build_full_mixer(model)
    result_df = score_documents(
        make_documents_df(spark, texts.items()), capped_model, WordModel.fit(train_df)
    )
    expected = {
        doc_id: -np.log10(2) * text_code_length(full_mixer, text)
        for doc_id, text in texts.items()
    }
    assert dict(result_df.select("doc_id", "score").collect()) == pytest.approx(
        expected, rel=1e-5
    )


def test_hot_shard_scores_each_lookup_exactly_once(spark, model, many_partitions):
    text = "z" * 200 + generate_prose(5000, 10)
    events = extract_events(pa.array([text]))[0].tolist()
    lookups = [(row_id, event) for row_id in range(20) for event in events]
    result_df = model.total_bits(
        spark.createDataFrame(lookups, "row long, event long"), task_uses=300
    )
    expected = dict.fromkeys(range(20), text_code_length(build_full_mixer(model), text))
    assert dict(result_df.collect()) == pytest.approx(expected, rel=1e-5)


def iter_bit_contexts(text: str | None):
    """Yield ``(previous five bytes, bit prefix, bit)`` for each bit of a text and its end marker."""
    data = b"\xff" * 5 + (text or "").encode().lower() + b"\xff"
    for pos in range(5, len(data)):
        bits = f"{data[pos]:08b}"
        yield from ((data[pos - 5 : pos], bits[:n], int(bits[n])) for n in range(8))


def score_bit_by_bit(
    text: str | None, counts: Counter, parameters: list[float]
) -> float:
    log_prob = 0.0
    for context, prefix, bit in iter_bit_contexts(text):
        counts_by_order = [
            [counts[context[-n:], prefix, value] for value in (0, 1)]
            for n in range(1, 6)
        ]
        levels = [
            min(int(0.92 * math.log(1.5 * sum(pair) + 1.5)), 7)
            for pair in counts_by_order
        ]
        mixed_logit = 0.0
        for order, (zeros, ones) in enumerate(counts_by_order):
            weight_idx = ((order * 8 + levels[order]) * 8 + levels[4]) * 8 + len(prefix)
            mixed_logit += parameters[weight_idx] * math.log(
                (ones + 0.1) / (zeros + 0.1)
            )
        knot, fraction = divmod((min(max(mixed_logit, -12), 11.999) + 12) / 2, 1)
        knot = 5 * 512 + 13 * int(f"1{prefix}", 2) + int(knot)
        logit = (
            mixed_logit
            + (1 - fraction) * parameters[knot]
            + fraction * parameters[knot + 1]
        )
        log_prob -= math.log10(1 + math.exp(-logit if bit else logit))
    return log_prob


def test_scores_match_pure_python_reference(spark, tmp_path):
    rows = list(
        enumerate(
            [None, "", "Éa ÉA\tb", *(generate_prose(n, 5 + 3 * n) for n in range(40))]
        )
    )
    train_rows = [
        (doc_id, text) for doc_id, text in rows if corpus.get_fold(doc_id, 10)
    ]
    parameters = ByteModel.fit(make_documents_df(spark, train_rows)).parameters.tolist()
    bit_contexts = [
        bit_context for _, text in train_rows for bit_context in iter_bit_contexts(text)
    ]
    bit_counts = Counter(
        (context[-n:], prefix, bit)
        for context, prefix, bit in bit_contexts
        for n in range(1, 6)
    )

    def tokenize(text: str | None) -> list:
        return [*(word.encode().lower() for word in corpus.split_words(text)), None]

    word_counts = Counter(token for _, text in train_rows for token in tokenize(text))
    expected = []
    for doc_id, text in rows:
        token_counts, smoothed_total = [
            word_counts[token] for token in tokenize(text)
        ], word_counts.total() + 0.1 * (len(word_counts) + 1)
        doc_stats = (
            (doc_id, text) not in train_rows,
            len(token_counts),
            sum(map(bool, token_counts)),
            word_counts.total(),
        )
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                *doc_stats,
                base_score,
                score_bit_by_bit(text, bit_counts, parameters),
            )
        )
    result_df = language_model_scores(
        spark, export(tmp_path, documents=make_document_table(rows))
    )
    for row, expected_row in zip(sorted(result_df.collect()), expected, strict=True):
        assert row[:7] == pytest.approx(expected_row, rel=1e-4)


def test_sample_scores_match_sql_and_beat_unigram_baseline(spark, sample):
    rows = language_model_scores(spark, sample).collect()
    assert_same_rows(
        [row[:6] for row in rows], run_reference_query(sample, "unigram_scores")
    )
    held_out = [row for row in rows if row.held_out]
    assert np.median([row.bits_per_byte for row in held_out]) < 2.2
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_edge_case_rows_and_words_over_broadcast_limit_match_sql(
    spark, tmp_path, model
):
    rows = edge_case_rows() + list(enumerate(TRAINING_TEXTS[:30]))
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("row", "word")}
    )
    word_model = WordModel.fit(docs.filter(~in_fold(0, 10)), max_common=50)
    assert 0 < len(word_model.common.value) <= 50
    actual = score_documents(docs, model, word_model).collect()
    expected = run_reference_query(
        export(tmp_path, documents=make_document_table(rows)), "unigram_scores"
    )
    assert_same_rows(
        [row[:5] for row in actual], [(row[0], *row[2:]) for row in expected]
    )
    assert all(-np.inf < row.score < 0 for row in actual)


@pytest.mark.parametrize(
    "rows", [[(6, "only held out")], []], ids=["no training", "no rows"]
)
def test_empty_training_set_scores_eight_bits_per_byte(spark, tmp_path, rows):
    corpus_dir = export(tmp_path, documents=make_document_table(rows))
    actual = language_model_scores(spark, corpus_dir).collect()
    assert [row[:6] for row in actual] == [(6, True, 4, 0, 0, 0.0)] * len(rows)
    assert [row.bits_per_byte for row in actual] == pytest.approx([8] * len(rows))
