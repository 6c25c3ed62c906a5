"""Tests for the line-level CRF against brute-force enumeration and held-out labels."""

from __future__ import annotations

import random
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    get_fold,
    make_label_table,
    edge_case_rows,
    sort_rows,
    generate_prose,
    read_corpus_rows,
)
from yieldmart.llm import line_crf
from yieldmart.llm.line_crf import (
    LineModel,
    forward_backward,
    quality_scores,
    score_texts,
)
from yieldmart.llm.line_features import iter_line_feature_chunks, line_features


def generate_spam(seed: int, num_words: int = 80) -> str:
    """Generate synthetic spam text."""
    return generate_prose(seed, num_words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark) -> LineModel:
    texts = [
        generate_spam(n, 80 + n) if n % 3 == 0 else generate_prose(n, 80 + n)
        for n in range(150)
    ]
    labels = make_label_table((doc_id, int(doc_id % 3 > 0), 0) for doc_id in range(150))
    docs = make_documents_df(spark, enumerate(texts))
    return LineModel.fit(
        docs, spark.createDataFrame(labels), sample_size=120, max_lines=800
    )


@pytest.mark.parametrize("sizes", [[1], [2], [7], [3, 1, 6, 2]])
def test_marginals_match_brute_force_enumeration(sizes):
    rng = np.random.default_rng(len(sizes))
    emissions = rng.normal(0, 3, sum(sizes))
    transitions = rng.normal(0, 1, (2, 2))
    offsets = np.cumsum([0, *sizes])
    pair_marginals = forward_backward(
        emissions, transitions, np.isin(np.arange(sum(sizes)), offsets)
    )
    for start, end in pairwise(offsets):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_probs = np.exp(paths @ emissions[start:end] + transition_scores)
        path_probs /= path_probs.sum()
        assert pair_marginals[:, 1, start:end].sum(axis=0) == pytest.approx(
            path_probs @ paths
        )
        assert pair_marginals[0, 1, start + 1 : end] == pytest.approx(
            path_probs @ (np.diff(paths) == 1)
        )


def test_long_chain_with_extreme_emissions_does_not_overflow():
    emissions = np.resize([1e4, -1e4, 0.0], 100_001)
    pair_marginals = forward_backward(
        emissions, 5 * np.eye(2), np.arange(len(emissions)) == 0
    )
    assert pair_marginals[:, 1, -5:].sum(axis=0) == pytest.approx(
        [1, 0, 0.5, 1, 0], abs=1e-6
    )


def generate_short_lines(seed: int, num_lines: int) -> str:
    """Generate short lines so that many lines and word n-grams repeat far apart."""
    rng = random.Random(seed)
    words = generate_spam(seed, 30).split() + generate_prose(seed, 30).split()
    return "\n".join(
        " ".join(rng.choices(words, k=rng.randrange(4))) for _ in range(num_lines)
    )


@pytest.mark.parametrize("run", [1, 2, 7, 64])
def test_chunked_marginals_match_full_chain_marginals(run):
    rng = np.random.default_rng(run)
    emissions = rng.standard_cauchy(200) * 2
    transitions = rng.normal(0, 3, (2, 2))
    is_first = np.isin(np.arange(200), [0, 7, 8, 128, 199])
    expected = forward_backward(emissions, transitions, is_first)[:, 1].sum(axis=0)
    line_crf.compute_marginals_in_place(emissions, transitions, is_first, run)
    assert emissions == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "text", ["", "\n\n", "a", "a\na\na\na\n", generate_short_lines(1, 900)], ids=len
)
def test_chunked_features_match_full_text_features(text):
    expected, _ = line_features(pa.array([text]))
    for chunk_size in (1, 500):
        assert np.array_equal(
            np.vstack(list(iter_line_feature_chunks(text.encode(), chunk_size))),
            expected,
        )


def test_long_text_scores_match_unchunked_scores(model):
    texts = pa.array(
        [
            generate_prose(1),
            generate_short_lines(2, 70_000),
            "",
            generate_short_lines(3, 40_000),
            generate_spam(4),
        ]
    )
    chain = line_crf._Chain(*line_features(texts))
    expected_line_scores = chain.pair_marginals(model.weights)[:, 1].sum(axis=0)
    scores, line_scores = score_texts(texts, model.weights).flatten()
    assert np.allclose(
        line_scores.flatten(), expected_line_scores, rtol=1e-6, atol=1e-30
    )
    assert scores.to_pylist() == pytest.approx(
        chain.quality(expected_line_scores), abs=1e-9
    )


def test_peak_memory_is_bounded_for_10mb_of_short_lines(model):
    texts = pa.array(["a\nb\n" * 2_500_000])
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    tracemalloc.start()
    try:
        num_lines = len(score_texts(texts, model.weights)[0]["line_scores"])
        peak_bytes = tracemalloc.get_traced_memory()[1] + tracking_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
    assert num_lines == 5_000_001 and peak_bytes < 200e6


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    text = f"{generate_prose(900, 120)}\n{generate_spam(901, 60)}"
    row = model.apply(make_documents_df(spark, [(1, text)])).first()
    assert [prob > 0.5 for prob in row.line_scores] == [True] * 6 + [False] * 3
    lengths = [len(line) + 1 for line in text.split("\n")]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = make_documents_df(spark, edge_case_rows()).withColumn("score", lit("mine"))
    baseline_rows, repartitioned_rows = (
        model.apply(df).collect() for df in (docs, docs.repartition(5))
    )
    scores = {row.text: row.score for row in baseline_rows}
    assert [row.score for row in repartitioned_rows] == pytest.approx(
        [scores[row.text] for row in repartitioned_rows]
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_held_out_accuracy_meets_threshold(spark, sample):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_corpus_rows(sample, "labels")
    }
    rows = quality_scores(spark, sample).collect()
    assert all(row.held_out == (get_fold(row.doc_id, 4) == 2) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in quality_by_id]
    assert (
        np.mean([row.predicted == quality_by_id[row.doc_id] for row in held_out])
        >= 0.97
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_training_ignores_held_out_and_null_labels(spark, tmp_path, rows):
    held_out = [
        (doc_id, 1, 0) for doc_id in range(9000, 9008) if get_fold(doc_id, 4) == 2
    ]
    labels = make_label_table([(None, 1, 0), (9003, None, 0), *held_out])
    corpus_dir = corpus.export(
        tmp_path, documents=corpus.make_document_table(rows), labels=labels
    )
    actual = (
        quality_scores(spark, corpus_dir)
        .select("doc_id", "score", "predicted")
        .collect()
    )
    assert sort_rows(actual) == sort_rows((doc_id, 0.5, 0) for doc_id, _ in rows)
