"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import groupby, product
from pathlib import Path
from textwrap import wrap

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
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
from yieldmart.llm.character_model import SPACE, CharacterModel, EncodedWords
from yieldmart.llm.deobfuscation import Deobfuscator, fit_character_model
from yieldmart.llm.frames import read_corpus_table, sample_labelled_docs
from yieldmart.llm.lattices import (
    OBFUSCATION_LOG_PROB,
    Arc,
    LatticeDecoder,
    column_arcs,
)
from yieldmart.llm.toxicity import ToxicityModel, toxicity_scores

INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!diot!": "idiot!",
    "$tup1d": "stupid",
    "STUUUUPID": "stupid",
    "l o s e r": "loser",
    "l.o.s.e.r.": "loser.",
    "1 0 5 3 r": "loser",
    "w0r7hle$$": "worthless",
    "f000000l": "fool",
    "wor-th-lessss": "worthless",
    "w o r t h l e s s": "worthless",
    "stu pid": "stupid",
    "idiiot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    insult_by_id = {doc_id: INSULTS[doc_id // 4 % 5] for doc_id in range(0, 400, 4)}
    docs_df = make_documents_df(
        spark,
        [(n, f"{generate_prose(n)} {insult_by_id.get(n, '')}") for n in range(400)],
    )
    labels = make_label_table(
        (doc_id, 1, int(doc_id in insult_by_id)) for doc_id in range(400)
    )
    return ToxicityModel.fit(docs_df, spark.createDataFrame(labels))


@pytest.fixture(scope="module")
def restorer(model) -> Deobfuscator:
    return Deobfuscator(model.characters)


@pytest.fixture(scope="module")
def larger(sample) -> str:
    """Return the largest dataset's path. Only it has enough held-out toxic documents to measure recall."""
    return str(Path(sample).with_name("sf0.1"))


def path_score(model: CharacterModel, path: tuple[Arc, ...]) -> float:
    symbols = [symbol for arc in path for symbol in arc.symbols] + [SPACE]
    (score,), _ = model.read_all(np.array([SPACE]), np.array(symbols)[:, None])
    penalty_applied = False
    for arc in path:
        score += arc.channel + OBFUSCATION_LOG_PROB * (
            arc.channel < 0 and not penalty_applied
        )
        penalty_applied = (penalty_applied or arc.channel < 0) and " " not in arc.meant
    return score


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.lists(st.sampled_from([*"do10$ .é", "o" * 7]), max_size=6).map("".join))
)
def test_viterbi_matches_exhaustive_search(restorer, texts):
    decoded = LatticeDecoder(restorer.model, beam=np.inf)(
        pa.array(texts, pa.string())
    ).to_pylist()
    for text, actual in zip(texts, decoded):
        runs, scores = [
            (character, len(list(run))) for character, run in groupby(text)
        ], {}
        lattice = (
            column_arcs(*run, 0 < i < len(runs) - 1) for i, run in enumerate(runs)
        )
        for path in product(*lattice):
            candidate = "".join(arc.meant for arc in path)
            scores[candidate] = max(
                path_score(restorer.model, path), scores.get(candidate, -np.inf)
            )
        assert scores[actual] == pytest.approx(max(scores.values()))


def test_next_symbol_probabilities_sum_to_one(restorer):
    encoded = EncodedWords.of(pa.array(["worthless", "bachedi", "qqxj7"]))
    for state in encoded.before(np.arange(len(encoded.symbols))):
        log_probs, _ = restorer.model.read_all(np.full(63, state), [np.arange(1, 64)])
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-3)


def test_decodes_lattice_across_window_boundaries(restorer):
    expected_words = [INSULTS[n * n % 7 % 5] for n in range(2_000)]
    obfuscated = pa.array([" ".join("".join(expected_words)).replace("o", "0")])
    assert restorer.words(obfuscated).joined().to_pylist() == [" ".join(expected_words)]


def test_restores_split_doubled_and_spaced_out_terms_in_corpus_text(spark, larger):
    deobfuscator = Deobfuscator(
        fit_character_model(read_corpus_table(spark, larger, "documents"))
    )
    texts = [row["text"] for row in read_corpus_rows(larger, "documents")[:300]]
    original_words = corpus.split_words(" ".join(texts).lower())
    terms = "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
    obfuscators = [
        lambda term, i: f"{term[:i]} {term[i:]}",
        lambda term, i: term[: i + 1] + term[i:],
        lambda term, i: " ".join(wrap(term, 1 + i % 2)),
    ]
    for obfuscate in obfuscators:
        cases = [
            (term, obfuscate(term, i)) for term in terms for i in range(1, len(term))
        ]
        obfuscated = [
            f"{original_words[9 * n]} {case[1]} {original_words[9 * n + 1]}"
            for n, case in enumerate(cases)
        ]
        actual = deobfuscator.words(pa.array(obfuscated)).joined().to_pylist()
        assert (
            np.mean([term in text.split() for (term, _), text in zip(cases, actual)])
            >= 0.9
        )
    restored_words = corpus.split_words(
        " ".join(deobfuscator.words(pa.array(texts)).joined().to_pylist())
    )
    assert (Counter(original_words) - Counter(restored_words)).total() < len(
        original_words
    ) / 100
    assert [restored_words.count(term) for term in terms] == [
        original_words.count(term) for term in terms
    ]


def test_unmatched_labels_do_not_count_toward_sample_size(spark):
    docs_df = make_documents_df(
        spark, [(5_000 * n, generate_prose(n, 5)) for n in range(40)] * 2
    )
    labels_df = spark.range(200_000).selectExpr("id as doc_id", "int(id % 2) as toxic")
    assert [
        sample_labelled_docs(docs_df, labels_df, "toxic", size).count()
        for size in (30, 50)
    ] == [30, 40]


def test_does_not_cap_vocabulary_size_term_length_or_term_frequency(spark):
    terms = [
        "".join(parts) for parts in product("xa yo gru kle dwi phu".split(), repeat=5)
    ]
    terms.append("xayo" * 40)
    rows = [
        (n, " ".join([generate_prose(n, 8_000), *terms * (n % 2)])) for n in range(40)
    ]
    labels_df = spark.createDataFrame(
        make_label_table((n, 1, n % 2) for n in range(40))
    )
    model = ToxicityModel.fit(make_documents_df(spark, rows), labels_df)
    model = replace(
        model, weights=np.append(np.full(len(model.weights) - 2, 0.1), [0, 0])
    )
    term_lists = [[term] for term in terms] + [
        terms[:1] * count for count in (0, 3, 4, 9)
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(" ".join((words + ["bachedi"] * 9)[:9]) for words in term_lists),
    )
    scores = [
        row[1] for row in sorted(docs_df.select("doc_id", model.score()).collect())
    ]
    *single_term_scores, baseline_score, score_3x, score_4x, score_9x = scores
    assert (
        baseline_score < min(single_term_scores)
        and single_term_scores[0] < score_3x < score_4x < score_9x
    )


def test_deobfuscates_terms_and_preserves_plain_text(restorer):
    texts = [f"Bache {obfuscated} mune" for obfuscated in OBFUSCATIONS] + [
        generate_prose(999),
        "x y",
        "z",
        "",
    ]
    expected = [f"bache {term} mune" for term in OBFUSCATIONS.values()]
    expected += [" ".join(text.lower().split()) for text in texts[-4:]]
    assert restorer.words(pa.array(texts)).joined().to_pylist() == expected


def test_detects_obfuscated_insults_at_any_position(spark, model):
    toxic_rows = [
        (1, f"{generate_prose(500 + n)} {obfuscated}")
        for n, obfuscated in enumerate(OBFUSCATIONS)
    ]
    toxic_rows.append((1, f"{generate_prose(1, 400_000)} y0u 1d10t, “l0ser”"))
    docs_df = make_documents_df(spark, toxic_rows + edge_case_rows()).withColumn(
        "score", lit("mine")
    )
    scored = docs_df.withColumn("score", model.score()).collect()
    assert [row.score >= 0.5 for row in scored] == [row.doc_id == 1 for row in scored]
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, larger):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_corpus_rows(larger, "labels")
    }
    rows = toxicity_scores(spark, larger).collect()
    assert all(row.held_out == (get_fold(row.doc_id, 5) == 0) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in label_by_id]
    assert (
        np.mean([row.predicted for row in held_out_rows if label_by_id[row.doc_id]])
        >= 0.85
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if not label_by_id[row.doc_id]])
        <= 0.01
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_training_excludes_held_out_and_null_labels(spark, tmp_path, rows):
    held_out_ids = [doc_id for doc_id in range(200) if get_fold(doc_id, 5) == 0]
    rows = rows and rows + [
        (doc_id, f"{generate_prose(doc_id)} idiot") for doc_id in held_out_ids
    ]
    labels = make_label_table(
        [(None, 1, 1), (9003, 1, None), *((n, 1, 1) for n in held_out_ids)]
    )
    location = corpus.export(
        tmp_path, documents=corpus.make_document_table(rows), labels=labels
    )
    actual = toxicity_scores(spark, location).select("doc_id", "predicted").collect()
    assert sort_rows(actual) == sort_rows((doc_id, 0) for doc_id, _ in rows)
