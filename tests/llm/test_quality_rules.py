"""Test that quality metrics are exact and calibrated cutoffs respect the false rejection bound."""

from __future__ import annotations

import random
import string
from collections import Counter, defaultdict
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    make_label_table,
    edge_case_rows,
    sort_rows,
    generate_prose,
    run_reference_query,
    read_corpus_rows,
)
from yieldmart.llm import quality_rules
from yieldmart.llm.quality_rules import (
    binomial_cdf,
    calibrate_cutoffs,
    apply_quality_rules,
    with_quality_metrics,
    rule_verdicts,
)


def make_text_with_symbols(seed: int, num_symbols: int) -> str:
    return generate_prose(seed, 100) + "#" * num_symbols


@pytest.mark.parametrize("trials", [0, 1, 59, 700])
def test_binomial_cdf_matches_exact_values(trials):
    p = Fraction(1, 20)
    pmf = [comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)]
    expected = np.cumsum([float(term) for term in pmf])
    assert binomial_cdf(trials, 0.05, np.arange(trials + 1)) == pytest.approx(
        expected, rel=1e-9
    )


def test_quality_metrics_match_hand_computed_counts(spark):
    row = with_quality_metrics(
        make_documents_df(spark, [(1, "a b c é#\n\n \na b c é#\n \n<x> a b")])
    ).first()
    counts = (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )
    assert counts == (11, 15, 4, 1, 8)


def test_rejects_low_quality_documents_and_keeps_prose(spark, sample):
    rows = rule_verdicts(spark, sample).collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        run_reference_query(sample, "rule_counts")
    )
    quality = {
        row["doc_id"]: row["quality"] for row in read_corpus_rows(sample, "labels")
    }
    eval_rows = [row for row in rows if row.doc_id in quality and not row.base_failed]
    assert np.mean([row.kept for row in eval_rows if quality[row.doc_id]]) > 0.98
    assert np.mean([row.kept for row in eval_rows if not quality[row.doc_id]]) < 0.1
    assert not any(row.kept and row.base_failed for row in rows)


def reference_counts(text: str) -> dict[str, int]:
    words = corpus.split_words(text)
    lines = [line for line in text.split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "n_lines": len(lines),
        "n_capital_words": sum(word.isupper() and len(word) > 1 for word in words),
        "n_letterless_words": sum(
            not w.strip(string.punctuation + string.digits) for w in words
        ),
    }


def passed_thresholds(counts: dict[str, int]) -> set[int]:
    rules = quality_rules.RULES.values()
    max_score = max(
        Fraction(counts[numerator], counts[denominator]) / Fraction(max_cutoff)
        for numerator, denominator, max_cutoff in rules
    )
    return {
        threshold for threshold in range(101) if max_score <= Fraction(threshold, 100)
    } | {101}


def reference_calibrated_threshold(
    labelled: list[tuple[set[int], int]], alpha: Fraction
) -> int:
    """Scan thresholds downward until the exact binomial test fails; return the one with fewest errors."""
    n = sum(is_good for _, is_good in labelled)
    errors = {}
    for threshold in range(101, -1, -1):
        false_rejections = sum(
            is_good and threshold not in passed for passed, is_good in labelled
        )
        p_value = Fraction(
            sum(comb(n, k) * 19 ** (n - k) for k in range(false_rejections + 1)), 20**n
        )
        if threshold <= 100 and p_value > alpha:
            break
        errors[threshold] = sum(
            (threshold in passed) != is_good for passed, is_good in labelled
        )
    best_thresholds = sorted(
        threshold for threshold in errors if errors[threshold] == min(errors.values())
    )
    return best_thresholds[len(best_thresholds) // 2]


def test_rule_verdicts_match_reference_implementation(spark, tmp_path):
    rng, rows, quality = random.Random(3), [], {}
    noise_templates = ["#{}", "{}\nsame line\n", "LOUD{}", "{}.", "x{} go round again"]
    for doc_id in range(2_500):
        lang, is_good = (
            rng.choices(["en", "de", "fr", "es", None], [30, 15, 3, 3, 3])[0],
            doc_id % 3,
        )
        noise_count = int(
            rng.expovariate(0.3 if is_good else 0.1) * (2 if lang == "de" else 1)
        )
        noise = " ".join(map(rng.choice(noise_templates).format, range(noise_count)))
        rows.append(
            (
                doc_id,
                f"{generate_prose(doc_id, rng.randrange(40, 120), 7)} {noise}",
                lang,
            )
        )
        quality[doc_id] = int(is_good > 0) if doc_id % 10 else None

    counts = [reference_counts(text) for _, text, _ in rows]
    base_failed = [
        doc_counts["n_words"] < 50
        or 2 * doc_counts["n_repeat_words"] > doc_counts["n_words"]
        for doc_counts in counts
    ]
    strata = defaultdict(list)
    for doc_id, _, lang in rows:
        if not base_failed[doc_id] and quality[doc_id] is not None:
            strata[lang].append((passed_thresholds(counts[doc_id]), quality[doc_id]))
    alpha = Fraction(1, 20) / len(strata)
    for lang in set(strata) - {None}:
        if Fraction(19, 20) ** sum(is_good for _, is_good in strata[lang]) > alpha:
            strata[None] += strata.pop(lang)
    thresholds = {
        lang: reference_calibrated_threshold(labelled, alpha)
        for lang, labelled in strata.items()
    }
    assert len(set(thresholds.values()) - {101}) > 1

    labels = make_label_table(
        (doc_id, is_good, 0) for doc_id, is_good in quality.items()
    )
    location = corpus.export(
        tmp_path, documents=corpus.make_document_table(rows), labels=labels
    )
    for row, (doc_id, _, lang) in zip(
        sorted(rule_verdicts(spark, location).collect()), rows
    ):
        should_keep = not base_failed[doc_id] and thresholds.get(
            lang, thresholds[None]
        ) in passed_thresholds(counts[doc_id])
        assert row == (
            doc_id,
            *list(counts[doc_id].values())[:5],
            base_failed[doc_id],
            should_keep,
        )


def test_cutoffs_respect_risk_bound_per_stratum(spark):
    # Good "code" is symbol-heavy and overlaps bad "code" so much that only the risk bound prevents its rejection.
    doc_specs = (
        [("prose", 0, 1)] * 150
        + [("prose", 20, 0)] * 20
        + [("code", i % 40, 1) for i in range(400)]
        + [("code", 20, 0)] * 600
        + [("markup", 200, 1)] * 100
        + [("rare", 0, 1), (None, 0, 1)] * 60
        + [("rare", 45, 0)]
    )
    rows = [
        (n, make_text_with_symbols(n, num_symbols), lang)
        for n, (lang, num_symbols, _) in enumerate(doc_specs)
    ]
    labels = make_label_table(
        (i, is_good, 0) for i, (_, _, is_good) in enumerate(doc_specs)
    )
    metrics_df = with_quality_metrics(make_documents_df(spark, rows))
    cutoffs_df = calibrate_cutoffs(metrics_df, spark.createDataFrame(labels))
    by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert (
        set(by_stratum) == {"prose", "code", "markup", None}
        and by_stratum["markup"].cutoffs is None
    )
    assert all(row.p_value <= 0.05 / 5 for row in by_stratum.values())
    assert (
        by_stratum["prose"].cutoffs.symbols_per_word
        < 0.2
        < by_stratum["code"].cutoffs.symbols_per_word
    )
    rejected = (
        apply_quality_rules(metrics_df, cutoffs_df)
        .filter("not kept")
        .select("doc_id")
        .collect()
    )
    assert {doc_specs[row.doc_id] for row in rejected} == {
        ("prose", 20, 0),
        ("rare", 45, 0),
    }


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_only_base_rules_apply_without_usable_labels(spark, tmp_path, rows):
    labels = make_label_table(
        [(None, 1, 0), (9007, None, 0), (9005, 0, 0), (9005, 1, 0)]
    )
    location = corpus.export(
        tmp_path, documents=corpus.make_document_table(rows), labels=labels
    )
    actual = rule_verdicts(spark, location).collect()
    expected = run_reference_query(location, "rule_counts")
    assert sort_rows(actual) == sort_rows((*row, not row[-1]) for row in expected)


def test_filter_preserves_columns_with_colliding_names(spark):
    docs_df = make_documents_df(spark, [(1, generate_prose(1)), (2, "short")])
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("kept", "n_words", "rung")}
    )
    filtered_df = quality_rules.filter_by_quality(
        docs_df, spark.createDataFrame(make_label_table([]))
    )
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()
