"""Test periodic run detection on synthetic texts against a brute-force search of all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    generate_prose,
    split_words,
)
from yieldmart.llm.periodic_runs import (
    collapse_runs,
    merge_fragments,
    most_repeated_run,
    build_candidate_tiles,
    with_periodic_runs,
)
from yieldmart.llm.run_tiles import PeriodicRunConfig, find_tile_fragments


def brute_force_runs(
    words: list, config: PeriodicRunConfig = PeriodicRunConfig()
) -> list[tuple[int, int, int]]:
    """Return the start, length and period of each run, keeping the smallest period per span."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // config.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.r_[True, codes[period:] != codes[:-period], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        meets_min_length = lengths >= max(config.min_words, config.min_repeats * period)
        for span in zip(
            boundaries[:-1][meets_min_length].tolist(),
            lengths[meets_min_length].tolist(),
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def collapsed(words: list[str], runs: list[tuple]) -> str:
    """Join the words, dropping any that lie in a run after its first period."""
    removed_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in removed_indices
    )


def nested_loops(seed: int) -> list[str]:
    """Generate nested repetitions from a vocabulary small enough that runs overlap."""
    rng, words = random.Random(seed), []
    while len(words) < 40 + 10 * (seed % 40):
        pattern = words[-rng.randint(1, 40) :] if rng.random() < 0.5 else []
        pattern += rng.choices("abc", k=rng.randint(1, 3))
        words += (pattern * 7)[: rng.randint(1, 7 * len(pattern))]
    return words


def to_result_tuples(rows) -> list[tuple]:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.runs)), row.collapsed) for row in rows
    )


def expected_results(
    rows, config: PeriodicRunConfig = PeriodicRunConfig()
) -> list[tuple]:
    doc_runs = (
        (doc_id, split_words(text), brute_force_runs(split_words(text), config))
        for doc_id, text in rows
    )
    return sort_rows(
        (doc_id, runs, collapsed(words, runs)) for doc_id, words, runs in doc_runs
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.integers(0, 10**6), st.integers(1, 9), st.integers(2, 5))
def test_tile_runs_across_all_scales_match_brute_force(seed, min_words, min_repeats):
    words = nested_loops(seed)
    config = PeriodicRunConfig(min_words, min_repeats)
    codes = np.array(list(map(ord, words)))
    fragments = [
        run
        for scale in config.scales(len(words))
        for run in find_tile_fragments(codes, scale, config)
    ]
    runs = [(start, end - start, period) for period, start, end in fragments]
    assert sorted(runs) == sorted(brute_force_runs(words, config))


@pytest.mark.parametrize(
    "rule",
    [
        PeriodicRunConfig(),
        PeriodicRunConfig(tile_words=1),
        PeriodicRunConfig(2, 2, 1),
        PeriodicRunConfig(9, 3, 50),
    ],
    ids=str,
)
def test_runs_merged_across_tiles_match_brute_force(spark, many_partitions, rule):
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    rows = list(
        enumerate(map(" ".join, [fibonacci[-1], *map(nested_loops, range(120))]))
    )
    assert to_result_tuples(
        collapse_runs(make_documents_df(spark, rows), rule).collect()
    ) == expected_results(rows, rule)


def test_fragments_merge_only_when_overlapping_by_a_full_period(spark):
    fragments = [
        (3, 0, 20),
        (3, 2, 15),
        (3, 17, 40),
        (3, 38, 60),
        (4, 30, 50),
        (3, 0, 20),
    ]
    fragments_df = spark.createDataFrame(fragments, "period long, start long, end long")
    runs_df = merge_fragments(fragments_df.withColumn("document", lit(1))).select(
        "period", "start", "length"
    )
    assert sort_rows(runs_df.collect()) == [(3, 0, 40), (3, 38, 22), (4, 30, 20)]


def test_most_repeated_run_returns_first_run_with_highest_exponent(spark):
    texts = ["a b " * 6 + "c " * 6, "a b c " * 6 + "a d " + "e f " * 6 + "e", "a b"]
    result_df = (
        with_periodic_runs(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(most_repeated_run())
    )
    assert [run and tuple(run) for (run,) in result_df.collect()] == [
        (0, 12, 2),
        (20, 13, 2),
        None,
    ]


def test_large_document_is_processed_in_many_tiles(spark):
    pattern = split_words(generate_prose(1, 30_000))
    prefix = split_words(generate_prose(2, 100_000))
    words = [*prefix, *["la"] * 300_000, *pattern * 5, "end"]
    docs_df = make_documents_df(spark, [(1, " ".join(words))])
    (row,) = collapse_runs(docs_df).collect()
    assert list(map(tuple, row.runs)) == [
        (100_000, 300_000, 1),
        (400_000, 150_000, 30_000),
    ]
    assert row.collapsed == " ".join([*prefix, "la", *pattern, "end"])
    smallest_tiles_df = (
        build_candidate_tiles(docs_df, PeriodicRunConfig())
        .filter("scale = 1")
        .select("offset", F.length("words"))
    )
    offsets, sizes = zip(*smallest_tiles_df.collect())
    assert len(offsets) > 100 and min(offsets) > 90_000 and max(sizes) < 10_000


@pytest.mark.parametrize("has_rows", [True, False], ids=["odd rows", "no rows"])
def test_handles_edge_cases_and_column_name_collisions(spark, has_rows):
    periodic_rows = [
        *[(7, "x\ty\n" * 5)] * 2,
        (7, "é " * 6),
        (None, " É é " * 4),
        (8, "a " * 5),
    ]
    rows = edge_case_rows() + periodic_rows if has_rows else []
    colliding_columns = dict.fromkeys(
        ("runs", "collapsed", "document", "words", "start"), lit("mine")
    )
    actual = collapse_runs(
        make_documents_df(spark, rows).withColumns(colliding_columns)
    ).collect()
    assert to_result_tuples(actual) == expected_results(rows)
    assert all(row.document == row.words == row.start == "mine" for row in actual)
