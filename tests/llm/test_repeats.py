"""Test substring deduplication and the underlying suffix array against brute-force references."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    export,
    edge_case_rows,
    sort_rows,
    generate_prose,
    read_corpus_rows,
)
from yieldmart.llm.arrays import flatten_bytes
from yieldmart.llm.repeats import (
    RepeatSearchConfig,
    remove_repeated_spans,
    removed_repeats,
    repeat_groups,
)
from yieldmart.llm.suffix_array import lcp_intervals, find_maximal_repeats


def brute_force_remove_repeats(rows, min_bytes=50):
    """Yield the ``doc_id``, size in bytes, removed spans and retained bytes of each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_ids.setdefault(text[start : start + min_bytes], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_bytes]] < doc_id
            ):
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            (span[0], len(span)) for span in spans
        ], retained_bytes


def expected_digests(rows):
    return sort_rows(
        (
            doc_id,
            size,
            sum(n for _, n in spans),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(rows)
    )


def collect_deduplicated(docs_df, config):
    rows = remove_repeated_spans(docs_df, config).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def test_lcp_intervals_are_returned_in_post_order():
    intervals = lcp_intervals(np.array([0, 2, 1, 3, 1, 2, 0, 2, 0, 1])).T.tolist()
    assert intervals == [
        [2, 0, 1],
        [3, 2, 3],
        [2, 4, 5],
        [1, 0, 5],
        [2, 6, 7],
        [1, 8, 9],
    ]


@settings(deadline=None, max_examples=150, database=None)
@given(st.sets(st.text("ab\0", min_size=3, max_size=14), min_size=1, max_size=6))
def test_finds_all_occurrences_of_maximal_repeats(strings):
    strings = sorted(strings)
    occurrences = defaultdict(set)
    for index, text in enumerate(strings):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                occurrences[text[start:end]].add((index, start, end - start))
    expected = [
        matches
        for substring, matches in occurrences.items()
        if len(matches) > 1
        and all(len(occurrences.get(c + substring, ())) < len(matches) for c in "ab\0")
        and all(len(occurrences.get(substring + c, ())) < len(matches) for c in "ab\0")
    ]
    groups = defaultdict(set)
    matches = find_maximal_repeats(
        *flatten_bytes(pa.array(strings)), np.zeros(len(strings), bool), 3
    )
    for group, *occurrence in zip(*(column.tolist() for column in matches)):
        groups[group].add(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_generated_documents_match_brute_force(spark, small_sample):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_corpus_rows(small_sample, "documents")
    ]
    result_df = removed_repeats(spark, small_sample)
    assert sort_rows(result_df.collect()) == expected_digests(rows)
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_edge_cases_and_boundaries_match_brute_force(spark, tmp_path):
    passage = "0123456789" * 2 + "abcdefghijklmnopqrstuvwxyzABCD"
    rows = edge_case_rows() + [
        (1, passage),
        (2, f"<{passage}>"),
        (3, f"[{passage[:49]}]"),
        (4, passage[:25]),
        (5, passage[25:]),
        (6, passage + passage),
        (None, passage),
        (7, generate_prose(7) * 2),
        (7, generate_prose(7)),
        (9999, "z" * 70),
    ]
    location = export(tmp_path, documents=make_document_table(rows))
    assert sort_rows(removed_repeats(spark, location).collect()) == expected_digests(
        rows
    )


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(12, block_bytes=2_000),
        RepeatSearchConfig(20, block_bytes=2_000, hot_excerpts=4),
    ],
    ids=["many blocks", "hot anchors"],
)
def test_results_are_independent_of_partitioning(spark, search):
    rng = random.Random(1)
    fragments = ["".join(rng.choices("ab\0é", k=rng.randint(3, 25))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 8))))
        for doc_id in range(90)
    ]
    expected = sort_rows(brute_force_remove_repeats(rows, search.min_bytes))
    assert collect_deduplicated(make_documents_df(spark, rows), search) == expected


def brute_force_repeat_groups(rows, min_bytes: int) -> list[list[tuple]]:
    """Extend each repeated window byte by byte, recording a group wherever its occurrences diverge."""
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]

    def group_by_byte(positions, offset: int) -> list[list]:
        subgroups = defaultdict(list)
        for row, start in positions:
            text, index = texts[row][1], start + offset
            subgroups[text[index] if 0 <= index < len(text) else (row, start)].append(
                (row, start)
            )
        return list(subgroups.values())

    windows, groups = defaultdict(list), []
    for row, (_, text) in enumerate(texts):
        for start in range(len(text) - min_bytes + 1):
            windows[text[start : start + min_bytes]].append((row, start))
    stack = [(positions, min_bytes) for positions in windows.values()]
    while stack:
        positions, length = stack.pop()
        if len(group_by_byte(positions, -1)) > 1:
            subgroups = group_by_byte(positions, length)
            stack += [(subgroup, length + 1) for subgroup in subgroups]
            if len(subgroups) > 1:
                first_doc_id = min(texts[row][0] for row, _ in positions)
                groups.append(
                    sorted(
                        (texts[row][0], index, length, first_doc_id)
                        for row, index in positions
                    )
                )
    return sorted(groups)


def collect_repeat_groups(docs_df, config: RepeatSearchConfig) -> list[list[tuple]]:
    groups = defaultdict(list)
    for group, *occurrence in repeat_groups(docs_df, config).collect():
        groups[group].append(tuple(occurrence))
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(50, 9_000, hot_excerpts=1),
        RepeatSearchConfig(12, 9_000, 30),
    ],
    ids=["one block", "all anchors hot", "some anchors hot"],
)
def test_groups_match_maximal_repeats_of_full_documents(spark, search):
    rng = random.Random(2)
    passage = generate_prose(0, 400)
    source_text = generate_prose(1, 300)
    fragments = ["".join(rng.choices("ab\0é", k=rng.randint(3, 40))) for _ in range(6)]
    rows = [
        (doc_id, f"{generate_prose(9 + doc_id, 9)}{doc_id}{passage}{doc_id}")
        for doc_id in (1, 2, 3)
    ]
    rows += [(4, source_text)] * 2 + [
        (5, source_text[:700] * 2),
        (6, "ab" * 60),
        (7, None),
        (None, source_text),
    ]
    rows += [
        (n, source_text[rng.randrange(1_500) :][: rng.randrange(300)])
        for n in range(10, 50)
    ]
    rows += [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 6)))) for n in range(50, 90)
    ]
    groups = collect_repeat_groups(
        make_documents_df(spark, rows).withColumn("starts", lit("mine")), search
    )
    assert groups == brute_force_repeat_groups(rows, search.min_bytes)
    (passage_group,) = [
        group for group in groups if group[0][0] < 4 and group[0][2] >= 50
    ]
    assert [occurrence[::2] for occurrence in passage_group] == [
        (n, len(passage.encode())) for n in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    "rows", [[(1, generate_prose(1)), (2, None)], []], ids=["no repeat", "no rows"]
)
def test_input_without_repeats_has_no_groups_or_removed_spans(spark, rows):
    assert collect_deduplicated(
        make_documents_df(spark, rows), RepeatSearchConfig()
    ) == sort_rows(brute_force_remove_repeats(rows))
    assert (
        collect_repeat_groups(make_documents_df(spark, rows), RepeatSearchConfig())
        == []
    )


def test_removes_whole_characters_and_preserves_other_columns(spark):
    # On each side of the repeat, the two documents' characters differ only in the outer UTF-8 byte.
    docs_df = make_documents_df(spark, [(1, f"é{'-+' * 30}é"), (2, f"xĩ{'-+' * 30}èy")])
    docs_df = docs_df.withColumns(
        {"block": lit("mine"), "kept": lit(0), "a.b": lit([1])}
    )
    result = (
        remove_repeated_spans(docs_df, whole_characters=True)
        .filter("doc_id = 2")
        .first()
    )
    assert (bytes(result.kept), result.block, result["a.b"]) == (b"xy", "mine", [1])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
