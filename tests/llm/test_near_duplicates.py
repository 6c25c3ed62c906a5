"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    generate_prose,
    read_corpus_rows,
    split_words,
)
from yieldmart.llm import large_families, near_duplicates
from yieldmart.llm.lsh_forest import (
    LSHForest,
    required_prefix_depth,
    signature,
    trie_neighbours,
)
from yieldmart.llm.near_duplicates import keep_one_per_class, cluster_near_duplicates
from yieldmart.llm.prefix_filter import shared_shingles
from yieldmart.llm.set_links import cluster_similar_sets, compute_surplus
from yieldmart.llm.shingles import ShingleSets, minhash_signatures, shingle_hashes


def brute_force_clusters(rows) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = [word.lower() for word in split_words(text)]
        if doc_id is not None:
            starts = range(max(len(words) - 4, 1))
            shingles[doc_id, text or ""] = {" ".join(words[n : n + 5]) for n in starts}
    clusters = {doc: {doc} for doc in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if 9 * len(shingles[left] & shingles[right]) >= 4 * (
            len(shingles[left]) + len(shingles[right])
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    null_id_rows = [(None, None, 0) for doc_id, _ in rows if doc_id is None]
    return sort_rows(
        [(doc[0], min(clusters[doc])[0], link_counts[doc]) for doc in shingles]
        + null_id_rows
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_numbered_text(start: int, num_shingles: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + num_shingles + 4))


def test_lsh_meets_recall_target_at_similarity_threshold():
    texts = [
        make_numbered_text(100 * pair + shift, 45)
        for pair in range(2000)
        for shift in (0, 5)
    ]
    signatures = minhash_signatures(*shingle_hashes(pa.array(texts), 5), 256).reshape(
        2000, 2, 32, 8
    )
    matches = signatures[:, 0] == signatures[:, 1]
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert (
        matches[:, :, : LSHForest().depth_for(0.8)].all(axis=2).any(axis=1).mean()
        >= 0.999
    )


@pytest.mark.parametrize(("shift", "depth"), [(2, 8), (100, 6)])
def test_prefix_depth_adapts_to_least_similar_linked_pair(spark, shift, depth):
    docs_df = make_documents_df(
        spark,
        [
            (1, make_numbered_text(0, 1000)),
            (2, make_numbered_text(shift, 1000)),
            (3, generate_prose(3)),
        ],
    )
    leaves_df = docs_df.select(
        col("doc_id").alias("leaf"), signature(LSHForest()).labels.alias("labels")
    )
    leaves_df = spark.createDataFrame(leaves_df.toArrow())
    assert (
        required_prefix_depth(
            leaves_df, trie_neighbours(leaves_df, LSHForest()), LSHForest()
        )
        == depth
    )


def test_generated_documents_match_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_corpus_rows(sample, "documents")
    ]
    actual = near_duplicates.near_duplicate_classes(spark, sample).collect()
    assert sort_rows(actual) == brute_force_clusters(rows)
    assert np.count_nonzero([row.n_links for row in actual]) > 50


def test_families_spanning_multiple_tasks_match_brute_force(spark, many_partitions):
    texts = [apply_random_edits(generate_prose(0, 200), i % 5, i) for i in range(150)]
    texts += [apply_random_edits(generate_prose(1, 200), 1, i) for i in range(60)]
    texts += [make_numbered_text(10 * i, 90) for i in range(40)]
    # Add texts that share a profile but link only through shorter texts, then a second cluster centre.
    texts += [
        f"{generate_prose(2, 100)} {make_numbered_text(99 * n, 1 if n < 3 else 14)}"
        for n in range(30)
    ]
    texts += [apply_random_edits(texts[2], 1, 1_000 + i) for i in range(40)] + texts[
        :200:9
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_clusters(rows)
    assert (
        sort_rows(cluster_near_duplicates(docs_df, block_shingles=1_500).collect())
        == expected
    )
    deduplicated_df = keep_one_per_class(docs_df, block_shingles=1_500).select("doc_id")
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        {(class_id,) for _, class_id, _ in expected}
    )


@pytest.mark.parametrize("split", [0, 70])
def test_delta_encoded_sets_produce_same_links_as_full_sets(split):
    rng = np.random.default_rng(split)
    threshold = Fraction(4, 5)
    centre = np.arange(200) < 30
    membership = centre ^ (
        rng.random((200, 200)) < np.where(np.arange(200) % 10, 0.015, 0.15)
    )
    overlaps = membership.astype(int) @ membership.T
    sizes = membership.sum(axis=1)
    copy_counts = rng.integers(1, 4, 200)
    adjacency = (9 * overlaps >= 4 * np.add.outer(sizes, sizes)) & ~np.eye(
        200, dtype=bool
    )
    if split:
        adjacency[:split, :split] = adjacency[split:, split:] = False
    rows, members = np.nonzero(membership ^ centre)
    deltas = ShingleSets.of_hashes(members, np.searchsorted(rows, np.arange(201)))
    surplus = compute_surplus(sizes, 30, (centre & ~membership).sum(axis=1), threshold)
    roots, link_counts = cluster_similar_sets(
        deltas, surplus, copy_counts, split, threshold
    )
    assert adjacency.sum() > 200 and list(link_counts) == list(adjacency @ copy_counts)
    reachability = np.linalg.matrix_power(adjacency | np.eye(200, dtype=bool), 256)
    assert list(roots) == list(reachability.argmax(axis=1))


@pytest.fixture
def shipments(monkeypatch) -> tuple[Mock, Mock]:
    """Spy on the large-family texts partitioned into blocks and the blocks shuffled to tiles."""
    partition_spy = Mock(wraps=shared_shingles)
    tile_spy = Mock(wraps=large_families.costly_groups)
    monkeypatch.setattr(large_families, "shared_shingles", partition_spy)
    monkeypatch.setattr(large_families, "costly_groups", tile_spy)
    return partition_spy, tile_spy


def make_near_duplicates_df(spark, num_copies: int, num_words: int):
    text = generate_prose(0, num_words)
    return make_documents_df(
        spark,
        ((doc_id, apply_random_edits(text, 3, doc_id)) for doc_id in range(num_copies)),
    )


def test_shuffle_size_scales_linearly_with_near_duplicate_count(spark, shipments):
    def measure_shuffle_size(num_copies: int) -> np.ndarray:
        clusters_df = cluster_near_duplicates(
            make_near_duplicates_df(spark, num_copies, 200)
        )
        assert clusters_df.filter("class_id = 0").count() == num_copies
        texts_df, blocks_df = (spy.call_args.args[0] for spy in shipments)
        block_bytes_expr = "sum(24 * size(sets) + 8 * size(flatten(sets.difference)))"
        size_queries = (
            (texts_df, "sum(octet_length(text))"),
            (blocks_df, block_bytes_expr),
        )
        return np.sum(
            [
                df.selectExpr("count(*)", bytes_expr).first()
                for df, bytes_expr in size_queries
            ],
            axis=0,
        )

    assert list(
        measure_shuffle_size(16_000) / measure_shuffle_size(4_000)
    ) == pytest.approx([4, 4], abs=0.5)


def test_deduplication_skips_comparing_already_connected_texts(spark, shipments):
    assert (
        keep_one_per_class(
            make_near_duplicates_df(spark, 3_000, 230), block_shingles=4_000
        ).count()
        == 1
    )
    shuffled_counts = [
        call.args[0].select(explode("sets")).count()
        for call in shipments[1].call_args_list
    ]
    # Without this pruning, each of about two dozen blocks would be compared with all the others.
    assert sum(shuffled_counts) < 4 * 3_000


def make_revision_copies(
    starts: list[int], num_copies: int, edit_counts: tuple[int, ...] = (2,)
) -> list[str]:
    """Return edited copies of the revisions at ``starts``, plus a sparse chain of texts linking them."""
    chain = [
        make_numbered_text(start, 900) for start in range(min(starts), max(starts), 45)
    ]
    return chain + [
        apply_random_edits(
            make_numbered_text(start, 900),
            edit_counts[i % len(edit_counts)],
            100_000 * start + i,
        )
        for start in starts
        for i in range(num_copies)
    ]


def test_similar_dissimilar_and_borderline_revisions_match_brute_force(
    spark, many_partitions
):
    # Revisions offset by up to 100 words are linked; each edit reduces that margin by about five.
    texts = make_revision_copies([0, 60, 150, 400, 470], 70, (1, 2, 2, 3, 3, 14))
    texts += texts[::11] + make_revision_copies([5_000, 5_095], 50)
    rows = list(zip(random.Random(1).sample(range(2_000), len(texts)), texts))
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_clusters(rows)
    assert (
        sort_rows(cluster_near_duplicates(docs_df, block_shingles=4_000).collect())
        == expected
    )
    deduplicated_df = keep_one_per_class(docs_df, block_shingles=4_000).select("doc_id")
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        {(class_id,) for _, class_id, _ in expected}
    )


def test_revision_copies_are_shuffled_about_once_regardless_of_count(spark, shipments):
    for num_copies in (250, 1_000):
        texts = make_revision_copies([0, 55, 300, 600], num_copies)
        clusters_df = cluster_near_duplicates(
            make_documents_df(spark, enumerate(texts)), block_shingles=20_000
        )
        link_histogram_df = (
            clusters_df.filter("class_id = 0")
            .groupBy(expr(f"n_links div {num_copies}"))
            .count()
        )
        assert all(
            dict(link_histogram_df.collect())[num_revisions] >= 2 * num_copies
            for num_revisions in (1, 2)
        )
        shuffled_count = shipments[1].call_args.args[0].select(explode("sets")).count()
        # With a single centre, each of dozens of blocks would be compared with all the others.
        assert shuffled_count < 1.5 * len(texts)


def test_shared_boilerplate_does_not_trigger_cross_block_comparisons(spark, shipments):
    texts = [f"{generate_prose(0, 220)} {generate_prose(i, 80)}" for i in range(1, 150)]
    texts += [
        apply_random_edits(text, 1 + i % 7, i) for i, text in enumerate(texts[:40])
    ]
    partition_spy, tile_spy = shipments
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), block_shingles=6000
    )
    assert sort_rows(clusters_df.collect()) == brute_force_clusters(
        list(enumerate(texts))
    )
    assert partition_spy.call_args.args[0].count() > 150
    assert tile_spy.call_args.args[0].filter("high > 0 or size(sets) > 2").isEmpty()


def test_texts_longer_than_a_block_are_linked_once(spark):
    rows = [(doc_id, make_numbered_text(10 * doc_id, 300)) for doc_id in range(12)]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), block_shingles=250
    )
    assert sort_rows(clusters_df.collect()) == brute_force_clusters(rows)


def test_edge_cases_and_borderline_pairs_match_brute_force(spark):
    borderline = [
        make_numbered_text(0, 90),
        make_numbered_text(10, 90),
        make_numbered_text(1000, 90),
        make_numbered_text(1010, 91),
    ]
    rows = edge_case_rows() + list(
        enumerate([*borderline, "two words", "Two\nWORDS", "two words more"])
    )
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows))
    assert sort_rows(clusters_df.collect()) == brute_force_clusters(rows)


def test_duplicate_doc_ids_preserve_all_links(spark):
    first_text = generate_prose(1, 200)
    second_text = generate_prose(2, 200)
    rows = [
        (1, first_text),
        (1, second_text),
        (2, first_text),
        (3, apply_random_edits(second_text, 1, 1)),
        (3, generate_prose(3)),
    ]
    expected = [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (3, 3, 0)]
    assert (
        sort_rows(cluster_near_duplicates(make_documents_df(spark, rows)).collect())
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    rows = [
        (1, text, "fr"),
        (1, text, "de"),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
    ]
    rows += [(3, "a"), (3, "b"), (4, "b")]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit(7) for name in ("digest", "leaf")}
    )
    docs_df = docs_df.select(*reversed(docs_df.columns))
    actual = keep_one_per_class(docs_df).collect()
    expected = [(1, text, "de"), (3, "a", None), (3, "b", None), (None, text, None)]
    assert sort_rows((row.doc_id, row.text, row.lang) for row in actual) == expected
    assert set(actual) < set(docs_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
