"""Candidate search with a MinHash LSH forest (Bawa, Condie and Ganesan 2005).

In each tree a text is labelled with eight MinHash digits. Sorting the labels flattens the tree's
prefix trie: a node is a run of labels with a common prefix. Texts of similarity s share a node of
depth d in some tree with probability 1 - (1 - s^d)^trees. All trees are traversed bottom-up
together, only as far as needed to find the corpus's least similar link with the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
    zip_with,
)

from yieldmart.llm.arrays import chain_hashes, to_list_array, numbers, to_struct_array
from yieldmart.llm.frames import apply_text_kernel
from yieldmart.llm.shingles import minhash_signatures, shingle_hashes
from yieldmart.sources.scratch import materialize

MAX_DEPTH = 8
_LOW_BIT_OF_EACH_DIGIT = 0x0101010101010101


@dataclass(frozen=True)
class LSHForest:
    """Finds each pair of at least ``threshold`` similarity with probability ``recall`` or more."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    recall: float = 0.9999

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point error."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def depth_for(self, similarity: float) -> int:
        """Return the longest prefix length that achieves the target recall at this similarity."""
        for depth in range(MAX_DEPTH, 0, -1):
            if 1 - (1 - similarity**depth) ** self.trees >= self.recall:
                return depth
        raise ValueError(
            f"{self.trees} trees are too few for a recall of {self.recall}"
        )


def signature(forest: LSHForest) -> Column:
    """Return a struct of the shingle count (``size``) and per-tree ``labels`` of ``text``."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, forest.shingle_words)
        digits = minhash_signatures(hashes, offsets, forest.trees * MAX_DEPTH)
        labels = digits.view(">i8").astype(np.int64).ravel()
        label_offsets = np.arange(len(offsets)) * forest.trees
        return to_struct_array(
            size=np.diff(offsets), labels=to_list_array(labels, label_offsets)
        )

    return apply_text_kernel(
        lambda: compute_signatures, "size long, labels array<long>"
    )


def trie_neighbours(leaves: DataFrame, forest: LSHForest) -> DataFrame:
    """Return edges (``leaf``, ``other``) spanning every trie node, with the matched ``depth``.

    Edges of depth d or more connect exactly the leaves that share a d-digit prefix. A leaf has one
    edge per tree, regardless of node size. At batch boundaries, ``other`` is a hash identifying a
    node, since the node may continue into the next batch.
    """
    min_depth = forest.depth_for(forest.threshold)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_trie_edges(batch, min_depth) for batch in batches if len(batch))

    sort_keys = ["tree", "label", "leaf"]
    return materialize(
        leaves.select(posexplode("labels").alias("tree", "label"), "leaf")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_edges, "leaf long, other long, depth long")
        .groupBy("leaf", "other")
        .agg(F.max("depth").alias("depth")),
        "trie-edges",
    )


def required_prefix_depth(
    leaves: DataFrame, neighbours: DataFrame, forest: LSHForest
) -> int:
    """Return the prefix depth needed for the least similar neighbours that could be a link.

    When all near-duplicates are highly similar, long prefixes suffice, and texts that only share
    boilerplate do not become candidates.
    """
    n_digits = forest.trees * MAX_DEPTH
    margin = 4 * math.sqrt(forest.threshold * (1 - forest.threshold) / n_digits)
    other_labels = leaves.select(
        col("leaf").alias("other"), col("labels").alias("theirs")
    )
    hamming_distance = aggregate(
        zip_with("labels", "theirs", _count_differing_digits),
        lit(0),
        lambda acc, x: acc + x,
    )
    min_similarity = (
        neighbours.join(leaves.select("leaf", "labels"), "leaf")
        .join(other_labels, "other")
        .select((1 - hamming_distance / n_digits).alias("estimate"))
        .agg(F.min(when(col("estimate") >= forest.threshold - margin, col("estimate"))))
        .first()[0]
    )
    return forest.depth_for(max(forest.threshold, (min_similarity or 0) - margin))


def candidate_edges(leaves: DataFrame, forest: LSHForest) -> DataFrame:
    """Return edges connecting all potentially similar rows, given ``leaf`` and ``labels``."""
    neighbours = trie_neighbours(leaves, forest)
    depth = required_prefix_depth(leaves, neighbours, forest)
    return neighbours.filter(col("depth") >= depth).select("leaf", "other")


def _count_differing_digits(first: Column, second: Column) -> Column:
    bits = (shiftrightunsigned(first.bitwiseXOR(second), bit) for bit in range(8))
    return bit_count(
        reduce(lambda acc, x: acc.bitwiseOR(x), bits).bitwiseAND(_LOW_BIT_OF_EACH_DIGIT)
    )


def _trie_edges(batch: pa.RecordBatch, min_depth: int) -> pa.RecordBatch:
    """Link each leaf to the first leaf of the deepest node that it shares with its predecessor."""
    tree, label = (numbers(batch[name]).astype(np.uint64) for name in ("tree", "label"))
    leaf = numbers(batch["leaf"])
    indices = np.arange(len(batch))
    is_unlinked = np.ones(len(batch), bool)
    boundary_idx = indices[[0, -1]]
    edges = []
    for depth in range(MAX_DEPTH, min_depth - 1, -1):
        prefix = label >> np.uint64(8 * (MAX_DEPTH - depth))
        is_node_start = np.append(
            True, (prefix[1:] != prefix[:-1]) | (tree[1:] != tree[:-1])
        )
        node_starts = np.maximum.accumulate(indices * is_node_start)
        linked_idx = np.flatnonzero(is_unlinked & ~is_node_start)
        is_unlinked &= is_node_start
        node_hashes = chain_hashes(
            tree[boundary_idx] * MAX_DEPTH + depth, prefix[boundary_idx]
        ).view(np.int64)
        other = np.append(leaf[node_starts[linked_idx]], node_hashes)
        edges.append(
            [
                leaf[np.append(linked_idx, boundary_idx)],
                other,
                np.full(len(other), depth),
            ]
        )
    return pa.record_batch(list(np.hstack(edges)), names=["leaf", "other", "depth"])
