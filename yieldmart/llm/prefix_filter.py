"""Exact prefix filtering to split candidate families that are connected only by boilerplate.

Sort a family's shingles by ascending document frequency. Two texts with similarity t share at least
a fraction t of each text's shingles, so their rarest shared shingle is in both *prefixes*: the first
1 - t of the shingles, plus one (Chaudhuri, Ganti and Kaushik 2006). Connecting each text to the first
text containing each of its prefix shingles therefore keeps linked texts in the same component.
Boilerplate is frequent, so it appears only in the prefixes of texts with little other content. The
cost is linear in the family size.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from yieldmart.llm.arrays import to_list_array, numbers, sizes_to_offsets, concat_ranges
from yieldmart.llm.shingles import ShingleSets
from yieldmart.sources.scratch import materialize

_SHINGLE_COUNT_SCHEMA = (
    "family long, block long, shingle long, holders long, first long"
)
_TEXT_SCHEMA = "leaf long, copies long, size long, shared array<long>, ties array<long>"


def shared_shingles(
    dealt: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each ``leaf`` with its ``copies``, ``size`` and the shingles ``shared`` in its family.

    ``ties`` lists adjacent leaves; any two texts meeting ``threshold`` are connected via these edges.
    ``dealt`` needs ``family``, ``leaf``, ``copies``, ``text`` and a size-bounded ``block`` in the family.
    """

    def compute_shingle_stats(
        block: pa.Table,
    ) -> tuple[ShingleSets, np.ndarray, np.ndarray]:
        sets = ShingleSets.of(block["text"].combine_chunks(), shingle_words)
        doc_freqs = np.bincount(sets.columns)
        min_leaves = np.minimum.reduceat(
            numbers(block["leaf"])[sets.rows], sizes_to_offsets(doc_freqs)[:-1]
        )
        return sets, doc_freqs, min_leaves

    def count_block_shingles(block: pa.Table) -> pa.Table:
        sets, doc_freqs, min_leaves = compute_shingle_stats(block)
        keys = {
            name: pa.repeat(block[name][0], len(doc_freqs))
            for name in ("family", "block")
        }
        shingles = sets.shingles.view(np.int64)
        return pa.table(
            {**keys, "shingle": shingles, "holders": doc_freqs, "first": min_leaves}
        )

    def build_prefix_edges(block: pa.Table, totals: pa.Table) -> pa.Table:
        sets, doc_freqs, min_leaves = compute_shingle_stats(block)
        indices = np.searchsorted(
            sets.shingles, numbers(totals["shingle"]).view(np.uint64)
        )
        doc_freqs[indices], min_leaves[indices] = numbers(totals["holders"]), numbers(
            totals["first"]
        )
        # Shingles with equal frequency stay in hash order, which is consistent across blocks.
        rarest_first = np.lexsort((doc_freqs[sets.columns], sets.rows))
        numerator, denominator = (1 - threshold).as_integer_ratio()
        prefix_positions = concat_ranges(
            sizes_to_offsets(sets.sizes)[:-1], sets.sizes * numerator // denominator + 1
        )
        prefix_entries = rarest_first[prefix_positions]
        neighbors, neighbor_indices = np.unique(
            min_leaves[sets.columns[prefix_entries]], return_inverse=True
        )
        rows, neighbor_indices = np.divmod(
            np.unique(sets.rows[prefix_entries] * len(neighbors) + neighbor_indices),
            len(neighbors),
        )
        columns = sets.columns[rarest_first]
        is_shared = doc_freqs[columns] > 1
        shared = sets.shingles.view(np.int64)[columns[is_shared]]
        return pa.table(
            {
                "leaf": block["leaf"].combine_chunks(),
                "copies": block["copies"].combine_chunks(),
                "size": sets.sizes,
                "shared": to_list_array(
                    shared, sizes_to_offsets(is_shared)[sizes_to_offsets(sets.sizes)]
                ),
                "ties": to_list_array(
                    neighbors[neighbor_indices], sizes_to_offsets(np.bincount(rows))
                ),
            }
        )

    blocks = dealt.select("family", "block", "leaf", "copies", "text").groupBy(
        "family", "block"
    )
    partial_counts = materialize(
        blocks.applyInArrow(count_block_shingles, _SHINGLE_COUNT_SCHEMA),
        "shingle-tallies",
    )
    # Each block computes its local counts, so only shingles in multiple blocks need family totals.
    cross_block_totals = materialize(
        partial_counts.groupBy("family", "shingle")
        .agg(
            F.sum("holders").alias("holders"),
            F.min("first").alias("first"),
            count("*").alias("blocks"),
        )
        .filter("blocks > 1")
        .drop("blocks"),
        "spread-shingles",
    )
    totals_by_block = partial_counts.select("family", "block", "shingle").join(
        cross_block_totals, ["family", "shingle"]
    )
    cogrouped = blocks.cogroup(totals_by_block.groupBy("family", "block"))
    return cogrouped.applyInArrow(build_prefix_edges, _TEXT_SCHEMA)
