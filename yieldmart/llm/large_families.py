"""Exact similarity links within candidate families that are too large for a single task.

Texts are processed in their own partitions, and each stage reduces the data passed to the next:

1. Split the family by each text's rarest shingles (prefix filtering), which preserves all links.
   Shingles unique to one text are dropped, since they only contribute to its size.
2. Compute each subfamily's centre: the shingles present in most of its texts. A text's *profile* is
   its difference from the centre plus its surplus (``set_links``). Texts are grouped by profile.
3. Profiles with a non-negative surplus form a *core* and are all linked without comparison.
   Clusters around other centres become additional cores, and bounds resolve most links between two
   cores (``family_cores``).
4. Pack the profiles into blocks, thousands to a row, and shuffle each block only for comparison
   with the blocks whose links to it are still unresolved.

Counting links in a dense family without clusters requires pairwise comparison. When only connected
components are needed, each block is first compared with a single block, and the large components
found this way become the cores.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    md5,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from yieldmart.llm.arrays import numbers, sizes_to_offsets
from yieldmart.llm.family_cores import (
    NO_CORE,
    SHELL_KEY,
    Shells,
    replace_cores_with_clusters,
    compute_majority_centres,
    find_additional_cores,
)
from yieldmart.llm.frames import costly_groups
from yieldmart.llm.lsh_forest import LSHForest
from yieldmart.llm.prefix_filter import shared_shingles
from yieldmart.llm.set_links import is_similar, cluster_similar_sets, compute_surplus
from yieldmart.llm.shingles import ShingleSets
from yieldmart.operators.components import connected_components
from yieldmart.operators.skew import salted_join
from yieldmart.sources.scratch import materialize

LINKS_SCHEMA = "leaf long, root long, links long"


def find_families(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``leaf`` to its ``family``, the smallest id in its component."""
    components = connected_components(edges)
    roots = components.select("component", "component").distinct()
    return components.union(roots).toDF("leaf", "family")


def compute_large_family_links(
    candidates: DataFrame, forest: LSHForest, block_shingles: int, count_links: bool
) -> DataFrame:
    """Return rows of a ``leaf``, a ``root`` it is connected to, and a partial ``links`` count.

    ``candidates`` has ``family``, ``leaf``, ``copies``, ``text`` and a ``block`` of bounded size.
    Without ``count_links``, connectivity is the same but the link counts are incomplete.
    """
    texts = _with_profiles(candidates, forest)
    profiles = materialize(
        texts.groupBy("profile", "family", "surplus", "difference")
        .agg(F.min("leaf").alias("leaf"), F.sum("copies").alias("copies"))
        .withColumn("core", when(col("surplus") >= 0, 0).otherwise(NO_CORE)),
        "profiles",
    )
    threshold = forest.exact_threshold
    blocks = _ProfileBlocks(Shells.of_one_core(profiles), block_shingles)
    if blocks.widest_rim > 1:
        if count_links:
            with_cores = find_additional_cores(profiles, threshold, block_shingles)
        else:
            initial_edges = blocks.links(threshold, first_only=True).select(
                "leaf", "root"
            )
            clustered = profiles.join(
                find_families(initial_edges).toDF("leaf", "crowd"), "leaf", "left"
            )
            with_cores = replace_cores_with_clusters(
                materialize(clustered, "classed-profiles"), block_shingles
            )
        if with_cores is not None:
            blocks = _ProfileBlocks(
                Shells.measured(with_cores, threshold), block_shingles
            )

    links = blocks.links(threshold)
    totals = profiles.join(
        links.groupBy("leaf").agg(F.sum("links").alias("links")), "leaf"
    ).select(
        "profile",
        col("leaf").alias("root"),
        "links",
        is_similar(_size("difference"), 2 * col("surplus"), threshold).alias(
            "links_twins"
        ),
        col("copies").alias("twins"),
    )
    return (
        salted_join(texts.select("profile", "leaf", "copies"), totals, ["profile"])
        .selectExpr(
            "leaf", "root", "links + if(links_twins, twins - copies, 0) as links"
        )
        .filter("links > 0")
        .unionByName(links.filter("leaf != root").withColumn("links", lit(0)))
    )


def _size(array: str | Column) -> Column:
    return size(array).cast("long")


def _with_profiles(candidates: DataFrame, forest: LSHForest) -> DataFrame:
    threshold = forest.exact_threshold
    texts = materialize(
        shared_shingles(candidates, forest.shingle_words, threshold), "shared-shingles"
    )
    subfamilies = find_families(texts.select("leaf", explode("ties")))
    texts = materialize(texts.drop("ties").join(subfamilies, "leaf"), "parted-families")
    centres = compute_majority_centres(texts, ["family"], "shared")
    centre = col("centre")
    missing = col("missing")
    profiled = (
        salted_join(texts, centres, ["family"])
        .withColumn("missing", array_except(centre, "shared"))
        .select(
            "family",
            "leaf",
            "copies",
            compute_surplus(
                col("size"), _size(centre), _size(missing), threshold
            ).alias("surplus"),
            sort_array(concat(missing, array_except("shared", centre))).alias(
                "difference"
            ),
        )
    )
    profile_hash = unhex(md5(struct("family", "surplus", "difference").cast("string")))
    return materialize(profiled.withColumn("profile", profile_hash), "profiled-texts")


class _ProfileBlocks:
    """Each family's profiles packed into blocks, with a plan of the block pairs to compare."""

    def __init__(self, shells: Shells, block_shingles: int) -> None:
        plan = (
            shells.pairs(block_shingles)
            .groupBy(*SHELL_KEY, "blocks", "root")
            .agg(
                expr("sum(other.copies) filter (where linked) as linked_copies"),
                expr("collect_list(other.root) filter (where linked) as linked_roots"),
                expr(
                    "flatten(collect_list(other.blocks) filter (where in_doubt)) as partners"
                ),
            )
        )
        self._plan = materialize(plan, "family-plans")
        totals = self._plan.selectExpr(
            f"max(size(blocks)) filter (where core = {NO_CORE})",
            "sum(size(blocks) * (size(partners) + 1L)) div 2",
        )
        self.widest_rim, self._tiles = (total or 0 for total in totals.first())
        layout_exprs = (
            "blocks[0] as first",
            "size(blocks) as width",
            "size(partners) > 0 as is_sent",
        )
        shell_layouts = self._plan.selectExpr(
            *SHELL_KEY, "root", "linked_copies", *layout_exprs
        )
        self._placed = salted_join(shells.profiles, shell_layouts, SHELL_KEY)

    def links(self, threshold: Fraction, first_only: bool = False) -> DataFrame:
        """Return the links resolved by bounds plus those found by comparing blocks.

        With ``first_only``, only pairs that include the first block are compared.
        """

        def compare(block_pair: pa.Table) -> pa.Table:
            return _compare_blocks(block_pair, threshold)

        block_pairs = costly_groups(
            self._sent(first_only), max(self._tiles, 1), "family", "low", "high"
        )
        core_profiles = self._placed.filter(col("core") != NO_CORE)
        resolved_links = core_profiles.selectExpr(
            "leaf", "root", "linked_copies - copies"
        )
        root_edges = self._plan.selectExpr("root as leaf", "explode(linked_roots)", "0")
        all_links = (
            block_pairs.applyInArrow(compare, LINKS_SCHEMA)
            .union(resolved_links)
            .union(root_edges)
        )
        return materialize(all_links, "profile-links")

    def _sent(self, first_only: bool) -> DataFrame:
        """Replicate each block once per block pair (``low``, ``high``) that it belongs to."""
        partners_expr = (
            "filter(partners, p -> least(block, p) = 0)" if first_only else "partners"
        )
        block_partners = self._plan.selectExpr(
            "family", "explode(blocks) as block", "partners"
        )
        return (
            self._placed.filter("is_sent")
            .groupBy("family", expr("first + pmod(xxhash64(leaf), width) as block"))
            .agg(
                collect_list(struct("leaf", "copies", "surplus", "difference")).alias(
                    "sets"
                )
            )
            .join(block_partners, ["family", "block"])
            .withColumn("partner", explode(expr(partners_expr)))
            .selectExpr(
                "family",
                "least(block, partner) as low",
                "greatest(block, partner) as high",
                "sets",
            )
        )


def _compare_blocks(block_pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a block with itself or with another block. One block of a pair may be missing."""
    *numeric_fields, differences = (
        block_pair["sets"].combine_chunks().flatten().flatten()
    )
    leaf, copies, surplus = map(numbers, numeric_fields)
    root = np.arange(len(leaf))
    links = np.zeros_like(leaf)
    if len(block_pair) == 2 or block_pair["low"][0] == block_pair["high"][0]:
        offsets = sizes_to_offsets(numbers(differences.value_lengths()))
        sets = ShingleSets.of_hashes(numbers(differences.flatten()), offsets)
        root, links = cluster_similar_sets(
            sets, surplus, copies, len(block_pair["sets"][0]) % len(leaf), threshold
        )
    return pa.table({"leaf": leaf, "root": leaf[root], "links": links})
