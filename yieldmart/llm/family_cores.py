"""Cluster a near-duplicate family around multiple centres and prune pairs with distance bounds.

The *distance* between two profiles is the size of the symmetric difference of their ``difference``
sets. For a threshold t / b, a profile's *reach* is ``surplus + (t + b) * size(difference)``. The
linking rule from ``set_links`` then holds for any centre:

    A and B are linked if   reach(A) + reach(B) >= (t + b) * distance(A, B).

A *core* is a set of profiles that need no pairwise comparison, such as those within reach of the
same centre. Each revision of a heavily duplicated text has its own core. By the triangle
inequality, the distance between two profiles differs from the distance between their centres by at
most the sum of their *radii* (each profile's distance to its centre). Cores are bucketed by radius
into *shells* so that a few outliers do not loosen the bounds, and most shell pairs are either fully
linked or fully unlinked. Only the remaining pairs and the profiles not assigned to a core need to
be compared. The number of cores and shells therefore affects performance, but never the result.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from yieldmart.operators.skew import salted_join
from yieldmart.sources.scratch import materialize

NO_CORE = -1
SHELL_KEY = ["family", "core", "shell"]

_CORE_KEY = ["family", "core"]
_SEARCHES, _CORES_PER_SEARCH, _SHELLS = 3, 16, 8
# Minimum weight per profile, which caps the number of profiles in a block.
_MIN_WEIGHT = 32


class Shells(NamedTuple):
    """``profiles`` with their ``shell``, and the distances (``gaps``) between core centres.

    A profile's ``least`` is ``reach - radius`` and its ``most`` is ``reach + radius``. Radii and
    gaps are scaled by t + b.
    """

    profiles: DataFrame
    gaps: DataFrame

    @classmethod
    def of_one_core(cls, profiles: DataFrame) -> Shells:
        """Build shells without computing distances, for families with at most one core."""
        gaps = profiles.selectExpr(*_CORE_KEY, "core as other_core", "0 as gap").limit(
            0
        )
        return cls(
            profiles.withColumns(dict.fromkeys(("shell", "least", "most"), lit(0))),
            gaps,
        )

    @classmethod
    def measured(cls, profiles: DataFrame, threshold: Fraction) -> Shells:
        """Build shells from each profile's distance to the majority centre of its core."""
        assigned = profiles.filter(col("core") != NO_CORE)
        centres = materialize(
            compute_majority_centres(assigned, _CORE_KEY, "difference"), "core-centres"
        )
        other_centres = centres.selectExpr(
            "family", "core as other_core", "centre as other_centre"
        )
        gap = _distance("centre", "other_centre", threshold).alias("gap")
        shell_expr = f"least({_SHELLS} * radius div greatest(reach, 1), {_SHELLS})"
        bucketed = (
            salted_join(profiles, centres, _CORE_KEY, "left")
            .withColumn(
                "radius", zeroifnull(_distance("difference", "centre", threshold))
            )
            .withColumn("reach", _reach(threshold))
            .selectExpr(
                *profiles.columns,
                f"{shell_expr} as shell",
                "reach - radius as least",
                "reach + radius as most",
            )
        )
        gaps = centres.join(other_centres, "family").select(
            *_CORE_KEY, "other_core", gap
        )
        return cls(materialize(bucketed, "shelled-profiles"), gaps)

    def pairs(self, block_shingles: int) -> DataFrame:
        """Pair each shell with every ``other`` in its family: ``linked``, ``in_doubt`` or neither.

        Each shell carries its total ``copies``, a representative leaf as ``root``, and its block
        ids in ``blocks``. Blocks of unassigned profiles are numbered first. A family has at most a
        few hundred shells, regardless of its size.
        """
        num_blocks = ceil(F.sum(_weight()) / block_shingles)
        block_end = F.sum(num_blocks).over(
            Window.partitionBy("family").orderBy("core", "shell")
        )
        shells = self.profiles.groupBy(*SHELL_KEY).agg(
            sequence(block_end - num_blocks, block_end - 1).alias("blocks"),
            F.sum("copies").alias("copies"),
            F.min("leaf").alias("root"),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )
        other_shells = shells.selectExpr(
            "family", "core as other_core", "struct(*) as other"
        )
        both_assigned = f"core != {NO_CORE} and other.core != {NO_CORE}"
        return (
            shells.join(other_shells, "family")
            .join(self.gaps, [*_CORE_KEY, "other_core"], "left")
            .selectExpr(
                "*",
                f"{both_assigned} and (core = other.core or least + other.least >= gap) as linked",
                f"{both_assigned} and core != other.core and most + other.most < gap as apart",
            )
            .withColumn("in_doubt", expr("not linked and not apart"))
        )


def compute_majority_centres(
    sets: DataFrame, key_cols: list[str], column: str
) -> DataFrame:
    """Compute each key's ``centre``: the members that appear in more than half of its sets.

    The centre may be empty, and is less than twice the mean set size.
    """
    is_majority = 2 * col("holders") > col("count")
    return (
        sets.select(*key_cols, explode_outer(column).alias("member"))
        .groupBy(*key_cols, "member")
        .agg(count("*").alias("holders"))
        .join(sets.groupBy(*key_cols).count(), key_cols)
        .groupBy(*key_cols)
        .agg(collect_list(when(is_majority, col("member"))).alias("centre"))
    )


def find_additional_cores(
    profiles: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame | None:
    """Promote unassigned clusters larger than one block to cores; return None if there are none.

    Profiles are bucketed by the MinHash of ``difference``, and each large bucket's majority centre
    becomes a candidate. Every unassigned profile is then matched to the first candidate within its
    reach, so all profiles in a core are linked to each other.
    """
    result = None
    for iteration in range(_SEARCHES):
        unassigned = profiles.filter(col("core") == NO_CORE)
        bucketed = unassigned.withColumn("crowd", _minhash("difference", iteration))
        if (large_clusters := _find_large_clusters(bucketed, block_shingles)).isEmpty():
            break
        seed_profiles = salted_join(
            bucketed.drop("core"), large_clusters, ["family", "crowd"]
        )
        sorted_centres = sort_array(collect_list(struct("core", "centre"))).alias(
            "offers"
        )
        candidates = (
            compute_majority_centres(seed_profiles, _CORE_KEY, "difference")
            .groupBy("family")
            .agg(sorted_centres)
        )
        reachable = F.filter(
            "offers",
            lambda x: _distance("difference", x["centre"], threshold)
            <= _reach(threshold),
        )
        matches = salted_join(unassigned, candidates, ["family"], "left")
        matches = matches.withColumn("crowd", get(reachable, 0)["core"]).drop("offers")
        matches = materialize(matches, "tried-centres")
        if (
            large_clusters := _find_large_clusters(
                matches, block_shingles, iteration * _CORES_PER_SEARCH
            )
        ).isEmpty():
            break
        assigned = profiles.filter(col("core") != NO_CORE)
        result = profiles = assigned.unionByName(_assign_cores(matches, large_clusters))
    return result


def replace_cores_with_clusters(profiles: DataFrame, block_shingles: int) -> DataFrame:
    """Replace each family's cores with its largest clusters, identified by the ``crowd`` column."""
    max_cores = _SEARCHES * _CORES_PER_SEARCH
    return _assign_cores(
        profiles, _find_large_clusters(profiles, block_shingles, most=max_cores)
    )


def _find_large_clusters(
    profiles: DataFrame,
    block_shingles: int,
    id_offset: int = 0,
    most: int = _CORES_PER_SEARCH,
) -> DataFrame:
    """Return each family's largest multi-block clusters, with ``core`` ids after ``id_offset``."""
    rank = row_number().over(
        Window.partitionBy("family").orderBy(desc("weight"), "crowd")
    )
    return materialize(
        profiles.dropna(subset="crowd")
        .groupBy("family", "crowd")
        .agg(F.sum(_weight()).alias("weight"), count("*").alias("members"))
        .filter(f"weight > {block_shingles} and members > 1")
        .withColumn("place", rank)
        .filter(f"place <= {most}")
        .selectExpr("family", "crowd", f"place + {id_offset} as core"),
        "crowds",
    )


def _assign_cores(profiles: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = salted_join(profiles.drop("core"), clusters, ["family", "crowd"], "left")
    return materialize(joined.drop("crowd").fillna({"core": NO_CORE}), "cores")


def _weight() -> Column:
    return greatest(size("difference"), lit(_MIN_WEIGHT))


def _minhash(column: str, seed: int) -> Column:
    return array_min(transform(column, lambda member: xxhash64(member, lit(seed))))


def _reach(threshold: Fraction) -> Column:
    return col("surplus") + size("difference").cast("long") * sum(
        threshold.as_integer_ratio()
    )


def _distance(left: str | Column, right: str | Column, threshold: Fraction) -> Column:
    intersection_size = array_size(array_intersect(left, right))
    symmetric_diff_size = array_size(left) + array_size(right) - 2 * intersection_size
    return symmetric_diff_size.cast("long") * sum(threshold.as_integer_ratio())
