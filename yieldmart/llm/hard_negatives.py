"""Mine (anchor, positive, hard negative) triplets for contrastive training.

A hard negative scores highly against the anchor, but not so highly that it is likely to be a
mislabelled positive. Its score must therefore fall in a window below the positive's score.

Anchors are range-partitioned into blocks by label and direction, so each block holds nearby
anchors. A minimum spanning tree is built per block. Candidates are hash-partitioned into shards,
and each task traverses one tree against one shard (``anchor_tree``). Spark then merges the
per-shard top-k results. The search runs twice: once for positives, which are joined only to blocks
containing their label, and once for negatives. Block and shard sizes are bounded regardless of
label skew, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    transform,
    xxhash64,
)

from yieldmart.llm.anchor_tree import INT64_MAX, Anchor, TreeWalk, minimum_spanning_tree
from yieldmart.llm.arrays import numbers
from yieldmart.llm.frames import (
    costly_groups,
    num_parts,
    get_shuffle_partitions,
    salt_skewed_keys,
)
from yieldmart.operators.skew import salted_join
from yieldmart.sources.scratch import materialize

_HIT_COLUMNS = ("anchor_id", "variant", "window", "vec_id", "score")
# Minimum weight per vector, which caps the number of vectors in a block or shard.
_MIN_WEIGHT = 64
_DIRECTION_COMPONENTS = 16


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``greatest_percent`` of its positive's
    score. Block and shard sizes, measured in vector components, only affect partitioning.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    greatest_percent: int = 90
    block_components: int = 1 << 16
    shard_components: int = 1 << 19

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return a negative's inclusive integer score range; empty if ``positive_score`` < 0."""
        lower, upper = (
            p * positive_score for p in (self.least_percent, self.greatest_percent)
        )
        return -(-lower // 100), upper // 100


def quantize_vectors(
    df: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Quantize each component x to floor(scale * x); return ``vec_id``, ``label`` and ``weights``.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    values = col(column).cast("array<double>")
    weights = transform(values, lambda x: floor(x * scale)).alias("weights")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return df.filter(is_finite).select("vec_id", "label", weights)


def mine_negatives(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Find the top candidates with a different label in each anchor-positive pair's score window.

    Both inputs need ``vec_id``, ``label`` and integer ``weights``. Other columns are ignored, and
    rows with a null in these columns or inside ``weights`` are dropped. The output columns are
    ``anchor_id``, ``positive_id``, ``rank`` (one-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Scores are exact inner products clamped to the long range, with the shorter vector zero-padded.
    Positives are the top-scoring candidates with the anchor's label and a different id. Ties go to
    the smaller id. Anchors are deduplicated, while duplicate candidates are each ranked separately.
    Anchors without a positive, positives without a negative and empty inputs produce no rows.
    """
    candidates = materialize(_prepare_vectors(candidates), "candidates")
    candidates, total_weight = salt_skewed_keys(
        candidates, "lot", _weight(), config.shard_components
    )
    trees, num_blocks = _build_anchor_trees(
        _prepare_vectors(anchors).distinct(), config.block_components
    )
    # With few blocks, use smaller shards to maintain parallelism.
    target_shards = num_parts(get_shuffle_partitions(trees), num_blocks)
    max_shards = num_parts(total_weight, config.shard_components // 8 + 1)
    num_shards = max(
        num_parts(total_weight, config.shard_components), min(target_shards, max_shards)
    )
    candidates = candidates.withColumn(
        "shard", pmod("lot", lit(num_shards)).cast("int")
    )

    def find_top_k(
        queries: DataFrame, targets: DataFrame, search_fn: Callable, k: int
    ) -> DataFrame:
        queries, targets = (
            costly_groups(df, num_blocks * num_shards, "block", "shard")
            for df in (
                queries.withColumn("shard", _explode_part_ids(num_shards)),
                targets.drop("lot"),
            )
        )
        hits = queries.cogroup(targets).applyInArrow(
            search_fn, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        )
        rank_window = Window.partitionBy(*_HIT_COLUMNS[:3]).orderBy(
            desc("score"), "vec_id"
        )
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    def find_positives(tree: pa.Table, shard: pa.Table) -> pa.Table:
        windows = [[(-INT64_MAX, INT64_MAX)]] * len(tree)
        return _search(tree.sort_by("step"), shard, windows, True, config.positives)

    def find_negatives(tree: pa.Table, shard: pa.Table) -> pa.Table:
        tree = tree.sort_by("step")
        windows = [
            list(map(config.window, scores or []))
            for scores in tree["scores"].to_pylist()
        ]
        return _search(tree, shard, windows, False, config.negatives)

    label_blocks = materialize(
        trees.select("label", "block").distinct(), "label-blocks"
    )
    positive_candidates = salted_join(candidates, label_blocks, ["label"])
    positives = materialize(
        find_top_k(trees, positive_candidates, find_positives, config.positives),
        "positives",
    )
    anchor_key = ["anchor_id", "variant"]
    scores = sort_array(collect_list("score"), asc=False).alias("scores")
    scored_trees = trees.join(
        positives.groupBy(*anchor_key).agg(scores), anchor_key, "left"
    )
    negative_candidates = candidates.withColumn("block", _explode_part_ids(num_blocks))
    positive_pairs = positives.selectExpr(
        *anchor_key,
        "bigint(rank - 1) as window",
        "vec_id as positive_id",
        "score as positive_score",
    )
    return (
        find_top_k(scored_trees, negative_candidates, find_negatives, config.negatives)
        .join(positive_pairs, [*anchor_key, "window"])
        .selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id as negative_id",
            "positive_score",
            "score as negative_score",
        )
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    columns = [col("vec_id").cast("long"), "label", col("weights").cast("array<long>")]
    valid_df = df.select(*columns).dropna().filter(forall("weights", isnotnull))
    return valid_df.withColumn("lot", xxhash64(*valid_df.columns))


def _weight() -> Column:
    return greatest(size("weights"), lit(_MIN_WEIGHT))


def _explode_part_ids(part_count: int) -> Column:
    return explode(sequence(lit(0), lit(part_count - 1)))


def _build_anchor_trees(
    anchors: DataFrame, block_components: int
) -> tuple[DataFrame, int]:
    """Partition anchors into blocks and build a minimum spanning tree per block.

    Return the anchors with ``block``, ``step``, ``parent`` and ``distance``, and the block count.
    """

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by([("anchor_id", "ascending"), ("variant", "ascending")])
        order, parents, distances = minimum_spanning_tree(_rows(block))
        tree = block.take(order).append_column("step", pa.array(np.arange(len(block))))
        return tree.append_column("parent", [parents]).append_column(
            "distance", [distances]
        )

    anchors = anchors.withColumnsRenamed({"vec_id": "anchor_id", "lot": "variant"})
    anchors = materialize(anchors, "anchors")
    num_blocks = num_parts(anchors.agg(F.sum(_weight())).first()[0], block_components)
    sign_bits = transform(F.slice("weights", 1, _DIRECTION_COMPONENTS), lambda x: x < 0)
    partitioned = anchors.repartitionByRange(num_blocks, "label", sign_bits, "variant")
    # Range boundaries are sampled, so materialize the block assignments before using them.
    partitioned = materialize(
        partitioned.withColumn("block", spark_partition_id()), "anchor-blocks"
    )
    num_blocks = 1 + (partitioned.agg(F.max("block")).first()[0] or 0)
    schema = f"{partitioned.schema.toDDL()}, step long, parent long, distance double"
    trees = costly_groups(partitioned, num_blocks, "block").applyInArrow(
        build_tree, schema
    )
    return materialize(trees, "anchor-trees"), num_blocks


def _rows(vectors: pa.Table) -> list[np.ndarray]:
    return [numbers(weights.values) for weights in vectors["weights"]]


def _bucket_by_length(shard: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Bucket a shard by vector length, so one long vector doesn't force padding on all the rest."""
    lengths = numbers(shard["weights"].combine_chunks().value_lengths())
    _, bucket_ids = np.frexp(lengths)
    for bucket_id in np.unique(bucket_ids):
        bucket = shard.filter(bucket_ids == bucket_id)
        bucket_lengths = lengths[bucket_ids == bucket_id]
        matrix = np.zeros((len(bucket), bucket_lengths.max()), np.int64)
        matrix[np.arange(bucket_lengths.max()) < bucket_lengths[:, None]] = (
            bucket["weights"].combine_chunks().flatten()
        )
        yield bucket, matrix


def _search(
    tree: pa.Table, shard: pa.Table, windows: list, same_label: bool, k: int
) -> pa.Table:
    hits = [np.zeros((len(_HIT_COLUMNS), 0), np.int64)]
    if len(tree) and len(shard):
        edges = (tree[name].to_pylist() for name in ("parent", "distance"))
        anchors = list(map(Anchor, _rows(tree), *edges, windows))
        anchor_ids = numbers(tree["anchor_id"])
        variants = numbers(tree["variant"])
        for bucket, matrix in _bucket_by_length(shard.sort_by("vec_id")):
            all_labels = pa.chunked_array(
                tree["label"].chunks + bucket["label"].chunks
            ).combine_chunks()
            anchor_labels, labels = np.split(
                numbers(all_labels.dictionary_encode().indices), [len(tree)]
            )
            candidate_ids = numbers(bucket["vec_id"])
            eligible = (
                (
                    (labels == label) & (candidate_ids != anchor_id)
                    if same_label
                    else labels != label
                )
                for label, anchor_id in zip(anchor_labels, anchor_ids)
            )
            for step, window, indices, scores in TreeWalk(anchors, matrix).best(
                eligible, k
            ):
                columns = (
                    anchor_ids[step],
                    variants[step],
                    window,
                    candidate_ids[indices],
                    scores,
                )
                hits.append(np.stack(np.broadcast_arrays(*columns)))
    return pa.table(list(np.hstack(hits)), names=_HIT_COLUMNS)
