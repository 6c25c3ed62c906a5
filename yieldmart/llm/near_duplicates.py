"""Cluster near-duplicate documents and count links with a Jaccard self-join on word shingles.

Identical texts are deduplicated into one *leaf*. The LSH forest groups leaves into candidate
*families*, and links are verified exactly within each family. Each text is therefore shuffled to
one family rather than once per pair, and pairs are never materialized as rows. Families too large
for one task are handled by ``large_families``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from yieldmart.llm.arrays import numbers
from yieldmart.llm.frames import (
    read_corpus_table,
    named,
    temp_column_name,
    sanitize_text,
)
from yieldmart.llm.large_families import (
    LINKS_SCHEMA,
    find_families,
    compute_large_family_links,
)
from yieldmart.llm.lsh_forest import LSHForest, candidate_edges, signature
from yieldmart.llm.set_links import cluster_similar_sets, compute_surplus
from yieldmart.llm.shingles import ShingleSets
from yieldmart.sources.scratch import materialize

BLOCK_SHINGLES = 1 << 18
# Minimum weight per text, which bounds the number of texts in a block.
_MIN_WEIGHT = 256


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with its cluster's minimum id (``class_id``) and its ``n_links``.

    Two documents are linked if the Jaccard similarity of their lowercased shingles meets the
    threshold, and clusters are the connected components. A text shorter than a shingle counts as
    one shingle, long texts are not truncated, and null, empty and blank texts are treated as equal.
    Each distinct (id, text) pair is one document. Rows with a null id get a null ``class_id`` and
    zero links. Other columns are ignored, and empty input returns no rows.
    """
    null_id_rows = docs.filter(col("doc_id").isNull()).select(
        lit(0).cast("long").alias("n_links")
    )
    corpus = _Corpus(docs, forest)
    clusters = materialize(corpus.classes(block_shingles, count_links=True), "classes")
    clustered = corpus.signed.join(clusters, "digest")
    clustered = clustered.select(
        "doc_id", col("first.doc_id").alias("class_id"), "n_links"
    )
    return clustered.unionByName(null_id_rows, allowMissingColumns=True)


def keep_one_per_class(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping all rows with a null id.

    The row with the lowest id is kept. Ties are broken by the lowest MD5 of the text, then by the
    other columns cast to string. Unrelated texts that share an id are all kept.
    """
    corpus = _Corpus(docs, forest)
    representatives = corpus.classes(block_shingles, count_links=False).filter(
        "digest = first.digest"
    )
    deduplicated = corpus.rows_of(
        docs, materialize(representatives.select("first.*"), "first-documents")
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def _text_digest() -> Column:
    return unhex(md5(sanitize_text()))


class _Corpus:
    """Documents with their LSH signatures (``signed``) and their distinct texts (``leaves``).

    Both sides of every join on digest or family are materialized, so adaptive query execution
    (AQE) can split skewed keys.
    """

    def __init__(self, docs: DataFrame, forest: LSHForest) -> None:
        self._forest = forest
        self._texts = docs.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        ).dropna()
        signatures = self._texts.withColumns(
            {"digest": _text_digest(), "signature": signature(forest)}
        )
        signatures = signatures.groupBy(
            "doc_id", "digest", "signature.size", "signature.labels"
        ).count()
        self.signed = materialize(signatures, "signatures")
        self._has_repeats = not self.signed.filter("count > 1").isEmpty()
        self.leaves = materialize(
            self.signed.groupBy("digest", "size", "labels")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
            .withColumn("leaf", monotonically_increasing_id()),
            "leaves",
        )

    def classes(self, block_shingles: int, count_links: bool) -> DataFrame:
        """Return each text's ``digest``, cluster representative (``first``) and ``n_links``."""
        links = _links(self._members(), self._forest, block_shingles, count_links)
        links = materialize(links, "verified-links")
        doc_key = struct("doc_id", "digest")
        linked_leaves = materialize(
            find_families(links.select("leaf", "root"))
            .join(links.groupBy("leaf").agg(F.sum("links").alias("links")), "leaf")
            .join(self.leaves.select("leaf", doc_key.alias("own")), "leaf"),
            "linked-leaves",
        )
        representatives = materialize(
            linked_leaves.groupBy("family").agg(F.min("own").alias("first")), "firsts"
        )
        return self.leaves.join(
            linked_leaves.join(representatives, "family"), "leaf", "left"
        ).select(
            "digest",
            coalesce("first", doc_key).alias("first"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )

    def rows_of(self, docs: DataFrame, selection: DataFrame) -> DataFrame:
        """Join ``selection`` to one row of ``docs`` per ``doc_id`` and ``digest``.

        Duplicates are aggregated before the shuffle, so a heavily repeated row cannot skew a task.
        """
        digest_col = temp_column_name()
        row_col = temp_column_name()
        keyed_docs = docs.withColumn(digest_col, _text_digest())
        join_keys = ["doc_id", digest_col]
        if self._has_repeats:
            tiebreaker = struct(*map(named, docs.drop("text").columns)).cast("string")
            min_row = min_by(
                struct(*map(named, docs.drop("doc_id").columns)), tiebreaker
            )
            keyed_docs = (
                keyed_docs.groupBy(*join_keys)
                .agg(min_row.alias(row_col))
                .select(*join_keys, f"{row_col}.*")
            )
        return keyed_docs.join(
            selection.withColumnRenamed("digest", digest_col), join_keys
        ).drop(digest_col)

    def _members(self) -> DataFrame:
        """Return the leaves that have candidates, with their ``family``, ``weight`` and ``text``."""
        weight = greatest("size", lit(_MIN_WEIGHT)).alias("weight")
        leaves = self.leaves.select("leaf", "doc_id", "digest", "copies", weight)
        candidates = find_families(candidate_edges(self.leaves, self._forest)).join(
            leaves, "leaf"
        )
        return materialize(
            self.rows_of(self._texts, candidates).drop("doc_id"), "candidates"
        )


def _links(
    members: DataFrame, forest: LSHForest, block_shingles: int, count_links: bool
) -> DataFrame:
    """Return rows with a ``leaf``, a ``root`` it is connected to and a partial ``links`` count."""

    def verify_family(family: pa.Table) -> pa.Table:
        family = family.sort_by("leaf")
        threshold = forest.exact_threshold
        sets = ShingleSets.of(family["text"].combine_chunks(), forest.shingle_words)
        surplus = compute_surplus(sets.sizes, 0, 0, threshold)
        root_indices, link_counts = cluster_similar_sets(
            sets, surplus, numbers(family["copies"]), 0, threshold
        )
        return pa.table(
            {
                "leaf": family["leaf"],
                "root": family["leaf"].take(root_indices),
                "links": link_counts,
            }
        )

    block_counts = members.groupBy("family").agg(
        ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    large_families = materialize(block_counts.filter("blocks > 1"), "large-families")
    small_family_members = members.join(large_families, "family", "left_anti").drop(
        "weight"
    )
    links = small_family_members.groupBy("family").applyInArrow(
        verify_family, LINKS_SCHEMA
    )
    if large_families.isEmpty():
        return links
    partitioned = members.join(large_families, "family").withColumn(
        "block", pmod(xxhash64("leaf"), "blocks")
    )
    return links.unionByName(
        compute_large_family_links(partitioned, forest, block_shingles, count_links)
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Cluster the corpus documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, location, "documents"))
