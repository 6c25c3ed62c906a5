"""Filter, deduplicate and pack raw documents into a packing list for training.

Each stage takes the Spark session, the previous stage's output and the corpus directory that holds
the ``labels`` table. Its output is written as Parquet under ``spark.checkpoint.dir`` and read back,
so losing an executor never requires recomputing more than one stage.

Null and empty texts fail the quality rules, and very long texts are never truncated. Duplicate rows
are treated as near duplicates, keeping the row whose remaining columns sort first; unrelated texts
that share an ID are all kept. Rows with a null ID are filtered as usual but not deduplicated. Extra
columns are passed through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldmart.llm import near_duplicates, packing, quality_rules, repeats, toxicity
from yieldmart.llm.frames import read_corpus_table
from yieldmart.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated per language."""
    return quality_rules.filter_by_quality(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after normalizing obfuscated words."""
    train_labels_df = read_corpus_table(spark, sf_dir, "labels").filter(
        ~toxicity.held_out()
    )
    return toxicity.filter_non_toxic(docs, train_labels_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that also appear in an earlier document."""
    return repeats.deduplicate_substrings(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence."""
    return packing.build_packing_list(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
