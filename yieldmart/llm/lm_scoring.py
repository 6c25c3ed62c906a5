"""Language-model scoring of documents, with a word unigram model as the baseline.

Both models grow with the corpus, so they are stored in distributed tables. Only their most frequent
entries are broadcast. These cover nearly all of a text, and the rest are looked up via a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from yieldmart.llm.arrays import (
    byte_sizes,
    to_list_array,
    numbers,
    sizes_to_offsets,
    row_indices,
    to_struct_array,
)
from yieldmart.llm.context_mixing import ByteModel, score_common_events
from yieldmart.llm.frames import (
    read_corpus_table,
    in_fold,
    apply_text_kernel,
    slice_text_batches,
    sanitize_text,
)
from yieldmart.llm.words import WordBatch
from yieldmart.sources.scratch import materialize

SMOOTHING = 0.1

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""
_MAX_COMMON_BYTES = 32
_SCORED_SCHEMA = (
    "n_bytes long, common_bits double, rare_events array<long>, "
    "n_words long, n_common long, common_sum double, rare array<string>"
)


@dataclass(frozen=True)
class WordModel:
    """A unigram model: token ``counts``, a bounded broadcast of the ``common`` ones, and totals."""

    counts: DataFrame
    common: Broadcast[dict[str, int]]
    tokens: int
    distinct: int
    ends: int

    @classmethod
    def fit(cls, docs: DataFrame, max_common: int = 1 << 18) -> WordModel:
        """Count the ASCII-lowercased words in ``text``, plus one end-of-text token per row."""
        counts = materialize(
            docs.select(sanitize_text().alias("text"))
            .mapInArrow(_count_words, "word string, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count")),
            "word-counts",
        )
        end_token_count = F.sum(when(col("word") == _END_TOKEN, col("count")))
        totals = counts.agg(F.sum("count"), count("*"), end_token_count).first()
        short_words = counts.filter(octet_length("word") <= _MAX_COMMON_BYTES)
        common = (
            short_words.filter(_most_frequent_filter(short_words, max_common))
            .toArrow()
            .to_pydict()
        )
        return cls(
            counts,
            docs.sparkSession.sparkContext.broadcast(
                dict(zip(common["word"], common["count"]))
            ),
            *(total or 0 for total in totals),
        )


def score_documents(
    docs: DataFrame, byte_model: ByteModel, word_model: WordModel
) -> DataFrame:
    """Return each row's ``doc_id`` and the likelihood of its ``text`` under both models.

    ``score`` is the byte model's log10 probability of the text and its end token, and
    ``bits_per_byte`` is the corresponding cost per encoded byte. ``base_score`` is the word model's
    log10 probability, with ``n_known`` of the ``n_tokens`` in its vocabulary. A null or empty text
    consists of just the end token. Duplicate rows, rows with a null id and very long texts are
    scored normally. Extra columns are ignored, and an empty input returns no rows.
    """
    common_events = byte_model.common
    common_words = word_model.common

    def score_common(texts: pa.Array) -> pa.Array:
        common_bits, rare_events = score_common_events(texts, common_events.value)
        return to_struct_array(
            n_bytes=byte_sizes(texts).astype(np.int64),
            common_bits=common_bits,
            rare_events=rare_events,
            **_score_common_words(texts, common_words.value),
        )

    scored = docs.select(
        "doc_id",
        apply_text_kernel(lambda: score_common, _SCORED_SCHEMA).alias("scored"),
    )
    with_row_ids = scored.select(
        "doc_id", "scored.*", monotonically_increasing_id().alias("row")
    )
    scored = materialize(with_row_ids, "scored-texts")
    rare_bits = byte_model.total_bits(
        scored.select("row", explode("rare_events").alias("event"))
    )
    rare_word_scores = (
        scored.select("row", explode("rare").alias("word"))
        .join(word_model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_sum"),
        )
    )
    # Sums are relative to the out-of-vocabulary (OOV) log probability, so OOV tokens add zero.
    oov_log_prob = math.log10(
        SMOOTHING / (word_model.tokens + SMOOTHING * (word_model.distinct + 1))
    )
    log_ratio = (
        col("common_sum")
        + col("rare_sum")
        + math.log10(word_model.ends / SMOOTHING + 1)
    )
    n_tokens = col("n_words") + 1
    bits = col("common_bits") + col("bits")
    return (
        scored.join(rare_word_scores, "row", "left")
        .join(rare_bits, "row", "left")
        .fillna(0, ["n_rare", "rare_sum", "bits"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("n_common") + col("n_rare") + int(word_model.ends > 0)).alias(
                "n_known"
            ),
            lit(word_model.tokens).cast("long").alias("train_tokens"),
            (log_ratio + n_tokens * oov_log_prob).alias("base_score"),
            (bits * -math.log10(2)).alias("score"),
            (bits / (col("n_bytes") + 1)).alias("bits_per_byte"),
        )
    )


def _most_frequent_filter(counts: DataFrame, max_rows: int) -> Column:
    """Build a filter for at most ``max_rows`` rows whose ``count`` meets a power-of-two cutoff."""
    log2_bucket = floor(log2("count"))
    histogram = sorted(
        counts.groupBy(log2_bucket).agg(count("*")).collect(), reverse=True
    )
    running_totals = accumulate(n_rows for _, n_rows in histogram)
    return log2_bucket.isin(
        [
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total <= max_rows
        ]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 4 << 20):
        words = WordBatch.of(pc.ascii_lower(batch["text"]))
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        )
        yield pa.record_batch(
            {"word": tokens, "count": np.append(words.counts(), len(batch))}
        )


def _score_common_words(texts: pa.Array, common_counts: dict[str, int]) -> dict:
    words = WordBatch.of(pc.ascii_lower(texts))
    counts = np.array(
        [common_counts.get(word, 0) for word in numbers(words.vocabulary)], np.int64
    )
    log_ratios = np.log10(counts / SMOOTHING + 1)[words.ids]
    is_rare = (counts == 0)[words.ids]
    rare_words = words.vocabulary.take(words.ids[is_rare])
    return {
        "n_words": np.diff(words.offsets),
        "n_common": words.total(counts > 0),
        "common_sum": np.bincount(
            row_indices(words.offsets), log_ratios, len(texts)
        ).astype(float),
        "rare": to_list_array(rare_words, sizes_to_offsets(is_rare)[words.offsets]),
    }


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's likelihood, holding out a tenth of the corpus from training."""
    docs = read_corpus_table(spark, location, "documents")
    held_out = in_fold(0, 10)
    train_docs = docs.filter(~held_out)
    scores = score_documents(docs, ByteModel.fit(train_docs), WordModel.fit(train_docs))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
