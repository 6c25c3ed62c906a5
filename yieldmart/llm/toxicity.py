"""Toxicity scoring of deobfuscated text.

Spark selects the words and stems significantly associated with the toxic label, and a logistic
regression is fitted on their log term frequencies. Term weights are non-negative, so benign words
cannot offset toxic ones. Terms are stored in a Bloom filter and their weights in feature-hashed
slots, so the model has a fixed size without dropping terms, regardless of their number or length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_or, col, greatest, lit, log, xxhash64

from yieldmart.llm.arrays import (
    to_list_array,
    numbers,
    mix_hash64,
    sigmoid,
    to_struct_array,
)
from yieldmart.llm.character_model import NgramCounts
from yieldmart.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    deobfuscate_text,
)
from yieldmart.llm.fitting import minimize
from yieldmart.llm.frames import (
    read_corpus_table,
    in_fold,
    sample_labelled_docs,
    apply_text_kernel,
    slice_text_batches,
    build_prediction_report,
)
from yieldmart.llm.words import WordBatch, string_hashes
from yieldmart.sources.scratch import materialize

THRESHOLD = 0.5

_STEM_LENGTH = 5
_FILTER_WORDS = 1 << 16
_PROBES = 4
_SLOTS = 1 << 14
# Critical value of the G-test at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
_SPARSITY, _SHRINKAGE, _STEPS = 0.2, 0.02, 300


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``weights`` holds the slot weights, log-length weight and intercept."""

    characters: NgramCounts
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
    ) -> ToxicityModel:
        """Fit the character model on all ``docs`` and the classifier on at most ``sample_size``.

        Null and conflicting ``toxic`` labels are ignored, and texts are deduplicated. With no toxic
        examples, as with empty input, the model classifies nothing as toxic.
        """
        char_model = fit_character_model(docs)
        sample = sample_labelled_docs(docs, labels, "toxic", sample_size)
        sample = materialize(
            sample.withColumn("text", deobfuscate_text(char_model)), "restored"
        )
        bloom_filter = _build_toxic_term_filter(sample)

        def featurize(texts: pa.Array) -> pa.Array:
            rows, slots, log_tf, log_length = _extract_features(
                WordBatch.of(texts), bloom_filter
            )
            hits = to_struct_array(slot=slots.astype(np.int32), uses=log_tf)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            return to_struct_array(hits=to_list_array(hits, offsets), length=log_length)

        schema = "hits array<struct<slot: int, uses: double>>, length double"
        features = apply_text_kernel(lambda: featurize, schema).alias("features")
        examples = sample.select(
            xxhash64("text", "label").alias("lot"), "label", features
        )
        examples = (
            examples.orderBy("lot").limit(sample_size).select("label", "features.*")
        )
        return cls(char_model, bloom_filter, _fit_weights(examples.toArrow()))

    def score(self, column: str = "text") -> Column:
        """Return the probability that each text is toxic, independent of other columns.

        Duplicate texts get the same score, and null is scored as empty text. Very long texts are
        scored in full, in linear time and memory.
        """
        char_model = self.characters
        bloom_filter = self.terms
        weights = self.weights

        def make_kernel():
            deobfuscator = Deobfuscator(char_model)

            def score_texts(texts: pa.Array) -> pa.Array:
                features = _extract_features(deobfuscator.words(texts), bloom_filter)
                return pa.array(sigmoid(_logits(weights, *features)))

            return score_texts

        return apply_text_kernel(make_kernel, "double", column)


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return in_fold(0, 5)


def filter_non_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on ``docs`` and return the rows classified as non-toxic, with all columns."""
    return docs.filter(ToxicityModel.fit(docs, labels).score() < THRESHOLD)


def _extract_terms(words: WordBatch) -> tuple[WordBatch, list[np.ndarray]]:
    """Split words on punctuation, and hash each resulting vocabulary entry and its stem."""
    terms = WordBatch.of(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM\pN]+", " ")
    )
    ids, offsets = terms.rows(words.ids)
    stems = pc.utf8_replace_slice(
        terms.vocabulary, _STEM_LENGTH, 1 << 31, "-"
    ).dictionary_encode()
    stem_hashes = string_hashes(stems.dictionary)[numbers(stems.indices)]
    hashes = [string_hashes(terms.vocabulary), stem_hashes]
    return WordBatch(terms.vocabulary, ids, offsets[words.offsets]), hashes


def _bloom_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's block index and bitmask in the Bloom filter."""
    mixed = mix_hash64(hashes)
    bits = [np.uint64(1) << (mixed >> 6 * probe & 63) for probe in range(_PROBES)]
    return (hashes % _FILTER_WORDS).view(np.int64), np.bitwise_or.reduce(bits).view(
        np.int64
    )


def _term_frequencies(
    words: WordBatch, codes: np.ndarray, n_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``row * n_codes + code`` keys and their counts, skipping code -1."""
    positions = np.flatnonzero((codes >= 0)[words.ids])
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    return np.unique(rows * n_codes + codes[words.ids[positions]], return_counts=True)


def _extract_features(
    words: WordBatch, bloom_filter: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return rows, slots and log term frequencies, sorted by row, and each text's log length."""
    words, hash_arrays = _extract_terms(words)
    freqs = []
    for hashes in hash_arrays:
        blocks, bits = _bloom_positions(hashes)
        slots = (hashes >> 32).view(np.int64) % _SLOTS
        freqs.append(
            _term_frequencies(
                words, np.where(bloom_filter[blocks] & bits == bits, slots, -1), _SLOTS
            )
        )
    flat_indices, counts = map(np.concatenate, zip(*freqs))
    order = np.argsort(flat_indices, kind="stable")
    log_length = np.log1p(np.diff(words.offsets) / 1000)
    return (
        *np.divmod(flat_indices[order], _SLOTS),
        np.log2(1 + counts[order]),
        log_length,
    )


def _logits(weights: np.ndarray, *features: np.ndarray) -> np.ndarray:
    rows, slots, log_tf, log_length = features
    term_scores = np.bincount(rows, weights[slots] * log_tf, len(log_length))
    return term_scores + weights[-2] * log_length + weights[-1]


def _build_toxic_term_filter(sample: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the terms significantly associated with the toxic label."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            is_toxic = numbers(batch["label"]) == 1
            words, hash_arrays = _extract_terms(WordBatch.of(batch["text"]))
            for hashes in hash_arrays:
                hashes, codes = np.unique(hashes, return_inverse=True)
                rows, codes = np.divmod(
                    _term_frequencies(words, codes, len(hashes))[0], len(hashes)
                )
                n_docs = np.bincount(codes, minlength=len(hashes))
                n_toxic = np.bincount(codes[is_toxic[rows]], minlength=len(hashes))
                columns = [*_bloom_positions(hashes), n_toxic, n_docs]
                yield pa.record_batch(
                    columns, ["place", "bits", "toxic", "texts"]
                ).filter(n_docs > 0)

    bloom_filter = np.zeros(_FILTER_WORDS, np.int64)
    rate = sample.agg(avg("label")).first()[0]
    if rate in (None, 0, 1):
        return bloom_filter
    n_toxic, n_docs = col("toxic"), col("texts")
    classes = [(n_toxic, rate), (n_docs - n_toxic, 1 - rate)]
    g_stat = 2 * sum(
        obs * log(greatest(obs, lit(1)) / (n_docs * p)) for obs, p in classes
    )
    bitmasks = (
        sample.mapInArrow(count_terms, "place long, bits long, toxic long, texts long")
        .groupBy("place", "bits")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        # Require at least 3x the base odds, to exclude common words of a high-toxicity language.
        .filter(
            (n_toxic * (1 - rate) >= 3 * rate * (n_docs - n_toxic))
            & (g_stat >= _SIGNIFICANCE_THRESHOLD)
        )
        .groupBy("place")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom_filter[numbers(bitmasks["place"])] = numbers(bitmasks["bits"])
    return bloom_filter


def _fit_weights(examples: pa.Table) -> np.ndarray:
    hits = examples["hits"].combine_chunks()
    rows, slots, log_tf = map(
        numbers, (hits.value_parent_indices(), *hits.flatten().flatten())
    )
    labels = numbers(examples["label"])
    log_length = numbers(examples["length"])
    is_slot = np.arange(_SLOTS + 2) < _SLOTS
    prior = np.append(np.zeros(_SLOTS + 1), -2.0)

    def gradient(weights: np.ndarray) -> np.ndarray:
        error = sigmoid(_logits(weights, rows, slots, log_tf, log_length)) - labels
        slot_grad = np.bincount(slots, error[rows] * log_tf, _SLOTS)
        loss_grad = np.append(slot_grad, [error @ log_length, error.sum()])
        return loss_grad + _SHRINKAGE * (weights - prior) + _SPARSITY * is_slot

    return minimize(gradient, prior, _STEPS, lowest=np.where(is_slot, 0, -np.inf))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, location, "documents")
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, location, "labels").filter(~held_out())
    )
    return build_prediction_report(
        docs.select("doc_id", model.score().alias("score")), held_out(), THRESHOLD
    )
