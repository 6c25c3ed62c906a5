"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is good or bad. Its emission score is a linear function of its own features and those of
the adjacent lines, and transition weights link it to the previous line's label. The
forward-backward algorithm gives every line's marginal, and a document's quality is the mean of the
marginals weighted by line length. Only documents are labelled, so the line labels are latent: the
weights minimise the cross-entropy of that mean. A low-quality document can therefore contain good
lines, and vice versa.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, replace, size, xxhash64

from yieldmart.llm.arrays import (
    byte_sizes,
    to_list_array,
    numbers,
    sizes_to_offsets,
    row_indices,
    slice_by_budget,
    to_struct_array,
)
from yieldmart.llm.fitting import minimize
from yieldmart.llm.frames import (
    read_corpus_table,
    in_fold,
    sample_labelled_docs,
    apply_text_kernel,
    build_prediction_report,
    with_struct_fields,
)
from yieldmart.llm.line_features import (
    NUM_FEATURES,
    iter_line_feature_chunks,
    line_features,
)
from yieldmart.sources.scratch import materialize

THRESHOLD = 0.7

# A line's features, both neighbours' features, first-line and last-line flags, and a bias term.
_NUM_INPUTS = 3 * NUM_FEATURES + 3
_SHRINKAGE = 0.05
_STEPS = 80
_NUDGE = 1e-5
_LABEL_NOISE = 1e-3
# Each line's emission score is clipped to this magnitude, in log-odds.
_SATURATION_LOGIT = 30
# Short lines use far more memory as features than as text, so budget a fixed overhead per line.
_SLICE_BYTES, _LINE_BYTES = 1 << 19, 16
_LINE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class LineModel:
    """A CRF whose ``weights`` hold the line input weights, then the four transition weights."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 4_000,
        max_lines: int = 100_000,
    ) -> LineModel:
        """Fit to ``quality`` using at most ``sample_size`` whole documents and ``max_lines`` lines.

        Null and conflicting labels are ignored. With no labels, every score is 0.5.
        """
        features = apply_text_kernel(
            lambda: _flat_features, "array<double>", slice_bytes=_SLICE_BYTES
        )
        without_newlines = replace("text", lit("\n"))
        sample = materialize(
            sample_labelled_docs(docs, labels, "quality", sample_size)
            .filter(octet_length("text") - octet_length(without_newlines) < max_lines)
            .select(
                xxhash64("text", "label").alias("lot"),
                "label",
                features.alias("features"),
            ),
            "line-features",
        )
        n_lines = size("features") / NUM_FEATURES
        running_total = F.sum("lines").over(Window.orderBy("lot"))
        line_counts = sample.select("lot", n_lines.alias("lines"))
        line_counts = (
            line_counts.orderBy("lot")
            .limit(sample_size)
            .withColumn("running", running_total)
        )
        cutoff_hash = (
            line_counts.filter(col("running") <= max_lines).agg(F.max("lot")).first()[0]
        )
        examples = sample.filter(col("lot") <= lit(cutoff_hash)).toArrow()
        return cls(_fit_weights(examples.sort_by("lot")))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add each text's ``score`` and ``line_scores``, the probability that each line is good.

        A null or empty text counts as one empty line. Very long texts are scored in full, in
        batches of lines. Duplicate rows get the same scores, and an empty input returns no rows.
        Existing columns with these names are replaced.
        """
        kernel = partial(score_texts, weights=self.weights)
        schema = "score double, line_scores array<float>"
        return with_struct_fields(
            docs, apply_text_kernel(lambda: kernel, schema, slice_bytes=_SLICE_BYTES)
        )


def score_texts(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Compute each text's ``score`` and ``line_scores``.

    Features are reduced to emission scores in bounded batches of lines, so memory use beyond the
    text itself is only about twenty bytes per line and per word.
    """
    line_counts = numbers(pc.count_substring(texts, "\n")).astype(np.int64) + 1
    costs = byte_sizes(texts) + _LINE_BYTES * line_counts
    offsets = sizes_to_offsets(line_counts)
    is_first = np.zeros(offsets[-1] + 1, bool)
    is_first[offsets] = True
    # Pad both ends so that the first and last lines' neighbour contributions stay in bounds.
    emissions, sizes, cursor = (
        np.zeros(offsets[-1] + 2),
        np.zeros(offsets[-1], np.int32),
        0,
    )
    for features in _iter_feature_batches(texts, costs):
        current, to_next, to_previous = (
            weights[: 3 * NUM_FEATURES].reshape(3, -1) @ features.T
        )
        is_start, is_end = (
            is_first[cursor + shift :][: len(current)] for shift in (0, 1)
        )
        current += (
            np.column_stack([is_start, is_end, np.ones(len(current))])
            @ weights[3 * NUM_FEATURES : _NUM_INPUTS]
        )
        for shift, contribution in enumerate(
            [to_previous * ~is_start, current, to_next * ~is_end]
        ):
            emissions[cursor + shift :][: len(current)] += contribution
        sizes[cursor:][: len(current)] = np.exp(features[:, 0]).round()
        cursor += len(current)
    marginals = emissions[1:-1]
    compute_marginals_in_place(
        marginals, weights[_NUM_INPUTS:].reshape(2, 2), is_first[:-1]
    )
    line_scores = to_list_array(marginals.astype(np.float32), offsets)
    marginals *= sizes
    scores = np.add.reduceat(marginals, offsets[:-1]) / (
        numbers(pc.utf8_length(texts)) + 1
    )
    # Round off floating-point noise, which depends on a text's position in its batch.
    return to_struct_array(score=scores.round(10).clip(0, 1), line_scores=line_scores)


def _iter_feature_batches(texts: pa.Array, costs: np.ndarray) -> Iterator[np.ndarray]:
    for batch in slice_by_budget(costs, _SLICE_BYTES):
        # Only the last text in a batch can exceed the budget.
        is_long = costs[batch.stop - 1] > _SLICE_BYTES
        if short_texts := texts[batch.start : batch.stop - is_long]:
            yield line_features(short_texts)[0]
        if is_long:
            yield from iter_line_feature_chunks(
                texts[batch.stop - 1].as_buffer().to_pybytes()
            )


def compute_marginals_in_place(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    batch_size: int = _LINE_BATCH_SIZE,
) -> None:
    """Overwrite each emission score with the marginal of label 1, ``batch_size`` lines at a time.

    A batch depends on other lines only through a forward and a backward message, which are added
    to the emissions of its first and last lines. An initial pass computes the forward messages.
    """
    emissions.clip(-_SATURATION_LOGIT, _SATURATION_LOGIT, out=emissions)
    starts = range(0, len(emissions), batch_size)
    potentials = np.exp(transitions)

    def batch_marginals(
        start: int, forward_logit: float, backward_logit: float
    ) -> np.ndarray:
        logits = emissions[start : start + batch_size].copy()
        is_start = is_first[start : start + batch_size].copy()
        logits[0] += forward_logit
        logits[-1] += backward_logit
        is_start[0] = True
        return _pairwise_marginals(logits, transitions, is_start).sum(axis=0)

    def log_odds(message: np.ndarray) -> float:
        return math.log(message[1] / message[0])

    forward_msgs, backward_msg = [0.0], 0.0
    for start in starts[1:]:
        continues_chain = not is_first[start]
        forward_msgs.append(
            log_odds(
                batch_marginals(start - batch_size, forward_msgs[-1], 0)[:, -1]
                @ potentials
            )
            if continues_chain
            else 0
        )
    for start in reversed(starts):
        marginals = batch_marginals(start, forward_msgs.pop(), backward_msg)[1]
        backward_msg = (
            0
            if is_first[start]
            else log_odds(potentials @ batch_marginals(start, 0, backward_msg)[:, 0])
        )
        emissions[start : start + batch_size] = marginals


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return the probability ``[a, b, line]`` that a line has label b and its predecessor label a.

    ``emissions`` holds the log-potentials of label 1. Multiple chains are solved as one, since no
    transition weight applies into a line marked ``is_first``.
    """
    return _pairwise_marginals(
        emissions.clip(-_SATURATION_LOGIT, _SATURATION_LOGIT), transitions, is_first
    )


def _pairwise_marginals(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    potentials = np.exp(transitions[:, :, None] * ~is_first)
    potentials[:, 1] *= np.exp(emissions)
    forward = _prefix_products(potentials)[0]
    backward = _prefix_products(potentials.transpose(1, 0, 2)[:, :, ::-1]).sum(axis=0)[
        :, ::-1
    ]
    boundary = np.ones((2, 1))
    joint = (
        np.hstack([boundary, forward[:, :-1]])[:, None]
        * potentials
        * np.hstack([backward[:, 1:], boundary])
    )
    return joint / joint.sum(axis=(0, 1))


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute all prefix products, each up to a scale factor, in O(log n) array operations."""
    count = matrices.shape[-1]
    if count < 2:
        return matrices
    products = matrices.copy()
    products[..., 1::2] = _prefix_products(
        _normalized_product(matrices[..., :-1:2], matrices[..., 1::2])
    )
    products[..., 2::2] = _normalized_product(
        products[..., 1 : count - 1 : 2], matrices[..., 2::2]
    )
    return products


def _normalized_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product.sum(axis=(0, 1))


class _Chain:
    """The lines of multiple documents, concatenated into one CRF chain."""

    def __init__(self, features: np.ndarray, offsets: np.ndarray) -> None:
        self.offsets = offsets
        self.document = row_indices(offsets)
        self.is_first = np.diff(self.document, prepend=-1) > 0
        is_last = np.roll(self.is_first, -1)
        line_lengths = np.exp(features[:, 0])
        self.share = (
            line_lengths / np.bincount(self.document, line_lengths)[self.document]
        )
        prev_features = np.roll(features, 1, axis=0) * ~self.is_first[:, None]
        next_features = np.roll(features, -1, axis=0) * ~is_last[:, None]
        self.inputs = np.column_stack(
            [
                features,
                prev_features,
                next_features,
                self.is_first,
                is_last,
                np.ones(len(line_lengths)),
            ]
        )

    def pair_marginals(self, weights: np.ndarray, epsilon: float = 0.0) -> np.ndarray:
        emissions = self.inputs @ weights[:_NUM_INPUTS] + epsilon * self.share
        return forward_backward(
            emissions, weights[_NUM_INPUTS:].reshape(2, 2), self.is_first
        )

    def quality(self, marginals: np.ndarray) -> np.ndarray:
        return np.bincount(self.document, self.share * marginals)


def _flat_features(texts: pa.Array) -> pa.Array:
    features, offsets = line_features(texts)
    return to_list_array(features.ravel(), offsets * NUM_FEATURES)


def _fit_weights(examples: pa.Table) -> np.ndarray:
    initial_weights = np.zeros(_NUM_INPUTS + 4)
    if not len(examples):
        return initial_weights
    features = examples["features"].combine_chunks()
    label = numbers(examples["label"])
    offsets = sizes_to_offsets(numbers(features.value_lengths()) // NUM_FEATURES)
    chain = _Chain(numbers(features.flatten()).reshape(-1, NUM_FEATURES), offsets)
    # Regularise neighbour features more strongly so they don't outweigh the line's own.
    l2_penalty = np.full(len(initial_weights), _SHRINKAGE)
    l2_penalty[NUM_FEATURES : 3 * NUM_FEATURES] *= 20

    def gradient(weights: np.ndarray) -> np.ndarray:
        marginals = chain.pair_marginals(weights)
        quality = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * chain.quality(
            marginals[:, 1].sum(axis=0)
        )
        # The derivative of quality with respect to a weight equals that of its expected count under
        # a perturbation of the emissions, because both are the same covariance (Domke 2010).
        pair_grads = (chain.pair_marginals(weights, _NUDGE) - marginals) / _NUDGE
        pair_grads *= ((quality - label) / (quality * (1 - quality)))[chain.document]
        transition_grads = (pair_grads * ~chain.is_first).sum(axis=2).ravel()
        return (
            np.append(pair_grads[:, 1].sum(axis=0) @ chain.inputs, transition_grads)
            + l2_penalty * weights
        )

    return minimize(gradient, initial_weights, _STEPS)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, location, "documents")
    held_out = in_fold(2, 4)
    model = LineModel.fit(
        docs, read_corpus_table(spark, location, "labels").filter(~held_out)
    )
    return build_prediction_report(
        model.apply(docs.select("doc_id", "text")), held_out, THRESHOLD
    )
