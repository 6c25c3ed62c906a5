"""Logistic mixing of hashed-context bit predictors (Mahoney 2005), vectorised over events.

An *event* is a byte and the five preceding bytes, packed into one integer. Its eight bits are
predicted in sequence. For each context length (order), a hash table counts the 0s and 1s that
followed. Their log-odds are summed with weights that a *gate* selects from the bit position and the
confidence levels of the predictor's own context and the longest context. An adaptive probability
map (APM) refines the sum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from yieldmart.llm.arrays import flatten_bytes, concat_ranges, mix_hash64, sigmoid

CONTEXT_BYTES = 5
ORDERS = range(1, CONTEXT_BYTES + 1)

# This byte never occurs in UTF-8, so it can pad the start of a text and mark its end.
_BOUNDARY_BYTE = 0xFF
_LEVELS, _KNOTS, _REACH = 8, 13, 12.0
_NUM_GATES = _LEVELS * _LEVELS * 8
_NUM_WEIGHTS = len(ORDERS) * _NUM_GATES
NUM_PARAMETERS = _NUM_WEIGHTS + 256 * _KNOTS
_EVENT_BATCH_SIZE = 4096
_LEARNING_STEPS, _LEARNING_RATE = 256, 0.04


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an event per ASCII-lowercased byte and end-of-text marker, plus per-text offsets."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    pad_size = CONTEXT_BYTES
    padded = np.append(
        np.insert(data, np.repeat(offsets, pad_size), _BOUNDARY_BYTE),
        np.zeros(8, np.uint8),
    )
    windows = np.ndarray(len(data) + pad_size * len(texts), "<i8", padded, strides=(1,))
    is_event = np.ones(len(windows), bool)
    ends = offsets[1:] + pad_size * np.arange(len(texts))
    is_event[concat_ranges(ends + 1, np.full(len(texts), pad_size - 1))] = False
    events = windows[is_event]
    events &= (1 << 8 * (pad_size + 1)) - 1
    return events, offsets + np.arange(len(offsets))


class ContextPredictors:
    """Next-nibble counts for the hashed contexts of the given ``orders``.

    A context's 16 counts form a binary tree, in which node n has children 2n and 2n + 1. Each
    observed context has its own slot, and unseen contexts share the empty slot 0.
    """

    def __init__(
        self, events: np.ndarray, counts: np.ndarray, orders: Sequence[int]
    ) -> None:
        self._orders = orders
        hashes, nibbles = self._contexts(events)
        slots, unique_hashes = pd.factorize(hashes.ravel())
        self._known = pd.Index(unique_hashes)
        cells = (slots + 1) * 16 + nibbles.ravel()
        weights = np.tile(counts, len(hashes))
        trees = np.zeros((len(unique_hashes) + 1, 32), np.float32)
        trees[:, 16:] = np.bincount(cells, weights, 16 * len(trees)).reshape(-1, 16)
        for width in (8, 4, 2, 1):
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = children[:, ::2] + children[:, 1::2]
        self._children = trees.reshape(-1, 2)

    def counts(self, events: np.ndarray) -> np.ndarray:
        """Return next-bit counts, indexed by ``[order, bit, event, value]``."""
        hashes, nibbles = self._contexts(events)
        slots = self._known.get_indexer(hashes.ravel()).reshape(hashes.shape) + 1
        nodes = (
            slots[:, None] << 4
            | (nibbles[:, None] | 16) >> np.arange(4, 0, -1)[:, None]
        )
        return self._children.take(nodes.reshape(len(self._orders), 8, -1), axis=0)

    def _contexts(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context hashes and nibble values for each order, high nibble first."""
        byte = events >> 8 * CONTEXT_BYTES
        high = byte >> 4
        low = byte & 15
        history = events & (1 << 8 * CONTEXT_BYTES) - 1
        contexts = [
            history >> 8 * (CONTEXT_BYTES - order) << 8 | order << 5 | prefix
            for order in self._orders
            for prefix in (16, high)
        ]
        hashes = mix_hash64(np.stack(contexts).view(np.uint64))
        return hashes, np.stack([high, low] * len(self._orders))


class Mixer:
    """Predicts bits from fixed counts, using trainable gated weights and a trainable APM."""

    def __init__(
        self,
        predictors: Sequence[ContextPredictors],
        parameters: np.ndarray | None = None,
    ) -> None:
        self._predictors = predictors
        if parameters is None:
            parameters = np.where(
                np.arange(NUM_PARAMETERS) < _NUM_WEIGHTS, 1.2 / len(ORDERS), 0
            )
        self.parameters = parameters.astype(np.float32)

    def code_lengths(self, events: np.ndarray) -> np.ndarray:
        """Return the code length of each event's byte, in bits."""
        lengths = np.empty(len(events), np.float32)
        for start in range(0, len(events), _EVENT_BATCH_SIZE):
            batch = slice(start, start + _EVENT_BATCH_SIZE)
            forward = _ForwardPass(self, events[batch], leave_out=False)
            error_logit = forward.logit * (1 - 2 * forward.bits)
            nats = np.maximum(error_logit, 0) + np.log(1 + np.exp(-np.abs(error_logit)))
            lengths[batch] = sum(nats) / math.log(2)
        return lengths

    def learn(self, events: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Train on count-weighted events for one epoch of mini-batch AdaGrad.

        Uses leave-one-out counts, since the longest context would otherwise look like a perfect
        predictor. Returns each parameter's accumulated gradient norm, for use as an averaging weight.
        """
        grad_sq_sum = np.full(NUM_PARAMETERS, 1.0)
        for batch in np.array_split(
            np.arange(len(events)), min(_LEARNING_STEPS, len(events))
        ):
            grad = _ForwardPass(self, events[batch], leave_out=True).gradient(
                counts[batch]
            )
            grad_sq_sum += grad**2
            self.parameters -= _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
        return np.sqrt(grad_sq_sum)

    def counts(self, events: np.ndarray) -> np.ndarray:
        """Return next-bit counts from all predictors, indexed by ``[order, bit, event, value]``."""
        return np.concatenate(
            [predictors.counts(events) for predictors in self._predictors]
        )


class _ForwardPass:
    """One forward pass through the network, on arrays of shape ``[bit, event]``."""

    def __init__(self, mixer: Mixer, events: np.ndarray, leave_out: bool) -> None:
        bit_index = np.arange(8)[:, None]
        path = (events >> 8 * CONTEXT_BYTES | 256) >> (7 - bit_index)
        self.bits = (path & 1).astype(np.float32)
        zeros, ones = np.moveaxis(mixer.counts(events), -1, 0)
        if leave_out:
            zeros = zeros - (1 - self.bits)
            ones = ones - self.bits
        self._inputs = np.log((ones + 0.1) / (zeros + 0.1))
        confidence = np.minimum(
            np.log(1.5 * (zeros + ones) + 1.5) * 0.92, _LEVELS - 1
        ).astype(np.int64)
        weight_offsets = np.arange(0, _NUM_WEIGHTS, _NUM_GATES)[:, None, None]
        self._weight = (
            weight_offsets
            + confidence * (_LEVELS * 8)
            + (confidence[-1] * 8 + bit_index)
        )
        mixed_logit = sum(mixer.parameters.take(self._weight) * self._inputs)

        position = (mixed_logit.clip(-_REACH, _REACH - 1e-3) + _REACH) * (
            (_KNOTS - 1) / (2 * _REACH)
        )
        self._between = position - np.floor(position)
        self._knot = _NUM_WEIGHTS + (path >> 1) * _KNOTS + position.astype(np.int64)
        lower = mixer.parameters.take(self._knot)
        upper = mixer.parameters.take(self._knot + 1)
        self.logit = mixed_logit + lower + self._between * (upper - lower)

    def gradient(self, counts: np.ndarray) -> np.ndarray:
        error = (sigmoid(self.logit) - self.bits) * counts
        partials = [
            (self._weight, self._inputs),
            (self._knot, 1 - self._between),
            (self._knot + 1, self._between),
        ]
        return sum(
            np.bincount(idx.ravel(), (error * deriv).ravel(), NUM_PARAMETERS)
            for idx, deriv in partials
        )
