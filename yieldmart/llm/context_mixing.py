"""A byte-level context-mixing language model whose size scales with the corpus.

One pass counts every distinct event in the training texts into a distributed table. The table is
sharded by the last three context bytes, so each shard has complete counts for its contexts of order
three and above. Only the two lowest orders, whose size is bounded by the alphabet, are broadcast.

Each shard trains a mixer online, and the mixers are averaged (Zinkevich et al. 2010), weighting
each parameter by its accumulated gradient norm. The code lengths of the most frequent events are
then broadcast, and all other events are shuffled to their shards. The model does not depend on how
the corpus is partitioned, and scoring never updates it, so texts are scored independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from yieldmart.llm.arrays import GOLDEN_RATIO_64, to_list_array, numbers
from yieldmart.llm.bit_mixer import (
    CONTEXT_BYTES,
    ORDERS,
    NUM_PARAMETERS,
    Mixer,
    ContextPredictors,
    extract_events,
)
from yieldmart.llm.frames import (
    costly_groups,
    num_parts,
    slice_text_batches,
    sanitize_text,
)
from yieldmart.sources.scratch import materialize

_BROADCAST_ORDERS = 2
_COUNT_BATCH_SIZE = 1 << 20
_CODING_BATCH_SIZE = 1 << 16
_ENTRY_DTYPE = np.dtype([("event", np.int64), ("bits", np.float32)])


class CodeLengthTable:
    """A multi-level hash table of code lengths, built from events in descending frequency order.

    Each slot holds one event. On a collision the less frequent event overflows to the next layer,
    so nearly every lookup is resolved in the first.
    """

    def __init__(self, events: np.ndarray, bits: np.ndarray) -> None:
        self._size, self._layers = len(events), []
        while len(events):
            layer = np.full(2 << (len(events) - 1).bit_length(), -1, _ENTRY_DTYPE)
            slots = _hash_slots(events, len(self._layers), len(layer))
            slots, first_indices = np.unique(slots, return_index=True)
            layer["event"][slots], layer["bits"][slots] = (
                events[first_indices],
                bits[first_indices],
            )
            self._layers.append(layer)
            events = np.delete(events, first_indices)
            bits = np.delete(bits, first_indices)

    def __len__(self) -> int:
        return self._size

    def bits(self, events: np.ndarray, depth: int = 0) -> np.ndarray:
        """Return each event's code length in bits, or -1 if it is not in the table."""
        if depth == len(self._layers):
            return np.full(len(events), -1, np.float32)
        layer = self._layers[depth]
        entries = layer.take(_hash_slots(events, depth, len(layer)))
        bits = entries["bits"].copy()
        misses = np.flatnonzero(entries["event"] != events)
        bits[misses] = self.bits(events[misses], depth + 1)
        return bits


@dataclass(frozen=True)
class ByteModel:
    """Sharded event counts, mixer parameters and precomputed code lengths for common events."""

    events: DataFrame
    shards: int
    short: Broadcast[ContextPredictors]
    parameters: np.ndarray | None
    common: Broadcast[CodeLengthTable]

    @classmethod
    def fit(
        cls, docs: DataFrame, max_common: int = 1 << 23, shard_events: int = 1 << 16
    ) -> ByteModel:
        """Fit the model on the ``text`` column. With no input, every bit has probability 0.5.

        An event is common if it occurs at least once per ``max_common`` bytes. This caps the
        broadcast at ``max_common`` events and leaves about the same fraction of a text to be scored
        on the shards at any corpus size. ``max_common`` does not affect scores.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast
        events_df = materialize(
            docs.select(sanitize_text().alias("text"))
            .mapInArrow(_count_events, "event long, count long")
            .groupBy("event")
            .agg(F.sum("count").alias("count")),
            "byte-events",
        )
        num_distinct, total_count = events_df.agg(count("*"), F.sum("count")).first()
        num_shards = num_parts(num_distinct, shard_events)
        events_df = events_df.withColumn("shard", _shard_id(num_shards))
        low_order = broadcast(_build_low_order_predictors(events_df))
        flagged_df = events_df.withColumn(
            "is_common", col("count") >= num_parts(total_count, max_common)
        )
        by_shard = costly_groups(flagged_df, num_shards, "shard")
        parameters = _mean_parameters(by_shard, low_order)

        def compute_common_code_lengths(shard: pa.Table) -> pa.Table:
            common_events = shard.filter(shard["is_common"]).select(["event", "count"])
            bits = build_shard_mixer(shard, low_order.value, parameters).code_lengths(
                numbers(common_events["event"])
            )
            return common_events.append_column("bits", pa.array(bits))

        scored = by_shard.applyInArrow(
            compute_common_code_lengths, "event long, count long, bits float"
        ).toArrow()
        scored = scored.sort_by([("count", "descending")])
        common_table = CodeLengthTable(
            numbers(scored["event"]), numbers(scored["bits"])
        )
        return cls(
            events_df, num_shards, low_order, parameters, broadcast(common_table)
        )

    def total_bits(self, queries_df: DataFrame, task_uses: int = 1 << 19) -> DataFrame:
        """Score ``(row, event)`` pairs and return the total ``bits`` for each ``row``.

        To handle skew, a shard with more than ``task_uses`` lookups is salted and replicated
        across several tasks.
        """
        low_order = self.short
        parameters = self.parameters

        def score_queries(queries: pa.Table, shard: pa.Table) -> pa.Table:
            event_indices, events = pd.factorize(numbers(queries["event"]))
            bits = build_shard_mixer(shard, low_order.value, parameters).code_lengths(
                events
            )[event_indices]
            row_indices, row_ids = pd.factorize(numbers(queries["row"]))
            return pa.table(
                {"row": row_ids, "bits": np.bincount(row_indices, bits).astype(float)}
            )

        queries_df = queries_df.withColumn("shard", _shard_id(self.shards))
        num_replicas = ceil(count("*") / task_uses).alias("copies")
        replicas_df = materialize(
            queries_df.groupBy("shard").agg(num_replicas), "shard-demand"
        )
        num_groups = replicas_df.agg(F.sum("copies")).first()[0] or 1
        salt = pmod(xxhash64("row", "event"), col("copies")).alias("copy")
        all_salts = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
        query_side = queries_df.join(replicas_df, "shard").select(
            "shard", salt, "row", "event"
        )
        model_side = self.events.join(replicas_df, "shard").select(
            "shard", all_salts, "event", "count"
        )
        query_side, model_side = (
            costly_groups(side, num_groups, "shard", "copy")
            for side in (query_side, model_side)
        )
        return (
            query_side.cogroup(model_side)
            .applyInArrow(score_queries, "row long, bits double")
            .groupBy("row")
            .agg(F.sum("bits").alias("bits"))
        )


def score_common_events(
    texts: pa.Array, common_table: CodeLengthTable
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's total bits for common events and its list of rare events.

    The end-of-text marker counts as an event.
    """
    events, offsets = extract_events(texts)
    batches = np.array_split(events, num_parts(len(events), _CODING_BATCH_SIZE))
    bits = np.concatenate([common_table.bits(batch) for batch in batches])
    rare_indices = np.flatnonzero(bits < 0)
    bits[rare_indices] = 0
    return (
        np.add.reduceat(bits, offsets[:-1], dtype=np.float64),
        to_list_array(events[rare_indices], np.searchsorted(rare_indices, offsets)),
    )


def build_shard_mixer(
    shard: pa.Table, low_order: ContextPredictors, parameters: np.ndarray | None = None
) -> Mixer:
    """Build a mixer from one shard's event counts and the shared low-order predictors."""
    high_order = ContextPredictors(
        numbers(shard["event"]), numbers(shard["count"]), ORDERS[_BROADCAST_ORDERS:]
    )
    return Mixer([low_order, high_order], parameters)


def _hash_slots(events: np.ndarray, depth: int, num_slots: int) -> np.ndarray:
    """Hash events into ``num_slots`` slots (a power of two), with a separate multiplier per layer."""
    hashes = events.view(np.uint64) * np.uint64(
        pow(int(GOLDEN_RATIO_64), depth + 1, 1 << 64)
    )
    return (hashes >> np.uint64(65 - num_slots.bit_length())).view(np.int64)


def _context_mask(order: int) -> int:
    """Return the bitmask for the last ``order`` context bytes of an event."""
    return (1 << 8 * order) - 1 << 8 * (CONTEXT_BYTES - order)


def _shard_id(num_shards: int) -> Column:
    context = col("event").bitwiseAND(_context_mask(_BROADCAST_ORDERS + 1))
    return pmod(xxhash64(context), lit(num_shards))


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events, counts = np.zeros((2, 0), np.int64)
    for batch in slice_text_batches(batches):
        batch_events, batch_counts = np.unique(
            extract_events(batch["text"])[0], return_counts=True
        )
        events = np.append(events, batch_events)
        sort_order = np.argsort(events, kind="stable")
        run_starts = np.flatnonzero(np.diff(events[sort_order], prepend=-1))
        counts = np.add.reduceat(
            np.append(counts, batch_counts)[sort_order], run_starts
        )
        events = events[sort_order[run_starts]]
        if len(events) > _COUNT_BATCH_SIZE:
            yield pa.record_batch({"event": events, "count": counts})
            events, counts = events[:0], counts[:0]
    yield pa.record_batch({"event": events, "count": counts})


def _build_low_order_predictors(events_df: DataFrame) -> ContextPredictors:
    """Build the low-order predictors by collecting byte trigram counts (at most 2^24 rows)."""
    high_order_mask = _context_mask(CONTEXT_BYTES) ^ _context_mask(_BROADCAST_ORDERS)
    trigram_counts = (
        events_df.groupBy(col("event").bitwiseAND(~high_order_mask).alias("event"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return ContextPredictors(
        *map(numbers, trigram_counts.columns), ORDERS[:_BROADCAST_ORDERS]
    )


def _mean_parameters(
    by_shard: GroupedData, low_order: Broadcast[ContextPredictors]
) -> np.ndarray | None:
    def train_mixer(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("event").take(
            np.random.default_rng(0).permutation(len(shard))
        )
        mixer = build_shard_mixer(shard, low_order.value)
        grad_norms = mixer.learn(numbers(shard["event"]), numbers(shard["count"]))
        columns = {
            "place": np.arange(NUM_PARAMETERS),
            "value": mixer.parameters,
            "evidence": grad_norms,
        }
        return pa.table(columns)

    means = (
        by_shard.applyInArrow(train_mixer, "place long, value float, evidence double")
        .groupBy("place")
        .agg(expr("sum(value * evidence) / sum(evidence)").alias("value"))
        .toArrow()
    )
    return numbers(means.sort_by("place")["value"]) if len(means) else None
