"""Pack tokenized documents into fixed-length training sequences.

Implements shortest-pack-first histogram packing (Krell et al. 2021). The plan is built only from
the histogram of chunk lengths, so its size depends on the sequence length, not the corpus size.
Chunks are then joined to the plan by their rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    crc32,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from yieldmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
)
from yieldmart.llm.byte_pairs import WordwiseTokenizer
from yieldmart.llm.frames import (
    read_corpus_table,
    named,
    get_shuffle_partitions,
    temp_column_name,
    salt_skewed_keys,
    slice_text_batches,
    sanitize_text,
)
from yieldmart.llm.vocabularies import broadcast_vocabulary
from yieldmart.sources.scratch import materialize

SEQUENCE_TOKENS = 1024

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Larger slices contain more repeated words for the tokenizer to reuse.
_SLICE_BYTES = 8 << 20
# Identical chunks are salted across ranking groups when their count exceeds this.
_MAX_TIES = 1 << 16


class Placement(NamedTuple):
    """Maps ``pieces`` equal-length chunks with consecutive ranks 1:1 to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    offset: int


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into chunks of up to ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its ``ids`` as little-endian
    32-bit integers. The tokenizer is a byte-level BPE. Null or empty text yields only the EOS token.
    Every row is a document, including duplicates and rows with a null id. Long documents are not
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    vocab_broadcast = broadcast_vocabulary(
        docs.sparkSession, tokenizer_file, "byte_bpe_50k.json"
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            tokenizer = tokenizer or WordwiseTokenizer(vocab_broadcast.value)
            ids, offsets = tokenizer(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = row_indices(sizes_to_offsets(chunk_counts))
            start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            length = np.minimum(doc_lengths[doc_indices] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(
                        ids.view(np.uint8), sizes_to_offsets(4 * length)
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign lengths, longest first, to the emptiest packs with room, opening new packs as needed.

    Packs with the same pattern of lengths share one heap entry with a count. Each length splits at
    most one pattern and opens at most one, so there are at most ``2 * capacity`` patterns.
    """
    patterns: list[tuple[int, int, int]] = []
    placements, n_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, n_packs = heapq.heappop(patterns)
            else:
                used_tokens = 0
                first_sequence = n_sequences
                n_packs = -(-remaining // (capacity // length))
                n_sequences += n_packs
            n_assigned = min(n_packs, remaining)
            placements.append(
                Placement(length, rank, n_assigned, first_sequence, used_tokens)
            )
            heapq.heappush(patterns, (used_tokens + length, first_sequence, n_assigned))
            if n_assigned < n_packs:
                heapq.heappush(
                    patterns,
                    (used_tokens, first_sequence + n_assigned, n_packs - n_assigned),
                )
            rank += n_assigned
    return placements


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, both zero-based and without gaps.

    Each ``length`` must be between 1 and ``capacity``. Lengths can be heavily skewed, so chunks are
    ranked in salted groups, ordered by a full-row hash that is deterministic across task retries.
    Duplicate rows each get their own position, and heavily repeated rows are spread over all groups.
    """
    hash_col, salt_col, rank_offset_col, rank_col, placement_col = (
        temp_column_name() for _ in range(5)
    )
    row_hash = xxhash64(*(named(column).cast("string") for column in chunks.columns))
    chunks = materialize(chunks.withColumn(hash_col, row_hash), "pieces")
    chunks, _ = salt_skewed_keys(chunks, hash_col, lit(1), _MAX_TIES)
    chunks = chunks.withColumn(
        salt_col, pmod(hash_col, lit(get_shuffle_partitions(chunks)))
    )
    histogram = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")

    group_size = count("*")
    rank_offset = (
        F.sum(group_size).over(Window.partitionBy("length").orderBy(salt_col))
        - group_size
    )
    rank_in_group = row_number().over(
        Window.partitionBy("length", salt_col).orderBy(hash_col)
    )
    ranked = chunks.join(
        chunks.groupBy("length", salt_col).agg(rank_offset.alias(rank_offset_col)),
        ["length", salt_col],
    ).withColumn(rank_col, col(rank_offset_col) + rank_in_group - 1)

    plan = _placements_to_df(chunks.sparkSession, plan_packs(histogram, capacity))
    placement = col(placement_col)
    relative_rank = col(rank_col) - placement["first_rank"]
    join_condition = (
        (col("length") == placement["length"])
        & (relative_rank >= 0)
        & (relative_rank < placement["pieces"])
    )
    return (
        ranked.join(
            broadcast(plan.select(struct("*").alias(placement_col))), join_condition
        )
        .withColumn("sequence_id", placement["first_sequence"] + relative_rank)
        .withColumn("offset", placement["offset"])
        .drop(hash_col, salt_col, rank_offset_col, rank_col, placement_col)
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, chunk ``offsets`` and padded ``ids``.

    Sequences whose length is a power of two can be batched as is, so they are not padded.
    """
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
        )
    )


def _placements_to_df(spark: SparkSession, placements: list[Placement]) -> DataFrame:
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    return spark.createDataFrame(pa.table(dict(zip(Placement._fields, columns))))


def build_packing_list(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each chunk's sequence and offset, with a CRC32 checksum in place of its token ids."""
    chunks = chunk_documents(docs, tokenizer_file).withColumn("ids_crc32", crc32("ids"))
    return pack(chunks.drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packing_list(spark: SparkSession, location: str) -> DataFrame:
    """Build the packing list for the corpus documents using 1024-token sequences."""
    return build_packing_list(read_corpus_table(spark, location, "documents"))
