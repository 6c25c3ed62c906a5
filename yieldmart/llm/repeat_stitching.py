"""Stitch the per-bucket match groups found in excerpts into maximal repeats of whole documents.

A maximal repeat begins with a left-maximal window (its occurrences differ to the left) and ends
with a right-maximal one. The bucket stage marks all occurrences of both kinds, so every occurrence
of a repeat runs from a marked start to a marked end. Each start is therefore paired with the next
few ends in its document, and identical segments are grouped by their 128-bit digests. A start is
extended to further ends, in growing steps, only if its longest segment is still left-maximal. All
grouping uses aggregations, so no group is ever collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from yieldmart.llm.arrays import numbers
from yieldmart.operators.keyed import union_all
from yieldmart.operators.skew import salted_join
from yieldmart.sources.scratch import materialize

# Sentinel for a segment's adjacent byte at a document boundary, or where its occurrences disagree.
BOUNDARY = -1

_FIRST_ENDS, _GROWTH = 3, 8
_SEGMENT_BATCH_SIZE = 1 << 16
_SEGMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("row", "doc_id", "start", "length"), pa.int64()),
        **dict.fromkeys(("before", "after"), pa.int16()),
        "digest": pa.binary(),
        "goes_on": pa.bool_(),
    }
)


def stitch_repeats(marked_docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return all occurrences of maximal repeats, given each ``text``, ``starts`` and ``ends``."""
    marked_docs = materialize(
        marked_docs.withColumn("row", monotonically_increasing_id()), "marked-texts"
    )
    repeat_dfs = []
    pending_docs = marked_docs
    end_range = range(_FIRST_ENDS)
    while True:
        segments = materialize(
            _candidate_segments(pending_docs, min_bytes, end_range), "repeat-pieces"
        )
        groups = (
            segments.groupBy("digest")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                *(
                    _is_maximal_on(side).alias(f"differs_{side}")
                    for side in ("before", "after")
                ),
            )
            .where("differs_before")
        )
        left_maximal = salted_join(
            segments, materialize(groups, "repeat-groups"), ["digest"]
        )
        repeat_dfs.append(left_maximal.where("differs_after"))
        pending_starts = (
            left_maximal.where("goes_on").groupBy("row").agg(collect_list("start"))
        )
        pending_starts = materialize(
            pending_starts.toDF("row", "starts"), "open-starts"
        )
        if pending_starts.isEmpty():
            group_id = F.hex("digest").alias("group_id")
            return union_all(repeat_dfs).select(
                group_id, "doc_id", "start", "length", "first_doc_id"
            )
        pending_docs = marked_docs.drop("starts").join(pending_starts, "row")
        end_range = range(end_range.stop, end_range.stop * _GROWTH)


def _is_maximal_on(side: str) -> Column:
    return (count("*") > 1) & ((F.min(side) == BOUNDARY) | (F.min(side) < F.max(side)))


def _candidate_segments(
    marked_docs: DataFrame, min_bytes: int, end_range: range
) -> DataFrame:
    """Return the segments from each start to the ends selected by ``end_range``.

    ``end_range`` is indexed from the first end at least ``min_bytes`` after the start.
    """

    def iter_segments(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_id, doc_id, text, starts, ends in zip(*batch.columns):
            ids = (row_id.as_py(), doc_id.as_py())
            text = memoryview(text.as_py())
            starts = numbers(starts.values)
            ends = numbers(ends.values)
            base_indices = np.searchsorted(ends, starts + min_bytes).tolist()
            ends = ends.tolist()
            for start, base in zip(starts.tolist(), base_indices):
                hasher = xxhash.xxh3_128()
                offset = start
                prev_byte = text[start - 1] if start else BOUNDARY
                for end_idx in range(
                    base + end_range.start, min(base + end_range.stop, len(ends))
                ):
                    hasher.update(text[offset : ends[end_idx]])
                    offset = ends[end_idx]
                    next_byte = text[offset] if offset < len(text) else BOUNDARY
                    has_more = end_idx + 1 == base + end_range.stop < len(ends)
                    yield *ids, start, offset - start, prev_byte, next_byte, hasher.digest(), has_more

    def build_segment_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in map(iter_segments, batches):
            while chunk := list(islice(segments, _SEGMENT_BATCH_SIZE)):
                yield pa.record_batch(list(map(list, zip(*chunk))), _SEGMENT_SCHEMA)

    texts = marked_docs.select("row", "doc_id", "text", "starts", "ends")
    return texts.mapInArrow(build_segment_batches, from_arrow_schema(_SEGMENT_SCHEMA))
