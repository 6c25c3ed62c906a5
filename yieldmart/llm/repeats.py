"""Exact substring deduplication across documents using a distributed suffix array.

A single suffix array would be many times the size of the corpus, so it is built in independent
buckets, and only over text that may be repeated. Every window of ``min_bytes`` has an *anchor*
(minimizer), the minimum hash of its shorter substrings. Equal windows have equal anchors, so they
are routed to the same bucket. An *excerpt* is a run of consecutive windows that share an anchor.
Documents are hash-partitioned into blocks, and then:

1. Blocks send their anchors to the buckets, which report whether each occurs more than once.
2. Blocks send the distinct excerpts of the repeated anchors. Each bucket builds an enhanced suffix
   array over them, finds the maximal repeats and the first document of each, and responds with
   either the range to remove from each excerpt or the repeat boundaries within it.
3. Blocks apply the responses to all their copies of each excerpt.

Hashes are used only for routing; every removal is based on an exact byte match. A bucket sees a
long passage as a chain of repeat groups, which remove the same bytes as the whole passage, and
which ``repeat_stitching`` merges when the full passages are needed. A block sends each excerpt only
once, regardless of its frequency. An anchor with too many excerpts for one bucket is a hot key, and
its windows are routed by their own hashes instead. The texts are shuffled once, and all three steps
reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from yieldmart.llm import suffix_array
from yieldmart.llm.arrays import (
    to_binary_array,
    byte_sizes,
    chain_hashes,
    flatten_bytes,
    to_list_array,
    numbers,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    mix_hash64,
    slice_by_budget,
    sliding_reduce,
    to_struct_array,
)
from yieldmart.llm.frames import (
    read_corpus_table,
    costly_groups,
    named,
    num_parts,
    get_shuffle_partitions,
    temp_column_name,
    salt_skewed_keys,
)
from yieldmart.llm.messages import MessageLayout, pack_rows, run_offsets
from yieldmart.llm.repeat_stitching import BOUNDARY, stitch_repeats

_WINDOW_BATCH_SIZE = 1 << 15
_UNIQUE, _SHARED, _HOT = range(3)

_ANCHOR_LAYOUT = MessageLayout(anchor="<u4", count="<u4")
_STATUS_LAYOUT = MessageLayout(status="u1")
_EXCERPT_LAYOUT = MessageLayout(size="<u2", first_doc="<i8", has_copies="?")
_CUT_LAYOUT = MessageLayout(start="u1", length="<u2")
# Bitmasks with one bit per window of an excerpt.
_BOUNDARY_LAYOUT = MessageLayout(starts="<u4", ends="<u4")


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and partitioning settings. Only ``min_bytes`` affects the results."""

    min_bytes: int = 50
    block_bytes: int = 4 << 20
    hot_excerpts: int = 50_000

    @property
    def anchor_bytes(self) -> int:
        """Anchor length. Longer anchors match less often by chance, but there are more of them."""
        return max(1, self.min_bytes * 12 // 25)

    @property
    def excerpt_windows(self) -> int:
        """Maximum windows per excerpt. They all overlap, so the removed range is contiguous."""
        return min(32, self.min_bytes)


def repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return all occurrences of maximal repeats: ``group_id``, ``doc_id``, ``start``, ``length``.

    A maximal repeat is at least ``min_bytes`` long, occurs at least twice (possibly within one
    document), and cannot be extended in either direction without losing an occurrence.
    ``first_doc_id`` is the smallest id in its group. Every row with an id counts as a document,
    including duplicates. Null texts and other columns are ignored, and empty input returns no rows.
    Groups nest, so the number of occurrences in a periodic run is quadratic in its length: collapse
    such runs first.
    """

    def mark_boundaries(block: _DocumentBlock, responses: pa.Table) -> pa.Table:
        return block.marked_texts(responses)

    schema = "doc_id long, text binary, starts array<long>, ends array<long>"
    rows = docs.select(*_inputs())
    marked_df = _search(
        rows,
        config,
        _ExcerptBucket.borders,
        _BOUNDARY_LAYOUT,
        mark_boundaries,
        schema,
        with_flanks=True,
    )
    return stitch_repeats(marked_df.filter("size(starts) > 0"), config.min_bytes)


def remove_repeated_spans(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every window of ``min_bytes`` that also occurs in a document with a smaller id.

    ``text`` is replaced by ``n_bytes``, the removed ``spans`` (maximal runs, as ``start`` and
    ``length``) and the ``kept`` bytes. Existing columns with those names are overwritten and all
    others are preserved. With ``whole_characters``, spans expand to character boundaries so that
    ``kept`` is valid text. Null text is treated as empty, and long texts are never split across
    blocks. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching. Empty input returns no rows.
    """
    passthrough = struct(
        *map(named, docs.drop("text", "n_bytes", "spans", "kept").columns)
    )
    passthrough_col = temp_column_name()
    rows = docs.select(*_inputs(), passthrough.alias(passthrough_col))

    def remove_block_spans(block: _DocumentBlock, responses: pa.Table) -> pa.Table:
        start, end = block.cuts(responses)
        if whole_characters:
            start = block.character_bound(start, -1)
            end = block.character_bound(end, 1)
        return block.without(start, end).append_column(
            passthrough_col, block.rows[passthrough_col]
        )

    schema = "n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
    deduped_df = _search(
        rows, config, _ExcerptBucket.cuts, _CUT_LAYOUT, remove_block_spans, schema
    )
    return deduped_df.select(f"{passthrough_col}.*", "n_bytes", "spans", "kept")


def deduplicate_substrings(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated substrings from ``text`` and recompute ``n_chars`` if it is present.

    All rows and columns are preserved. Null or fully removed text becomes an empty string.
    """
    passthrough_col = temp_column_name()
    passthrough = struct(*map(named, docs.drop("text").columns)).alias(passthrough_col)
    deduped_df = remove_repeated_spans(
        docs.select("doc_id", "text", passthrough), config, whole_characters=True
    )
    deduped_df = deduped_df.select(
        f"{passthrough_col}.*", col("kept").cast("string").alias("text")
    )
    result_df = deduped_df.withColumn("n_chars", F.length("text").cast("long"))
    return result_df.select(*map(named, docs.columns))


def _inputs() -> list[Column]:
    text = coalesce(col("text").cast("binary"), lit(b""))
    return [col("doc_id").cast("long"), text.alias("text")]


def _search(
    rows: DataFrame,
    config: RepeatSearchConfig,
    build_response: Callable[[_ExcerptBucket], pa.Table],
    response_layout: MessageLayout,
    finalize: Callable[[_DocumentBlock, pa.Table], pa.Table],
    schema: str,
    with_flanks: bool = False,
) -> DataFrame:
    """Run the three search steps. ``finalize`` returns ``schema``, then any extra input columns.

    With ``with_flanks``, the buckets also receive the bytes before and after each excerpt.
    """
    rows = rows.withColumn("lot", xxhash64("doc_id", "text"))
    rows, total_bytes = salt_skewed_keys(
        rows, "lot", F.length("text") + 64, config.block_bytes
    )
    min_partitions = min(
        get_shuffle_partitions(rows),
        num_parts(total_bytes, config.block_bytes // 8 + 1),
    )
    num_partitions = max(num_parts(total_bytes, config.block_bytes), min_partitions)
    partitioned_df = rows.withColumn("block", pmod("lot", lit(num_partitions))).drop(
        "lot"
    )
    blocks = costly_groups(partitioned_df, num_partitions, "block")

    def emit_anchors(docs: pa.Table) -> pa.Table:
        return _DocumentBlock(docs, config, num_partitions).anchor_messages()

    def classify_anchors(messages: pa.Table) -> pa.Table:
        return _classify_anchors(messages, config.hot_excerpts)

    def emit_excerpts(docs: pa.Table, responses: pa.Table) -> pa.Table:
        return _DocumentBlock(docs, config, num_partitions).excerpt_messages(
            responses, with_flanks
        )

    def find_repeats(messages: pa.Table) -> pa.Table:
        return build_response(_ExcerptBucket(messages, config.min_bytes))

    def finalize_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
        return finalize(_DocumentBlock(docs, config, num_partitions), responses)

    def group_by(key: str, messages: DataFrame) -> GroupedData:
        return costly_groups(messages, num_partitions, key)

    anchors_df = blocks.applyInArrow(emit_anchors, _ANCHOR_LAYOUT.schema())
    statuses_df = group_by("bucket", anchors_df).applyInArrow(
        classify_anchors, _STATUS_LAYOUT.schema()
    )
    excerpts_df = blocks.cogroup(group_by("block", statuses_df)).applyInArrow(
        emit_excerpts, _EXCERPT_LAYOUT.schema("data", *["flanks"] * with_flanks)
    )
    repeats_df = group_by("bucket", excerpts_df).applyInArrow(
        find_repeats, response_layout.schema()
    )
    responses_df = statuses_df.unionByName(repeats_df, allowMissingColumns=True)
    passthrough_schema = partitioned_df.drop("doc_id", "text", "block").schema
    output_schema = StructType([*StructType.fromDDL(schema), *passthrough_schema])
    return blocks.cogroup(group_by("block", responses_df)).applyInArrow(
        finalize_block, output_schema
    )


class _DocumentBlock:
    """Concatenated documents split into excerpts. The layout is independent of input row order."""

    def __init__(
        self, rows: pa.Table, config: RepeatSearchConfig, num_buckets: int
    ) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.offsets = flatten_bytes(self.rows["text"].combine_chunks())
        # Rows with a null id sort last, outside the searched byte range.
        self.ids = numbers(self.rows["doc_id"].drop_null())
        self._number = rows["block"][0].as_py()
        self._search, self._buckets = config, num_buckets
        self._starts, self._windows, anchors = _anchored_runs(
            self.data, self.offsets[: len(self.ids) + 1], config
        )
        self._keys = self._addresses(mix_hash64(anchors))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def anchor_messages(self) -> pa.Table:
        """Build per-bucket messages with the block's distinct anchors and their excerpt counts."""
        keys, counts = np.unique(self._keys, return_counts=True)
        return _ANCHOR_LAYOUT.pack(self._number, keys >> 32, anchor=keys, count=counts)

    def excerpt_messages(self, responses: pa.Table, with_flanks: bool) -> pa.Table:
        """Build per-bucket messages with the distinct excerpts that may contain a repeat."""
        buckets, excerpts, starts, copy_offsets = self._candidates(responses)
        data, offsets = flatten_bytes(excerpts)
        messages = _EXCERPT_LAYOUT.pack(
            self._number,
            buckets,
            size=np.diff(offsets),
            first_doc=self.ids[self.row_at(starts[copy_offsets[:-1]])],
            has_copies=np.diff(copy_offsets) > 1,
        )
        bucket_offsets = run_offsets(buckets)
        messages = messages.append_column(
            "data", pack_rows(data, offsets[bucket_offsets])
        )
        if with_flanks:
            flanks = self._flanks(starts, np.diff(offsets), row_indices(copy_offsets))
            messages = messages.append_column(
                "flanks", pack_rows(flanks.ravel(), 2 * bucket_offsets)
            )
        return messages

    def marked_texts(self, responses: pa.Table) -> pa.Table:
        """Return each row with the candidate ``starts`` and ``ends`` of its maximal repeats."""
        _, _, starts, copy_offsets = self._candidates(responses)
        bitmasks = _BOUNDARY_LAYOUT.unpack(responses, "bucket")
        marked = self.rows.select(["doc_id", "text"])
        for side, shift in (("starts", 0), ("ends", self._search.min_bytes)):
            bits = np.unpackbits(
                bitmasks[side][row_indices(copy_offsets)].view(np.uint8),
                bitorder="little",
            )
            copy_idx, window_idx = np.divmod(np.flatnonzero(bits), 32)
            positions = np.sort(starts[copy_idx] + window_idx)
            doc_positions = positions - self.offsets[self.row_at(positions)] + shift
            marked = marked.append_column(
                side, to_list_array(doc_positions, positions.searchsorted(self.offsets))
            )
        return marked

    def cuts(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each range found in an earlier document; they may overlap."""
        _, excerpts, starts, copy_offsets = self._candidates(responses)
        spans = _CUT_LAYOUT.unpack(responses, "bucket")
        excerpt_idx = row_indices(copy_offsets)
        doc_ids = self.ids[self.row_at(starts)]
        # The span applies to the block's first document with the excerpt. Later ones drop it all.
        is_first = doc_ids == doc_ids[copy_offsets[excerpt_idx]]
        start = starts + spans["start"][excerpt_idx] * is_first
        length = np.where(
            is_first, spans["length"][excerpt_idx], byte_sizes(excerpts)[excerpt_idx]
        )
        return start[length > 0], (start + length)[length > 0]

    def character_bound(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Align each position to a UTF-8 character boundary in the given direction."""
        is_continuation = np.append(self.data & 0xC0 == 0x80, False)
        is_continuation[self.offsets] = False
        for _ in range(3):
            positions = positions + direction * is_continuation[positions]
        return positions

    def without(self, start: np.ndarray, end: np.ndarray) -> pa.Table:
        """Remove the ranges and return each row's ``n_bytes``, merged ``spans`` and ``kept``."""
        start, end = np.sort(start), np.sort(end)
        row_idx = self.row_at(start)
        is_new_span = np.ones(len(start), bool)
        is_new_span[1:] = (start[1:] > end[:-1]) | (row_idx[1:] != row_idx[:-1])
        start = start[is_new_span]
        end = end[np.roll(is_new_span, -1)]
        row_idx = row_idx[is_new_span]
        span_offsets = np.searchsorted(row_idx, np.arange(len(self.offsets)))
        boundaries = np.concatenate(
            [[0], np.column_stack([start, end]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        kept_offsets = self.offsets - sizes_to_offsets(end - start)[span_offsets]
        spans = to_struct_array(start=start - self.offsets[row_idx], length=end - start)
        return pa.table(
            {
                "n_bytes": np.diff(self.offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": pack_rows(self.data[keep_mask], kept_offsets),
            }
        )

    def _flanks(
        self, starts: np.ndarray, sizes: np.ndarray, excerpt_idx: np.ndarray
    ) -> np.ndarray:
        """Return the byte before and after each excerpt where it is the same for all copies."""
        row_idx = self.row_at(starts)
        ends = starts + sizes[excerpt_idx]
        sides = (
            (starts - 1, starts > self.offsets[row_idx]),
            (ends, ends < self.offsets[row_idx + 1]),
        )
        flanks = [
            np.where(
                in_bounds,
                self.data.take(positions, mode="clip").astype(np.int64),
                BOUNDARY,
            )
            for positions, in_bounds in sides
        ]
        return np.column_stack(
            [
                _unique_value_per_group(excerpt_idx, flank, len(sizes))
                for flank in flanks
            ]
        ).astype("<i2")

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the bucket into the high 32 bits and a key nearly unique in it into the low 32."""
        bucket = (hashes >> np.uint64(32)).astype(np.int64) % self._buckets
        return bucket << 32 | hashes.astype(np.uint32)

    def _candidates(
        self, responses: pa.Table
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Return distinct excerpts sorted by bucket, and a ragged array of their copies' starts."""
        status = _STATUS_LAYOUT.unpack(responses, "bucket")["status"]
        status = status[np.unique(self._keys, return_inverse=True)[1]]
        is_shared = status == _SHARED
        is_hot = status == _HOT
        window_size = self._search.min_bytes
        hot_starts = concat_ranges(self._starts[is_hot], self._windows[is_hot])
        starts = np.append(self._starts[is_shared], hot_starts)
        sizes = np.append(
            self._windows[is_shared] + window_size - 1,
            np.full(len(hot_starts), window_size),
        )
        encoded = _distinct_substrings(self.data, starts, sizes)
        codes = numbers(encoded.indices)

        first_idx = np.unique(codes, return_index=True)[1]
        keys = self._addresses(
            suffix_array.window_hashes(self.data, starts[first_idx], window_size)
        )
        is_anchored = first_idx < np.count_nonzero(is_shared)
        keys[is_anchored] = self._keys[is_shared][first_idx[is_anchored]]
        order = np.argsort(keys, kind="stable")
        ranks = np.argsort(order)[codes]
        copy_offsets = sizes_to_offsets(np.bincount(ranks))
        starts = starts[np.argsort(ranks, kind="stable")]
        return keys[order] >> 32, encoded.dictionary.take(order), starts, copy_offsets


def _anchored_runs(
    data: np.ndarray, offsets: np.ndarray, config: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each excerpt."""
    hashes_per_window = config.min_bytes - config.anchor_bytes + 1
    words = suffix_array.machine_words(data, config.anchor_bytes)
    num_windows = max(int(offsets[-1]) - config.min_bytes + 1, 0)
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[offsets] = True
    anchors = [np.zeros(0, np.uint64)]
    prev_anchor = np.zeros(1, np.uint64)
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        batch_end = min(batch_start + _WINDOW_BATCH_SIZE, num_windows)
        hashes = np.zeros(batch_end - batch_start + hashes_per_window - 1, np.uint64)
        for offset in suffix_array.machine_word_offsets(config.anchor_bytes):
            hashes = chain_hashes(
                hashes, words[batch_start + offset : batch_start + offset + len(hashes)]
            )
        min_hashes = sliding_reduce(hashes, hashes_per_window, np.minimum)
        is_run_start[batch_start:batch_end] |= min_hashes != np.append(
            prev_anchor, min_hashes[:-1]
        )
        anchors.append(min_hashes[is_run_start[batch_start:batch_end]])
        prev_anchor = min_hashes[-1:]
    starts = np.flatnonzero(is_run_start[:num_windows])
    text_ends = (
        offsets[np.searchsorted(offsets, starts, "right")] - config.min_bytes + 1
    )
    counts = (np.minimum(np.append(starts[1:], num_windows), text_ends) - starts).clip(
        0
    )
    # Split runs that exceed the excerpt limit; only periodic text keeps one anchor that long.
    excerpts_per_run = -(-counts // config.excerpt_windows)
    run_idx = row_indices(sizes_to_offsets(excerpts_per_run))
    offset_in_run = (
        concat_ranges(np.zeros_like(excerpts_per_run), excerpts_per_run)
        * config.excerpt_windows
    )
    counts = np.minimum(counts[run_idx] - offset_in_run, config.excerpt_windows)
    return starts[run_idx] + offset_in_run, counts, np.concatenate(anchors)[run_idx]


def _distinct_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.DictionaryArray:
    chunks = [pa.array([], pa.large_binary()).dictionary_encode()]
    for batch in slice_by_budget(sizes, 4 << 20):
        width = int(sizes[batch].max())
        rows, valid_mask = suffix_array.padded_rows(
            data, starts[batch], sizes[batch], width
        )
        chunks.append(
            to_binary_array(
                rows[valid_mask], sizes_to_offsets(sizes[batch])
            ).dictionary_encode()
        )
    encoded = pa.chunked_array(chunks, pa.dictionary(pa.int32(), pa.large_binary()))
    return encoded.unify_dictionaries().combine_chunks()


def _classify_anchors(messages: pa.Table, hot_excerpts: int) -> pa.Table:
    records = _ANCHOR_LAYOUT.unpack(messages, "block")
    anchor_idx = np.unique(records["anchor"], return_inverse=True)[1]
    counts = np.bincount(anchor_idx, records["count"])
    status = np.select([counts < 2, counts <= hot_excerpts], [_UNIQUE, _SHARED], _HOT)[
        anchor_idx
    ]
    return _STATUS_LAYOUT.pack(
        records["block"], messages["bucket"][0].as_py(), status=status
    )


class _ExcerptBucket:
    """Finds the maximal repeats among the excerpts routed to one bucket from all blocks."""

    def __init__(self, messages: pa.Table, min_bytes: int) -> None:
        self._number = messages["bucket"][0].as_py()
        self._messages = messages
        self._min_bytes = min_bytes
        self._sent = _EXCERPT_LAYOUT.unpack(messages, "block")
        data, _ = flatten_bytes(messages.sort_by("block")["data"].combine_chunks())
        encoded = to_binary_array(
            data, sizes_to_offsets(self._sent["size"])
        ).dictionary_encode()
        self._excerpt = numbers(encoded.indices)
        self._distinct = len(encoded.dictionary)
        has_copies = np.bincount(self._excerpt, 1 + self._sent["has_copies"]) > 1
        self._data, self._offsets = flatten_bytes(encoded.dictionary)
        repeats = suffix_array.find_maximal_repeats(
            self._data, self._offsets, has_copies, min_bytes
        )
        self._found = repeats
        self._excerpt_doc = _least(
            self._excerpt, self._sent["first_doc"], self._distinct
        )
        self._group_doc = _least(
            repeats.group, self._excerpt_doc[repeats.string], len(repeats.group)
        )

    def borders(self) -> pa.Table:
        """Return, per block, the windows where a group cannot be extended in the full documents."""
        repeats, bitmasks = self._found, {}
        flanks, _ = flatten_bytes(
            self._messages.sort_by("block")["flanks"].combine_chunks()
        )
        left_flank, right_flank = flanks.view("<i2").reshape(-1, 2).T
        excerpt_starts = self._offsets[repeats.string]
        sizes = np.diff(self._offsets)[repeats.string]
        end = repeats.start + repeats.length
        for side, flank, neighbour_pos, window_idx in (
            ("starts", left_flank, repeats.start - 1, repeats.start),
            ("ends", right_flank, end, end - self._min_bytes),
        ):
            flank_byte = _unique_value_per_group(self._excerpt, flank, self._distinct)[
                repeats.string
            ]
            excerpt_byte = self._data.take(excerpt_starts + neighbour_pos, mode="clip")
            neighbour = np.where(
                (neighbour_pos >= 0) & (neighbour_pos < sizes), excerpt_byte, flank_byte
            )
            is_boundary = (
                _unique_value_per_group(repeats.group, neighbour, len(repeats.group))[
                    repeats.group
                ]
                == BOUNDARY
            )
            bits = np.zeros(self._distinct, np.int64)
            np.bitwise_or.at(
                bits, repeats.string[is_boundary], 1 << window_idx[is_boundary]
            )
            bitmasks[side] = bits[self._excerpt]
        return _BOUNDARY_LAYOUT.pack(self._sent["block"], self._number, **bitmasks)

    def cuts(self) -> pa.Table:
        """Return, per block, the range of each excerpt covered by repeats of earlier documents."""
        repeats, excerpt_idx = self._found, self._excerpt
        is_duplicate = (
            self._group_doc[repeats.group] < self._excerpt_doc[repeats.string]
        )
        start = _least(
            repeats.string[is_duplicate], repeats.start[is_duplicate], self._distinct
        )[excerpt_idx]
        end = np.zeros(self._distinct, np.int64)
        np.maximum.at(
            end,
            repeats.string[is_duplicate],
            (repeats.start + repeats.length)[is_duplicate],
        )
        is_first = self._sent["first_doc"] == self._excerpt_doc[excerpt_idx]
        end = np.where(is_first, end[excerpt_idx], self._sent["size"])
        start = np.minimum(start, end) * is_first
        return _CUT_LAYOUT.pack(
            self._sent["block"], self._number, start=start, length=end - start
        )


def _least(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    group_min = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(group_min, groups, values)
    return group_min


def _unique_value_per_group(
    groups: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return each group's single distinct value, or ``BOUNDARY`` if it has several."""
    group_min = _least(groups, values, size)
    return np.where(group_min == -_least(groups, -values, size), group_min, BOUNDARY)


def removed_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Return per-document deduplication statistics and a SHA-256 digest of the remaining bytes."""
    docs = read_corpus_table(spark, location, "documents").select("doc_id", "text")
    removed_bytes = aggregate(
        "spans.length", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return remove_repeated_spans(docs).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
