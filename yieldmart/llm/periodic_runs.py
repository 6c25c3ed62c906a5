"""Detect periodic runs: spans of text in which a word sequence repeats consecutively.

A *run* is a maximal span of words with minimal period q, meaning words q positions apart are equal,
that meets the length requirement of ``PeriodicRunConfig``. Runs are detected per scale:

1. Explode each text into overlapping tiles for each power-of-two range of periods. Prune tiles
   where a few probes rule out any run, which removes nearly all tiles in prose.
2. Shuffle the remaining tiles and process each independently (``run_tiles``), which distributes
   very long texts across the cluster. Each tile emits the run fragments it contains.
3. Shuffle fragments by document and period, and merge those that overlap by at least one period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    md5,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from yieldmart.llm.arrays import (
    byte_sizes,
    to_list_array,
    numbers,
    sizes_to_offsets,
    concat_ranges,
    slice_by_budget,
)
from yieldmart.llm.frames import temp_column_name, slice_text_batches, sanitize_text
from yieldmart.llm.messages import pack_rows
from yieldmart.llm.run_tiles import (
    PeriodicRunConfig,
    find_candidate_tiles,
    find_tile_fragments,
)
from yieldmart.llm.words import WordBatch
from yieldmart.sources.scratch import materialize

_TILE_SCHEMA = "document binary, scale long, offset long, words binary"
_FRAGMENT_SCHEMA = "document binary, period long, start long, end long"


def with_periodic_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Add a ``runs`` array with each run's zero-based ``start``, ``length`` and ``period`` in words.

    Runs are sorted by start, then period. Words are split on ASCII whitespace, and null or empty
    text has no runs. Every row gets a result, including duplicates and rows with a null ``doc_id``.
    A very long text is split into words in one task and searched across many. An existing ``runs``
    column is replaced and other columns are preserved. Empty input returns no rows.
    """
    join_key = temp_column_name()
    sorted_runs = sort_array(collect_list(struct("start", "period", "length")))
    runs = transform(
        sorted_runs,
        lambda run: struct(*(run[n].alias(n) for n in ("start", "length", "period"))),
    )
    runs_by_doc = merge_fragments(
        _find_run_fragments(build_candidate_tiles(docs, config), config)
    ).groupBy(col("document").alias(join_key))
    runs_by_doc = materialize(runs_by_doc.agg(runs.alias("runs")), "periodic-runs")
    # The runs table grows with the corpus, so use a sort-merge join instead of a broadcast. Both
    # sides are plain shuffles, which lets AQE split partitions skewed by duplicate rows.
    joined = (
        docs.drop("runs")
        .withColumn(join_key, _document_key())
        .join(runs_by_doc.hint("merge"), join_key, "left")
    )
    return joined.withColumn("runs", coalesce("runs", array())).drop(join_key)


def collapse_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Apply ``with_periodic_runs`` and add ``collapsed``, the text with repetitions removed.

    A word is dropped if it falls in any run after that run's first period. The remaining words are
    joined with single spaces, and null text becomes empty. An existing ``collapsed`` is replaced.
    """
    collapse_udf = arrow_udf(_collapse_batches, "string")
    return with_periodic_runs(docs, config).withColumn(
        "collapsed", collapse_udf(sanitize_text(), "runs")
    )


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the run with the most repetitions (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def build_candidate_tiles(docs: DataFrame, config: PeriodicRunConfig) -> DataFrame:
    """Return the tiles that may contain a run, with ``words`` dictionary-encoded as integers."""

    def explode_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, ids, offsets = WordBatch.of(batch["text"])
            for scale in config.scales(np.diff(offsets).max()):
                doc_indices, starts, sizes = find_candidate_tiles(
                    ids, offsets, scale, config
                )
                words = ids[concat_ranges(offsets[doc_indices] + starts, sizes)].astype(
                    "<i4"
                )
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(doc_indices),
                        "scale": np.full(len(doc_indices), scale),
                        "offset": starts,
                        "words": pack_rows(words, sizes_to_offsets(sizes)),
                    }
                )

    texts = docs.select(
        _document_key().alias("document"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(explode_tiles, _TILE_SCHEMA)


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments with the same ``document`` and ``period`` that overlap by a period or more."""
    window = Window.partitionBy("document", "period").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = prev_max_end.isNull() | (prev_max_end - col("start") < col("period"))
    return (
        fragments.groupBy("document", "period", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("first", when(is_run_start, col("start")))
        .withColumn("first", F.max("first").over(window))
        .groupBy("document", "period", "first")
        .agg((F.max("end") - col("first")).alias("length"))
        .withColumnRenamed("first", "start")
    )


def _document_key() -> Column:
    """Build a document key shared by rows with the same id and text."""
    id_bytes = coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    return concat(unhex(md5(sanitize_text())), id_bytes)


def _find_run_fragments(
    candidate_tiles: DataFrame, config: PeriodicRunConfig
) -> DataFrame:
    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fragments = [
                (row, *fragment)
                for row, (scale, words) in enumerate(
                    zip(batch["scale"], batch["words"])
                )
                for fragment in find_tile_fragments(
                    np.frombuffer(words, "<i4"), scale.as_py(), config
                )
            ]
            row, period, start, end = np.array(fragments, np.int64).reshape(-1, 4).T
            offset = numbers(batch["offset"])[row]
            columns = [
                batch["document"].take(row),
                period,
                start + offset,
                end + offset,
            ]
            yield pa.record_batch(columns, names=["document", "period", "start", "end"])

    # Duplicate rows produce identical tiles, which are deduplicated before the shuffle.
    return candidate_tiles.distinct().mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)


def _collapse_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, batch_runs in batches:
        for row_slice in slice_by_budget(byte_sizes(texts), 2 << 20):
            word_lists = pc.ascii_split_whitespace(texts[row_slice])
            runs = batch_runs[row_slice]
            word_indices = np.flatnonzero(byte_sizes(word_lists.flatten()))
            offsets = np.searchsorted(word_indices, numbers(word_lists.offsets))
            start, length, period = map(numbers, runs.flatten().flatten())
            start = start + np.repeat(offsets[:-1], numbers(runs.value_lengths()))
            coverage_deltas = np.zeros(len(word_indices) + 1, np.int32)
            np.add.at(coverage_deltas, start + period, 1)
            np.add.at(coverage_deltas, start + length, -1)
            keep_mask = coverage_deltas.cumsum()[:-1] == 0
            filtered_words = to_list_array(
                word_lists.flatten().take(word_indices[keep_mask]),
                sizes_to_offsets(keep_mask)[offsets],
            )
            yield pc.binary_join(filtered_words, pa.scalar(" ", texts.type))
