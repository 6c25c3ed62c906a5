"""Store a tokenized corpus as binary files with random access to individual tokens.

Texts are range-partitioned and sorted by id. Each task tokenizes its range and emits size-bounded
*shards*, encoded as directly addressable codes. Spark's built-in writer stores each shard as a
file, so any file system works and a failed task leaves no partial output. Global offsets are stored
in the *index* rather than the shards, and the index is written last::

    <folder>/shards/part-*
    <folder>/index/*.parquet    file, start, n_tokens, n_docs, first_doc_id, last_doc_id

A shard contains a JSON header padded to 1,024 bytes, its document ids, their token offsets (both
little-endian 64-bit integers), the ``direct_codes`` payload and a line feed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    crc32,
    from_json,
    inline,
    octet_length,
    substring,
    xxhash64,
)

from yieldmart.llm import direct_codes
from yieldmart.llm.arrays import numbers, sizes_to_offsets, runs, slice_by_budget
from yieldmart.llm.direct_codes import DirectCodes, Level
from yieldmart.llm.frames import (
    read_corpus_table,
    num_parts,
    salt_skewed_keys,
    slice_text_batches,
    sanitize_text,
)
from yieldmart.llm.messages import pack_rows
from yieldmart.llm.vocabularies import broadcast_vocabulary
from yieldmart.llm.word_pairs import WordTokenizer
from yieldmart.operators.skew import salted_join
from yieldmart.sources.scratch import materialize, new_scratch_path

SHARD_TOKENS = 1 << 22

_FORMAT, _HEADER_BYTES = "direct-codes/1", 1024
_HEADER_SCHEMA = "part long, number long, n_docs long, n_tokens long, first_doc_id long, last_doc_id long"
# Larger tasks get a higher hit rate from the tokenizer's word cache.
_TASK_BYTES, _SLICE_BYTES = 80 << 20, 8 << 20
_TOKEN_BATCH_SIZE = 1 << 20
# Prefix sums run per stripe of this many partitions, so only stripe totals go to a single task.
_STRIPE_PARTS = 1024
# Bin size, in tokens, for the range join between positions and shards.
_CELL_TOKENS = 1 << 20


class Shard:
    """A shard file with its ``doc_ids``, ``tokens`` and per-document token ``offsets``."""

    def __init__(self, content: bytes | pa.Buffer) -> None:
        header = json.loads(bytes(content[:_HEADER_BYTES]))
        if header.get("format") != _FORMAT:
            raise ValueError(f"This is no file of the format {_FORMAT}")
        body = np.frombuffer(
            content, "<u8", (len(content) - _HEADER_BYTES) // 8, _HEADER_BYTES
        )
        ids, offsets, payload = np.split(
            body, np.cumsum([header["n_ids"], header["n_docs"] + 1])
        )
        null_ids = pa.nulls(header["n_docs"] - len(ids), pa.int64())
        self.doc_ids = pa.chunked_array([ids.view("<i8"), null_ids])
        self.offsets = offsets.view("<i8")
        self.tokens = DirectCodes(
            payload, [Level(*level) for level in header["levels"]]
        )

    @classmethod
    def open(cls, location: str) -> Shard:
        """Memory-map a local or mounted file, or read one from an Arrow-supported file system."""
        fs, path = FileSystem.from_uri(location)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        with open_file(path) as source:
            return cls(source.read_buffer())


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the token ids to a new ``folder``.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by the CRC-32 and
    then a hash of the text. Rows are not deduplicated. A null or empty text yields only ``end_id``.
    A shard ends with the document that brings it to ``shard_tokens``, so even a very long text is
    never split. Other columns are ignored, and empty input yields an empty index.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer_file, "word_bpe_49k.json")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = None
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            tokenizer = tokenizer or WordTokenizer(vocabulary.value)
            ids, offsets = tokenizer(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            yield batch["doc_id"], ids, offsets + np.arange(len(offsets))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunks in enumerate(
            _group_into_shards(tokenize_batches(batches), shard_tokens)
        ):
            content = _serialize_shard(TaskContext.get().partitionId(), number, chunks)
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    df = df.withColumn("lot", xxhash64("doc_id", "text"))
    df, total_bytes = salt_skewed_keys(
        df, "lot", octet_length("text") + 64, _TASK_BYTES
    )
    min_tasks = min(
        spark.sparkContext.defaultParallelism, num_parts(total_bytes, _SLICE_BYTES // 4)
    )
    df = df.withColumns({"checksum": crc32("text"), "digest": xxhash64("text")})
    sort_keys = [asc_nulls_last("doc_id"), "checksum", "digest"]
    shards = (
        df.repartitionByRange(
            max(num_parts(total_bytes, _TASK_BYTES), min_tasks), *sort_keys, "lot"
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(build_shards, "content binary")
    )
    # The text writer outputs each value's bytes unchanged.
    lines = shards.select(col("content").cast("string"))
    lines.write.option("maxRecordsPerFile", 1).text(
        f"{folder}/shards", compression="none"
    )
    _build_shard_index(_files(spark, folder)).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``file``, global token offset (``start``), counts and document id range."""
    return spark.read.parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``file``, ``offset`` in that file, ``n_tokens`` and ``ids``.

    The token ids are packed as little-endian unsigned 32-bit integers. No shuffle is required.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                shard = Shard(content.as_buffer())
                for chunk in slice_by_budget(np.diff(shard.offsets), _TOKEN_BATCH_SIZE):
                    offsets = shard.offsets[chunk.start : chunk.stop + 1]
                    ids = shard.tokens.read(int(offsets[0]), int(offsets[-1]))
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[chunk].combine_chunks(),
                            "file": pa.repeat(file, len(offsets) - 1),
                            "offset": offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": pack_rows(ids, offsets - offsets[0]),
                        }
                    )

    schema = "doc_id long, file string, offset long, n_tokens long, ids binary"
    return _files(spark, folder).mapInArrow(decode_shards, schema)


def with_global_offset(documents: DataFrame, folder: str) -> DataFrame:
    """Add each document's global token offset (``start``) to the output of ``read_documents``."""
    index = read_index(documents.sparkSession, folder).select("file", "start")
    return documents.join(index, "file").withColumn(
        "start", col("start") + col("offset")
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each corpus ``position`` directly in the shard files.

    Duplicate positions are preserved; null and out-of-range positions are dropped.
    """

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, span in runs(numbers(batch["start"])):
                shard = Shard.open(f"{folder}/shards/{batch['file'][span.start]}")
                global_positions = batch["position"][span]
                token_ids = shard.tokens.take(numbers(global_positions) - start).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {"position": global_positions, "token_id": token_ids}
                )

    bins_expr = (
        f"sequence(start div {_CELL_TOKENS}, (start + n_tokens - 1) div {_CELL_TOKENS})"
    )
    index = read_index(positions.sparkSession, folder)
    index = index.selectExpr(
        "file", "start", "n_tokens", f"explode({bins_expr}) as cell"
    )
    lookups = positions.select(col("position").cast("long"))
    lookups = lookups.selectExpr("position", f"position div {_CELL_TOKENS} as cell")
    return (
        salted_join(lookups, index, ["cell"])
        .filter("position - start between 0 and n_tokens - 1")
        .select("file", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(look_up_tokens, "position long, token_id long")
    )


def _group_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    """Regroup (doc_ids, tokens, offsets) batches into shards of (doc_ids, tokens, sizes) chunks."""
    chunks, remaining = [], shard_tokens
    for doc_ids, tokens, offsets in documents:
        start = 0
        while start < len(doc_ids):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining), len(doc_ids)
            )
            bounds = offsets[start : stop + 1]
            chunks.append(
                (doc_ids[start:stop], tokens[bounds[0] : bounds[-1]], np.diff(bounds))
            )
            start = stop
            remaining = remaining - (bounds[-1] - bounds[0])
            if remaining <= 0:
                yield chunks
                chunks, remaining = [], shard_tokens
    if chunks:
        yield chunks


def _serialize_shard(part: int, number: int, chunks: list[tuple]) -> bytes:
    doc_ids, tokens, sizes = zip(*chunks)
    doc_ids = numbers(pa.concat_arrays(doc_ids).drop_null())
    tokens = np.concatenate(tokens)
    offsets = sizes_to_offsets(np.concatenate(sizes))
    levels = direct_codes.find_optimal_levels(tokens)
    header = {
        "format": _FORMAT,
        "part": part,
        "number": number,
        "n_docs": len(offsets) - 1,
        "n_ids": len(doc_ids),
        "n_tokens": len(tokens),
        "first_doc_id": int(doc_ids[0]) if len(doc_ids) else None,
        "last_doc_id": int(doc_ids[-1]) if len(doc_ids) else None,
        "levels": levels,
    }
    sections = [
        doc_ids.astype("<i8"),
        offsets.astype("<i8"),
        *direct_codes.encode(tokens, levels),
    ]
    return b"".join([json.dumps(header).encode().ljust(_HEADER_BYTES), *sections])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").load(f"{folder}/shards").filter("length > 0")
    )
    return files.select(col("_metadata.file_name").alias("file"), "content")


def _build_shard_index(files: DataFrame) -> DataFrame:
    header = from_json(
        substring("content", 1, _HEADER_BYTES).cast("string"), _HEADER_SCHEMA
    )
    shards = files.select("file", inline(array(header)))
    shards = materialize(
        shards.selectExpr("*", f"part div {_STRIPE_PARTS} as stripe"), "headers"
    )
    token_sum = F.sum("n_tokens")
    stripe_start = F.sum(token_sum).over(Window.orderBy("stripe")) - token_sum
    running_total = token_sum.over(
        Window.partitionBy("stripe").orderBy("part", "number")
    )
    return shards.join(
        shards.groupBy("stripe").agg(stripe_start.alias("earlier")), "stripe"
    ).select(
        "file",
        (col("earlier") + running_total - col("n_tokens")).alias("start"),
        "n_tokens",
        "n_docs",
        "first_doc_id",
        "last_doc_id",
    )


def stored_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Write the documents as token files and read back their offsets, lengths and checksums."""
    folder = new_scratch_path(spark, "token-files")
    write_tokens(read_corpus_table(spark, location, "documents"), folder)
    documents = (
        read_documents(spark, folder).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return with_global_offset(documents, folder).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
