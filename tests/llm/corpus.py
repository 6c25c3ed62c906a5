"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import expected_table, collect_sorted_tuples

_SYLLABLES = "ba che di fo gu ha jé ki lo mu ne or pa que ri sol tu ven wi zo".split()
_DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)


def generate_prose(seed: int, num_words: int = 80, words_per_line: int = 20) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_fold(doc_id: int, num_folds: int) -> int:
    """Return a document's fold, based on the CRC32 of its ID."""
    return zlib.crc32(str(doc_id).encode()) % num_folds


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, non-ASCII and long texts, a null ID and a duplicate."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "x",
        "nul\x00byte\x00\x00 no\u00a0break \u2003wide\x1fsep 😀 ÄÖÜ ß 漢字\r\n\n  end ",
        generate_prose(first_id, 30_000),
        "z" * 5_000,
    ]
    duplicate_row = (first_id + len(texts), generate_prose(first_id + 1))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_prose(first_id + 2)),
    ]


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the full documents schema from ``(doc_id, text[, lang])`` rows."""
    full_rows = [
        (*row, None)[:3] + ("web", row[1] and len(row[1]) or 0) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in full_rows],
        _DOCUMENTS_SCHEMA,
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang])`` rows."""
    return spark.createDataFrame(make_document_table(rows)).coalesce(2)


def make_label_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of labels from ``(doc_id, quality, toxic)`` rows."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def export(corpus_dir: Path, **tables: pa.Table) -> str:
    """Write the tables to a corpus directory as Parquet and return its path."""
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_corpus_rows(corpus_dir: str, table_name: str) -> list[dict]:
    """Read a table from a corpus directory as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def run_reference_query(corpus_dir: str, query_name: str) -> list[tuple]:
    """Run one of the library's DuckDB reference queries and return the sorted rows."""
    return collect_sorted_tuples(expected_table(corpus_dir, query_name))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
