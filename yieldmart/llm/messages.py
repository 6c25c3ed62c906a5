"""Serialize records shuffled between blocks and buckets into one row per (block, bucket) pair.

Records are only a few bytes each, so one row per record would be dominated by row overhead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldmart.llm.arrays import to_binary_array, numbers, runs


class MessageLayout:
    """Message format with ``block``, ``bucket`` and one packed array per record field."""

    def __init__(self, **dtypes: str) -> None:
        self._types = dtypes

    def schema(self, *extra_cols: str) -> str:
        """Return the Spark DDL schema, with ``extra_cols`` appended as binary columns."""
        fields = (f"{name} binary" for name in (*self._types, *extra_cols))
        return ", ".join(["block long", "bucket long", *fields])

    def pack(
        self, block: np.ndarray | int, bucket: np.ndarray | int, **fields
    ) -> pa.Table:
        """Pack consecutive records with the same block and bucket into one message."""
        block, bucket = np.broadcast_arrays(block, bucket)
        offsets = run_offsets(block << 32 | bucket)
        columns = {"block": block[offsets[:-1]], "bucket": bucket[offsets[:-1]]}
        for name, dtype in self._types.items():
            columns[name] = pack_rows(fields[name].astype(dtype), offsets)
        return pa.table(columns)

    def unpack(self, messages: pa.Table, sender_col: str) -> dict[str, np.ndarray]:
        """Unpack messages of this layout into field and ``sender_col`` arrays, sorted by sender."""
        first_field, first_dtype = next(iter(self._types.items()))
        matching = messages.select([sender_col, *self._types]).filter(
            pc.field(first_field).is_valid()
        )
        matching = matching.sort_by(sender_col)
        counts = (
            numbers(pc.binary_length(matching[first_field]))
            // np.dtype(first_dtype).itemsize
        )
        records = {sender_col: np.repeat(numbers(matching[sender_col]), counts)}
        for name, dtype in self._types.items():
            records[name] = np.frombuffer(b"".join(matching[name].to_pylist()), dtype)
        return records


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    return np.array([0, *(run_slice.stop for _, run_slice in runs(keys))])


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each row of a ragged array as one binary value."""
    return to_binary_array(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )
