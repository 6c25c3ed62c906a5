"""Read tokenizer files on the driver and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast[bytes]:
    """Broadcast the file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    return spark.sparkContext.broadcast(file.read_bytes())
