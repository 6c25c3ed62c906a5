"""Read and write small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of ``path``."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self, path: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(f"Another writer has published {path}")


class JournalEntry(NamedTuple):
    """A numbered journal entry. Number 0 with no content represents an empty journal."""

    number: int = 0
    content: dict[str, Any] | None = None


class Journal:
    """A directory of JSON files numbered consecutively from 1. The latest is the current state."""

    def __init__(self, fs: HadoopFileSystem, directory: str) -> None:
        self._files = fs
        self._folder = directory
        self._seen = JournalEntry()

    def newest(self) -> JournalEntry:
        """Find the latest entry by exponential search, to avoid listing a growing directory."""
        latest, step = self._seen, 1
        while not self._is_free(latest.number + step):
            step *= 2
        if step > 1:
            candidates = range(latest.number, latest.number + step)
            number = candidates[
                bisect_left(candidates, True, lo=step // 2 + 1, key=self._is_free) - 1
            ]
            latest = self._seen = JournalEntry(
                number, json.loads(self._files.read_text(self._file(number)))
            )
        return latest

    def record(self, content: dict[str, Any], after: int) -> None:
        """Append entry number ``after + 1``, failing if another writer has already written it."""
        text = json.dumps(content)
        self._files.publish_text(self._file(after + 1), text)
        self._seen = JournalEntry(after + 1, json.loads(text))

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

    def _is_free(self, number: int) -> bool:
        return not self._files.exists(self._file(number))
