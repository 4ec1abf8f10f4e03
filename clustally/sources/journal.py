"""A durable log of small JSON records, used to track progress across restarts."""

from __future__ import annotations

import bisect
import json
from collections.abc import Iterator

from pyspark.sql import SparkSession

from clustally.sources.filesystem import FileSystem


class Journal:
    """An append-only, single-writer log stored as sequentially numbered JSON files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._length = self._first_free_number()

    def __len__(self) -> int:
        return self._length

    def __iter__(self) -> Iterator[dict]:
        return map(self._read, range(self._length))

    def last(self) -> dict | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        return self._read(self._length - 1) if self._length else None

    def append(self, record: dict) -> None:
        """Append a record atomically. Fail if another run appended since the journal was opened."""
        self._files.publish_text(self._path(self._length), json.dumps(record))
        self._length += 1

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:08d}.json"

    def _read(self, index: int) -> dict:
        return json.loads(self._files.read_text(self._path(index)))

    def _first_free_number(self) -> int:
        def is_unused(index: int) -> bool:
            return not self._files.exists(self._path(index))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(range(upper_bound), True, key=is_unused)
