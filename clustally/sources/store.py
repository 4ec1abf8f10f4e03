"""Output tables for a job, with atomic commits across all tables.

A table is a list of Parquet directories called *parts*. Every write creates a new part, and a
commit publishes the current part lists as one journal record. Nothing is overwritten or deleted,
so the last committed tables remain readable if a run fails partway through.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clustally.sources.filesystem import FileSystem
from clustally.sources.journal import Journal
from clustally.workspace import create_local_df

CombineFn = Callable[[DataFrame], DataFrame]

# Number of same-generation parts that ``tidy`` compacts into one.
PARTS_PER_FOLD = 16
_PARTS_FOLDER = "parts"
_SPLIT_COLUMN = "split"


class Part(NamedTuple):
    """A written Parquet directory, with its path relative to the store root."""

    path: str
    schema: StructType


class TableStore:
    """A single-writer store of named tables and a small JSON ``state`` in one directory.

    Changes are visible to the writer immediately, and to other readers after :meth:`commit`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._commits = Journal(spark, f"{folder}/commits")
        last_commit = self._commits.last() or {"tables": {}, "state": {}}
        self._tables: dict[str, dict] = last_commit["tables"]
        self.state: dict = last_commit["state"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return len(self._commits)

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for readers that do not use this library."""
        return [f"{self.folder}/{part['path']}" for part in self._table(name)["parts"]]

    def unused_paths(self) -> list[str]:
        """Return unreferenced directories: superseded parts and orphans from failed runs.

        They are safe to delete when no run is writing and no reader is using an earlier commit.
        """
        root = f"{self.folder}/{_PARTS_FOLDER}"
        fs = FileSystem(self.spark, root)
        used = {
            part["path"].split("/")[1]
            for t in self._tables.values()
            for part in t["parts"]
        }
        existing = fs.names(root) if fs.exists(root) else []
        return [f"{root}/{name}" for name in sorted(set(existing) - used)]

    def read(self, name: str) -> DataFrame:
        """Read all parts of a table."""
        return self._scan(self.paths(name), self._schema(name))

    def read_merged(self, name: str, combine_fn: CombineFn) -> DataFrame:
        """Return one row per key, merging rows across parts with ``combine_fn``.

        Keys must already be unique within each part.
        """
        df = self.read(name)
        return combine_fn(df) if len(self._table(name)["parts"]) > 1 else df

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the new rows, read back from storage."""
        part = self._write(df)
        self.attach(name, part)
        return self._scan(self.paths(name)[-1:], part.schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and return the rows, read back from storage."""
        self.drop(name)
        return self.append(name, df)

    def drop(self, *names: str) -> None:
        """Drop tables from the next commit, retaining the files for readers of earlier commits."""
        for name in names:
            self._tables.pop(name, None)

    def write_split(self, df: DataFrame, partition_expr: str) -> dict[str, Part]:
        """Write one part per value of ``partition_expr`` in a single pass over ``df``."""
        path = _new_part_path()
        output_path = f"{self.folder}/{path}"
        keyed_df = df.selectExpr("*", f"{partition_expr} AS {_SPLIT_COLUMN}")
        keyed_df.write.partitionBy(_SPLIT_COLUMN).parquet(output_path)
        prefix = f"{_SPLIT_COLUMN}="
        return {
            name.removeprefix(prefix): Part(f"{path}/{name}", df.schema)
            for name in FileSystem(self.spark, output_path).names(output_path)
            if name.startswith(prefix)
        }

    def append_routed(
        self, df: DataFrame, route: str, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by the ``route`` expression, in a single pass.

        ``tables`` maps table names to their columns. Returns each table's new rows, read back from
        storage.
        """
        parts = self.write_split(df, route)
        appended_dfs = {}
        for name, columns in tables.items():
            schema = StructType([df.schema[column] for column in columns])
            self._declare(name, schema)
            if name in parts:
                self.attach(name, Part(parts[name].path, schema))
            appended_dfs[name] = self._scan(
                self.paths(name)[-1:] if name in parts else [], schema
            )
        return appended_dfs

    def attach(self, name: str, part: Part) -> None:
        """Register an existing part with a table."""
        self._declare(name, part.schema)
        self._table(name)["parts"].append({"path": part.path, "generation": 0})

    def compact(self, name: str, combine_fn: CombineFn | None = None) -> None:
        """Compact a table into one part. ``combine_fn`` merges rows that share a key."""
        if len(self._table(name)["parts"]) > 1:
            self._fold(name, len(self._table(name)["parts"]), combine_fn)

    def tidy(self, name: str, combine_fn: CombineFn | None = None) -> None:
        """Compact only the newest parts, to limit write amplification in streaming jobs."""
        parts = self._table(name)["parts"]
        while (
            len(parts) >= PARTS_PER_FOLD
            and parts[-PARTS_PER_FOLD]["generation"] == parts[-1]["generation"]
        ):
            self._fold(name, PARTS_PER_FOLD, combine_fn)

    def commit(self) -> None:
        """Atomically publish all table and state changes."""
        self._commits.append({"tables": self._tables, "state": self.state})

    def _table(self, name: str) -> dict:
        if name not in self._tables:
            raise LookupError(
                f"{self.folder} has no table {name}, only {sorted(self._tables)}"
            )
        return self._tables[name]

    def _declare(self, name: str, schema: StructType) -> None:
        self._tables.setdefault(name, {"schema": schema.jsonValue(), "parts": []})
        expected = self._schema(name).simpleString()
        actual = schema.simpleString()
        if expected != actual:
            raise ValueError(f"table {name} holds {expected}, not {actual}")

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame) -> Part:
        path = _new_part_path()
        df.write.parquet(f"{self.folder}/{path}")
        return Part(path, df.schema)

    def _fold(self, name: str, count: int, combine_fn: CombineFn | None) -> None:
        parts = self._table(name)["parts"]
        df = self._scan(self.paths(name)[-count:], self._schema(name))
        compacted = self._write(combine_fn(df) if combine_fn else df)
        parts[-count:] = [
            {"path": compacted.path, "generation": parts[-count]["generation"] + 1}
        ]


def _new_part_path() -> str:
    return f"{_PARTS_FOLDER}/{uuid.uuid4().hex}"
