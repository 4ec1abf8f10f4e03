"""Iterative aggregation over a bipartite graph, such as the users and products of a table.

A join and an aggregation would shuffle a key for nearly every row on every iteration. Instead, the
rows are partitioned once into edge blocks, each key is assigned to a vertex block, and the blocks
share an ordering of their common keys. After that, only packed values are shuffled, one per key
per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import detect_hot_keys
from clustally.workspace import cached, materialize

# A block of this many rows uses tens of megabytes of task memory.
ROWS_PER_BLOCK = 500_000

# Computes per-key values from the keys' ``n``, ``total`` and incoming sums.
UpdateRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_MESSAGE = "block bigint, sender bigint, numbers binary"


class BipartiteAggregator:
    """Repeatedly sums one side's values for each key of the other side, over the same rows.

    ``sides`` names the two non-null key columns. A key's ``n`` is its row count, and its ``total``
    is the sum of ``amount``. The blocks stay cached until the context manager exits.
    """

    def __init__(
        self, df: DataFrame, sides: tuple[str, str], amount: str, n_rows: int
    ) -> None:
        self._rows = df.selectExpr(*sides, "1L AS n", f"double({amount}) AS total")
        self._sides = sides
        self._types = {side: df.schema[side].dataType.simpleString() for side in sides}
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = max(math.ceil(n_rows / ROWS_PER_BLOCK), parallelism)
        self._cleanup = ExitStack()

    def __enter__(self) -> BipartiteAggregator:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def pass_on(self, side: str, sums: DataFrame | None, rule: UpdateRule) -> DataFrame:
        """Update ``side`` from incoming ``sums``, if any, and return the other side's packed sums."""
        (other,) = set(self._sides) - {side}
        values = self._at_homes(
            side,
            sums,
            lambda vertices, messages: _scatter_values(vertices, messages, rule),
            _MESSAGE,
        )
        return self._meet(
            self._links,
            values,
            lambda edges, messages: _compute_partial_sums(edges, messages, side, other),
            _MESSAGE,
        )

    def table(self, side: str, sums: DataFrame | None, rule: UpdateRule) -> DataFrame:
        """Return every key of ``side`` with its ``n``, ``total`` and ``value``."""

        def unpack(vertices: pa.Table, messages: pa.Table | None) -> pa.Table:
            columns = {name: vertices[name][0].values for name in (side, "n", "total")}
            return pa.table(
                {**columns, "value": _apply_update_rule(vertices, messages, rule)}
            )

        schema = f"{side} {self._types[side]}, n bigint, total double, value double"
        return self._at_homes(side, sums, unpack, schema, side)

    def _at_homes(
        self,
        side: str,
        sums: DataFrame | None,
        func: Callable,
        schema: str,
        *columns: str,
    ) -> DataFrame:
        vertex_blocks = self._homes[side].select(
            "block", "n", "total", "senders", "slots", *columns
        )
        if sums is None:
            return vertex_blocks.groupBy("block").applyInArrow(
                lambda vertices: func(vertices, None), schema
            )
        return self._meet(
            vertex_blocks,
            sums,
            lambda vertices, messages: func(vertices, messages),
            schema,
        )

    def _meet(
        self, blocks: DataFrame, messages: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        grouped_messages = self._dealt(messages).groupBy("block")
        return (
            blocks.groupBy("block").cogroup(grouped_messages).applyInArrow(func, schema)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._n_blocks, "block")

    def _kept(self, blocks: DataFrame) -> DataFrame:
        partitioned = self._dealt(blocks)
        # Spark only uses a cache's partitioning in plans created after the cache is populated.
        self._cleanup.enter_context(cached(partitioned)).count()
        return partitioned

    def _block_of(self, *keys: str) -> str:
        return f"pmod(xxhash64({', '.join(keys)}), {self._n_blocks})"

    @cached_property
    def _numbered(self) -> DataFrame:
        """Encoded edge blocks and key lists, materialized so recomputation cannot reindex them."""
        sides = self._sides
        hot_keys = broadcast(materialize(detect_hot_keys(self._rows, sides[:1])))
        cold_df, hot_df = (
            self._rows.join(hot_keys, sides[0], how) for how in ("anti", "semi")
        )
        hot_df = summarize(hot_df, *sides, n="sum(n)", total="sum(total)")
        edges = cold_df.selectExpr(
            "*", f"{self._block_of(sides[0])} AS block"
        ).unionByName(hot_df.selectExpr("*", f"{self._block_of(*sides)} AS block"))
        vertex_block_exprs = (
            f"{self._block_of(side)} AS {side}_home" for side in sides
        )
        blocks = (
            self._dealt(edges).selectExpr("*", *vertex_block_exprs).groupBy("block")
        )
        schema = (
            "block bigint, sender bigint, n array<bigint>, total array<double>"
            + "".join(
                f", {side} array<{key_type}>, {side}_slots binary, {side}_homes array<array<bigint>>"
                for side, key_type in self._types.items()
            )
        )
        return materialize(
            blocks.applyInArrow(lambda block: _encode_block_keys(block, sides), schema)
        )

    @cached_property
    def _links(self) -> DataFrame:
        routing_columns = (
            f"{side}_{suffix}" for side in self._sides for suffix in ("slots", "homes")
        )
        return self._kept(
            self._numbered.filter("sender IS NULL").select(
                "block", "n", *routing_columns
            )
        )

    @cached_property
    def _homes(self) -> dict[str, DataFrame]:
        def build_vertex_blocks(side: str) -> DataFrame:
            key_lists = self._numbered.filter(f"{side} IS NOT NULL")
            key_lists = self._dealt(
                key_lists.select("block", "sender", "n", "total", side)
            )
            schema = (
                f"block bigint, {side} array<{self._types[side]}>, n array<bigint>, "
                "total array<double>, senders array<bigint>, slots array<binary>"
            )
            merged = key_lists.groupBy("block").applyInArrow(
                lambda block: _merge_key_lists(block, side), schema
            )
            return self._kept(materialize(merged))

        return {side: build_vertex_blocks(side) for side in self._sides}


def _encode_block_keys(edges: pa.Table, sides: tuple[str, str]) -> pa.Table:
    """Return one row of edges with keys encoded as slots, plus each vertex block's keys by slot."""
    block = edges["block"][0].as_py()
    n = edges["n"].to_numpy()
    total = edges["total"].to_numpy()
    names = ["block", "sender", "n", "total"]
    edge_block = {"block": [block], "n": [n]}
    key_lists = []
    for side in sides:
        keys = edges[side].combine_chunks().dictionary_encode()
        vertex_block_ids = np.empty(len(keys.dictionary), np.int64)
        vertex_block_ids[keys.indices.to_numpy()] = edges[f"{side}_home"].to_numpy()
        order = np.argsort(vertex_block_ids, kind="stable")
        slots = np.argsort(order).astype(np.int32)[keys.indices.to_numpy()]
        receivers, offsets = np.unique(vertex_block_ids[order], return_index=True)
        columns = _build_key_lists(
            keys.dictionary.take(order), slots, n, total, list(offsets), side
        )
        key_lists.append(
            pa.table({"block": receivers, "sender": [block] * len(offsets), **columns})
        )
        edge_block[f"{side}_slots"] = [slots.tobytes()]
        edge_block[f"{side}_homes"] = [[receivers, offsets]]
        names += [side, f"{side}_slots", f"{side}_homes"]
    return pa.concat_tables(
        [pa.table(edge_block), *key_lists], promote_options="default"
    ).select(names)


def _merge_key_lists(key_lists: pa.Table, side: str) -> pa.Table:
    """Merge a vertex block's key lists into one row, recording the slots of each sender's keys."""
    keys, n, total = (
        key_lists[name].combine_chunks().flatten() for name in (side, "n", "total")
    )
    keys = keys.dictionary_encode()
    slots = keys.indices.to_numpy()
    end_offsets = np.cumsum(key_lists["n"].combine_chunks().value_lengths().to_numpy())
    return pa.table(
        {
            "block": key_lists["block"][:1],
            **_build_key_lists(
                keys.dictionary, slots, n.to_numpy(), total.to_numpy(), [0], side
            ),
            "senders": [key_lists["sender"].to_numpy()],
            "slots": [[part.tobytes() for part in np.split(slots, end_offsets[:-1])]],
        }
    )


def _build_key_lists(
    keys: pa.Array,
    slots: np.ndarray,
    n: np.ndarray,
    total: np.ndarray,
    offsets: list,
    side: str,
) -> dict[str, pa.Array]:
    """Return ``keys`` and their per-slot sums as list arrays split at ``offsets``."""
    bounds = pa.array([*offsets, len(keys)], pa.int32())
    sums = {
        "n": np.bincount(slots, n).astype(np.int64),
        "total": np.bincount(slots, total),
    }
    columns = {side: keys, **sums}
    return {
        name: pa.ListArray.from_arrays(bounds, values)
        for name, values in columns.items()
    }


def _apply_update_rule(
    vertices: pa.Table, messages: pa.Table | None, rule: UpdateRule
) -> np.ndarray:
    n, total = (vertices[name][0].values.to_numpy() for name in ("n", "total"))
    sums = np.zeros(len(n))
    if messages is not None:
        slots = _slots_by_sender(vertices)
        for sender, partial_sums in _decode_messages(messages).items():
            sums[slots[sender]] += partial_sums
    return rule(n, total, sums)


def _scatter_values(
    vertices: pa.Table, messages: pa.Table | None, rule: UpdateRule
) -> pa.Table:
    values = _apply_update_rule(vertices, messages, rule)
    return _encode_messages(
        vertices,
        {
            receiver: values[slots]
            for receiver, slots in _slots_by_sender(vertices).items()
        },
    )


def _compute_partial_sums(
    edges: pa.Table, messages: pa.Table, side: str, other: str
) -> pa.Table:
    """Sum an edge block's ``side`` values by ``other`` key, as messages to the vertex blocks."""
    values = np.concatenate(list(_decode_messages(messages).values()))
    source, target = (
        np.frombuffer(edges[f"{name}_slots"][0].as_py(), np.int32)
        for name in (side, other)
    )
    sums = np.bincount(target, edges["n"][0].values.to_numpy() * values[source])
    receivers, offsets = edges[f"{other}_homes"][0].as_py()
    return _encode_messages(edges, dict(zip(receivers, np.split(sums, offsets[1:]))))


def _slots_by_sender(vertices: pa.Table) -> dict[int, np.ndarray]:
    senders = vertices["senders"][0].as_py()
    slots = vertices["slots"][0].as_py()
    return {
        sender: np.frombuffer(part, np.int32) for sender, part in zip(senders, slots)
    }


def _decode_messages(messages: pa.Table) -> dict[int, np.ndarray]:
    """Deserialize each sender's payload, ordered by sender."""
    packed = sorted(
        zip(messages["sender"].to_pylist(), messages["numbers"].to_pylist())
    )
    return {sender: np.frombuffer(payload) for sender, payload in packed}


def _encode_messages(
    source_block: pa.Table, numbers: dict[int, np.ndarray]
) -> pa.Table:
    senders = [source_block["block"][0].as_py()] * len(numbers)
    packed = [part.tobytes() for part in numbers.values()]
    return pa.table({"block": list(numbers), "sender": senders, "numbers": packed})
