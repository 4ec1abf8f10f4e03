"""Merge numbered batches into a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clustally.operators.relational.skew import materialize_for_join
from clustally.sources.store import TableStore

SEEN_IDS_TABLE = "seen"


def merge_new_records(
    store: TableStore,
    table: str,
    records: DataFrame,
    id_col: str,
    to_changes: Callable[[DataFrame], DataFrame],
) -> list[int]:
    """Append changes from records with unseen IDs to ``table`` and return their batch numbers.

    Merged IDs are tracked in the ``seen`` table, so a batch can arrive in multiple parts and any
    part can be replayed. ``to_changes`` must preserve the ``batch_no`` column. Changes for all
    batches are written together and then committed one batch at a time, in order, so an
    interrupted run leaves the table consistent and the next run merges the remaining batches.
    """
    ids = records.select("batch_no", id_col).distinct()
    if SEEN_IDS_TABLE in store:
        ids = materialize_for_join(
            ids.join(store.read(SEEN_IDS_TABLE), id_col, "left_anti").select(
                *ids.columns
            )
        )
        records = records.join(ids.select(id_col), id_col, "left_semi")
    id_parts, change_parts = (
        store.write_split(df, "batch_no") for df in (ids, to_changes(records))
    )
    pending_batches = sorted(id_parts, key=int)
    for batch_no in pending_batches:
        store.attach(SEEN_IDS_TABLE, id_parts[batch_no])
        if batch_no in change_parts:
            store.attach(table, change_parts[batch_no])
        store.tidy(SEEN_IDS_TABLE)
        store.commit()
    return list(map(int, pending_batches))
