"""Upserts that emit signed changes to maintain aggregates over a table with one row per key."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from priceloom.sources.batches import BatchedTable
from priceloom.streaming.job import cached


def upsert_batch(
    table: BatchedTable,
    batch_id: int,
    batch_df: DataFrame,
    apply_changes: Callable[[int, DataFrame], None],
) -> None:
    """Pass a batch's changes to ``apply_changes``, then upsert the batch into ``table``.

    For the batch's keys, ``apply_changes`` receives the existing rows with ``sign`` -1 and the
    merged rows with +1. It runs first so that a retried batch can still read the previous rows.
    """
    if table.has(batch_id):
        return
    with cached(table.merge(batch_df)) as incoming_df:
        if table.is_started():
            existing_df = table.look_up(incoming_df)
            merged_df = table.merge(incoming_df.unionByName(existing_df))
        else:
            existing_df, merged_df = incoming_df.limit(0), incoming_df
        retractions = existing_df.selectExpr("*", "-1 AS sign")
        apply_changes(
            batch_id, merged_df.selectExpr("*", "1 AS sign").unionByName(retractions)
        )
        table.add(batch_id, incoming_df)
