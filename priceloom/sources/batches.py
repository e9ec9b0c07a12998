"""Incremental Parquet tables stored as one folder per numbered batch.

Each batch is committed with a single rename and is immutable. Write cost depends only on the batch
size, and writes are idempotent: a batch replayed after a failure is detected and skipped.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from priceloom.errors import MissingTableError, BatchConflictError
from priceloom.operators.joins import can_broadcast
from priceloom.operators.tables import have_same_rows
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput
from priceloom.sources.sorted_tables import filter_by_keys, sorted_writer
from priceloom.sources.workspace import materialize_with_stats

COMPACTION_THRESHOLD = 16

_BATCH_PREFIX = "batch="
_SNAPSHOT_PREFIX = "_through="


class _TableState(NamedTuple):
    """The latest snapshot number (-1 if there is none) and the batch numbers after it."""

    snapshot: int
    batches: list[int]

    def folders(self) -> list[str]:
        snapshots = [f"{_SNAPSHOT_PREFIX}{self.snapshot}"] if self.snapshot >= 0 else []
        return snapshots + [f"{_BATCH_PREFIX}{batch_no}" for batch_no in self.batches]


class BatchedTable:
    """An append-only table of batches or, given ``merge``, a merge-on-read table.

    ``merge`` reduces rows in the table's schema to one per key, and must give the same result
    when applied incrementally. Once at least ``compact_after`` batches have accumulated and their
    estimated size reaches that of the last snapshot, the table is compacted into a new snapshot,
    and readers skip all earlier folders. Concurrent writers are not supported.

    With a ``key``, each batch must already be merged to one row per key. Batches are sorted by key
    to support point lookups, and reads only merge the keys that later batches update.

    A replayed batch number must contain the same rows. Set ``numbers_are_trusted`` to skip this
    check, for example when a streaming checkpoint assigns the batch numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
        key: str | None = None,
        numbers_are_trusted: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.merge = merge
        self.compact_after = compact_after
        self.key = key
        self.numbers_are_trusted = numbers_are_trusted
        # Cached on write to avoid listing the folder again for every batch.
        self._written: _TableState | None = None
        self._schema: StructType | None = None

    @staticmethod
    def is_at(folder: Location) -> bool:
        """Return whether ``folder`` contains a batched table."""
        return folder.contains(f"{{{_BATCH_PREFIX},{_SNAPSHOT_PREFIX}}}*")

    def has(self, batch_no: int) -> bool:
        """Return whether the given batch is already committed."""
        snapshot, batches = self._parts()
        return batch_no <= snapshot or batch_no in batches

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._parts().folders())

    def add(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed. Batch numbers increase from 0."""
        if self.has(batch_no):
            if not self.numbers_are_trusted:
                self._check_replay(batch_no, df)
            return
        snapshot, batches = self._parts()
        self._store(
            f"{_BATCH_PREFIX}{batch_no}",
            df,
            _TableState(snapshot, sorted([*batches, batch_no])),
        )
        if self.merge and self._is_due_for_snapshot():
            last_batch_no = self._parts().batches[-1]
            self._store(
                f"{_SNAPSHOT_PREFIX}{last_batch_no}",
                self.read(),
                _TableState(last_batch_no, []),
            )

    def read(self) -> DataFrame:
        """Read the table, applying ``merge`` if configured."""
        state = self._parts()
        df = self._read(state.folders())
        if not self.merge or not state.batches:
            return df
        if not self.key:
            return self.merge(df)
        base_folder, *update_folders = state.folders()
        if not update_folders:
            return df
        base_df = self._read([base_folder])
        updates_df = self._read(update_folders)
        updated_keys = materialize_with_stats(updates_df.select(self.key).distinct())
        if not can_broadcast(updated_keys):
            return self.merge(df)
        keys_df = broadcast(updated_keys.table)
        merged_df = self.merge(
            updates_df.unionByName(base_df.join(keys_df, self.key, "semi"))
        )
        return merged_df.unionByName(base_df.join(keys_df, self.key, "anti"))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the merged rows for the keys in ``keys_df``."""
        return self.merge(
            filter_by_keys(self._read(self._parts().folders()), keys_df, self.key)
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            raise MissingTableError(f"There is no table at {self.folder.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*((self.folder / name).path for name in folders))

    def _check_replay(self, batch_no: int, df: DataFrame) -> None:
        name = f"{_BATCH_PREFIX}{batch_no}"
        if not (self.folder / name).exists() or not have_same_rows(
            df, self._read([name])
        ):
            raise BatchConflictError(
                f"Batch {batch_no} of {self.folder.path} is taken; give new rows a new number"
            )

    def _parts(self) -> _TableState:
        if self._written:
            return self._written
        names = self.folder.names()

        def parse_numbers(prefix: str) -> list[int]:
            return [
                int(name.removeprefix(prefix))
                for name in names
                if name.startswith(prefix)
            ]

        snapshot = max(parse_numbers(_SNAPSHOT_PREFIX), default=-1)
        return _TableState(
            snapshot,
            sorted(
                number for number in parse_numbers(_BATCH_PREFIX) if number > snapshot
            ),
        )

    def _is_due_for_snapshot(self) -> bool:
        state = self._parts()
        batch_count = len(state.batches)
        # A snapshot covers every batch number up to its own, so the sequence must have no gaps.
        if (
            batch_count < self.compact_after
            or state.batches[-1] - state.snapshot != batch_count
        ):
            return False
        # Waiting until the batches reach the snapshot's size keeps amortized cost per row constant.
        first_folder, last_folder = (
            self.folder / state.folders()[index] for index in (0, -1)
        )
        return (
            state.snapshot < 0
            or batch_count * last_folder.size() >= first_folder.size()
        )

    def _store(self, name: str, df: DataFrame, new_state: _TableState) -> None:
        self._written = None
        writer = sorted_writer(df, self.key) if self.key else df.write
        with StagedOutput(self.folder / name, writer.parquet) as staged:
            staged.folder.move_to(staged.target)
        self._written, self._schema = new_state, df.schema
