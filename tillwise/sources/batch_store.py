"""Parquet tables that are updated incrementally in atomic batches.

Each write adds a part, a new directory containing only the changed rows, and never modifies existing files. A
batch ends by writing a small commit file that records each table's parts and the job's progress. Readers use the
latest commit, so a failure in the middle of a batch leaves the last committed version readable.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.frames import literal_table, union_all
from tillwise.sources.folders import Folder

# Tiered compaction: this many parts with the same merge count are compacted into one. After n batches, a table
# has about log n parts, and no row has been rewritten more than log n times.
PARTS_PER_MERGE = 8

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table definition. If ``keys`` is set, a later row replaces earlier rows with the same key."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


class _Part(NamedTuple):
    name: str
    merges: int


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col("_removed")).drop("_removed")


class BatchStore:
    """Store for one job's tables and its checkpoint state (``progress``). Supports only one writer at a time."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self._commits = folder / "commits"
        self._open_last_commit()

    def _open_last_commit(self) -> None:
        """Load the latest commit. Versions are contiguous, so a binary search avoids listing every commit."""

        def is_missing(version: int) -> bool:
            return not (self._commits / _commit_name(version)).exists()

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        commit = (
            json.loads(self._commits.read_marker(_commit_name(latest_version)))
            if latest_version
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.progress: dict = commit.get("progress", {})
        self._parts = {
            table: list(map(_Part._make, parts))
            for table, parts in commit.get("parts", {}).items()
        }

    @contextmanager
    def batch(self, **progress: object) -> Iterator[None]:
        """Atomically commit the block's writes and ``progress``. Only this instance sees uncommitted writes."""
        try:
            yield
            self.version += 1
            self.progress |= progress
            commit = {
                "version": self.version,
                "progress": self.progress,
                "parts": self._parts,
            }
            self._commits.write_marker(_commit_name(self.version), json.dumps(commit))
        except BaseException:
            self._open_last_commit()
            raise

    def read(
        self,
        table: Table,
        partitions: Column | None = None,
        key_filter: RowFilter | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table, optionally filtered by ``partitions``. Later writes do not affect it.

        ``key_filter`` is applied before row versions are compared, so it must depend only on the key columns.
        """
        if table.name not in self._parts:
            return literal_table(self.spark, [], table.schema).limit(0)
        return _drop_tombstones(
            self._latest_changes(table, self._parts[table.name], partitions, key_filter)
        )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        remove: DataFrame | None = None,
        bulk: bool = False,
    ) -> DataFrame:
        """Upsert ``rows``, or append them if the table has no keys, and return them as read back from storage.

        The keys in ``remove`` are deleted first. Only ``bulk`` writes are partitioned immediately. Partitioning
        a small batch would create many small files, so it is deferred until compaction.
        """
        parts = self._parts.get(table.name, [])
        while (
            len(tail := parts[-PARTS_PER_MERGE:]) == PARTS_PER_MERGE
            and tail[0].merges == tail[-1].merges
        ):
            compacted_name = self._store(
                table, self._latest_changes(table, tail), table.partition_by
            )
            parts = [
                *parts[:-PARTS_PER_MERGE],
                _Part(compacted_name, tail[0].merges + 1),
            ]
        columns = (
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        )
        changes = rows.select(*columns, F.lit(False).alias("_removed"))
        if remove is not None:
            tombstone_cols = dict.fromkeys([*table.keys, *table.partition_by])
            changes = union_all(
                [changes, remove.select(*tombstone_cols, F.lit(True).alias("_removed"))]
            )
        new_part = _Part(
            self._store(table, changes, table.partition_by if bulk else ()), merges=0
        )
        self._parts[table.name] = [*parts, new_part]
        return _drop_tombstones(self._latest_changes(table, [new_part]))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        self._parts.pop(table.name, None)
        return self.write(table, rows, bulk=True)

    def superseded_parts(self) -> list[Folder]:
        """Return the part directories from past or aborted batches that no table references."""
        return [
            self.folder / table / name
            for table, active_parts in self._parts.items()
            for name in (self.folder / table).names()
            if name not in {part.name for part in active_parts}
            and int(name.partition("-")[0]) <= self.version
        ]

    def _store(
        self, table: Table, changes: DataFrame, partition_by: tuple[str, ...]
    ) -> str:
        if partition_by:
            changes = changes.hint("rebalance", *partition_by)
        part_name = f"{self.version + 1:012d}-{uuid.uuid4().hex}"
        changes.write.partitionBy(*partition_by).parquet(
            (self.folder / table.name / part_name).path
        )
        return part_name

    def _latest_changes(
        self,
        table: Table,
        parts: list[_Part],
        partitions: Column | None = None,
        key_filter: RowFilter | None = None,
    ) -> DataFrame:
        """Return the rows and tombstones in ``parts`` (ordered oldest first) that no later part supersedes."""
        schema = StructType.fromDDL(f"{table.schema}, _removed boolean")
        reader = self.spark.read.schema(schema)
        folder = self.folder / table.name
        part_dfs = [
            reader.parquet((folder / part.name).path).withColumn(
                "_position", F.lit(position)
            )
            for position, part in enumerate(parts)
        ]
        if partitions is not None:
            part_dfs = [df.filter(partitions) for df in part_dfs]
        if key_filter is not None:
            part_dfs = list(map(key_filter, part_dfs))
        changes = union_all(part_dfs)
        if table.keys and len(parts) > 1:
            later_keys = union_all(part_dfs[1:]).select(
                F.struct(*table.keys, "_position").alias("_later")
            )
            same_key = [
                F.col(key).eqNullSafe(F.col(f"_later.{key}")) for key in table.keys
            ]
            changes = changes.join(
                later_keys,
                [*same_key, F.col("_position") < F.col("_later._position")],
                "left_anti",
            )
        return changes.select(*schema.names)
