"""Stored tables range-partitioned by an integer key, so each batch reads only the partitions it needs."""

import math
from copy import copy
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import build_bloom_filter, lookup_join
from tillwise.sources.batch_store import BatchStore, RowFilter, Table
from tillwise.sources.scratch import scratch_folder

ROWS_PER_RANGE = 1_000_000
# Range ids wrap around at this limit, which bounds the partitions per table and the ids collected per batch.
MAX_RANGES = 2**16
# Recompute the range width once the rows written exceed this multiple of the row count at the last resize.
RESIZE_GROWTH_FACTOR = 4

KEY_RANGE = "key_range"


class RangedTable:
    """A range-partitioned ``BatchStore`` table.

    If the table has key columns, ``key`` must be one of them. Null is a valid key value.
    """

    def __init__(self, store: BatchStore, table: Table, key: str):
        self._store = store
        self._key = key
        self._note = f"{table.name}_ranges"
        self._table = replace(
            table, schema=f"{table.schema}, {KEY_RANGE} int", partition_by=(KEY_RANGE,)
        )
        self._sieve: RowFilter | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "RangedTable":
        """Copy a static table to scratch space for repeated lookups across batches."""
        table = cls(
            BatchStore(scratch_folder(df.sparkSession)),
            Table("static", df.schema.toDDL()),
            key,
        )
        table.replace(df)
        return table

    @property
    def _layout(self) -> dict[str, int]:
        return self._store.progress.get(
            self._note, {"width": 2**62, "measured": 0, "written": 0}
        )

    def _range(self) -> Column:
        range_index = F.call_function(
            "div", F.coalesce(self._key, F.lit(0)), F.lit(self._layout["width"])
        )
        return F.pmod(range_index, MAX_RANGES).cast("int")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored copy. ``df`` is evaluated twice."""
        row_count, bounds = df.agg(
            F.count("*"), F.percentile_approx(self._key, [0.001, 0.999], 2_000)
        ).first()
        width = 2**62
        if bounds and row_count > ROWS_PER_RANGE:
            width = min(
                math.ceil((bounds[1] - bounds[0] + 1) * ROWS_PER_RANGE / row_count),
                width,
            )
        self._store.progress[self._note] = {
            "width": width,
            "measured": row_count,
            "written": row_count,
        }
        return self._store.replace(
            self._table, df.withColumn(KEY_RANGE, self._range())
        ).drop(KEY_RANGE)

    def write(self, df: DataFrame, remove: DataFrame | None = None) -> DataFrame:
        """Write via ``BatchStore.write``. Resizing rewrites the table, at an amortized constant cost per row."""
        removals = (
            None if remove is None else remove.withColumn(KEY_RANGE, self._range())
        )
        stored = self._store.write(
            self._table, df.withColumn(KEY_RANGE, self._range()), removals
        ).drop(KEY_RANGE)
        layout = self._store.progress[self._note] = self._layout | {
            "written": self._layout["written"] + stored.count()
        }
        if layout["written"] > max(
            RESIZE_GROWTH_FACTOR * layout["measured"], ROWS_PER_RANGE
        ):
            self.replace(self.read())
        return stored

    def read(self) -> DataFrame:
        return self._store.read(self._table).drop(KEY_RANGE)

    def near(self, batch: DataFrame) -> DataFrame:
        """Read the partitions that cover the keys in ``batch``, pruning all others."""
        if self._layout["measured"] <= ROWS_PER_RANGE:
            return self.read()
        range_ids = [
            range_id for (range_id,) in batch.select(self._range()).distinct().collect()
        ]
        return self._store.read(
            self._table, F.col(KEY_RANGE).isin(range_ids), self._sieve
        ).drop(KEY_RANGE)

    def sifted(self, batch: DataFrame) -> DataFrame:
        """Like ``near``, but on large tables a Bloom filter drops most non-matching rows before any shuffle."""
        view = copy(self)
        if self._layout["measured"] > ROWS_PER_RANGE:
            view._sieve = build_bloom_filter(batch, self._key)
        return view.near(batch)

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose non-null key appears in ``batch``."""
        return lookup_join(
            self.sifted(batch),
            batch.select(self._key).distinct(),
            self._key,
            "left_semi",
        )
