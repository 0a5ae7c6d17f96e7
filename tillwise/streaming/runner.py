"""Shared streaming infrastructure: file sources and exactly-once micro-batch commits.

State is persisted in tables instead of watermarked operators. A watermark drops late data, which would make
results depend on arrival order. Here the output is the same regardless of ordering, batching or restarts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from statistics import mean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwise.operators.ranges import equi_depth_ranges
from tillwise.sources.batch_store import BatchStore
from tillwise.sources.folders import Folder
from tillwise.sources.schemas import TABLES
from tillwise.sources.scratch import output_folder, short_lived_scratch
from tillwise.sources.shop import Source, open_shop


@dataclass(frozen=True)
class Intake:
    """Source and trigger settings for a streaming job."""

    # Landing folder for incoming files, with one subfolder per streamed table.
    landing: str | None = None
    files_per_batch: int = 1_000
    # Number of batches used to replay the source table when no landing folder is set.
    replay_batches: int = 3
    # Polling interval for new files. If unset, process the available files and stop.
    poll_seconds: int | None = None
    # Spark tracks the name of every file up to this age and ignores older files. Lowering it bounds that state
    # on a long-running stream, but is only safe if no file ever arrives with an older modification time.
    max_file_age_days: int = 36_500


class StreamJob:
    """Manage a streaming job's input, tables and checkpoint under ``<destination>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        destination: str | None,
        name: str,
        intake: Intake,
    ):
        self.spark = spark
        self.shop = open_shop(spark, source)
        self.intake = intake
        self.root = output_folder(spark, destination)
        self.store = BatchStore(self.root / name)

    def read(
        self, table: str, arrival: Column, replayed: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as a stream of Parquet files.

        Without a landing folder, replay the source table (or ``replayed``, if given) in ``arrival`` order.
        """
        if self.intake.landing:
            folder, files_per_batch = (
                Folder(self.spark, self.intake.landing) / table,
                self.intake.files_per_batch,
            )
        else:
            folder = self._replay_folder(
                table, self.shop.table(table) if replayed is None else replayed, arrival
            )
            files_per_batch = math.ceil(
                mean(
                    len((folder / batch_name).names()) for batch_name in folder.names()
                )
            )
        return (
            self.file_reader(files_per_batch).schema(TABLES[table]).parquet(folder.path)
        )

    def file_reader(self, files_per_batch: int) -> DataStreamReader:
        """Build a file stream reader. Sets ``maxFileAge``, as Spark's default skips files modified over a week ago."""
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": f"{self.intake.max_file_age_days}d",
        }
        return self.spark.readStream.options(**options, recursiveFileLookup=True)

    def _replay_folder(self, table: str, df: DataFrame, arrival: Column) -> Folder:
        """Return the folder of ordered replay batches, writing it only once so a restart reads the same files."""
        replay_root = self.store.folder / "replay" / table
        if existing_folder := replay_root.current_version():
            return existing_folder
        ranges = equi_depth_ranges(df, arrival, self.intake.replay_batches)
        with replay_root.new_version() as folder:
            for index, batch_df in enumerate(
                [df.filter(predicate) for predicate in ranges.values()] or [df]
            ):
                batch_df.write.parquet((folder / f"delivery-{index:04d}").path)
        return folder

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> None:
        """Run the stream, committing the writes of ``process_batch`` atomically with each micro-batch ID.

        Spark may replay the last batch after a restart. The stored ID is used to skip it if already committed.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = self.store.progress.get("batch", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint in {self.store.folder} is older than the tables beside it."
                )
            if batch_id > last_batch_id:
                with short_lived_scratch(self.spark), self.store.batch(batch=batch_id):
                    process_batch(batch_df)

        poll_seconds = self.intake.poll_seconds
        query = (
            stream.writeStream.foreachBatch(commit_batch)
            .option("checkpointLocation", (self.store.folder / "checkpoint").path)
            .trigger(
                **(
                    {"processingTime": f"{poll_seconds} seconds"}
                    if poll_seconds
                    else {"availableNow": True}
                )
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
