"""Find superseded data under a destination for storage cleanup."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.frames import literal_table
from tillwise.sources.batch_store import BatchStore
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import output_folder


def _find_superseded(folder: Folder, depth: int) -> list[Folder]:
    if current := folder.current_version():
        return [
            version
            for name in folder.versions()
            if (version := folder / name).path < current.path
        ]
    if (store := BatchStore(folder)).version:
        return store.superseded_parts()
    return (
        [
            stale
            for name in folder.names()
            for stale in _find_superseded(folder / name, depth - 1)
        ]
        if depth
        else []
    )


def superseded_folders(spark: SparkSession, destination: str) -> DataFrame:
    """List the folders under a destination that have been superseded by newer versions.

    No job deletes them, since only the data owner knows the retention period that readers and audits require.
    """
    superseded = _find_superseded(output_folder(spark, destination), depth=2)
    return literal_table(
        spark, [(folder.path,) for folder in superseded], "path string"
    )
