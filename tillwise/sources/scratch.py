"""Intermediate tables in the cluster's shared checkpoint directory.

The library only ever deletes the randomly named folders that this module creates.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import is_single_process
from tillwise.sources.folders import Folder

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_process(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession, root: str) -> str:
    """Create the session's scratch folder, which is deleted when the application exits."""
    folder = Folder(spark, root) / f"tillwise-{uuid.uuid4().hex}"
    file_system, path = folder.on_file_system()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder.path


def scratch_folder(spark: SparkSession, prefix: str = "table") -> Folder:
    """Return a unique scratch location accessible to all executors."""
    parent = _step_folder.get() or _session_folder(spark, _shared_root(spark))
    return Folder(spark, parent) / f"{prefix}_{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    folder = scratch_folder(spark, "step")
    token = _step_folder.set(folder.path)
    try:
        yield
    finally:
        _step_folder.reset(token)
        file_system, path = folder.on_file_system()
        file_system.delete(path, True)


def output_folder(spark: SparkSession, destination: str | None) -> Folder:
    """Return a job's output folder: ``destination``, or scratch space for a trial run if it is None."""
    if destination is None:
        return scratch_folder(spark, "run") / "trial"
    if not str(destination).strip("/ "):
        raise ValueError(
            "The destination is missing: name a folder for the job's results."
        )
    return Folder(spark, destination)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to scratch space as Parquet and reading it back.

    The copy survives executor loss and truncates the lineage. It also has accurate size statistics, which
    Spark uses to decide whether to broadcast one side of a join.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``materialize(compute())``, but deletes the intermediate scratch tables afterwards."""
    path = scratch_folder(spark).path
    with short_lived_scratch(spark):
        rows = compute()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
