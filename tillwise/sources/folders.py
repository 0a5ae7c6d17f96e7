"""Folders, marker files and numbered versions on any file system available to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETE"


class Folder:
    """A path on HDFS, an object store or a local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def on_file_system(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, which the catalog, readers and writers all resolve identically."""
        file_system, path = self.on_file_system()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self.on_file_system()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, excluding the hidden entries that Spark also skips."""
        file_system, path = self.on_file_system()
        entries = file_system.listStatus(path) if file_system.isDirectory(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_marker(self, name: str) -> str:
        file_system, path = (self / name).on_file_system()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_marker(self, name: str, text: str = "") -> None:
        """Create a small marker file atomically. An existing marker is never overwritten."""
        file_system, final_path = (self / name).on_file_system()
        _, temp_path = (self / f".{name}.{uuid.uuid4().hex}").on_file_system()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"{self / name} exists already; is another run writing there?"
            )

    def versions(self) -> list[str]:
        """List the version subfolders, oldest first, including incomplete ones."""
        return [name for name in self.names() if name.isdigit()]

    def version(self, number: int) -> "Folder | None":
        """Return the given version, or None if it is missing or incomplete."""
        version = self / f"{number:06d}"
        return version if (version / COMPLETION_MARKER).exists() else None

    def current_version(self) -> "Folder | None":
        """Return the latest complete version, or None if there is none."""
        newest_first = (self / name for name in reversed(self.versions()))
        return next(
            (
                version
                for version in newest_first
                if (version / COMPLETION_MARKER).exists()
            ),
            None,
        )

    @contextmanager
    def new_version(self) -> Iterator["Folder"]:
        """Yield a new version folder and commit it as the current version when the block succeeds.

        An in-place overwrite deletes first, leaving no data for concurrent readers or after a failed run.
        Instead, the previous version stays current until the new one is complete, and nothing is deleted.
        """
        version = self / f"{max(map(int, self.versions()), default=0) + 1:06d}"
        yield version
        version.write_marker(COMPLETION_MARKER)
