"""Publish results as temporary views or full-refresh Parquet tables."""

import hashlib
import re
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.session import map_concurrently
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import output_folder

PREFIX_SETTING = "spark.tillwise.catalogPrefix"

_catalog_lock = threading.RLock()


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name``. The view is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class Warehouse:
    """Versioned tables under one destination folder, named ``namespace.table``.

    For the destination ``/data/shop``, versions of ``analytics.mart`` are stored in ``/data/shop/analytics/mart``
    and the current one is registered as ``shop_analytics.mart`` in Spark's catalog. A catalog namespace belongs
    to the folder it was created for, so another destination named ``shop`` gets a hash of its path appended to its
    prefix. If a prefix set through ``spark.tillwise.catalogPrefix`` is already in use, an error is raised instead.
    """

    def __init__(self, spark: SparkSession, destination: str | None):
        self.spark = spark
        self.root = output_folder(spark, destination)

    def location(self, name: str) -> Folder:
        return self.root / name.replace(".", "/")

    def _may_use(self, database: str, namespace: str) -> bool:
        if not self.spark.catalog.databaseExists(database):
            return True
        database_location = Folder(
            self.spark, self.spark.catalog.getDatabase(database).locationUri
        )
        return database_location.uri() == self.location(namespace).uri()

    def catalog_name(self, name: str) -> str:
        namespace = name.partition(".")[0]
        folder_name = re.sub(
            r"[^a-z0-9]+", "_", self.root.path.rpartition("/")[2].lower()
        )
        digest = hashlib.sha256(self.root.uri().encode()).hexdigest()[:8]
        configured_prefix = self.spark.conf.get(PREFIX_SETTING, None)
        for prefix in (
            [configured_prefix]
            if configured_prefix
            else [folder_name, f"{folder_name}_{digest}"]
        ):
            if self._may_use(f"{prefix}_{namespace}", namespace):
                return f"{prefix}_{name}"
        raise ValueError(
            f"The catalog name {prefix}_{namespace} is taken by another folder; set {PREFIX_SETTING}."
        )

    def create_namespace(self, namespace: str) -> str:
        """Create this destination's catalog database for ``namespace`` if needed, and return its name."""
        with _catalog_lock:
            database = self.catalog_name(namespace)
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder",
                args={"database": database, "folder": self.location(namespace).uri()},
            )
        return database

    def register(self, name: str, location: Folder, schema: StructType) -> str:
        """Register ``location`` as an external table and return its catalog name.

        Any existing external table with that name is dropped first, which does not delete its files.
        """
        catalog, (namespace, table_name) = self.spark.catalog, name.split(".")
        with _catalog_lock:
            table = f"{self.create_namespace(namespace)}.{table_name}"
            if catalog.tableExists(table):
                if catalog.getTable(table).tableType != "EXTERNAL":
                    raise ValueError(
                        f"The catalog name {table} is taken by a table that no job here has stored."
                    )
                self.spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": table})
            catalog.createTable(table, location.uri(), "parquet", schema)
        return table

    def materialize_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write and register ``df`` as the table's new current version, and return the stored copy."""
        with self.location(name).new_version() as version:
            df.write.parquet(version.path)
        stored = self.spark.read.schema(df.schema).parquet(version.path)
        self.register(name, version, stored.schema)
        return stored

    def materialize_tables(
        self, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Materialize several tables concurrently."""
        stored = map_concurrently(
            self.spark, lambda name: self.materialize_table(tables[name], name), tables
        )
        return dict(zip(tables, stored))

    def read(self, name: str) -> DataFrame:
        version = self.location(name).current_version()
        if version is None:
            raise FileNotFoundError(
                f"The table {name} has not been stored under {self.root} yet."
            )
        return self.spark.read.parquet(version.path)
