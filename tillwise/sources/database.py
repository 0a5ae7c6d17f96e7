"""JDBC access to relational databases."""

import os
import tempfile
from collections.abc import Iterator
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillwise.session import is_single_process

# Read credentials from the environment to keep them out of code, command lines and logs.
CREDENTIAL_VARIABLES = {"user": "TILLWISE_DB_USER", "password": "TILLWISE_DB_PASSWORD"}

ROWS_PER_ROUND_TRIP = 10_000


@dataclass(frozen=True)
class ConnectionLimits:
    """Maximum number of concurrent connections per table."""

    readers: int = 8
    writers: int = 8

    def __post_init__(self):
        if min(self.readers, self.writers) < 1:
            raise ValueError(
                "A table needs at least one connection for reading and one for writing."
            )


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection limits."""

    url: str = field(repr=False)
    connections: ConnectionLimits = ConnectionLimits()

    def options(self) -> dict[str, str]:
        credentials = {
            key: os.environ[name]
            for key, name in CREDENTIAL_VARIABLES.items()
            if name in os.environ
        }
        return {"url": self.url, **credentials}


class TableName(NamedTuple):
    """A table in a case-sensitive schema, or the connection's default schema. ``str()`` gives its SQL name."""

    table: str
    schema: str | None = None

    def __str__(self) -> str:
        return (
            f"{quote_identifier(self.schema)}.{self.table}"
            if self.schema
            else self.table
        )


def quote_identifier(identifier: str) -> str:
    """Quote an identifier for standard SQL, preserving its case to match what ``write_jdbc_table`` creates."""
    return '"' + identifier.replace('"', '""') + '"'


def read_jdbc_query(
    spark: SparkSession, database: Database, query: str, split_by: str | None = None
) -> DataFrame:
    """Push a query down to the database and return its result."""
    return read_jdbc_table(spark, database, f"({query}) result_rows", split_by)


def read_jdbc_table(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a full table with its source types. Ranges of the integer column ``split_by`` are read in parallel."""
    reader = spark.read.format("jdbc").options(
        **database.options(), dbtable=table, fetchsize=ROWS_PER_ROUND_TRIP
    )
    if split_by:
        column = quote_identifier(split_by)
        bounds_query = (
            f"SELECT MIN({column}) AS low_end, MAX({column}) AS high_end FROM {table}"
        )
        low, high = read_jdbc_query(spark, database, bounds_query).first()
        if low is not None:
            partitions = database.connections.readers
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=low,
                upperBound=high,
                numPartitions=partitions,
            )
    return reader.load()


def write_jdbc_table(
    df: DataFrame, database: Database, table: str, mode: str = "overwrite"
) -> None:
    """Write ``df`` to a table, dropping and recreating it by default. Use mode ``append`` to add rows instead."""
    df.write.format("jdbc").options(
        **database.options(),
        dbtable=table,
        batchsize=ROWS_PER_ROUND_TRIP,
        numPartitions=database.connections.writers,
    ).save(mode=mode)


def connect(
    spark: SparkSession, url: str, connections: ConnectionLimits = ConnectionLimits()
) -> Database:
    """Check connectivity with a probe query and return the ``Database`` for ``url``."""
    database = Database(url, connections)
    try:
        read_jdbc_query(
            spark, database, "SELECT answer FROM (VALUES (1)) AS probe (answer)"
        )
    except (Py4JJavaError, PySparkException):
        # Suppress the original error because it includes the URL, which may contain a password.
        raise ConnectionError(
            "The database cannot be reached. Check its address, that its JDBC jar is on the classpath, and "
            f"the variables {' and '.join(CREDENTIAL_VARIABLES.values())}."
        ) from None
    return database


class Transaction:
    """DDL operations that Spark's JDBC source does not support."""

    def __init__(self, connection):
        self._connection = connection
        self._catalog = connection.getMetaData()

    def _run(self, statement: str) -> None:
        self._connection.createStatement().executeUpdate(statement)

    @staticmethod
    def _holds(result_set, **expected: str) -> bool:
        with closing(result_set):
            while result_set.next():
                if all(
                    result_set.getString(column) == value
                    for column, value in expected.items()
                ):
                    return True
        return False

    def ensure_schema(self, schema: str) -> None:
        if not self._holds(self._catalog.getSchemas(), TABLE_SCHEM=schema):
            self._run(f"CREATE SCHEMA {quote_identifier(schema)}")

    def drop_if_present(self, name: TableName) -> None:
        schema = name.schema or self._connection.getSchema()
        table = (
            name.table.upper()
            if self._catalog.storesUpperCaseIdentifiers()
            else name.table
        )
        if self._holds(
            self._catalog.getTables(None, schema, table, None),
            TABLE_SCHEM=schema,
            TABLE_NAME=table,
        ):
            self._run(f"DROP TABLE {name}")

    def rename(self, name: TableName, new_name: str) -> None:
        is_derby = self._catalog.getDatabaseProductName() == "Apache Derby"
        self._run(
            f"RENAME TABLE {name} TO {new_name}"
            if is_derby
            else f"ALTER TABLE {name} RENAME TO {new_name}"
        )


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator[Transaction]:
    """Commit on success and roll back on error. Atomic only if the database supports transactional DDL."""
    java = spark._jvm.java
    options = database.options()
    credentials = java.util.Properties()
    for key in options.keys() & CREDENTIAL_VARIABLES.keys():
        credentials.setProperty(key, options[key])
    with closing(
        java.sql.DriverManager.getConnection(database.url, credentials)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise


@contextmanager
def _embedded_database(spark: SparkSession, readers: int) -> Iterator[Database]:
    if not is_single_process(spark):
        raise ValueError(
            "Executors cannot see an embedded database; on a cluster, give a JDBC address."
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with tempfile.TemporaryDirectory(prefix="tillwise-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/database"
        connect(spark, f"{url};create=true")
        try:
            # Use a single writer, since concurrent writes to one Derby table only add contention.
            yield Database(url, ConnectionLimits(readers, writers=1))
        finally:
            # Derby reports a successful shutdown as an error.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def open_database(
    spark: SparkSession,
    url: str | None,
    connections: ConnectionLimits = ConnectionLimits(),
) -> AbstractContextManager[Database]:
    """Return a context manager for a reachable database, or a temporary embedded one if ``url`` is None."""
    if url is None:
        return _embedded_database(spark, connections.readers)
    return nullcontext(connect(spark, url, connections))
