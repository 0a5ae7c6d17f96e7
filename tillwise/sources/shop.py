"""Job inputs: a shop's base tables, change feeds and raw CSV records."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import apply_plan_settings
from tillwise.sources.database import connect, read_jdbc_table
from tillwise.sources.folders import Folder
from tillwise.sources.schemas import BASE_TABLES, TABLES

# The warehouse namespace into which CSV exports are loaded.
RAW = "raw"


def _table(name: str) -> property:
    return property(lambda shop: shop.table(name))


@dataclass(frozen=True)
class Shop:
    """Lazy access to input tables by name. Only the tables a job requests need to exist.

    ``unique_ids`` declares that customer, product and order ids are unique, which lets the core reports
    count rows instead of distinct ids. Tables loaded from CSV have no such guarantee. ``stored_orders``
    holds all orders pre-joined to their totals, for jobs that run several reports. When item rows are
    expensive to compute, ``item_origin`` holds their source rows, which are counted instead.
    """

    table: Callable[[str], DataFrame]
    unique_ids: bool = True
    stored_orders: DataFrame | None = None
    item_origin: DataFrame | None = None

    customers = _table("customers")
    products = _table("products")
    orders = _table("orders")
    order_items = _table("order_items")
    order_updates = _table("order_updates")
    order_item_feed = _table("order_item_feed")
    customer_updates = _table("customer_updates")
    csv_lines = _table("csv_lines")

    @classmethod
    def of(cls, *, unique_ids: bool = True, **tables: DataFrame) -> "Shop":
        """Create a shop from arbitrary DataFrames, such as catalog or database tables."""
        return cls(tables.__getitem__, unique_ids)

    def with_tables(self, **overrides: DataFrame) -> "Shop":
        """Return a new shop with the given tables overridden."""
        return Shop(
            lambda name: overrides[name] if name in overrides else self.table(name),
            self.unique_ids,
        )


Source = str | Shop


def source_folder(spark: SparkSession, source: str) -> Folder:
    if not source:
        raise ValueError("The source is missing: name the folder that holds the input.")
    folder = Folder(spark, source)
    if not folder.exists():
        raise FileNotFoundError(f"The source folder {folder} does not exist.")
    return folder


def export_name(table: str) -> str:
    """Return the table's file name within a Parquet export folder."""
    return f"shop_{table}.parquet" if table in BASE_TABLES else f"{table}.parquet"


def is_folder(source: Source) -> bool:
    return not isinstance(source, Shop) and not str(source).startswith("jdbc:")


def is_load_destination(folder: Folder) -> bool:
    """Return whether the folder is a load destination rather than a Parquet export."""
    return (folder / RAW / "orders").exists()


def table_location(folder: Folder, table: str) -> Folder:
    location = (folder / RAW / table).current_version() or folder / export_name(table)
    if not location.exists():
        raise FileNotFoundError(
            f"The source has no {table} table: {location} does not exist."
        )
    return location


def _open_folder_shop(folder: Folder) -> Shop:
    def read_table(table: str) -> DataFrame:
        return folder.spark.read.schema(TABLES[table]).parquet(
            table_location(folder, table).path
        )

    return Shop(cache(read_table), unique_ids=not is_load_destination(folder))


def _open_database_shop(spark: SparkSession, url: str) -> Shop:
    """Open a shop backed by a JDBC database.

    Columns are cast to the declared types, since loaders often store dates as strings and money as floats.
    """
    database = connect(spark, url)

    def read_table(table: str) -> DataFrame:
        df = read_jdbc_table(spark, database, table, split_by=TABLES[table].names[0])
        return df.select(
            *(df[field.name].cast(field.dataType) for field in TABLES[table])
        )

    return Shop(cache(read_table), unique_ids=False)


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Resolve a job's source: a ``Shop``, a JDBC URL, a Parquet export, or a CSV load destination."""
    apply_plan_settings(spark)
    if isinstance(source, Shop):
        return source
    return (
        _open_folder_shop(source_folder(spark, source))
        if is_folder(source)
        else _open_database_shop(spark, source)
    )
