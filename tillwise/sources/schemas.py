"""Explicit schemas for all job inputs. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
DAY = DateType()
AMOUNT = DecimalType(18, 2)
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CUSTOMER = dict(
    customer_id=INTEGER,
    name=TEXT,
    email=TEXT,
    country=TEXT,
    segment=TEXT,
    signup_date=DAY,
    age=INTEGER,
)
_PRODUCT = dict(
    product_id=INTEGER,
    name=TEXT,
    category=TEXT,
    price=AMOUNT,
    cost=AMOUNT,
    stock=INTEGER,
)
_ORDER = dict(
    order_id=INTEGER,
    customer_id=INTEGER,
    order_date=DAY,
    status=TEXT,
    shipping_country=TEXT,
)
_ITEM = dict(
    item_id=INTEGER,
    order_id=INTEGER,
    product_id=INTEGER,
    quantity=INTEGER,
    unit_price=AMOUNT,
    subtotal=AMOUNT,
)

BASE_TABLES = {
    "customers": _schema(**_CUSTOMER),
    "products": _schema(**_PRODUCT),
    "orders": _schema(**_ORDER),
    "order_items": _schema(**_ITEM),
}

FEEDS = {
    "order_updates": _schema(
        update_id=INTEGER, **_ORDER, changed_at=TIME, received_at=TIME
    ),
    "order_item_feed": _schema(**_ITEM, created_at=TIME, received_at=TIME),
    "customer_updates": _schema(
        update_id=INTEGER, **_CUSTOMER, changed_at=TIME, received_at=TIME
    ),
}

CSV_LINES = _schema(line_id=INTEGER, dataset=TEXT, file_name=TEXT, raw_line=TEXT)

TABLES = BASE_TABLES | FEEDS | {"csv_lines": CSV_LINES}
