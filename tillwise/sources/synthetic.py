"""Synthetic shop data of any size, for demos and load tests.

Random values are derived from a hash of the seed, column and row id, so output is deterministic on any cluster.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.draws import integer_between, uniform, weighted_choice
from tillwise.functions.money import to_money
from tillwise.rules import AS_OF, CANCELLED, COMPLETED, RETURNED, SEED

FIRST_DAY = date(2023, 1, 1)
MAX_LINES = 4

# Sampling weight for each label.
COUNTRIES = {
    "Jordan": 0.40,
    "Saudi Arabia": 0.25,
    "UAE": 0.15,
    "Egypt": 0.12,
    "Kuwait": 0.08,
}
SEGMENTS = {"Premium": 0.15, "Regular": 0.40, "Occasional": 0.30, "At-Risk": 0.15}
STATUSES = {COMPLETED: 0.6, RETURNED: 0.2, CANCELLED: 0.2}

# Category -> (count per 42 products, minimum price, maximum price).
CATEGORIES = {
    "Electronics": (8, 50, 800),
    "Clothing": (8, 15, 120),
    "Home & Garden": (8, 10, 150),
    "Sports": (6, 10, 200),
    "Books": (6, 5, 40),
    "Beauty": (6, 8, 80),
}


def _draw(seed: int, salt: str, key: str = "id") -> Column:
    return uniform(seed, F.lit(salt), key)


def _random_date(draw: Column) -> Column:
    return F.date_add(
        F.lit(FIRST_DAY), integer_between(draw, 0, (AS_OF - FIRST_DAY).days).cast("int")
    )


def generate_customers(
    spark: SparkSession, count: int = 1_000, seed: int = SEED
) -> DataFrame:
    """Generate customers aged 18 to 64, with a weighted country and segment and a uniformly random signup date."""
    return spark.range(1, count + 1).select(
        F.col("id").alias("customer_id"),
        F.format_string("Customer_%d", "id").alias("name"),
        F.format_string("customer_%d@example.com", "id").alias("email"),
        weighted_choice(_draw(seed, "country"), COUNTRIES).alias("country"),
        weighted_choice(_draw(seed, "segment"), SEGMENTS).alias("segment"),
        _random_date(_draw(seed, "signup")).alias("signup_date"),
        integer_between(_draw(seed, "age"), 18, 64).alias("age"),
    )


def generate_products(
    spark: SparkSession, count: int = 42, seed: int = SEED
) -> DataFrame:
    """Generate products priced within their category's range, with cost at 40-70% of price and 10-500 in stock."""
    category_slots = [
        F.struct(
            F.lit(name).alias("category"),
            F.lit(min_price).alias("low"),
            F.lit(max_price).alias("high"),
        )
        for name, (product_count, min_price, max_price) in CATEGORIES.items()
        for _ in range(product_count)
    ]
    slot = F.array(*category_slots)[
        ((F.col("id") - 1) % len(category_slots)).cast("int")
    ]
    price = to_money(slot.low + _draw(seed, "price") * (slot.high - slot.low))
    return spark.range(1, count + 1).select(
        F.col("id").alias("product_id"),
        F.format_string("%s %d", slot.category, "id").alias("name"),
        slot.category.alias("category"),
        price.alias("price"),
        to_money(price * (0.4 + 0.3 * _draw(seed, "cost"))).alias("cost"),
        integer_between(_draw(seed, "stock"), 10, 500).alias("stock"),
    )


def generate_orders(
    spark: SparkSession, customers: int, count: int = 5_000, seed: int = SEED
) -> DataFrame:
    """Generate orders with a random customer and date. Shipping country is independent of the customer's country."""
    return spark.range(1, count + 1).select(
        F.col("id").alias("order_id"),
        integer_between(_draw(seed, "buyer"), 1, customers).alias("customer_id"),
        _random_date(_draw(seed, "ordered")).alias("order_date"),
        weighted_choice(_draw(seed, "status"), STATUSES).alias("status"),
        weighted_choice(_draw(seed, "shipping"), COUNTRIES).alias("shipping_country"),
    )


def generate_order_items(
    orders: DataFrame, products: DataFrame, seed: int = SEED
) -> DataFrame:
    """Generate one to four line items per order, each with one to three units of a distinct product at list price.

    Product ids advance by a fixed step modulo the product count. The step is small enough to avoid duplicates.
    """
    product_count = products.count()
    line_count = integer_between(
        _draw(seed, "lines", "order_id"), 1, min(MAX_LINES, product_count)
    )
    start = integer_between(_draw(seed, "start", "order_id"), 0, product_count - 1)
    step = integer_between(
        _draw(seed, "step", "order_id"), 1, max(product_count // MAX_LINES, 1)
    )
    quantity = integer_between(_draw(seed, "quantity", "item_id"), 1, 3)
    return (
        orders.select(
            "order_id", F.explode(F.sequence(F.lit(1), line_count)).alias("line")
        )
        .withColumn("item_id", MAX_LINES * (F.col("order_id") - 1) + F.col("line"))
        .withColumn("product_id", (start + F.col("line") * step) % product_count + 1)
        .join(products, "product_id")
        .select(
            "item_id",
            "order_id",
            "product_id",
            quantity.alias("quantity"),
            F.col("price").alias("unit_price"),
            to_money(quantity * F.col("price")).alias("subtotal"),
        )
    )
