"""Sales facts for reporting, at line item, order or customer grain.

Each grain is aggregated before joining, so a skewed key such as a bulk order, marketplace account or best
seller contributes only one row to the join. Where individual line items are needed, ``lookup_join`` keeps
the hot keys out of the shuffle.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import rounded_ratio, total
from tillwise.operators.joins import (
    bounded_group_by,
    bounded_aggregate,
    in_bounded_tasks,
    lookup_join,
)
from tillwise.rules import COMPLETED
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop


def count_distinct_ids(shop: Shop, column: str) -> Column:
    """Return an aggregate that counts distinct ids. Assumes each record of the id's source table appears once."""
    return F.count(column) if shop.unique_ids else F.count_distinct(column)


def _deduplicate_with_counts(shop: Shop, records: DataFrame) -> DataFrame:
    return (
        records
        if shop.unique_ids
        else records.groupBy(*records.columns).agg(F.count("*").alias("_copies"))
    )


def _scale_by_duplicate_count(
    shop: Shop, df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    if shop.unique_ids:
        return df
    scaled_cols = {
        name: (F.col(name) * F.col("_copies")).cast(df.schema[name].dataType)
        for name in measures
    }
    return df.withColumns(scaled_cols).drop("_copies")


def join_totals(
    shop: Shop,
    records: DataFrame,
    totals: DataFrame,
    key: str,
    measures: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join customer, product or order ``records`` to totals per key.

    Every duplicate record counts. To avoid join fan-out, records are deduplicated first and ``measures`` are
    scaled by the duplicate count. If given, ``origin`` (the source of the totals) is used to bound task size.
    """
    records = _deduplicate_with_counts(shop, records)
    if origin is not None:
        records, totals = (
            in_bounded_tasks(side, [key], origin) for side in (records, totals)
        )
    return _scale_by_duplicate_count(shop, records.join(totals, key, how), measures)


def join_lines(
    shop: Shop,
    records: DataFrame,
    lines: DataFrame,
    key: str,
    measures: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Like ``join_totals``, but for line items, which can have any number of rows per join key."""
    joined = lookup_join(
        lines,
        _deduplicate_with_counts(shop, records),
        key,
        origin=shop.order_items,
        spread_by=spread_by,
    )
    return _scale_by_duplicate_count(shop, joined, measures)


def order_totals(items: DataFrame, origin: DataFrame | None = None) -> DataFrame:
    """Aggregate ``item_count``, ``priced_lines`` (lines with a subtotal) and ``revenue`` per order id.

    If given, ``origin`` (the source of the items) is counted eagerly to bound task size.
    """
    lines = items.filter(F.col("order_id").isNotNull())
    aggregations = (
        F.count("*").alias("item_count"),
        F.count("subtotal").alias("priced_lines"),
        total("subtotal").alias("revenue"),
    )
    if origin is None:
        return lines.groupBy("order_id").agg(*aggregations)
    return bounded_aggregate(lines, ["order_id"], origin, *aggregations)


def filter_orders_by_status(shop: Shop, status: str = COMPLETED) -> DataFrame:
    """Return orders with exactly this status. Reports match case-sensitively, unlike the staging models."""
    return shop.orders.filter(F.col("status") == status).drop("status")


def order_headers(shop: Shop, status: str = COMPLETED) -> DataFrame:
    """Select the order-level columns that are joined onto line items."""
    return filter_orders_by_status(shop, status).select(
        "order_id", "customer_id", "order_date"
    )


def sold_lines(shop: Shop, status: str = COMPLETED) -> DataFrame:
    """Return the line items of orders with this status, enriched with the order's customer and date."""
    lines = lookup_join(shop.order_items, order_headers(shop, status), "order_id")
    return lines.select(*shop.order_items.columns, "customer_id", "order_date")


def sold_lines_with_products(shop: Shop, *product_columns: str) -> DataFrame:
    """Join the given product columns onto ``sold_lines``, dropping lines with no matching product."""
    products = shop.products.select("product_id", *product_columns)
    return lookup_join(
        sold_lines(shop),
        products,
        "product_id",
        origin=shop.order_items,
        spread_by="order_id",
    )


def orders_with_totals(shop: Shop) -> DataFrame:
    """Return every order with its raw status and ``order_totals``, which are null if it has no line items."""
    if shop.stored_orders is not None:
        return shop.stored_orders
    origin = shop.order_items if shop.item_origin is None else shop.item_origin
    measures = ["item_count", "priced_lines", "revenue"]
    return join_totals(
        shop,
        shop.orders,
        order_totals(shop.order_items, origin),
        "order_id",
        measures,
        "left",
        origin,
    )


def materialize_order_totals(shop: Shop) -> Shop:
    """Materialize ``orders_with_totals`` so that reports and models share a single scan of the line items."""
    return replace(shop, stored_orders=materialize(orders_with_totals(shop)))


def sold_orders(shop: Shop, status: str = COMPLETED) -> DataFrame:
    """Return orders with this status that have line items, along with their ``order_totals``."""
    is_sold = (F.col("status") == status) & F.col("priced_lines").isNotNull()
    return orders_with_totals(shop).filter(is_sold).drop("status", "item_count")


def purchases(shop: Shop) -> DataFrame:
    """Return completed orders that have line items and a date, as needed for a customer's purchase history."""
    return sold_orders(shop).filter(F.col("order_date").isNotNull())


def category_orders(shop: Shop, status: str = COMPLETED) -> DataFrame:
    """Aggregate sales per order and product category, dropping lines with no matching product."""
    measures = ["quantity", "subtotal", "lines"]
    products = shop.products.select("product_id", "category", "price")
    items = shop.order_items.withColumn("lines", F.lit(1).cast("long"))
    lines = join_lines(shop, order_headers(shop, status), items, "order_id", measures)
    matched_lines = join_lines(
        shop, products, lines, "product_id", measures, spread_by="order_id"
    )
    return bounded_group_by(
        matched_lines,
        ["order_id", "customer_id", "order_date", "category"],
        shop.order_items,
    ).agg(
        F.sum("quantity").alias("units_sold"),
        total("subtotal").alias("revenue"),
        total(F.col("price") * F.col("lines")).alias("list_prices"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("lines"))).alias("listed_lines"),
    )


def customer_totals(shop: Shop, orders: DataFrame, *periods: Column | str) -> DataFrame:
    """Aggregate ``sold_orders`` per customer id and period, including null and unknown ids."""
    return orders.groupBy("customer_id", *periods).agg(
        count_distinct_ids(shop, "order_id").alias("total_orders"),
        total("revenue").alias("total_spent"),
        F.sum("priced_lines").alias("priced_lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def join_customer_profiles(
    shop: Shop, totals: DataFrame, profile_cols: Sequence[str]
) -> DataFrame:
    """Join ``profile_cols`` onto ``customer_totals``, dropping rows with no matching customer.

    As in every report, ``avg_order_value`` is the mean subtotal per line item, not per order.
    """
    profiles = shop.customers.select("customer_id", *profile_cols)
    joined = join_totals(
        shop, profiles, totals, "customer_id", ["total_spent", "priced_lines"]
    )
    return joined.withColumn(
        "avg_order_value", rounded_ratio("total_spent", "priced_lines")
    )


def buyers(
    shop: Shop, orders: DataFrame, profile_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the known customers in ``sold_orders``, with their ``profile_cols`` and ``customer_totals``."""
    return join_customer_profiles(shop, customer_totals(shop, orders), profile_cols)


def filter_known_customers(shop: Shop, df: DataFrame) -> DataFrame:
    return df.join(shop.customers, "customer_id", "left_semi")


def sales_by_profile(
    shop: Shop, orders: DataFrame, attribute: str, **periods: Column
) -> DataFrame:
    """Aggregate ``sold_orders`` by customer attribute and period, dropping orders with no matching customer."""
    profiles = shop.customers.select("customer_id", attribute)
    orders = orders.withColumns(periods)
    if shop.unique_ids:
        sales = customer_totals(shop, orders, *periods).withColumnRenamed(
            "total_spent", "revenue"
        )
        order_count = F.sum("total_orders")
    else:
        sales = orders
        order_count = F.count_distinct("order_id")
    return (
        join_totals(shop, profiles, sales, "customer_id", ["revenue", "priced_lines"])
        .groupBy(*periods, attribute)
        .agg(
            count_distinct_ids(shop, "customer_id").alias("customers"),
            order_count.alias("total_orders"),
            total("revenue").alias("total_revenue"),
            rounded_ratio(total("revenue"), F.sum("priced_lines")).alias(
                "avg_order_value"
            ),
        )
    )
