"""Product performance reports: profit, returns, discounts and stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since, month_label, month_start
from tillwise.functions.money import (
    fraction,
    to_money,
    or_zero,
    percent,
    total,
    sum_or_zero,
)
from tillwise.models.facts import sold_lines
from tillwise.operators.groups import top_per_group, with_group_aggregates
from tillwise.operators.joins import bounded_aggregate, lookup_join
from tillwise.operators.ordered import with_running_sums
from tillwise.reports.business import product_profitability
from tillwise.rules import AS_OF, COMPLETED, FINAL_STATUSES
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop

# Upper bound of each ABC class, as a cumulative percentage of total profit.
PROFIT_CLASSES = {"A": 80, "B": 95}


def top_products_by_category(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return the top ``count`` products by list-price profit for each category and quarter."""
    shop = open_shop(spark, source)
    profits = (
        sold_lines(shop)
        .dropna(subset=["order_date", "quantity"])
        .groupBy(
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
            "product_id",
        )
        .agg(F.sum("quantity").alias("units_sold"))
        .join(shop.products.dropna(subset=["price", "cost"]), "product_id")
        .withColumn(
            "total_profit",
            to_money(F.col("units_sold") * (F.col("price") - F.col("cost"))),
        )
    )
    group_keys = ("year", "quarter", "category")
    top_products = top_per_group(
        profits,
        group_keys,
        [F.desc("total_profit"), "product_id"],
        count,
        "profit_rank",
    )
    return top_products.select(
        *group_keys, "profit_rank", "product_id", "name", "units_sold", "total_profit"
    )


def product_profit_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank profitable products and assign ABC classes by cumulative profit share (A to 80%, B to 95%)."""
    profitable = (
        product_profitability(spark, source)
        .filter(F.col("total_profit") > 0)
        .select(
            "product_id",
            F.col("total_profit").alias("profit"),
            F.lit(1).alias("products"),
        )
    )
    ranked = with_running_sums(
        profitable, [], [F.desc("profit"), "product_id"], ["profit", "products"]
    )
    profit_before = F.col("profit_before")
    profit_total = F.col("profit_total")
    class_exprs = (
        F.when(profit_before * 100 < profit_total * bound, name)
        for name, bound in PROFIT_CLASSES.items()
    )
    return ranked.select(
        "product_id",
        F.col("profit").alias("total_profit"),
        (F.col("products_before") + 1).alias("profit_rank"),
        fraction(profit_before + F.col("profit"), profit_total).alias(
            "cumulative_share"
        ),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute product and category return rates, and each product's revenue lost to returns and cancellations."""
    shop = open_shop(spark, source)
    status = F.col("status")
    closed_orders = shop.orders.select(
        "order_id", F.lower(status).alias("status")
    ).filter(status.isin(*FINAL_STATUSES))
    line_items = lookup_join(shop.order_items, closed_orders, "order_id")
    revenue = total("subtotal").alias("revenue")
    per_product = (
        bounded_aggregate(
            line_items, ["order_id", "status", "product_id"], shop.order_items, revenue
        )
        .groupBy("product_id")
        .agg(
            *(
                F.count_if(status == name).alias(f"{name}_orders")
                for name in FINAL_STATUSES
            ),
            sum_or_zero(F.when(status != COMPLETED, F.col("revenue"))).alias(
                "lost_revenue"
            ),
        )
    )
    returned = F.col("returned_orders")
    shipped = F.col("completed_orders") + F.col("returned_orders")
    return_rates = (
        shop.products.select("product_id", "category")
        .join(per_product, "product_id")
        .withColumn("return_rate", fraction(returned, shipped))
    )
    return with_group_aggregates(
        materialize(return_rates),
        ["category"],
        "product_id",
        category_return_rate=fraction(F.sum(returned), F.sum(shipped)),
    )


def realized_category_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compare profit at list price with profit at the actual selling price, per month and category."""
    shop = open_shop(spark, source)
    return (
        sold_lines(shop)
        .dropna(subset=["quantity", "subtotal"])
        .groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(F.sum("quantity").alias("units"), total("subtotal").alias("revenue"))
        .join(shop.products.dropna(subset=["price", "cost"]), "product_id")
        .groupBy("month", "category")
        .agg(
            total("revenue").alias("revenue"),
            total(F.col("units") * F.col("price")).alias("list_revenue"),
            total(F.col("units") * F.col("cost")).alias("cost_of_goods"),
        )
        .withColumns(
            {
                "month": month_label("month"),
                "list_profit": to_money(F.col("list_revenue") - F.col("cost_of_goods")),
                "realized_profit": to_money(F.col("revenue") - F.col("cost_of_goods")),
            }
        )
        .withColumn("realized_margin_pct", percent("realized_profit", "revenue"))
    )


def stock_cover(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each product's stock value and its days of cover at the trailing 90-day sales rate."""
    shop = open_shop(spark, source)
    lookback_days = 90
    recent_units = F.when(
        days_since("order_date", as_of) < lookback_days, F.col("quantity")
    )
    sales = (
        sold_lines(shop)
        .filter(F.col("order_date") <= as_of)
        .groupBy("product_id")
        .agg(
            F.sum(recent_units).alias("units"),
            F.max("order_date").alias("last_sold_date"),
        )
    )
    on_hand = F.when(F.col("stock") < 0, 0).otherwise(F.col("stock"))
    return shop.products.join(sales, "product_id", "left").select(
        "product_id",
        "stock",
        or_zero("units").alias("units_90d"),
        "last_sold_date",
        F.when(
            F.col("units") > 0, float(lookback_days) * on_hand / F.col("units")
        ).alias("days_of_cover"),
        to_money(on_hand * F.col("cost")).alias("stock_value"),
    )
