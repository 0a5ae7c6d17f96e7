"""Customer reports: customer value, churn by group and duplicate accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since, has_churned
from tillwise.functions.money import fraction, to_money, or_zero, total, sum_or_zero
from tillwise.models.facts import buyers, customer_totals, purchases, sold_orders
from tillwise.operators.groups import with_group_aggregates
from tillwise.operators.ordered import with_quantile_bands
from tillwise.rules import AS_OF, CHURN_DAYS
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop, Source, open_shop


def churn_by_customer_group(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return customer and buyer counts, churn rate and churned buyers' spend by country, segment and age decade."""
    shop = open_shop(spark, source)
    is_churned = has_churned("last_order_date", as_of, churn_days)
    counts = ("customers", "buyers", "churned_buyers")
    totals_df = (
        shop.customers.join(
            customer_totals(shop, sold_orders(shop)), "customer_id", "left"
        )
        .groupBy(
            "country",
            "segment",
            F.floor("age", F.lit(-1)).cast("string").alias("age_decade"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.count("total_orders").alias("buyers"),
            F.count_if(is_churned).alias("churned_buyers"),
            sum_or_zero(F.when(is_churned, F.col("total_spent"))).alias(
                "churned_spend"
            ),
        )
    )
    return (
        totals_df.unpivot(
            [*counts, "churned_spend"],
            ["country", "segment", "age_decade"],
            "dimension",
            "group_value",
        )
        .groupBy("dimension", "group_value")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            fraction(100 * F.sum("churned_buyers"), F.sum("buyers")).alias(
                "churn_rate"
            ),
            total("churned_spend").alias("churned_spend"),
        )
    )


def rfm_measures(shop: Shop, as_of: date) -> DataFrame:
    """Return the segment, recency, frequency and monetary value of each known customer with a purchase."""
    return buyers(shop, purchases(shop), ["segment"]).select(
        "customer_id",
        "segment",
        days_since("last_order_date", as_of).alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        to_money(or_zero("total_spent")).alias("monetary"),
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Assign each buyer RFM quintile scores from 1 (worst) to 5 (best). Tied values get the same score."""
    rfm_df = materialize(rfm_measures(open_shop(spark, source), as_of).drop("segment"))
    return with_quantile_bands(
        rfm_df,
        5,
        r_score=-F.col("recency_days"),
        f_score=F.col("frequency"),
        m_score=F.col("monetary"),
    )


def segment_spend_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate marketing segments by spend decile (1 is the highest) to validate the segment labels."""
    shop = open_shop(spark, source)
    spend_df = buyers(shop, sold_orders(shop), ["segment"]).select(
        "segment", or_zero("total_spent").alias("spend")
    )
    return (
        with_quantile_bands(materialize(spend_df), 10, decile=-F.col("spend"))
        .groupBy("segment", "decile")
        .agg(F.count("*").alias("buyers"), total("spend").alias("revenue"))
        .withColumn(
            "segment_share",
            fraction("buyers", F.sum("buyers").over(Window.partitionBy("segment"))),
        )
    )


def duplicate_customer_accounts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Find accounts that share an email address and flag churn false positives.

    A churned account is ``falsely_churned`` if its owner is still active on another account.
    """
    shop = open_shop(spark, source)
    accounts = (
        shop.customers.filter(F.col("email").contains("@"))
        .join(customer_totals(shop, purchases(shop)), "customer_id", "left")
        .select(
            "customer_id", F.trim(F.lower("email")).alias("address"), "last_order_date"
        )
    )
    accounts_with_owner = with_group_aggregates(
        materialize(accounts),
        ["address"],
        "customer_id",
        primary_customer_id=F.min("customer_id"),
        accounts=F.count("*"),
        owner_last_order_date=F.max("last_order_date"),
    )
    account_churned = has_churned("last_order_date", as_of, churn_days)
    owner_churned = has_churned("owner_last_order_date", as_of, churn_days)
    return accounts_with_owner.filter(F.col("accounts") > 1).select(
        "customer_id",
        "primary_customer_id",
        "accounts",
        "last_order_date",
        "owner_last_order_date",
        (account_churned & ~owner_churned).alias("falsely_churned"),
    )
