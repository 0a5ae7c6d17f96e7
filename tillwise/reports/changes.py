"""Change feed reports: order status transitions and point-in-time customer profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import seconds_between
from tillwise.models.current import CHANGE_ORDER
from tillwise.operators.frames import null_safe_join, union_all
from tillwise.operators.ordered import exact_medians, with_previous_value
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop


def order_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts, wait times and out-of-order arrivals for each order status transition.

    Each pair of consecutive updates to an order is a transition, even if the status is unchanged. It is
    ``out_of_order`` if the later update was received first.
    """
    updates = (
        open_shop(spark, source)
        .order_updates.select(
            "order_id", *CHANGE_ORDER, "received_at", F.lower("status").alias("status")
        )
        .distinct()
    )
    update_struct = F.struct("status", "changed_at", "received_at")
    transitions = materialize(
        with_previous_value(
            updates, ["order_id"], CHANGE_ORDER, update_struct, "before"
        )
        .filter(F.col("before").isNotNull())
        .select(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
            "order_id",
            seconds_between(F.col("before.changed_at"), F.col("changed_at")).alias(
                "wait"
            ),
            (F.col("received_at") < F.col("before.received_at")).alias("overtook"),
        )
    )
    group_keys = ["from_status", "to_status"]
    counts = transitions.groupBy(*group_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("orders"),
        F.max("wait").alias("max_wait"),
        F.count_if("overtook").alias("out_of_order"),
    )
    return null_safe_join(
        counts,
        exact_medians(transitions, group_keys, "wait", "median_wait"),
        group_keys,
    ).select(
        *group_keys,
        "transitions",
        "orders",
        F.col("median_wait").cast("double").alias("median_wait_seconds"),
        F.col("max_wait").cast("double").alias("max_wait_seconds"),
        "out_of_order",
    )


def order_updates_with_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each order update with the customer's country and segment as of the time of the change.

    This as-of join unions profiles and order updates into one timeline per customer and forward-fills the
    profile. A range join would pair every order update of a high-volume customer with every profile update.
    """
    shop = open_shop(spark, source)
    profile_columns = ("country", "segment")
    profiles = union_all(
        [
            shop.customer_updates.select(
                "customer_id", *CHANGE_ORDER, *profile_columns
            ).distinct(),
            shop.customers.select("customer_id", *profile_columns),
        ]
    ).select(
        "customer_id",
        *CHANGE_ORDER,
        F.struct(*profile_columns, "changed_at").alias("profile"),
    )
    order_updates = shop.order_updates.select(
        "customer_id", *CHANGE_ORDER, "order_id"
    ).distinct()
    timeline = union_all([profiles, order_updates]).withColumn(
        "is_order", F.col("profile").isNull()
    )
    # The snapshot profile has a null timestamp and sorts first; on timestamp ties, profiles precede order updates.
    sort_keys = ["changed_at", "is_order", "update_id"]
    return (
        with_previous_value(
            timeline, ["customer_id"], sort_keys, F.col("profile"), "then"
        )
        .filter("is_order")
        .select(
            "update_id",
            "order_id",
            "customer_id",
            "changed_at",
            "then.country",
            "then.segment",
            F.col("then.changed_at").alias("profile_changed_at"),
        )
    )
