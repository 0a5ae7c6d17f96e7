"""Customer-level churn and spend forecasts.

Each model is trained on a snapshot taken one horizon before the cutoff, whose labels are known by the
cutoff, and scores the snapshot at the cutoff. No data after the cutoff can leak into a prediction.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.learning import binary_label, positive_probability
from tillwise.functions.money import fraction, or_zero, sum_or_zero
from tillwise.models.facts import (
    filter_known_customers,
    filter_orders_by_status,
    purchases,
)
from tillwise.operators.joins import lookup_join
from tillwise.operators.metrics import roc_auc
from tillwise.operators.splits import repartition_for_training
from tillwise.rules import AS_OF, CHURN_DAYS, SEED
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop, Source, open_shop
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKTEST_TABLE = "churn.forward_backtest_auc"
SPEND_HORIZON = 90
LOOKBACK_DAYS = (30, 90, 180)
HISTORY_FEATURES = (
    "recency_days",
    "tenure_days",
    "usual_orders",
    *(f"orders_{days}d" for days in LOOKBACK_DAYS),
)

# Prior weight, in orders, used to shrink each customer's mean log order value toward the shop-wide mean.
PRIOR_ORDERS = 3


def _compute_day_weights(shop: Shop, cutoff: date) -> DataFrame:
    """Return ``order_date, weight``, downweighting high-volume days, whose orders say less about a customer.

    The weight is the inverse of the day effect: the mean of the day's order count and the median daily count,
    divided by that median. Weekday, seasonal and promotional effects are all treated alike.
    """
    daily_counts = (
        filter_orders_by_status(shop)
        .filter(F.col("order_date") <= cutoff)
        .groupBy("order_date")
        .count()
    )
    median = F.median("count").over(Window.partitionBy())
    return materialize(
        daily_counts.select(
            "order_date", (2 * median / (median + F.col("count"))).alias("weight")
        )
    )


def _snapshot_agg(cutoff: date, horizon: int) -> Column:
    """Aggregate a customer's ``HISTORY_FEATURES`` up to the cutoff and their purchases in the following horizon."""
    age_days = F.datediff(F.lit(cutoff), "order_date")
    is_past = age_days >= 0
    in_horizon = age_days.between(-horizon, -1)
    log_value = F.when(is_past, F.log1p(F.greatest("revenue", F.lit(0))))

    def exact_sum(value: Column) -> Column:
        """Sum as decimals so that feature values do not depend on row order."""
        return or_zero(F.sum(value.cast("decimal(8,4)"))).cast("double")

    def weighted_order_count(condition: Column) -> Column:
        return exact_sum(F.when(condition, F.coalesce("weight", F.lit(1.0))))

    return F.struct(
        F.lit(cutoff).alias("cutoff"),
        F.min(F.when(is_past, age_days)).alias("recency_days"),
        F.max(F.when(is_past, age_days)).alias("tenure_days"),
        F.count_if(is_past).alias("total_orders"),
        weighted_order_count(is_past).alias("usual_orders"),
        *(
            weighted_order_count(is_past & (age_days < days)).alias(f"orders_{days}d")
            for days in LOOKBACK_DAYS
        ),
        exact_sum(log_value).alias("log_values"),
        exact_sum(log_value * log_value).alias("squared_log_values"),
        sum_or_zero(F.when(is_past, F.col("revenue"))).alias("past_spend"),
        (F.count_if(in_horizon) == 0).cast("int").alias("lapsed"),
        weighted_order_count(in_horizon).alias("future_orders"),
        sum_or_zero(F.when(in_horizon, F.col("revenue"))).alias("future_spend"),
    )


def build_customer_snapshots(
    shop: Shop, cutoff: date, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Build feature snapshots of existing buyers at one horizon before the cutoff and at the cutoff, in one pass."""
    cutoffs = (cutoff - timedelta(horizon), cutoff)
    snapshot_aggs = F.array(*(_snapshot_agg(day, horizon) for day in cutoffs))
    weighted_orders = lookup_join(
        purchases(shop),
        _compute_day_weights(shop, cutoff),
        "order_date",
        "left",
        shop.orders,
    )
    per_customer = filter_known_customers(
        shop, weighted_orders.groupBy("customer_id").agg(snapshot_aggs.alias("both"))
    )
    exploded = materialize(
        per_customer.select("customer_id", F.inline("both")).filter(
            F.col("total_orders") > 0
        )
    )
    snapshots = exploded.withColumn(
        "features",
        array_to_vector(F.array(*(F.log1p(name) for name in HISTORY_FEATURES))),
    )
    training, current = (snapshots.filter(F.col("cutoff") == day) for day in cutoffs)
    return training, current


def churn_forward_backtest(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    cutoff: date = AS_OF - timedelta(CHURN_DAYS),
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Predict which customers active at the cutoff will make no purchase in the following ``churn_days``.

    The ROC AUC of the logistic regression and of a recency-only baseline are written to
    ``churn.forward_backtest_auc``. If the training set is empty, every probability is 0.5.
    """
    snapshots = build_customer_snapshots(open_shop(spark, source), cutoff, churn_days)
    training, current = (
        snapshot.filter(F.col("recency_days") <= churn_days) for snapshot in snapshots
    )
    probability = F.lit(0.5)
    if row_count := training.count():
        examples = repartition_for_training(
            training, ["customer_id"], row_count
        ).select("features", binary_label("lapsed"))
        model = LogisticRegression(family="binomial", regParam=0.001, tol=1e-5).fit(
            examples
        )
        current = model.transform(current)
        probability = positive_probability()
    predictions = current.select(
        "customer_id",
        "total_orders",
        "recency_days",
        "lapsed",
        probability.alias("lapse_probability"),
    )
    scores = predictions.unpivot(
        ["lapsed"], ["lapse_probability", "recency_days"], "predictor", "score"
    )
    auc_by_predictor = roc_auc(scores, "lapsed", "score", ["predictor"])
    for row in (
        Warehouse(spark, destination)
        .materialize_table(auc_by_predictor, BACKTEST_TABLE)
        .collect()
    ):
        log.info("ROC AUC of %s: %s", row.predictor, row.roc_auc)
    return predictions


def _expected_order_value(snapshot: DataFrame) -> Column:
    """Estimate each customer's mean order value from a log-normal fit, which limits the effect of outliers."""
    moments = (
        fraction(F.sum(name), F.sum("total_orders"))
        for name in ("log_values", "squared_log_values")
    )
    global_mean, global_mean_square = snapshot.agg(*map(or_zero, moments)).first()
    smoothed_mean = (F.col("log_values") + PRIOR_ORDERS * global_mean) / (
        F.col("total_orders") + PRIOR_ORDERS
    )
    return F.expm1(smoothed_mean + max(global_mean_square - global_mean**2, 0) / 2)


def customer_spend_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = AS_OF - timedelta(SPEND_HORIZON),
    horizon: int = SPEND_HORIZON,
    seed: int = SEED,
) -> DataFrame:
    """Predict each buyer's spend in the ``horizon`` days after the cutoff, alongside their actual spend.

    The forecast is the product of the customer's order rate, a rate multiplier predicted by a random forest,
    and their expected order value. Predicting a ratio rather than an amount lets one model cover both
    one-time buyers and marketplace accounts. If the training set is empty, the multiplier is 1.
    """
    training, current = build_customer_snapshots(
        open_shop(spark, source), cutoff, horizon
    )
    order_rate = horizon * F.col("usual_orders") / (F.col("tenure_days") + horizon)
    order_value = _expected_order_value(current)
    rate_multiplier = F.lit(1.0)
    if row_count := training.count():
        labelled = training.withColumn("label", F.col("future_orders") / order_rate)
        examples = repartition_for_training(labelled, ["customer_id"], row_count)
        regressor = RandomForestRegressor(
            numTrees=20,
            maxDepth=6,
            minInstancesPerNode=25,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        current = regressor.fit(examples).transform(current)
        rate_multiplier = F.col("prediction")
    return current.select(
        "customer_id",
        "past_spend",
        F.col("future_spend").alias("actual_spend"),
        (order_rate * rate_multiplier * order_value).alias("predicted_spend"),
    )
