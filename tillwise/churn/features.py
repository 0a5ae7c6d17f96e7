"""The churn label and the eight features used to predict it."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since, has_churned
from tillwise.models.facts import customer_totals, sold_orders, join_customer_profiles
from tillwise.operators.encoding import category_codes, encode_categories
from tillwise.operators.frames import literal_table
from tillwise.operators.splits import (
    SplitSizes,
    balanced_class_weights,
    class_distribution,
    stratified_split,
)
from tillwise.rules import AS_OF, CHURN_DAYS, SEED
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop, Source, open_shop

LABEL = "churned"
CLASS_NAMES = ("Active", "Churned")
TEST_SIZE = 0.2
DAYS_PER_MONTH = 30

CATEGORICAL_COLUMNS = ("segment", "country")
PROFILE_COLUMNS = (*CATEGORICAL_COLUMNS, "age")

# Recency defines the label, so it is excluded to avoid target leakage.
NUMERIC_FEATURES = (
    "age",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "customer_lifetime_days",
    "orders_per_month",
)
FEATURES = (*NUMERIC_FEATURES, *(f"{name}_encoded" for name in CATEGORICAL_COLUMNS))


def build_features_from_orders(
    shop: Shop, orders: DataFrame, as_of: date = AS_OF, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build the raw features and label for known customers from ``sold_orders``."""
    return build_features_from_totals(
        shop, customer_totals(shop, orders), as_of, churn_days
    )


def build_features_from_totals(
    shop: Shop, totals: DataFrame, as_of: date = AS_OF, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build the raw features and label for known customers from pre-aggregated ``customer_totals``."""
    return join_customer_profiles(shop, totals, PROFILE_COLUMNS).select(
        "customer_id",
        *PROFILE_COLUMNS,
        "total_orders",
        "total_spent",
        "avg_order_value",
        "last_order_date",
        "first_order_date",
        days_since("last_order_date", as_of).alias("days_since_last_order"),
        has_churned("last_order_date", as_of, churn_days).cast("int").alias(LABEL),
    )


def churn_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return one row per buyer with their profile, order statistics and the 0/1 label ``churned``."""
    shop = open_shop(spark, source)
    return build_features_from_orders(shop, sold_orders(shop), as_of, churn_days)


def add_frequency_features(features: DataFrame) -> DataFrame:
    """Add the days from first to last order, and the orders per month over that period (at least one month)."""
    lifetime_days = F.datediff("last_order_date", "first_order_date")
    period_days = F.when(lifetime_days < DAYS_PER_MONTH, DAYS_PER_MONTH).otherwise(
        lifetime_days
    )
    # Divide only once, so that equal fractions produce identical doubles and rank as ties.
    orders_per_month = DAYS_PER_MONTH * F.col("total_orders") / period_days
    return features.withColumns(
        {"customer_lifetime_days": lifetime_days, "orders_per_month": orders_per_month}
    )


def prepare_model_inputs(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the frequency features and encoded categories to ``churn_features``, completing ``FEATURES``."""
    return encode_categories(
        add_frequency_features(features), codes, CATEGORICAL_COLUMNS
    )


def assemble_features(inputs: DataFrame, missing_value: float) -> DataFrame:
    """Add the ``features`` vector, imputing nulls with ``missing_value`` so that no rows are dropped."""
    imputed_cols = {
        f"_{name}": F.coalesce(F.col(name).cast("double"), F.lit(missing_value))
        for name in FEATURES
    }
    assembler = VectorAssembler(inputCols=list(imputed_cols), outputCol="features")
    return assembler.transform(inputs.withColumns(imputed_cols)).drop(*imputed_cols)


def churn_feature_matrix(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return each buyer's eight features, in model input order, and their label."""
    features = materialize(
        churn_features(spark, source, as_of=as_of, churn_days=churn_days)
    )
    codes = materialize(category_codes(features, CATEGORICAL_COLUMNS))
    return prepare_model_inputs(features, codes).select("customer_id", *FEATURES, LABEL)


def churn_class_balance(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS,
    test_size: float = TEST_SIZE,
) -> DataFrame:
    """Return the buyer count and share, test and training row counts, and balanced weight of each class."""
    classes = class_distribution(
        churn_features(spark, source, as_of=as_of, churn_days=churn_days), LABEL
    ).collect()
    sizes = SplitSizes.divide({label: size for label, size, _ in classes}, test_size)
    weights = balanced_class_weights(sizes.train)
    return literal_table(
        spark,
        [
            (
                label,
                size,
                share,
                sizes.test[label],
                sizes.train[label],
                weights.get(label),
            )
            for label, size, share in sorted(classes)
        ],
        f"{LABEL} int, buyers bigint, share double, test_rows bigint, train_rows bigint, weight double",
    )


def churn_stratified_split(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Split the buyers deterministically into training and test sets with the same churn rate."""
    features = churn_features(spark, source, as_of=as_of, churn_days=churn_days)
    labels = materialize(features.select("customer_id", LABEL))
    sizes = SplitSizes.of(labels, LABEL, test_size)
    return stratified_split(labels, LABEL, ["customer_id"], sizes, seed).drop(
        "class_position"
    )
