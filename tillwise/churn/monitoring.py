"""Churn model monitoring: cumulative gains and feature drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.churn.features import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NUMERIC_FEATURES,
    churn_features,
    add_frequency_features,
)
from tillwise.churn.forest import (
    ChurnSettings,
    score_churn,
    train_churn_model,
    prepare_training_data,
)
from tillwise.functions.money import fraction, sum_or_zero
from tillwise.models.current import current_shop
from tillwise.operators.frames import union_all
from tillwise.operators.ordered import with_quantile_bands
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop

# Conventional population stability index (PSI) thresholds: the exclusive upper bound for each verdict.
PSI_THRESHOLDS = {"stable": 0.1, "watch": 0.25}


def compute_gains_by_decile(scored: DataFrame) -> DataFrame:
    """Build the gains table for scored buyers; decile 1 has the highest probabilities. Scans the input twice."""
    deciles = (
        with_quantile_bands(scored, 10, decile=-F.col("churn_probability"))
        .groupBy("decile")
        .agg(
            F.count("*").alias("buyers"),
            F.sum(LABEL).alias("churned_buyers"),
            sum_or_zero(F.col("total_spent") * F.col(LABEL)).alias("churned_spend"),
            F.min("churn_probability").alias("min_probability"),
            F.avg("churn_probability").alias("mean_probability"),
            F.avg(LABEL).alias("churned_share"),
        )
    )

    def cumulative_share(count_col: str) -> Column:
        return fraction(
            F.sum(count_col).over(Window.orderBy("decile")),
            F.sum(count_col).over(Window.partitionBy()),
        )

    recall = cumulative_share("churned_buyers")
    gains = {
        "cumulative_recall": recall,
        "cumulative_lift": recall / cumulative_share("buyers"),
    }
    return deciles.withColumns(gains).orderBy("decile")


def churn_gains_by_decile(
    spark: SparkSession, source: Source, *, settings: ChurnSettings = ChurnSettings()
) -> DataFrame:
    """Report how many held-out churners a campaign would reach by targeting score deciles from highest to lowest.

    ``min_probability`` is the score threshold for each decile. Compare ``mean_probability`` with
    ``churned_share`` to see how well the scores are calibrated.
    """
    data = prepare_training_data(spark, source, settings)
    test_scores = score_churn(
        train_churn_model(data, settings), data.buyers.filter("is_test")
    )
    return compute_gains_by_decile(
        materialize(test_scores.select(LABEL, "total_spent", "churn_probability"))
    )


def compute_feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index between two ``churn_features`` tables.

    Numeric features are binned by their deciles over both tables and categorical features by value; nulls get their
    own bin. Bin counts are smoothed by adding 0.5, so the index stays finite when a bin is empty in one table.
    """
    datasets = {"training_buyers": baseline, "current_buyers": current}
    combined = materialize(
        union_all(
            add_frequency_features(features).select(
                F.lit(side).alias("side"), *NUMERIC_FEATURES, *CATEGORICAL_COLUMNS
            )
            for side, features in datasets.items()
        )
    )
    bins = (
        with_quantile_bands(
            combined,
            10,
            **{name: F.col(name).cast("double") for name in NUMERIC_FEATURES}
        )
        .select(
            "side",
            *(
                F.col(name).cast("string")
                for name in (*NUMERIC_FEATURES, *CATEGORICAL_COLUMNS)
            )
        )
        .unpivot("side", None, "feature", "bin")
        .groupBy("feature", "bin")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in datasets))
    )
    baseline_share, current_share = (
        (F.col(side) + 0.5)
        / F.sum(F.col(side) + 0.5).over(Window.partitionBy("feature"))
        for side in datasets
    )
    verdicts = (
        F.when(F.col("stability_index") < bound, verdict)
        for verdict, bound in PSI_THRESHOLDS.items()
    )
    return (
        bins.withColumn(
            "stability_index",
            (current_share - baseline_share) * F.log(current_share / baseline_share),
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in (*datasets, "stability_index")))
        .withColumn("verdict", F.coalesce(*verdicts, F.lit("retrain")))
        .orderBy(F.desc("stability_index"), "feature")
    )


def churn_feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each feature's drift between the export and the current data to decide when to retrain."""
    shop = open_shop(spark, source)
    return compute_feature_drift(
        churn_features(spark, shop), churn_features(spark, current_shop(shop))
    )
