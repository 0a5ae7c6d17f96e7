"""Champion/challenger retraining and promotion of the churn model."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn.evaluation import churn_auc
from tillwise.churn.features import CATEGORICAL_COLUMNS, LABEL, churn_features
from tillwise.churn.forest import (
    BUYER_KEY,
    ChurnModel,
    ChurnSettings,
    TrainingData,
    score_churn,
    train_churn_model,
)
from tillwise.churn.scoring import churn_predictions, ensure_saved_model
from tillwise.models.current import current_shop
from tillwise.operators.encoding import category_codes
from tillwise.operators.frames import null_safe_join
from tillwise.operators.splits import SplitSizes, stratified_split
from tillwise.rules import FEEDS_AS_OF
from tillwise.session import map_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop
from tillwise.sources.warehouse import Warehouse

# Stores both models from every comparison as numbered versions. The active model is in ``scoring.MODEL_FOLDER``.
COMPARED_MODELS_FOLDER = "churn.compared_models"


def _extend_split(
    features: DataFrame, previous_split: DataFrame, settings: ChurnSettings
) -> TrainingData:
    """Keep the train/test assignments in ``previous_split`` and apply a stratified split to new buyers."""
    assignments = previous_split.groupBy("customer_id").agg(
        F.bool_and("is_test").alias("is_test")
    )
    flagged = materialize(
        features.join(assignments, "customer_id", "left").withColumn(
            "is_new", F.isnull("is_test")
        )
    )
    new_buyers = flagged.filter("is_new").drop("is_test")
    new_split = stratified_split(
        new_buyers,
        LABEL,
        BUYER_KEY,
        SplitSizes.of(new_buyers, LABEL, settings.test_size),
        settings.seed,
    )
    buyers = materialize(
        flagged.filter(~F.col("is_new")).unionByName(new_split.drop("class_position"))
    )
    counts = buyers.groupBy("is_test", LABEL).count().collect()
    sizes = SplitSizes(
        *(
            {label: count for test_flag, label, count in counts if test_flag == is_test}
            for is_test in (False, True)
        )
    )
    return TrainingData(
        buyers, materialize(category_codes(buyers, CATEGORICAL_COLUMNS)), sizes
    )


def retrain_and_promote_churn_model(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    settings: ChurnSettings = ChurnSettings(),
    today: date = FEEDS_AS_OF,
) -> DataFrame:
    """Retrain the churn model with the feeds applied, and promote it if it outperforms the active model.

    Both models are evaluated by ROC AUC on current buyers that neither was trained on, and both are saved with that
    metric. The better model's scores are written to the predictions table. Nothing is replaced until training
    succeeds. ``settings`` is only used to train an initial model on the export when ``destination`` has none yet.
    """
    shop = open_shop(spark, source)
    warehouse = Warehouse(spark, destination)
    model_folder = ensure_saved_model(warehouse, shop, settings)
    champion = ChurnModel.load(model_folder)
    settings = replace(champion.settings, as_of=today)
    features = churn_features(
        spark, current_shop(shop), as_of=today, churn_days=settings.churn_days
    )
    data = _extend_split(features, champion.split, settings)

    def evaluate(model: ChurnModel) -> tuple[ChurnModel, DataFrame]:
        scores = materialize(score_churn(model, data.buyers))
        return replace(model, test_auc=churn_auc(scores.filter("is_test"))), scores

    (champion, champion_scores), (challenger, challenger_scores) = map_concurrently(
        spark, evaluate, [champion, train_churn_model(data, settings)]
    )
    promoted = champion.test_auc is not None and challenger.test_auc > champion.test_auc
    for model in (champion, challenger):
        model.save(warehouse.location(COMPARED_MODELS_FOLDER))
    if promoted:
        challenger.save(model_folder)
    churn_predictions(warehouse, challenger_scores if promoted else champion_scores)
    challenger_probabilities = challenger_scores.select(
        *BUYER_KEY, F.col("churn_probability").alias("retrained_probability")
    )
    return null_safe_join(champion_scores, challenger_probabilities, BUYER_KEY).select(
        "customer_id",
        "days_since_last_order",
        LABEL,
        "is_new",
        "is_test",
        F.col("churn_probability").alias("saved_probability"),
        "retrained_probability",
        F.lit(promoted).alias("promoted"),
        F.col("retrained_probability" if promoted else "churn_probability").alias(
            "churn_probability"
        ),
    )
