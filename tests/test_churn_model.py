from datetime import date

import pytest

from tests.support import reference_auc, rows
from tillwise.churn.explanations import churn_score_explanations
from tillwise.churn.features import (
    churn_feature_matrix,
    churn_features,
    churn_stratified_split,
)
from tillwise.churn.forest import (
    ChurnSettings,
    score_churn,
    split_buyers,
    train_churn_model,
)
from tillwise.churn.tuning import churn_model_tuning
from tillwise.functions.draws import uniform

SMALL_FOREST = ChurnSettings(num_trees=10, max_depth=5)


def test_random_labels_give_chance_level_holdout_auc(spark, medium_shop):
    random_label = (uniform(7, "customer_id") < 0.4).cast("int")
    split = split_buyers(
        churn_features(spark, medium_shop).withColumn("churned", random_label),
        SMALL_FOREST,
    )
    scores = score_churn(
        train_churn_model(split, ChurnSettings(num_trees=10)), split.buyers
    ).toPandas()
    auc = {
        is_test: reference_auc(group.churned, group.churn_probability)
        for is_test, group in scores.groupby("is_test")
    }
    assert auc[False] > 0.8
    assert auc[True] == pytest.approx(0.5, abs=0.08)
