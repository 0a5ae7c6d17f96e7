"""Hyperparameter tuning for the churn forest by cross-validated grid search."""

from dataclasses import replace
from itertools import product
from statistics import mean
from threading import Semaphore

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn.depths import truncate_to_depth
from tillwise.churn.evaluation import churn_auc
from tillwise.churn.forest import (
    ChurnSettings,
    InsufficientClassesError,
    score_churn,
    train_churn_model,
    prepare_training_data,
)
from tillwise.churn.scoring import MODEL_FOLDER
from tillwise.operators.frames import literal_table
from tillwise.operators.splits import max_concurrent_fits
from tillwise.session import map_concurrently
from tillwise.sources.shop import Source
from tillwise.sources.warehouse import Warehouse

RESULT_SCHEMA = (
    "max_depth int, num_trees int, train_buyers bigint, mean_auc double, min_auc double, max_auc double, "
    "is_best boolean, test_auc double"
)


def churn_model_tuning(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    settings: ChurnSettings = ChurnSettings(),
    depths: tuple[int, ...] = (5, 10),
    tree_counts: tuple[int, ...] = (50, 100),
    folds: int = 3,
) -> DataFrame:
    """Cross-validate each depth and tree count on the training set, then refit and save the best model.

    All candidates use the same stratified folds. Ties go to the smaller forest. The test set is scored once, after
    model selection. Candidates that differ only in depth share one fit, which is truncated to each depth.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}.")
    data = prepare_training_data(spark, source, settings)
    if sum(size >= folds for size in data.sizes.train.values()) < 2:
        raise InsufficientClassesError(
            f"Each of {folds} folds needs both classes, but training has {data.sizes.train}."
        )
    grid = [
        replace(settings, max_depth=depth, num_trees=num_trees)
        for depth, num_trees in sorted(set(product(depths, tree_counts)))
    ]
    train_size = sum(data.sizes.train.values())
    fit_semaphore = Semaphore(
        max_concurrent_fits(spark, train_size - train_size // folds)
    )

    def evaluate_trial(trial: tuple[int, int]) -> dict[int, float]:
        num_trees, fold = trial
        in_fold = F.col("class_position") % folds == fold
        with fit_semaphore:
            deepest_model = train_churn_model(
                data,
                replace(settings, max_depth=max(depths), num_trees=num_trees),
                only=~in_fold,
            )
        validation = data.buyers.filter(in_fold & ~F.col("is_test"))
        return {
            depth: churn_auc(
                score_churn(truncate_to_depth(deepest_model, depth), validation)
            )
            for depth in set(depths)
        }

    # Schedule the largest forests first, so that a straggler does not leave the cluster idle at the end.
    trials = list(product(sorted(set(tree_counts), reverse=True), range(folds)))
    trial_aucs = dict(zip(trials, map_concurrently(spark, evaluate_trial, trials)))
    aucs = {
        candidate: [
            trial_aucs[candidate.num_trees, fold][candidate.max_depth]
            for fold in range(folds)
        ]
        for candidate in grid
    }
    best_settings = max(grid, key=lambda candidate: mean(aucs[candidate]))

    model = train_churn_model(data, best_settings)
    model.save(Warehouse(spark, destination).location(MODEL_FOLDER))
    test_auc = churn_auc(score_churn(model, data.buyers.filter("is_test")))
    rows = [
        (
            candidate.max_depth,
            candidate.num_trees,
            train_size,
            mean(fold_aucs),
            min(fold_aucs),
            max(fold_aucs),
            candidate == best_settings,
            test_auc if candidate == best_settings else None,
        )
        for candidate, fold_aucs in aucs.items()
    ]
    return literal_table(spark, rows, RESULT_SCHEMA)
