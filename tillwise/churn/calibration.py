"""Calibration of the class-weighted forest's scores to observed churn rates."""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn.features import LABEL
from tillwise.churn.forest import (
    ChurnSettings,
    score_churn,
    train_churn_model,
    prepare_training_data,
)
from tillwise.churn.scoring import MODEL_FOLDER
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source
from tillwise.sources.warehouse import Warehouse


def fit_isotonic_steps(
    scored: DataFrame, label_col: str, score_col: str
) -> list[tuple[float, float]]:
    """Fit an isotonic regression of the label on the score and return each step's minimum score and value.

    Runs the pool adjacent violators algorithm within each range partition and then across partitions, so only the
    pools are collected to the driver. MLlib's isotonic regression would do the same in floating point; integer
    counts keep each step's value exactly equal to its positive rate.
    """

    def pool_adjacent_violators(pools: Iterable[tuple]) -> list[tuple[float, int, int]]:
        merged = []
        for min_score, positives, row_count in pools:
            while merged and merged[-1][1] * row_count >= positives * merged[-1][2]:
                min_score, prev_positives, prev_row_count = merged.pop()
                positives = positives + prev_positives
                row_count = row_count + prev_row_count
            merged.append((min_score, positives, row_count))
        return merged

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pools := pool_adjacent_violators(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            yield pa.record_batch(
                list(map(list, zip(*pools))), names=["lowest", "positives", "rows"]
            )

    counts = scored.groupBy(score_col).agg(F.sum(label_col), F.count("*"))
    sorted_counts = counts.repartitionByRange(score_col).sortWithinPartitions(score_col)
    pools = sorted_counts.mapInArrow(
        pool_partition, "lowest double, positives bigint, rows bigint"
    ).collect()
    return [
        (min_score, positives / row_count)
        for min_score, positives, row_count in pool_adjacent_violators(sorted(pools))
    ]


def churn_probability_calibration(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    settings: ChurnSettings = ChurnSettings(),
) -> DataFrame:
    """Train the churn forest and calibrate it on the held-out buyers, so that 0.7 corresponds to a 70% churn rate.

    The calibration is saved with the model, so any later scoring with that model adds ``calibrated_probability``.
    """
    data = prepare_training_data(spark, source, settings)
    model = train_churn_model(data, settings)
    scored = materialize(
        score_churn(model, data.buyers).select(
            "customer_id", LABEL, "is_test", "churn_probability"
        )
    )
    if not (
        steps := fit_isotonic_steps(
            scored.filter("is_test"), LABEL, "churn_probability"
        )
    ):
        raise ValueError("Calibration needs held-out buyers; raise the test size.")
    model = replace(model, calibration=tuple(steps))
    model.save(Warehouse(spark, destination).location(MODEL_FOLDER))
    return scored.withColumn(
        "calibrated_probability", model.calibrated(F.col("churn_probability"))
    )
