"""Training, persistence and scoring for the churn random forest."""

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn.features import (
    CATEGORICAL_COLUMNS,
    LABEL,
    PROFILE_COLUMNS,
    TEST_SIZE,
    assemble_features,
    churn_features,
    prepare_model_inputs,
)
from tillwise.functions.learning import binary_label, positive_probability
from tillwise.operators.encoding import category_codes
from tillwise.operators.splits import (
    SplitSizes,
    balanced_class_weights,
    repartition_for_training,
    lookup_by_class,
    stratified_split,
)
from tillwise.rules import AS_OF, CHURN_DAYS, SEED
from tillwise.session import run_concurrently
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source

# Sentinel below every real value, so that a tree can split off rows with a missing value.
MISSING_VALUE = -1e18

# In tables loaded from CSV, one customer id can have several profiles.
BUYER_KEY = ("customer_id", *PROFILE_COLUMNS)

# Weights that are multiples of this sum exactly, so ties between splits are broken deterministically.
WEIGHT_STEP = 2.0**-16


class InsufficientClassesError(ValueError):
    """Raised when the training set is empty or contains only one class."""


@dataclass(frozen=True)
class ChurnSettings:
    """The label definition, test size and random forest hyperparameters."""

    as_of: date = AS_OF
    churn_days: int = CHURN_DAYS
    test_size: float = TEST_SIZE
    num_trees: int = 100
    max_depth: int = 10
    seed: int = SEED


@dataclass(frozen=True)
class TrainingData:
    """The materialized ``churn_features`` of all buyers with ``is_test``, their category codes and the split sizes."""

    buyers: DataFrame
    codes: DataFrame
    sizes: SplitSizes


@dataclass(frozen=True)
class ChurnModel:
    """A fitted forest and the preprocessing state needed to score consistently with training.

    ``split`` holds ``customer_id, is_test`` for the buyers it was trained and tested on. ``calibration`` lists the
    minimum score and value of each step of the isotonic regression, if one has been fitted.
    """

    forest: RandomForestClassificationModel
    codes: DataFrame
    split: DataFrame
    settings: ChurnSettings
    missing_value: float = MISSING_VALUE
    test_auc: float | None = None
    calibration: tuple[tuple[float, float], ...] = ()

    def feature_vectors(self, features: DataFrame) -> DataFrame:
        return assemble_features(
            prepare_model_inputs(features, self.codes), self.missing_value
        )

    def calibrated(self, score: Column) -> Column:
        def binary_search(steps: tuple) -> Column:
            if len(steps) == 1:
                return F.lit(steps[0][1])
            lower = steps[: len(steps) // 2]
            upper = steps[len(steps) // 2 :]
            return F.when(score < upper[0][0], binary_search(lower)).otherwise(
                binary_search(upper)
            )

        return binary_search(self.calibration)

    def save(self, folder: Folder) -> None:
        """Save a new version in ``folder``, published only once complete so that scoring never sees a partial model."""
        metadata = {
            "settings": asdict(self.settings),
            "missing_value": self.missing_value,
            "test_auc": self.test_auc,
            "calibration": self.calibration,
        }
        with folder.new_version() as version:
            run_concurrently(
                folder.spark,
                lambda: self.forest.save((version / "forest").path),
                lambda: self.codes.write.parquet((version / "codes").path),
                lambda: self.split.write.parquet((version / "split").path),
            )
            version.write_marker(
                "model.json", json.dumps(metadata, default=date.isoformat)
            )

    @classmethod
    def load(cls, folder: Folder, version_number: int | None = None) -> "ChurnModel":
        """Load the given version from ``folder``, defaulting to the latest complete one."""
        version = (
            folder.current_version()
            if version_number is None
            else folder.version(version_number)
        )
        if version is None:
            raise FileNotFoundError(
                f"No such churn model has been saved in {folder}; train one first."
            )
        metadata = json.loads(version.read_marker("model.json"))
        settings = metadata["settings"]
        return cls(
            RandomForestClassificationModel.load((version / "forest").path),
            *(
                folder.spark.read.parquet((version / table).path)
                for table in ("codes", "split")
            ),
            ChurnSettings(
                **settings | {"as_of": date.fromisoformat(settings["as_of"])}
            ),
            metadata["missing_value"],
            metadata["test_auc"],
            tuple(map(tuple, metadata["calibration"])),
        )


def split_buyers(features: DataFrame, settings: ChurnSettings) -> TrainingData:
    """Split ``churn_features`` into training and test sets. Category codes are built from all buyers."""
    features = materialize(features)

    def split() -> tuple[DataFrame, SplitSizes]:
        sizes = SplitSizes.of(features, LABEL, settings.test_size)
        return (
            materialize(
                stratified_split(features, LABEL, BUYER_KEY, sizes, settings.seed)
            ),
            sizes,
        )

    (buyers, sizes), codes = run_concurrently(
        features.sparkSession,
        split,
        lambda: materialize(category_codes(features, CATEGORICAL_COLUMNS)),
    )
    return TrainingData(buyers, codes, sizes)


def prepare_training_data(
    spark: SparkSession, source: Source, settings: ChurnSettings
) -> TrainingData:
    features = churn_features(
        spark, source, as_of=settings.as_of, churn_days=settings.churn_days
    )
    return split_buyers(features, settings)


def train_churn_model(
    data: TrainingData, settings: ChurnSettings, only: Column | None = None
) -> ChurnModel:
    """Fit a class-balanced random forest on the training set, optionally filtered by the predicate ``only``."""
    weights = balanced_class_weights(data.sizes.train)
    if len(weights) < 2:
        raise InsufficientClassesError(
            f"Training needs both churned and active buyers, but has {data.sizes.train} by class. "
            f"Check that the as-of date {settings.as_of} fits the data."
        )
    weights = {
        label: round(weight / WEIGHT_STEP) * WEIGHT_STEP
        for label, weight in weights.items()
    }
    training = data.buyers.filter(
        ~F.col("is_test") & (F.lit(True) if only is None else only)
    )
    inputs = repartition_for_training(
        prepare_model_inputs(training, data.codes),
        BUYER_KEY,
        sum(data.sizes.train.values()),
    )
    examples = assemble_features(inputs, MISSING_VALUE).select(
        "features", binary_label(LABEL), lookup_by_class(LABEL, weights).alias("weight")
    )
    classifier = RandomForestClassifier(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        weightCol="weight",
        impurity="gini",
        # The square root of eight features, rounded down; MLlib's own "sqrt" would round up.
        featureSubsetStrategy="2",
        cacheNodeIds=True,
    )
    return ChurnModel(
        classifier.fit(examples),
        data.codes,
        data.buyers.select("customer_id", "is_test"),
        settings,
    )


def score_churn(model: ChurnModel, features: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and ``churn_prediction`` (1 if the probability exceeds 0.5) to ``churn_features``.

    A calibrated model also adds ``calibrated_probability``.
    """
    scored = (
        model.forest.transform(model.feature_vectors(features))
        .select(*features.columns, positive_probability().alias("churn_probability"))
        .withColumn("churn_prediction", (F.col("churn_probability") > 0.5).cast("int"))
    )
    if model.calibration:
        return scored.withColumn(
            "calibrated_probability", model.calibrated(F.col("churn_probability"))
        )
    return scored
