"""Toxicity scoring with a chain of linear classifiers (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression on a document's words and the predicted probabilities of the preceding
categories. Later models are trained on out-of-fold probabilities, which match the uncertainty seen at inference
time. Feature selection also excludes each model's held-out fold.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.draws import shuffle_key
from tillwise.llm.corpus import key_documents, text_or_empty, words
from tillwise.operators.frames import row_sum
from tillwise.operators.groups import top_per_group
from tillwise.rules import SEED
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import materialize, short_lived_scratch

TOXIC = "toxic"
MODEL_FILE = "chain.json"
LEARNING_RATE, MOMENTUM = 0.5, 0.9
LENGTH_FEATURE = "log_words"
NO_FOLD = -1

# English keywords that assign a toxic text to an abuse category.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}


@dataclass(frozen=True)
class Training:
    """Training parameters. The chain is fitted on at most ``max_examples`` labelled documents, sampled by id hash.

    Each model uses the ``max_words`` words most predictive of its category, with an L1 ``penalty``.
    Word counts are computed in Spark; only occurrences of the selected words are collected to the driver.
    """

    max_examples: int = 50_000
    folds: int = 3
    max_words: int = 1_000
    penalty: float = 0.02
    iterations: int = 200
    seed: int = SEED

    def __post_init__(self):
        if self.folds < 2 or self.max_examples < 1 or self.max_words < 1:
            raise ValueError(
                "Training needs at least two folds, one example and one word."
            )


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model over word features and dense columns (document length and preceding probabilities)."""

    intercept: float
    word_weights: dict[str, float] = field(default_factory=dict)
    column_weights: dict[str, float] = field(default_factory=dict)

    def probability(self, word_sum: Column) -> Column:
        column_sum = row_sum(
            F.col(name) * weight for name, weight in self.column_weights.items()
        )
        return 1 / (
            1 + F.exp(-(self.intercept + F.coalesce(word_sum, F.lit(0.0)) + column_sum))
        )


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(words(F.lower(text), r"[\p{L}\p{M}\p{N}]+"))


def _with_word_weight_sums(
    df: DataFrame, models: Sequence[LinearClassifier]
) -> DataFrame:
    """Replace ``words`` with ``sum_<n>``, each model's total word weight, and collapse duplicates into a ``rows`` count.

    The weights are broadcast; there are at most ``max_words`` per model.
    """
    vocabulary = sorted({word for model in models for word in model.word_weights})
    entries = [
        {
            "word": word,
            "weights": [model.word_weights.get(word, 0.0) for model in models],
        }
        for word in vocabulary
    ]
    weights_array = F.from_json(
        F.lit(json.dumps(entries)),
        "array<struct<word: string, weights: array<double>>>",
    )
    weights = df.sparkSession.range(1, numPartitions=1).select(F.inline(weights_array))
    group_cols = df.drop("words").columns
    is_first = F.coalesce("place", F.lit(0)) == 0
    sums = (
        (F.sum(F.col("weights")[n]) / F.count_if(is_first)).alias(f"sum_{n}")
        for n in range(len(models))
    )
    return (
        df.select(*group_cols, F.posexplode_outer("words").alias("place", "word"))
        .join(F.broadcast(weights), "word", "left")
        .filter(is_first | F.col("weights").isNotNull())
        .groupBy(*group_cols)
        .agg(F.count_if(is_first).alias("rows"), *sums)
    )


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier per category, in prediction order."""

    links: dict[str, LinearClassifier]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``probabilities`` struct, with one field per category, for each input row.

        Null or empty texts are scored as having no words, and long texts are not truncated. Identical texts get
        the same score. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
        returns no rows.
        """
        tokenized = key_documents(documents).select(
            "doc", _distinct_words(F.col("text")).alias("words")
        )
        scored = _with_word_weight_sums(
            tokenized.withColumn(LENGTH_FEATURE, F.log1p(F.size("words"))),
            list(self.links.values()),
        )
        for i, model in enumerate(self.links.values()):
            scored = scored.withColumn(
                f"probability_{i}", model.probability(F.col(f"sum_{i}"))
            )
        probability_cols = (
            F.col(f"probability_{i}").alias(category)
            for i, category in enumerate(self.links)
        )
        with_duplicates = scored.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "rows"))
        )
        return with_duplicates.select(
            "doc.doc_id", F.struct(*probability_cols).alias("probabilities")
        )

    def save(self, spark: SparkSession, destination: str) -> None:
        with Folder(spark, destination).new_version() as version:
            version.write_marker(MODEL_FILE, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, source: str) -> "ClassifierChain":
        if not (version := Folder(spark, source).current_version()):
            raise FileNotFoundError(f"No classifier chain is stored in {source}.")
        payload = json.loads(version.read_marker(MODEL_FILE))
        return cls(
            {
                category: LinearClassifier(**params)
                for category, params in payload["links"].items()
            }
        )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: Training = Training(),
) -> DataFrame:
    """Return ``text`` and a ``labels`` struct for up to ``max_examples`` sampled ids, which bounds the broadcast.

    Labels are true, false or null (unknown). Conflicting labels resolve to true, and null ids are dropped.
    """
    label_aggs = (F.max(F.col(name).cast("boolean")).alias(name) for name in categories)
    deduplicated = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.struct(*label_aggs).alias("labels"))
    )
    sampled = deduplicated.orderBy(
        shuffle_key(training.seed, "doc_id"), "doc_id"
    ).limit(training.max_examples)
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .drop("doc_id")
    )


def _build_examples(
    sample: DataFrame, labels: Sequence[Column], training: Training
) -> DataFrame:
    """Build one example per distinct text. Folds use a MinHash of long words, so near-duplicates usually share one."""
    long_words = F.filter("words", lambda word: F.octet_length(word) >= 8)
    fold_key = F.coalesce(
        F.array_min(F.transform(long_words, lambda word: F.xxhash64(word))), "digest"
    )
    tokenized = sample.select(
        F.xxhash64("text").alias("digest"),
        _distinct_words(F.col("text")).alias("words"),
        "labels",
    )
    return (
        tokenized.groupBy("digest", "words")
        .agg(
            *(
                F.max(label.cast("int")).alias(f"label_{i}")
                for i, label in enumerate(labels)
            )
        )
        .withColumn(
            "fold", F.pmod(shuffle_key(training.seed, fold_key), F.lit(training.folds))
        )
        .withColumn(LENGTH_FEATURE, F.log1p(F.size("words")))
    )


def _class_counts(
    df: DataFrame, group_cols: Sequence[str], num_categories: int, folds: int
) -> DataFrame:
    """Count training ``positives`` and ``negatives`` per group, category index (``place``) and ``held_out`` fold."""
    cells = [
        (i, fold, label)
        for i in range(num_categories)
        for fold in range(folds)
        for label in (0, 1)
    ]
    counts = (
        F.expr(f"count_if(label_{i} = {label} AND fold = {f}) AS n_{i}_{f}_{label}")
        for i, f, label in cells
    )

    def build_count_sql(i: int, held_out: int, label: int) -> str:
        return " + ".join(
            f"n_{i}_{fold}_{label}" for fold in range(folds) if fold != held_out
        )

    model_structs = ", ".join(
        f"({i} AS place, {fold} AS held_out, "
        f"{build_count_sql(i, fold, 1)} AS positives, {build_count_sql(i, fold, 0)} AS negatives)"
        for i in range(num_categories)
        for fold in range(NO_FOLD, folds)
    )
    return (
        df.groupBy(*group_cols)
        .agg(*counts)
        .selectExpr(*group_cols, f"inline(array({model_structs}))")
    )


def _select_words_by_chi_square(
    examples: DataFrame, num_categories: int, training: Training
) -> dict:
    """Select the words most over-represented in positive examples by chi-square, per category and held-out fold."""
    occurrences = examples.withColumn("word", F.explode("words"))
    counts = _class_counts(
        occurrences, ["word"], num_categories, training.folds
    ).filter(F.col("positives") >= 2)
    totals = _class_counts(examples, [], num_categories, training.folds)
    rates = totals.selectExpr(
        "place", "held_out", "try_divide(positives, positives + negatives) AS rate"
    )
    expected = (F.col("positives") + F.col("negatives")) * F.col("rate")
    scored = counts.join(F.broadcast(rates), ["place", "held_out"]).filter(
        F.col("positives") > expected
    )
    order_by = [
        F.desc(F.try_divide(F.col("positives") - expected, F.sqrt(expected))),
        "word",
    ]
    top_words = top_per_group(
        scored, ["place", "held_out"], order_by, training.max_words, "rank"
    )
    word_lists = top_words.groupBy("place", "held_out").agg(
        F.sort_array(F.collect_list("word"))
    )
    return {
        (i, held_out): selected_words
        for i, held_out, selected_words in word_lists.collect()
    }


@dataclass(frozen=True)
class TrainingSet:
    """The bounded training sample. ``row, word`` are sparse (COO) indices of the example-by-``vocabulary`` matrix."""

    vocabulary: np.ndarray
    row: np.ndarray
    word: np.ndarray
    columns: dict[str, np.ndarray]

    def probabilities(self, model: LinearClassifier) -> np.ndarray:
        weights = np.array(
            [model.word_weights.get(word, 0.0) for word in self.vocabulary]
        )
        margins = model.intercept + np.bincount(
            self.row, weights[self.word], len(self.columns[LENGTH_FEATURE])
        )
        return _sigmoid(
            margins
            + sum(
                self.columns[name] * weight
                for name, weight in model.column_weights.items()
            )
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_link(
    examples: TrainingSet, labels: np.ndarray, usable: Sequence[str], training: Training
) -> LinearClassifier:
    """Fit a logistic regression on the dense columns and the ``usable`` words, ignoring examples labelled -1.

    Minimises log loss with an L1 penalty on the word weights, using proximal AdaGrad with momentum.
    """
    positives = np.count_nonzero(labels == 1)
    negatives = np.count_nonzero(labels == 0)
    if not positives or not negatives:
        return LinearClassifier(log((positives + 0.5) / (negatives + 1)))
    mask = np.isin(examples.vocabulary, usable)[examples.word] & (
        labels[examples.row] >= 0
    )
    row_indices = examples.row[mask]
    word_indices = examples.word[mask]
    columns = np.column_stack(list(examples.columns.values()))
    means = columns[labels >= 0].mean(axis=0)
    dense = np.column_stack([columns - means, np.ones(len(labels))])
    vocab_size = len(examples.vocabulary)
    penalties = np.repeat([training.penalty, 0.0], [vocab_size, dense.shape[1]])
    weights = lookahead = squared_grad_sum = np.zeros(len(penalties))
    for _ in range(training.iterations):
        margins = (
            np.bincount(row_indices, lookahead[word_indices], len(labels))
            + dense @ lookahead[vocab_size:]
        )
        errors = np.where(labels >= 0, _sigmoid(margins) - labels, 0)
        gradient = np.concatenate(
            [np.bincount(word_indices, errors[row_indices], vocab_size), errors @ dense]
        )
        squared_grad_sum = squared_grad_sum + gradient**2
        step_sizes = LEARNING_RATE / np.sqrt(squared_grad_sum + 1)
        updated = lookahead - step_sizes * gradient
        prev_weights, weights = weights, np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalties, 0
        )
        lookahead = weights + MOMENTUM * (weights - prev_weights)
    return LinearClassifier(
        float(weights[-1] - weights[vocab_size:-1] @ means),
        {
            str(word): float(weight)
            for word, weight in zip(examples.vocabulary, weights)
            if weight
        },
        dict(zip(examples.columns, weights[vocab_size:-1].tolist())),
    )


def _collect_examples(examples: DataFrame, vocabulary: list[str]) -> pa.Table:
    """Collect examples in deterministic order, encoding ``words`` as vocabulary indices and dropping unknown words."""
    table = pa.table(
        {
            "word": pa.array(vocabulary, pa.string()),
            "number": np.arange(len(vocabulary), dtype=np.int32),
        }
    )
    vocab_lookup = F.broadcast(examples.sparkSession.createDataFrame(table))
    occurrences = examples.select("digest", F.explode("words").alias("word")).join(
        vocab_lookup, "word"
    )
    word_indices = occurrences.groupBy("digest").agg(
        F.sort_array(F.collect_list("number")).alias("words")
    )
    return (
        examples.drop("words")
        .join(word_indices, "digest", "left")
        .toArrow()
        .sort_by("digest")
    )


def _fit_chain_on_sample(
    sample: DataFrame, labels: Mapping[str, Column], training: Training
) -> ClassifierChain:
    examples_df = materialize(_build_examples(sample, list(labels.values()), training))
    top_words = _select_words_by_chi_square(examples_df, len(labels), training)
    vocabulary = sorted(set().union(*top_words.values()))
    table = _collect_examples(examples_df, vocabulary)
    indices = (
        func(table["words"].fill_null([])).to_numpy()
        for func in (pc.list_parent_indices, pc.list_flatten)
    )
    examples = TrainingSet(
        np.array(vocabulary, object),
        *indices,
        {LENGTH_FEATURE: table[LENGTH_FEATURE].to_numpy()},
    )
    folds, models = table["fold"].to_numpy(), {}
    for i, category in enumerate(labels):
        targets = table[f"label_{i}"].fill_null(-1).to_numpy()
        out_of_fold = np.zeros(len(table))
        models[category] = fit_link(
            examples, targets, top_words.get((i, NO_FOLD), []), training
        )
        for fold in range(training.folds if i + 1 < len(labels) else 0):
            model = fit_link(
                examples,
                np.where(folds == fold, -1, targets),
                top_words.get((i, fold), []),
                training,
            )
            out_of_fold[folds == fold] = examples.probabilities(model)[folds == fold]
        examples = replace(
            examples, columns=examples.columns | {f"probability_{i}": out_of_fold}
        )
    return ClassifierChain(models)


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: Training = Training(),
) -> ClassifierChain:
    """Fit a classifier chain in ``categories`` order. ``labels`` has ``doc_id`` and a 0/1 column per category.

    Texts are deduplicated, and an example with a null label is excluded from that category's model. A category
    with a single class or no examples gets a constant probability: its smoothed positive rate.
    """
    sample = sample_labelled_documents(documents, labels, categories, training)
    with short_lived_scratch(documents.sparkSession):
        return _fit_chain_on_sample(
            sample, {name: F.col("labels")[name] for name in categories}, training
        )


def fit_chain_from_keywords(
    documents: DataFrame,
    labels: DataFrame,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    training: Training = Training(),
) -> ClassifierChain:
    """Like ``fit_chain``, but for data whose only manual label is ``toxic``, which is predicted last.

    A toxic document is weakly labelled with every category for which it contains a keyword. Other documents
    belong to no category.
    """
    is_toxic = F.col("labels")[TOXIC]
    weak_labels = {
        name: is_toxic & F.arrays_overlap("words", F.lit(list(terms)))
        for name, terms in keywords.items()
    }
    with short_lived_scratch(documents.sparkSession):
        return _fit_chain_on_sample(
            sample_labelled_documents(documents, labels, [TOXIC], training),
            weak_labels | {TOXIC: is_toxic},
            training,
        )
