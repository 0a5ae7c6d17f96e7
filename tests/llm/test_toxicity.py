"""Toxicity classifier tests. All texts are synthetic, with nonsense words in place of abusive language."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, rows
from tillwise.llm import toxicity
from tillwise.llm.corpus import read_table
from tillwise.llm.toxicity import ClassifierChain, LinearClassifier, Training


def test_holdout_recall_and_precision_meet_thresholds(spark, large_corpus):
    corpus, labels = (
        read_table(spark, large_corpus, name) for name in ("documents", "labels")
    )
    holdout_df = corpus.filter(F.xxhash64("text") % 4 == 0)
    chain = toxicity.fit_chain_from_keywords(
        corpus, labels.join(holdout_df, "doc_id", "left_anti")
    )
    confusion = Counter(
        rows(
            chain.score(holdout_df).join(labels, "doc_id"),
            "toxic",
            F.col("probabilities.toxic") > 0.5,
        )
    )
    assert list(chain.links) == ["insult", "contempt", "toxic"]
    assert confusion[1, True] >= 0.9 * (
        confusion[1, True] + confusion[1, False]
    ), confusion
    assert confusion[1, True] >= 0.95 * (
        confusion[1, True] + confusion[0, True]
    ), confusion


def test_downstream_models_train_on_out_of_fold_probabilities(spark, monkeypatch):
    rng = random.Random(1)
    flags = [(doc_id, rng.random() < 0.4) for doc_id in range(240)]
    records = [
        (doc_id, generate_text(doc_id, 12) + " zorb" * is_rude)
        for doc_id, is_rude in flags
    ]
    label_rows = [(doc_id, int(is_rude), int(is_rude)) for doc_id, is_rude in flags] + [
        (None, 1, 1),
        (0, None, None),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, rude int, text int")
    fit_link, fit_calls = toxicity.fit_link, []

    def fit_link_spy(examples, targets, *options):
        fit_calls.append(
            (
                examples,
                targets >= 0,
                classifier := fit_link(examples, targets, *options),
            )
        )
        return classifier

    monkeypatch.setattr(toxicity, "fit_link", fit_link_spy)
    chain = toxicity.fit_chain(
        documents(spark, [*records, *edge_case_rows()]),
        labels,
        ["rude", "text"],
        Training(folds=2),
    )
    _, *fold_calls, (downstream_examples, labelled_mask, _) = fit_calls
    assert labelled_mask.sum() == len(records) and np.array_equal(
        fold_calls[0][1], ~fold_calls[1][1]
    )
    for examples, train_mask, classifier in fold_calls:
        assert downstream_examples.columns["probability_0"][
            ~train_mask
        ] == pytest.approx(examples.probabilities(classifier)[~train_mask])
    assert chain.links["text"].column_weights["probability_0"] > 0
    scored_df = chain.score(
        documents(
            spark, [(1, f"{generate_text('a', 12)} ZORB!"), (2, generate_text("b", 12))]
        )
    )
    assert_same_rows(
        rows(scored_df, "doc_id", F.col("probabilities.text") > 0.5),
        [(1, True), (2, False)],
    )


def probability(classifier, words, columns):
    margin = classifier.intercept + sum(
        classifier.word_weights.get(word, 0) for word in words
    )
    return 1 / (
        1
        + math.exp(
            -margin
            - sum(
                columns[name] * weight
                for name, weight in classifier.column_weights.items()
            )
        )
    )


def test_saved_chain_matches_reference_scores_on_edge_cases(spark, tmp_path):
    rude_model = LinearClassifier(-2.0, {"zorb": 3.0, "x": 0.5}, {"log_words": -0.1})
    toxic_model = LinearClassifier(
        -1.0, {"blarg": 1.0}, {"log_words": 0.0, "probability_0": 4.0}
    )
    ClassifierChain({"rude": rude_model, "toxic": toxic_model}).save(spark, tmp_path)
    records = [record for record in edge_case_rows() if record[0] != 9006] + [
        (1, "Zorb zorb, blarg")
    ] * 2

    def compute_expected(text):
        words = set(re.findall(r"\w+", (text or "").lower()))
        columns = {"log_words": math.log1p(len(words))}
        rude_probability = probability(rude_model, words, columns)
        return rude_probability, probability(
            toxic_model, words, columns | {"probability_0": rude_probability}
        )

    scored_df = ClassifierChain.load(spark, tmp_path).score(documents(spark, records))
    assert_same_rows(
        rows(scored_df, "doc_id", "probabilities.*"),
        [(i, *compute_expected(text)) for i, text in records],
    )


def test_sample_is_capped_at_max_examples(spark):
    labels = spark.range(100).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("toxic")
    )
    corpus = documents(spark, [(doc_id, "text") for doc_id in range(100)])
    assert (
        toxicity.sample_labelled_documents(
            corpus, labels, ["toxic"], Training(max_examples=7)
        ).count()
        == 7
    )


def test_empty_training_set_predicts_low_constant_probability(spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    chain = toxicity.fit_chain(documents(spark, []), labels, ["toxic"])
    assert rows(chain.score(documents(spark, []))) == []
    assert rows(
        chain.score(documents(spark, [(1, "text")])), "probabilities.toxic"
    ) == [(pytest.approx(1 / 3),)]
