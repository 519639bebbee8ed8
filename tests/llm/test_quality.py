import math

import numpy as np
import pyarrow as pa
import pytest

from cartwarden.llm import quality, queries
from tests.llm.support import make_documents_df, generate_text, read_sample_table
from tests.support import tuples

FAST_TRAINING_CONFIG = quality.TrainingConfig(min_steps=400)


def spam(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, 40).upper().replace(" ", "!!$ ")


@pytest.fixture(scope="module")
def labelled(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 40) if n % 2 else spam(n)) for n in range(60)]
    )
    return docs_df, spark.range(60).selectExpr("id AS doc_id", "int(id % 2) AS quality")


@pytest.fixture(scope="module")
def model(labelled):
    return quality.train_classifier(*labelled, training=FAST_TRAINING_CONFIG)


def test_held_out_recall_meets_per_class_thresholds(spark, sample_shop):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(sample_shop, "labels")
    }
    scored_rows = queries.quality_scores(spark, sample_shop).collect()
    assert len(scored_rows) == len(read_sample_table(sample_shop, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_score_matches_softmax_of_projected_mean_embedding(spark, model):
    texts = [
        None,
        "",
        " \t",
        "é",
        "a b a b a b",
        spam(99),
        generate_text(1, 60_000) + spam(5),
        "日本語 😀",
    ]
    scores = dict(
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    for doc_id, (indices, weights) in enumerate(model.features.bags(pa.array(texts))):
        negative_logit, positive_logit = (
            weights @ model.embeddings[indices] @ model.output
        )
        assert scores[doc_id] == pytest.approx(
            1 / (1 + math.exp(negative_logit - positive_logit)), abs=1e-4
        )
    assert scores[0] == scores[1]


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["ab cd", "", "x", None, " é ", "ab cd ab cd"]
    features = quality.FeatureConfig()
    for text, (indices, weights) in zip(texts, features.bags(pa.array(texts))):
        ((expected_indices, expected_weights),) = features.bags(
            pa.array([text], pa.string())
        )
        assert indices.tolist() == expected_indices.tolist() and np.allclose(
            weights, expected_weights
        )


def test_long_text_is_scored_without_truncation(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text(1, 2000)),
            (2, generate_text(1, 2000) + " ".join(map(spam, range(100, 700)))),
        ],
    )
    assert tuples(quality.filter_by_quality(docs_df, model), "doc_id") == [(1,)]


def test_filter_preserves_passing_rows_and_columns(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text("a", 50)),
            (1, generate_text("a", 50)),
            (None, generate_text("b", 50)),
            (3, spam(77)),
        ],
    )
    assert tuples(quality.filter_by_quality(docs_df, model)) == tuples(
        docs_df.filter("doc_id IS DISTINCT FROM 3")
    )


def test_training_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, labelled, model
):
    docs_df, labels_df = labelled
    invalid_labels_df = spark.createDataFrame(
        [(None, 1), (1, None), (2, 7), (999, 0), (4, 1)], "doc_id bigint, quality int"
    )
    retrained_model = quality.train_classifier(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(labels_df).union(invalid_labels_df),
        training=FAST_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_documents": 4}, {"max_bytes": 1200}])
def test_training_sample_respects_size_limits(labelled, model, bound):
    limited_model = quality.train_classifier(
        *labelled, training=quality.TrainingConfig(min_steps=50, **bound)
    )
    assert (
        0
        < limited_model.embeddings.any(axis=1).sum()
        < model.embeddings.any(axis=1).sum() / 4
    )


def test_scores_default_to_one_half_without_training_data(spark, labelled):
    docs_df, labels_df = labelled
    untrained_model = quality.train_classifier(make_documents_df(spark, []), labels_df)
    assert tuples(docs_df.select(untrained_model.score("text")).distinct()) == [(0.5,)]
    assert quality.filter_by_quality(
        make_documents_df(spark, []), untrained_model
    ).isEmpty()
