"""Tests for the quality classifier: word vectors, neural network and accuracy on unseen texts."""

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm.network import fit_temperature, fit_network
from airledger.llm.quality import (
    learn_word_vectors,
    pool_features,
    score_quality,
    train_quality_model,
)
from airledger.llm.texts import Texts
from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    make_documents_from_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def sample_text(number):
    """Generate synthetic prose for even numbers and one of three kinds of low-quality text for odd numbers."""
    words = generate_text(number, 40 + number % 50).split()
    if number % 2 == 0:
        return " ".join(words)
    return (" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words))[
        number % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)] + [
        (None, 1),
        (0, None),
        (1, 1),
        (2, 1),
        (9999, 0),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_from_texts(spark, map(sample_text, range(300)))
    )
    return train_quality_model(
        corpus_df, table(spark, LABEL_SCHEMA, labels), max_training_rows=250
    )


def test_classifies_unseen_texts_accurately(spark, model):
    unseen_df = documents(
        spark, [(doc_id, sample_text(doc_id)) for doc_id in range(300, 500)]
    )
    scores = index_by_doc_id(score_quality(unseen_df, model))
    assert (
        np.mean(
            [(row.score > 0.5) == (doc_id % 2 == 0) for doc_id, row in scores.items()]
        )
        >= 0.97
    )


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    rows = [
        (None, None),
        (1, "", "en", "web"),
        (1, "", "en", "web"),
        (2, " \n"),
        (3, generate_text(1, 600_000)),
    ]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_quality(with_conflicting_columns(documents(spark, rows)), model)
        )
    ]

    assert scores[:4] == pytest.approx([scores[0]] * 4) and all(
        0 <= score <= 1 for score in scores
    )
    assert score_quality(documents(spark, []), model).isEmpty()


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    corpus_df = make_documents_from_texts(spark, ["one", "two", None])
    for train_df, labels, prior in (
        (corpus_df.limit(0), [], 0.5),
        (corpus_df, [(0, 1), (1, 1)], 0.75),
    ):
        model = train_quality_model(train_df, table(spark, LABEL_SCHEMA, labels))
        assert [
            row.score for row in score_quality(corpus_df, model).collect()
        ] == pytest.approx([prior] * 3)


def test_word_vectors_match_for_identical_contexts_regardless_of_partitioning(spark):
    corpus_df = make_documents_from_texts(
        spark,
        [
            "the old cat sleeps here",
            "the old dog sleeps here",
            "we bought fresh bread today",
        ],
    )
    vectors = learn_word_vectors(corpus_df.coalesce(1))
    cat, dog, fresh, unseen = pool_features(
        Texts.of(pa.array(["cat", "dog", "fresh", "emu"])), vectors
    )[:, : vectors.shape[1]]

    assert cat @ dog == pytest.approx(1) and cat @ fresh < 0.5 and not unseen.any()
    assert np.array_equal(vectors, learn_word_vectors(corpus_df.repartition(3)))


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(12_000, 2))
    true_labels = features[:, 0] * features[:, 1] > 0
    noisy_labels = (true_labels ^ (rng.random(len(true_labels)) < 0.1)).astype(int)
    probabilities = fit_network(
        features[:8000], noisy_labels[:8000], 16, seed=0
    ).probabilities(features[8000:])

    assert ((probabilities > 0.5) == true_labels[8000:]).mean() > 0.93
    positive_mask = probabilities > 0.5
    assert noisy_labels[8000:][positive_mask].mean() == pytest.approx(
        probabilities[positive_mask].mean(), abs=0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
