"""Tests for language identification, using three synthetic languages."""

import numpy as np
import pytest

from airledger.llm.language_id import (
    Evidence,
    estimate_mixture_weights,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_tuples

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ung ver keit lo ü",
    "cc": "до ми ра ск ов ть",
}


def generate_language_text(language, num_words, seed=1000):
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    invalid_rows = [
        (None, None, "aa"),
        (98, generate_language_text("aa", 50), None),
        (99, "123", "dd"),
        (99, "abc", "und"),
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows + invalid_rows))
    )


def test_identifies_short_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 50
    texts = [
        generate_language_text(language, 4, 100 + i).upper()
        for i, language in enumerate(languages)
    ]
    predictions = collect_sorted_tuples(
        identify_languages(make_documents_from_texts(spark, texts), model),
        "doc_id",
        "language",
    )
    assert model.languages == ("aa", "bb", "cc") and predictions == list(
        enumerate(languages)
    )


def test_recovers_mixture_weights_and_ignores_single_foreign_word(spark, model):
    texts = [
        f"{generate_language_text('aa', 100)} {generate_language_text('bb', 300)} {generate_language_text('cc', 600)}",
        f"{generate_language_text('aa', 300)} schungkeit",
    ]
    mixed, monolingual = (
        row
        for _, row in sorted(
            index_by_doc_id(
                identify_languages(make_documents_from_texts(spark, texts), model)
            ).items()
        )
    )

    assert [component.language for component in mixed.mixture] == [
        "cc",
        "bb",
        "aa",
    ] and mixed.language == "cc"
    assert [component.share for component in mixed.mixture] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.02
    )
    assert mixed.score == pytest.approx(0.6, abs=0.02) and monolingual.mixture == [
        ("aa", 1.0)
    ]
    assert (
        len(
            identify_languages(
                make_documents_from_texts(spark, texts), model, penalty=1e6
            )
            .first()
            .mixture
        )
        == 1
    )


def test_unknown_script_is_rejected_and_counted_as_undetermined_in_mixture(
    spark, model
):
    greek_text = generate_text(5, 300, "κα λο μι νε συ τα")
    docs_df = make_documents_from_texts(
        spark, [greek_text, f"{greek_text} {generate_language_text('aa', 700)}"]
    )
    predictions = index_by_doc_id(identify_languages(docs_df, model))

    assert (
        predictions[0].language in SYLLABLES
        and predictions[0].score == 0
        and predictions[0].mixture == [("und", 1.0)]
    )
    assert dict(predictions[1].mixture) == pytest.approx(
        {"aa": 0.7, "und": 0.3}, abs=0.02
    )
    assert collect_sorted_tuples(
        filter_by_language_score(docs_df, model, 0.3), "doc_id"
    ) == [(1,)]


def test_mixture_weights_maximise_likelihood():
    likelihoods = np.array([[1, 0.1, 0.4], [0.05, 1, 1]], np.float32)
    counts = np.array([6, 2, 3], np.float32)
    grid = np.linspace(0, 1, 1001)
    best_weight = grid[
        (np.log(np.column_stack([grid, 1 - grid]) @ likelihoods) @ counts).argmax()
    ]
    weights = estimate_mixture_weights(
        Evidence(likelihoods, counts, np.array([3])), np.ones((2, 1))
    )
    assert weights.ravel() == pytest.approx([best_weight, 1 - best_weight], abs=0.003)


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_language_text('aa', 200_000)} {generate_language_text('bb', 500_000)}"
    rows = [
        (None, "kalomi"),
        (1, None),
        (2, ""),
        (3, "12 € … ½ 😀"),
        (4, "дора"),
        (4, "дора"),
        (5, long_text, "aa"),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (6, "語")]))
    predictions = identify_languages(docs_df, model).collect()

    assert [row.language for row in predictions[:-1]] == [
        "aa",
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "bb",
    ]
    assert (
        predictions[1][2:] == (0.0, [])
        and predictions[-1].language in SYLLABLES
        and predictions[-1].score < 0.6
    )
    filtered_df = filter_by_language_score(docs_df, model, 0.6)
    assert filtered_df.columns == docs_df.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(None,), (4,), (4,), (5,)]
    assert identify_languages(docs_df.limit(0), model).isEmpty()


def test_language_is_undetermined_without_training_data(spark):
    docs_df = make_documents_from_texts(spark, ["kalomi"])
    assert identify_languages(docs_df, train_language_model(docs_df)).collect() == [
        (0, "und", 0.0, [])
    ]


def test_filtering_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = make_documents_from_texts(spark, ["kalomi", "語", "404 !", "", None])
    assert collect_sorted_tuples(
        filter_by_language_score(docs_df, train_language_model(docs_df), 0.3), "doc_id"
    ) == [(0,), (1,)]


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )
