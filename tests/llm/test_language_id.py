"""Language identification tests: held-out accuracy, mixed-language spans, and Viterbi against a naive reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import queries
from lanewise.llm.arrays import RaggedArray
from lanewise.llm.language_id import identify_languages, train_language_model
from lanewise.llm.viterbi import find_best_path
from tests.llm.corpus import make_documents_df, with_conflicting_columns

# Synthetic test sentences.
ENGLISH_TEXT = "the ship that brought the goods was waiting in the harbour while the weather changed"
GERMAN_TEXT = (
    "das schiff mit der ladung wartete noch im hafen während sich das wetter änderte"
)
RUSSIAN_TEXT = "корабль с грузом ждал в порту пока менялась погода"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH_TEXT, "en"),
        (2, GERMAN_TEXT, "de"),
        (3, RUSSIAN_TEXT, "ru"),
        (4, ENGLISH_TEXT, None),
        (5, None, "xx"),
    ]
    return train_language_model(
        with_conflicting_columns(make_documents_df(spark, rows))
    )


def test_held_out_accuracy(spark, medium):
    rows = (
        queries.document_languages(spark, medium)
        .join(queries.read_table(spark, medium), "doc_id")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_detects_spans_in_mixed_language_text(spark, model):
    text = f"{ENGLISH_TEXT.upper()}. \U0001f600 {GERMAN_TEXT} {GERMAN_TEXT}, 42 погода"
    (row,) = identify_languages(make_documents_df(spark, [(1, text)]), model).collect()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == [
        ("en", ENGLISH_TEXT.upper()),
        ("de", f"{GERMAN_TEXT} {GERMAN_TEXT}"),
        ("ru", "погода"),
    ]
    num_letters = sum(map(str.isalpha, text))
    assert (row.lang_pred, row.score) == (
        "de",
        pytest.approx(2 * sum(map(str.isalpha, GERMAN_TEXT)) / num_letters),
    )


def test_single_foreign_word_does_not_switch_language(spark, model):
    (row,) = identify_languages(
        make_documents_df(spark, [(1, f"{ENGLISH_TEXT} während {ENGLISH_TEXT}")]), model
    ).collect()
    assert [span.lang for span in row.spans] == ["en"]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 …"),
        (None, GERMAN_TEXT),
        (4, "語"),
        (5, RUSSIAN_TEXT),
        (5, RUSSIAN_TEXT),
    ]
    rows.append((6, ENGLISH_TEXT + f" {GERMAN_TEXT}" * 30_000))
    predictions = (
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, rows)), model
        )
        .drop("text")
        .collect()
    )
    assert model.languages == ("de", "en", "ru")
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "de",
        "ru",
        "ru",
        "de",
    ]
    assert [row.score for row in predictions[:5]] == [0, 0, 0, pytest.approx(1), 0]
    assert {row["row"] for row in predictions} == {"mine"}


def test_model_without_languages_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, [(1, ENGLISH_TEXT)])
    assert identify_languages(docs_df, train_language_model(docs_df)).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]


@settings(max_examples=80, deadline=None)
@given(
    st.lists(st.integers(0, 200), max_size=4),
    st.integers(1, 4),
    st.integers(0, 60),
    st.integers(0, 1000),
)
def test_best_path_score_matches_naive_viterbi(sizes, num_states, penalty, seed):
    sizes = np.array([*sizes, 1])
    scores = RaggedArray.of_sizes(
        -np.random.default_rng(seed).integers(
            0, 8, (sizes.sum(), num_states), np.int32
        ),
        sizes,
    )
    bounds, span_states = find_best_path(scores, penalty)
    path = RaggedArray(np.repeat(span_states, np.diff(bounds)), scores.bounds)
    for row in np.flatnonzero(sizes):
        emissions = scores.take([row]).values
        path_states = path.take([row]).values
        best_scores = np.zeros(num_states)
        for emission in emissions:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + emission
            )
        assert (
            emissions[np.arange(len(emissions)), path_states].sum()
            - penalty * np.count_nonzero(np.diff(path_states))
            == best_scores.max()
        )
