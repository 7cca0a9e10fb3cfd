"""Tests for forward-backward inference against brute force, and accuracy on synthetic languages."""

from itertools import product

import numpy as np
import pytest

from civicmart.llm.crf import forward_backward
from civicmart.llm.language import fit_languages, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
)
from tests.rows import to_sorted_tuples

SYLLABLES = {
    "aa": "ba de ki lo mu na".split(),
    "bb": "ba sch ür ot eng na".split(),
    "cc": "жа ко ми ту".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang, None)
        for lang in SYLLABLES
        for n in range(30)
    ]
    return fit_languages(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), sample_size=100
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 5, 5, 6, 10])
    scores = 3 * rng.normal(size=(3, 10))
    transitions = 2 * rng.normal(size=(4, 4))
    marginals = np.zeros((3, 10))
    transition_counts = np.zeros((4, 4))
    log_partition = 0
    for start, end in zip(offsets, offsets[1:]):
        positions = np.arange(start, end)
        paths = [
            np.array([3, *labels, 3])
            for labels in product(range(3), repeat=end - start)
        ]
        log_scores = [
            scores[p[1:-1], positions].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        log_partition += (log_normalizer := np.logaddexp.reduce(log_scores))
        for path, probability in zip(paths, np.exp(log_scores - log_normalizer)):
            marginals[path[1:-1], positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    results = forward_backward(scores, offsets, transitions)
    for actual, expected in zip(results, (marginals, transition_counts, log_partition)):
        np.testing.assert_allclose(actual, expected)


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, model):
    langs = [*SYLLABLES] * 10
    docs_df = create_documents_df(
        spark,
        make_document_rows(
            generate_text(-n, 8, SYLLABLES[lang]) for n, lang in enumerate(langs, 1)
        ),
    )
    assert to_sorted_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred"
    ) == [*enumerate(langs)]


def test_detects_language_spans_and_dominant_language(spark, model):
    segments = [
        ("aa", "Deki lomu " * 20),
        ("cc", "жако миту " * 50_000),
        ("bb", "schür oteng " * 3),
    ]
    text = "".join(segment for _, segment in segments)
    [prediction] = identify_languages(
        create_documents_df(spark, make_document_rows([text])), model
    ).collect()
    assert prediction.lang_pred == "cc" and prediction.score == pytest.approx(
        100_000 / 100_046, abs=1e-3
    )
    spans = [(span.lang, text[span.start : span.end]) for span in prediction.spans]
    assert spans == [(lang, segment.strip()) for lang, segment in segments]


def test_ambiguous_word_is_classified_by_context(spark, model):
    docs_df = create_documents_df(
        spark,
        make_document_rows(["deki lomu na kilo mude", "schür oteng na ürot engsch"]),
    )
    assert to_sorted_tuples(identify_languages(docs_df, model), "spans.lang") == [
        (["aa"],),
        (["bb"],),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    predictions = identify_languages(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        9004,
    }
    assert not identify_languages(create_documents_df(spark, []), model).collect()
    untrained_predictions_df = identify_languages(
        create_documents_df(spark, EDGE_CASE_ROWS),
        fit_languages(create_documents_df(spark, [])),
    )
    assert set(to_sorted_tuples(untrained_predictions_df, "lang_pred", "score")) == {
        ("und", 0.0)
    }
