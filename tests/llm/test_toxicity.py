"""Tests for the label model on simulated votes and the toxicity classifier on synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest

from civicmart.llm.label_model import fit_label_model
from civicmart.llm.terms import hash_terms
from civicmart.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    make_document_rows,
    generate_text,
)
from tests.rows import create_df, to_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def build_corpus(make_toxic_phrase):
    """Build document rows in which every fifth text ends with toxic words."""
    return make_document_rows(
        " ".join(
            [
                generate_text(n, 10 + n),
                *(make_toxic_phrase(n + i) for i in range(1 + n % 3) if n % 5 == 0),
            ]
        )
        for n in range(400)
    )


def predict_toxic_flags(model, *texts):
    return (model.scores(pa.array(texts, pa.string())) >= 0.7).tolist()


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    labels += [(0, 1), (1, None), (None, 1), (301, 0), (301, 1), (77_777, 1), (9001, 0)]
    rows = build_corpus(lambda n: "zork" + generate_text(n, 1)) + EDGE_CASE_ROWS
    return fit_toxicity(
        create_documents_df(spark, rows),
        create_df(spark, LABEL_SCHEMA, labels),
        sample_size=150,
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    true_positive_rates = [0.8, 0.7, 0.6, 0.7, 0.5, 0.3]
    false_positive_rates = [0.02, 0.05, 0.1, 0.03, 0.1, 0.3]
    rates = np.where(true_labels[:, None], true_positive_rates, false_positive_rates)
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), patterns[:, 0]
    )

    assert label_model.prior == pytest.approx(0.2, abs=0.02)
    np.testing.assert_allclose(
        label_model.accuracies, true_labels @ votes / votes.sum(axis=0), atol=0.04
    )
    assert (
        label_model.correlations[4, 6] > 0.85
        and abs(label_model.correlations[1, 2]) < 0.05
    )
    assert label_model.posterior(np.array([[0, 0, 0, 0, 1, 0, 1]])) < 0.05


def test_classifier_learns_related_words_from_lexicons_alone(large_spark):
    words = ["idiot", "scum", "stupid", "pathetic"]
    model = fit_toxicity(
        create_documents_df(
            large_spark, build_corpus(lambda n: f"{words[n % 4]} grobnak")
        )
    )
    assert predict_toxic_flags(
        model, f"{generate_text(-1, 30)} MORONS!", generate_text(-2, 300)
    ) == [True, False]
    related_score, neutral_score = model.scores(pa.array(["ba de grobnak", "ba de ki"]))
    assert related_score > 2 * neutral_score


def test_classifier_detects_learned_stem_anywhere_in_text(model):
    long_text = generate_text("long", 200_000)
    texts = [
        f"zorkatu {generate_text(-1, 50)}",
        generate_text(-2, 50),
        f"{long_text} zorkib zorkul zorken",
        long_text,
    ]
    assert predict_toxic_flags(model, *texts, "", None) == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]


def test_only_toxic_rows_are_dropped(spark, model):
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (9005, "ba zorkba zorkde", None, None)]
    )
    filtered_df = drop_toxic(docs, model)
    assert_same_rows(
        to_sorted_tuples(filtered_df, "doc_id", "text", "lang", "source"),
        EDGE_CASE_ROWS,
    )
    assert_extra_columns_preserved(filtered_df, docs)
    assert all(
        0 <= score <= 1
        for (score,) in to_sorted_tuples(with_toxicity(docs, model), "score")
    )


def test_handles_empty_tables(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert not with_toxicity(create_documents_df(spark, []), model).collect()
    assert model.scores(pa.array(["anything", None])).tolist() == [0.5, 0.5]


@pytest.mark.parametrize("entry", ["two words", "ab*", "123"])
def test_lexicon_entry_must_be_one_word_or_stem(entry):
    with pytest.raises(ValueError, match="one word or stem"):
        hash_terms([entry])
