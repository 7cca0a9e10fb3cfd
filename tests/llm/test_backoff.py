"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civicmart.llm import backoff, ngram_tables
from civicmart.llm.arrays import mix64
from civicmart.llm.backoff import fit_backoff, score_against_rest, score_documents
from civicmart.llm.words import alphanumerics, tokenize_texts
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
)
from tests.rows import to_sorted_tuples


def words_of(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def count_reference_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(words[i : i + n] for i in range(len(words) - n + 1))
    return counts


def compute_expected_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(text)
    ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
    return len(words), float(sum(math.log10(score_ngram(ngram)) for ngram in ngrams))


def test_score_matches_hand_computed_value(spark):
    model = fit_backoff(
        create_documents_df(spark, make_document_rows(["a b c", "A b d"]))
    )
    scored_df = score_documents(
        create_documents_df(spark, make_document_rows(["a b c b z"])), model
    )
    expected_score = 2 / 6 * 1 * 1 / 2 * (0.4**2 * 2 / 6) * (0.4**3 / 7)
    assert_same_rows(
        scored_df.collect(),
        [(0, 5, 5, math.log10(expected_score), expected_score ** (-1 / 5))],
    )


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_tables, "MIN_BLOCK_BYTES", 2000)
    rows = (
        make_document_rows(
            [generate_text(n % 9, 150) for n in range(12)] + ["ba de " * 20_000 + "end"]
        )
        + EDGE_CASE_ROWS
    )
    total_counts = count_reference_ngrams([row[1] for row in rows], order)
    scored_df = score_against_rest(create_documents_df(spark, rows), order)
    assert_same_rows(
        scored_df.select("doc_id", "n_words", "log10_score").collect(),
        [
            (
                doc_id,
                *compute_expected_score(
                    text, total_counts - count_reference_ngrams([text], order), order
                ),
            )
            for doc_id, text, *_ in rows
        ],
    )


def test_reloaded_model_scores_unseen_texts(spark, tmp_path):
    corpus = [generate_text(n, 300) for n in range(5)]
    rows = make_document_rows([generate_text("new", 200)]) + EDGE_CASE_ROWS
    model = fit_backoff(create_documents_df(spark, make_document_rows(corpus)))
    model.tables.write.parquet(str(tmp_path / "counts"))
    model = model._replace(tables=spark.read.parquet(str(tmp_path / "counts")))
    scored_df = score_documents(create_documents_df(spark, rows), model)
    assert_same_rows(
        scored_df.select("doc_id", "n_words", "log10_score").collect(),
        [
            (
                doc_id,
                *compute_expected_score(text, count_reference_ngrams(corpus, 3), 3),
            )
            for doc_id, text, *_ in rows
        ],
    )


def test_partial_hash_collision_does_not_merge_counts(spark):
    # Two synthetic words whose hashes share their low 46 bits.
    first_hash, second_hash = mix64(
        tokenize_texts(["oincg zyob0"], alphanumerics).hashes
    )
    assert first_hash != second_hash and (first_hash ^ second_hash) % 2**46 == 0
    texts = ["a oincg b", "a zyob0 b"]
    expected = [
        (
            doc_id,
            *compute_expected_score(
                texts[doc_id], count_reference_ngrams([texts[1 - doc_id]], 3), 3
            ),
        )
        for doc_id in (0, 1)
    ]
    columns = "doc_id", "n_words", "log10_score"
    scored_df = score_against_rest(
        create_documents_df(spark, make_document_rows(texts))
    )
    assert_same_rows(scored_df.select(*columns).collect(), expected)
    model = fit_backoff(create_documents_df(spark, make_document_rows(texts[1:])))
    scored_df = score_documents(
        create_documents_df(spark, make_document_rows(texts[:1])), model
    )
    assert_same_rows(scored_df.select(*columns).collect(), expected[:1])


@pytest.mark.parametrize("leave_out", [True, False])
def test_scores_stay_finite_when_keys_collide(spark, monkeypatch, leave_out):
    monkeypatch.setattr(backoff, "KEY_BYTES", 1)
    texts = [
        " ".join(f"d{doc_id}w{position}" for position in range(1000))
        for doc_id in range(8)
    ]
    docs_df = create_documents_df(spark, make_document_rows(texts[:4]))
    train_df = create_documents_df(spark, make_document_rows(texts[4:]))
    scored_df = (
        score_against_rest(docs_df)
        if leave_out
        else score_documents(docs_df, fit_backoff(train_df))
    )
    scores = to_sorted_tuples(scored_df, "log10_score", "perplexity")
    assert len(scores) == 4
    for log10_score, perplexity in scores:
        assert -math.inf < log10_score <= 0 and 1 <= perplexity < math.inf


@pytest.mark.parametrize("buckets", [1, 64, 301, 5_000_000])
def test_bucket_and_packed_key_reconstruct_full_hash(buckets):
    layout = ngram_tables.Layout(1, buckets, backoff.KEY_BYTES)
    hashes = np.arange(50_000, dtype=np.uint64)
    rows = ngram_tables._build_bucket_rows(hashes, layout, 0, pa.scalar(0))
    keys, offsets = ngram_tables._unpack_keys(rows["keys"], layout)
    bucket_ids = np.repeat(rows["bucket"].to_numpy(), np.diff(offsets)).astype(
        np.uint64
    )
    assert bucket_ids.max() < buckets
    assert np.array_equal(
        bucket_ids * np.uint64(layout.span) + keys, np.sort(mix64(hashes))
    )


def test_handles_empty_input_and_texts_without_words(spark):
    assert not score_against_rest(create_documents_df(spark, [])).collect()
    assert to_sorted_tuples(
        score_against_rest(create_documents_df(spark, make_document_rows([None])))
    ) == [(0, 0, 0, 0.0, None)]
    scored_df = score_documents(
        create_documents_df(spark, make_document_rows(["a"])),
        fit_backoff(create_documents_df(spark, [])),
    )
    assert_same_rows(scored_df.collect(), [(0, 1, 1, math.log10(0.4), 2.5)])
