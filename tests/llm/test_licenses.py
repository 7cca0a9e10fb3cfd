"""Tests for license detection on texts with manually inserted and edited notices."""

import pytest

from civicmart.llm.license_templates import PASSAGES, Template
from civicmart.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
)


def get_license_matches(spark, *texts, **options):
    results = (
        scan_licenses(create_documents_df(spark, make_document_rows(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [row.matches for row in results]


def test_finds_exact_notice_matches_at_any_position(any_spark):
    text = (
        "É 🙂: UNDER the\nMIT-license; cc by cc by nc, cc_by_nc. Under the MIT licence"
    )
    long_text = f"{generate_text(1, 150_000)} Apache License, Version 2.0"
    short_text_matches, long_text_matches, near_miss_matches = get_license_matches(
        any_spark, text, long_text, "under the mit x the mit license"
    )
    assert [
        (m.label, m.first_word, text[m.start : m.end], m.similarity)
        for m in short_text_matches
    ] == [
        ("mit", 2, "UNDER the\nMIT-license", 1.0),
        ("cc-by-nc", 8, "cc by nc", 1.0),
        ("cc-by-nc", 11, "cc_by_nc", 1.0),
    ]
    assert [(m.label, m.first_word, m.n_words) for m in long_text_matches] == [
        ("apache-2", 150_000, 4)
    ]
    assert near_miss_matches == []


def test_edits_shift_alignment_and_reduce_similarity(spark):
    words = [f"w{n}" for n in range(40)]
    # One deletion, two insertions and one substitution; then copies below the similarity threshold.
    edited_words = [*words[:8], *words[9:20], "x", "y", *words[20:30], "z", *words[31:]]
    texts = [["a", "b", *edited_words, *words], words[:31], words[20:] + words[:20]]
    templates = [Template("made-up", " ".join(words), 80)]
    repeated_matches, truncated_matches, reordered_matches = get_license_matches(
        spark, *map(" ".join, texts), templates=templates
    )
    assert [(m.first_word, m.n_words, m.similarity) for m in repeated_matches] == [
        (2, 41, 0.9),
        (43, 40, 1.0),
    ]
    assert truncated_matches == reordered_matches == []


def test_detects_each_passage_with_inserted_words(spark):
    texts = [passage.text.replace(" ", " changed ", 3) for passage in PASSAGES]
    for passage, matches in zip(PASSAGES, get_license_matches(spark, *texts)):
        assert {match.label for match in matches} == {passage.label}


def test_handles_edge_case_input_and_rejects_short_template(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, "CC BY-NC", None, None), (9005, "CC BY-NC", None, None)] * 2,
    ]
    results = scan_licenses(create_documents_df(spark, rows)).collect()
    assert (
        sorted(len(row.matches) for row in results)
        == [0] * len(EDGE_CASE_ROWS) + [1] * 4
    )
    assert {row.doc_id for row in results if not row.n_words} == {9001, 9002, 9003}
    assert get_license_matches(spark) == []
    with pytest.raises(ValueError, match="words in a row"):
        get_license_matches(spark, templates=[Template("short", "two words")])
