"""Tests for containment search against a brute-force comparison of all document-item pairs."""

import re

import pytest

from civicmart.llm.decontamination import ContainmentRule, drop_leaks, find_leaks
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
)
from tests.rows import create_df, to_sorted_tuples

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"
BOUNDARY_WORDS = [f"e{n}" for n in range(14)]
BENCHMARK_ITEMS = [
    *(
        (num_words, generate_text(num_words, num_words))
        for num_words in (5, 9, 20, 60, 300)
    ),
    *[(1, " ".join(BOUNDARY_WORDS))] * 2,
    (None, generate_text("no id", 30)),
    (2, None),
    (3, "too short"),
]


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def build_corpus():
    passages = [text for _, text in BENCHMARK_ITEMS if text]
    passages += [
        replace_random_words(text, n, n) for text in passages[2:5] for n in (1, 2, 3, 9)
    ]
    passages += [
        " ".join(BOUNDARY_WORDS[:12]),
        " ".join(BOUNDARY_WORDS[:11]),
        ",\n".join(BOUNDARY_WORDS).upper(),
    ]
    texts = [
        f"{generate_text(n, n * 40)} {passage} {generate_text(-n, n)}"
        for n, passage in enumerate(passages)
    ]
    rows = make_document_rows(
        [*texts, f"{generate_text('long', 100_000)} {passages[2]}"]
    )
    return [
        *rows,
        rows[0],
        (None, texts[1], None, None),
        (0, "clean twin", None, None),
        *EDGE_CASE_ROWS,
    ]


def compute_expected_contamination(rows, percent):
    items = [
        (item_id, shingles)
        for item_id, text in set(BENCHMARK_ITEMS)
        if (shingles := get_shingles(text))
    ]
    return [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & shingles),
            len(item_shingles & shingles) / len(item_shingles),
        )
        for doc_id, shingles in [(row[0], get_shingles(row[1])) for row in set(rows)]
        for item_id, item_shingles in items
        if 100 * len(item_shingles & shingles) >= percent * len(item_shingles)
    ]


@pytest.mark.parametrize("session, percent", [("spark", 80), ("large_spark", 50)])
def test_find_leaks_matches_brute_force(request, session, percent):
    spark = request.getfixturevalue(session)
    leaks_df = find_leaks(
        create_documents_df(spark, build_corpus()),
        create_df(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK_ITEMS),
        ContainmentRule(percent),
    )
    assert_same_rows(
        leaks_df.collect(), compute_expected_contamination(build_corpus(), percent)
    )


def test_drop_leaks_preserves_uncontaminated_rows(spark):
    docs_df = create_documents_df(spark, build_corpus())
    decontaminated_df = drop_leaks(
        docs_df, create_df(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK_ITEMS)
    )
    expected = [
        row for row in build_corpus() if not compute_expected_contamination([row], 80)
    ]
    assert_same_rows(
        to_sorted_tuples(decontaminated_df, "doc_id", "text", "lang", "source"),
        expected,
    )
    assert_extra_columns_preserved(decontaminated_df, docs_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert not find_leaks(
        create_documents_df(spark, []),
        create_df(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK_ITEMS),
    ).collect()
    assert drop_leaks(
        create_documents_df(spark, EDGE_CASE_ROWS),
        create_df(spark, BENCHMARK_ITEM_SCHEMA, []),
    ).count() == len(EDGE_CASE_ROWS)
