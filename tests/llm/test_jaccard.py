"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

import re
from itertools import combinations

import pytest

from civicmart.llm import jaccard
from civicmart.llm.shingle_sets import SimilarityConfig
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
)
from tests.rows import to_sorted_tuples


def get_shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def meets_jaccard_threshold(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def compute_expected_clusters(rows, similarity):
    shingle_sets = [get_shingles(row[1], similarity.words) for row in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if clusters[i] is not clusters[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], similarity.percent
        ):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    cluster_doc_ids = [
        [rows[i][0] for i in cluster if rows[i][0] is not None] for cluster in clusters
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None), len(cluster))
        for row, shingles, doc_ids, cluster in zip(
            rows, shingle_sets, cluster_doc_ids, clusters
        )
    ]


def build_edge_case_corpus():
    base_text = generate_text("base", 120)
    words = [f"w{n}" for n in range(400)]
    texts = [replace_random_words(base_text, n, n % 6) for n in range(60)]
    # Variants without their base text, a transitive chain, and pairs at and just below the threshold.
    texts += [
        replace_random_words(generate_text("other", 110), n + 100, 1 + n % 2)
        for n in range(30)
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 200, 10)]
    texts += [" ".join(words[320:end]) for end in (332, 334)]
    texts += [" ".join(words[350:end]) for end in (361, 363)]
    texts += [
        generate_text(n, 40) + " " + generate_text("boilerplate", 60) for n in range(15)
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É a b c d",
        "é a b c d",
        "la " * 99,
    ]
    return (
        make_document_rows(texts[::-1])
        + EDGE_CASE_ROWS
        + [(None, base_text, None, None)]
    )


@pytest.mark.parametrize(
    "session, similarity",
    [("spark", SimilarityConfig(50, 2, orders=2)), ("large_spark", SimilarityConfig())],
)
def test_connected_components_match_brute_force(
    request, monkeypatch, session, similarity
):
    monkeypatch.setattr(jaccard, "CELL_SETS", 8)
    docs_df = create_documents_df(
        request.getfixturevalue(session), build_edge_case_corpus()
    )
    results = jaccard.find_similarity_components(docs_df, similarity).collect()
    assert_same_rows(
        results, compute_expected_clusters(build_edge_case_corpus(), similarity)
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_SETS", 8)
    long_text = generate_text("long", 30_000)
    rows = make_document_rows(
        [row[1] for row in build_edge_case_corpus()]
        + [long_text, replace_random_words(long_text, "z", 300)]
    )
    pairs_df, members_df = jaccard.find_similar_pairs(create_documents_df(spark, rows))
    shingle_sets = {
        row.set_key: get_shingles(rows[row.doc_id][1], 5)
        for row in members_df.dropna().collect()
    }
    assert len(set(shingle_sets.values())) == len(shingle_sets)
    assert_same_rows(
        [(*sorted(pair[:2]), pair.jaccard) for pair in pairs_df.collect()],
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in combinations(sorted(shingle_sets), 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 80)
        ],
    )


@pytest.mark.parametrize("words, original", [(60, True), (120, False)])
def test_large_near_duplicate_cluster_is_resolved_without_tiling(
    spark, monkeypatch, words, original
):
    build_tiles, tile_dfs = jaccard._tiles, []

    def capture_tiles(*args):
        tile_dfs.append(build_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(jaccard, "_tiles", capture_tiles)
    base_text = generate_text("flood", words)
    texts = [replace_random_words(base_text, n, 1) for n in range(3000)] + [
        base_text
    ] * original
    components_df = jaccard.find_similarity_components(
        create_documents_df(spark, make_document_rows(texts))
    )
    assert set(to_sorted_tuples(components_df, "component_id", "component_size")) == {
        (0, len(texts))
    }
    assert tile_dfs[0].isEmpty()


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text("kept", 200)
    rows = [
        (7, text, "aa", "b"),
        (3, replace_random_words(text, 1, 1), "aa", "c"),
        (None, text, "aa", "d"),
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert_same_rows(
        to_sorted_tuples(deduplicated_df, "doc_id", "text", "lang", "source"),
        [rows[1], *EDGE_CASE_ROWS[:-1]],
    )
    assert_extra_columns_preserved(deduplicated_df, docs_df)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert not jaccard.find_similarity_components(
        create_documents_df(spark, [])
    ).collect()
    with pytest.raises(ValueError, match="similarity"):
        jaccard.find_similarity_components(
            create_documents_df(spark, []), SimilarityConfig(percent=0)
        )
