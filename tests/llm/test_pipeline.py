"""Tests for each pipeline stage, on a corpus seeded with toxic, near-duplicate and leaked texts."""

from collections import Counter

import pytest

import corpus_pipeline
from civicmart.session import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
)
from tests.rows import create_df, to_sorted_tuples

TOXIC, NEAR_COPY, LEAK = range(0, 60, 6), 60, 61


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(n, int(n in TOXIC)) for n in range(40)] + [(None, None)]
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_df(
        spark,
        "item_id long, text string",
        [(1, generate_text("item", 30)), (None, None)],
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_returns_expected_rows_and_preserves_columns(spark, data_dir):
    # The toxic text is synthetic test data.
    texts = [generate_text(n, 100) + " stupid idiot" * (n in TOXIC) for n in range(60)]
    texts += [
        replace_random_words(texts[1], 0, 1),
        f"{generate_text('long', 50_000)} {generate_text('item', 30)}",
    ]
    texts.append(generate_text("clean and long", 50_000))
    input_docs = docs = create_documents_df(
        spark, make_document_rows(texts) + EDGE_CASE_ROWS
    )
    id_counts = [Counter(doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns
        docs = stored(stage(spark, docs, data_dir))
        assert_extra_columns_preserved(docs, input_docs)
        id_counts.append(
            Counter(doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id"))
        )

    removed = [before - after for before, after in zip(id_counts, id_counts[1:4])]
    assert removed == [Counter(TOXIC), Counter([NEAR_COPY, 9006]), Counter([LEAK])]
    assert (
        id_counts[4].total() > id_counts[3].total()
        and id_counts[4] <= id_counts[3] + id_counts[3]
        and id_counts[5] == id_counts[4]
    )
    assert len(set(to_sorted_tuples(docs, "shard", "slot"))) == id_counts[5].total()


def test_empty_corpus_produces_empty_output(spark, data_dir):
    create_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns[-2:] == ["shard", "slot"] and not result.collect()
