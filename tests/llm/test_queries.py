"""Tests for the named corpus queries, using reference SQL or accuracy on held-out rows."""

import zlib

import numpy as np
import pandas as pd
import pytest

from civicmart.llm import queries
from civicmart.sql_definitions import build_sql
from tests.comparison import assert_same_table
from tests.llm.corpus import run_corpus_sql


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.backoff_scores, "backoff_scores"),
        (queries.benchmark_leaks, "benchmark_leaks"),
        (queries.near_duplicate_classes, "near_duplicate_classes"),
        (queries.license_findings, "base_license_notices"),
    ],
)
def test_query_matches_reference_sql(spark, city_dir, query, statement):
    expected = run_corpus_sql(build_sql(statement), city_dir)
    assert len(expected)
    assert_same_table(
        query(spark, city_dir).select(*expected.column_names).toArrow(), expected
    )


def test_written_shards_are_complete_and_balanced(spark, city_dir):
    docs = table(city_dir, "documents")
    sharded_docs = (
        queries.resharded_documents(spark, city_dir)
        .toPandas()
        .merge(docs, validate="1:1")
    )
    assert len(sharded_docs) == len(docs)
    assert sharded_docs.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sharded_docs.text
    ]
    sizes = sharded_docs.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == [*range(40)] and sizes.max() < 1.02 * sizes.min()


def test_language_accuracy_on_held_out_rows(spark, city_dir):
    predictions = queries.language_predictions(spark, city_dir).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(table(city_dir, "documents"))
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_toxicity_precision_and_recall_on_held_out_rows(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    predictions = queries.toxicity_scores(spark, data_dir).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(table(data_dir, "labels"))
    true_positives = (held_out.predicted * held_out.toxic).sum()
    assert (
        true_positives >= 0.97 * held_out.predicted.sum()
        and true_positives >= 0.85 * held_out.toxic.sum()
    )


def test_nearest_neighbour_recall_against_brute_force(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    vectors = table(data_dir, "embeddings").set_index("vec_id").embedding.sort_index()
    points = np.stack(vectors).astype(float)
    result = queries.nearest_neighbours(spark, data_dir).toPandas()
    assert {*result.query_id} == {
        vec_id for vec_id in vectors.index if vec_id % 100 == 0
    }
    recalls = []
    for query_id, matches in result.groupby("query_id"):
        distances = pd.Series(
            np.linalg.norm(points - vectors[query_id], axis=1), vectors.index
        )
        assert matches.score.tolist() == pytest.approx(
            distances[matches.vec_id].tolist(), rel=1e-12
        )
        recalls.append(
            distances.drop(query_id).nsmallest(10).index.isin(matches.vec_id).mean()
        )
    assert np.mean(recalls) >= 0.95


def test_source_mix_is_within_tolerance_of_targets(spark, city_dir):
    mix = (
        queries.source_mix(spark, city_dir)
        .toPandas()
        .merge(table(city_dir, "documents"))
    )
    assert mix["size"].tolist() == [len(text.encode().split()) for text in mix.text]
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (abs(sources.taken - sources.target) <= sources["size"] / 2).all()
