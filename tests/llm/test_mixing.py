"""Tests for data mixing: hand-computed targets, optimal sampling rates and rate rounding."""

import random

import numpy as np
import pytest

from civicmart.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_documents,
    plan_mix,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
)
from tests.rows import create_df, to_sorted_tuples

WEIGHT_SCHEMA = "source string, weight double"


def make_rows_with_token_counts(sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(pairs)
    ]


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents_df(
        spark,
        make_rows_with_token_counts(dict.fromkeys([None, "é", "a", "B", "z"], [1, 1])),
    )
    weights = to_sorted_tuples(assign_round_robin_weights(docs_df, (5, 2, 1)))
    assert weights == [("B", 5), ("a", 2), ("z", 1), ("é", 5), (None, 2)]


def test_redistributes_shortfall_from_capped_sources(spark):
    sizes_by_source = {
        "a": [10] * 10,
        "b": [10] * 30,
        None: [10] * 55,
        "unweighted": [50],
        "blank": [0],
    }
    weights_df = create_df(
        spark,
        WEIGHT_SCHEMA,
        [("a", 5), ("b", 2), (None, 1), ("blank", 9), ("absent", 9)],
    )
    plan_df = plan_mix(
        create_documents_df(spark, make_rows_with_token_counts(sizes_by_source)),
        weights_df,
    )
    grouped_by_source = plan_df.selectExpr("*", "size * copies taken").groupBy(
        "source", "source_size", "target"
    )
    assert_same_rows(
        grouped_by_source.sum("taken").collect(),
        [
            ("a", 100, 200.0, 200),
            ("b", 300, 600.0, 600),
            (None, 550, 700.0, 700),
            ("unweighted", 50, 0.0, 0),
            ("blank", 0, 0.0, 0),
        ],
    )


def test_exponentially_tilted_rates_meet_targets_with_bounded_rounding_error(any_spark):
    rng = random.Random(1)
    sizes_by_source = {
        source: [int(rng.lognormvariate(3, 1.2)) for _ in range(300)]
        for source in "abc"
    }
    sizes_by_source["a"].append(20_000)
    weights_df = create_df(any_spark, WEIGHT_SCHEMA, [("a", 7), ("b", 2.5), ("c", 0.3)])
    plan_pdf = plan_mix(
        create_documents_df(any_spark, make_rows_with_token_counts(sizes_by_source)),
        weights_df,
        MixConfig(1.3),
    ).toPandas()
    assert plan_pdf.groupby("source").target.first().sum() == pytest.approx(
        1.3 * plan_pdf["size"].sum()
    )
    for _, source_pdf in plan_pdf.groupby("source"):
        sizes = source_pdf["size"]
        target = source_pdf.target.iloc[0]
        assert sizes @ source_pdf.rate == pytest.approx(target, abs=0.01)
        tilts = (np.log(source_pdf.rate) / sizes)[(source_pdf.rate < 2) & (sizes > 0)]
        assert len(tilts) and np.ptp(tilts) < 1e-9
        assert (
            abs(source_pdf.copies - source_pdf.rate) < 1
        ).all() and source_pdf.copies.between(0, 2).all()
        assert (
            abs(sizes @ source_pdf.copies - target)
            <= sizes[source_pdf.rate < 2].max() / 2
        )


def test_mix_matches_planned_copies_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark,
        make_rows_with_token_counts({"web": range(1, 40), "books": range(1, 40)})
        + EDGE_CASE_ROWS,
    )
    weights_df = create_df(spark, WEIGHT_SCHEMA, [("web", 3), ("books", 1)])
    mixed_df = mix_documents(docs_df.repartition(5), weights_df, MixConfig(1.0))
    plan_rows = plan_mix(docs_df, weights_df, MixConfig(1.0)).collect()
    assert len(plan_rows) == docs_df.count() and {
        row.copies for row in plan_rows if not row.size
    } == {1}
    expected = [
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    ]
    assert_same_rows(to_sorted_tuples(mixed_df, "doc_id", "source"), expected)
    assert_extra_columns_preserved(mixed_df, docs_df)


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert not plan_mix(docs_df, assign_round_robin_weights(docs_df, (1,))).collect()
