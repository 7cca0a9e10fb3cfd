"""Verify that each key test passes on valid marts and detects the violation it targets."""

import pytest
from pyspark.sql import functions as F

from civicmart.operators.checks import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    KeyTest,
    run_tests,
)
from civicmart.plans import FACT
from civicmart.plans.dimensions import all_dimensions
from civicmart.plans.facts import fct_service_requests
from civicmart.plans.staging import stage_requests
from civicmart.quality.expectations import find_rule_violations
from civicmart.quality.key_tests import KEY_TESTS, find_failing_values
from civicmart.session import checkpoint
from tests.rows import THREE_LOAD_REQUESTS, create_df, create_raw_df, to_sorted_tuples


@pytest.fixture(scope="module")
def marts(spark):
    staged_df = stage_requests(create_raw_df(spark, THREE_LOAD_REQUESTS))
    marts = all_dimensions(staged_df)
    marts[FACT] = fct_service_requests(staged_df, marts["dim_agency"])
    return {name: checkpoint(df) for name, df in marts.items()}


def test_valid_marts_pass_all_22_key_tests(marts):
    assert [result.failures for result in run_tests(marts, KEY_TESTS)] == [0] * 22


@pytest.mark.parametrize(
    "test", KEY_TESTS, ids=lambda t: f"{t.model}.{t.column}-{t.kind}"
)
def test_each_key_test_detects_its_violation(marts, test):
    df = marts[test.model]
    value = {
        UNIQUE: F.col(test.column),
        NOT_NULL: F.lit(None),
        RELATIONSHIPS: F.lit(-1),
    }[test.kind]
    invalid_df = df.limit(1).withColumn(
        test.column, value.cast(df.schema[test.column].dataType)
    )
    [result] = run_tests({**marts, test.model: df.union(invalid_df)}, [test])
    assert result.failures == 1 and not result.passed


def test_orphaned_foreign_key_is_reported_with_value_and_row_key(marts):
    orphan_df = (
        marts[FACT].filter("unique_key = '1'").withColumn("agency_key", F.lit("gone"))
    )
    [(row_key,)] = to_sorted_tuples(orphan_df, "service_request_key")
    assert to_sorted_tuples(find_failing_values({**marts, FACT: orphan_df})) == [
        (FACT, "agency_key", RELATIONSHIPS, "gone", row_key, 1)
    ]


def test_failure_counts_match_violation_rows(spark):
    tables = {
        "child": create_df(
            spark, "k string", zip(["a", "a", "a", "b", "b", "", None, None, "c"])
        ),
        "parent": create_df(spark, "k string", zip(["a", "a", None])),
    }
    tests = [
        KeyTest("child", "k", UNIQUE),
        KeyTest("child", "k", NOT_NULL),
        KeyTest("child", "k", RELATIONSHIPS, "parent"),
    ]
    assert [result.failures for result in run_tests(tables, tests)] == [2, 2, 4]
    assert [test.violations(tables).count() for test in tests] == [2, 2, 4]


@pytest.mark.parametrize(
    "declaration", [("sorted",), (RELATIONSHIPS,), (UNIQUE, "parent")]
)
def test_invalid_key_test_declaration_raises(declaration):
    with pytest.raises(ValueError):
        KeyTest("child", "k", *declaration)


def test_find_rule_violations_accepts_custom_rules(spark):
    staged_df = stage_requests(create_raw_df(spark, THREE_LOAD_REQUESTS))
    rules = {"far_north": "latitude > 40.5", "no_zip": "incident_zip IS NULL"}
    assert to_sorted_tuples(find_rule_violations(staged_df, rules)) == [
        ("4", "far_north"),
        ("4", "no_zip"),
        ("5", "far_north"),
    ]
