"""Validate a model change in an isolated namespace before it reaches production."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from civicmart.jobs.build import BuildResult, build_and_test
from civicmart.operators.changes import count_unmatched_rows
from civicmart.operators.checks import KeyTest
from civicmart.operators.frames import union_all
from civicmart.plans import MARTS
from civicmart.quality.key_tests import KEY_TESTS, run_key_tests
from civicmart.session import run_concurrently
from civicmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CandidateResult:
    """A candidate's overall test result and its diff against production, one row per mart."""

    passed: bool
    differences: DataFrame


def evaluate_candidate(
    staged_df: DataFrame,
    candidate: Warehouse,
    production: Warehouse,
    custom_tests: Sequence[KeyTest] = (),
) -> CandidateResult:
    """Build and test the marts from modified staging data, without writing to production."""
    if (
        candidate.root == production.root
        or candidate.view_prefix == production.view_prefix
    ):
        raise ValueError("The candidate needs a folder and a view prefix of its own")
    tests = (*KEY_TESTS, *custom_tests)
    candidate_result, production_result = run_concurrently(
        production.spark,
        lambda task: task(),
        [
            lambda: build_and_test(staged_df, candidate, custom_tests=custom_tests),
            lambda: BuildResult("production", run_key_tests(production, tests)),
        ],
    )
    differences_df = union_all(
        count_unmatched_rows(production.read(model), candidate.read(model)).selectExpr(
            f"'{model}' AS model",
            "left_rows AS production_rows",
            "right_rows AS candidate_rows",
            "only_left AS only_production",
            "only_right AS only_candidate",
            f"{production_result.failed_tests(model)}L AS production_failed",
            f"{candidate_result.failed_tests(model)}L AS candidate_failed",
        )
        for model in MARTS
    )
    return CandidateResult(candidate_result.passed, differences_df)
