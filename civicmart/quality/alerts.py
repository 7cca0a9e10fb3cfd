"""Alerts for data tests that start failing or recover between consecutive builds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from civicmart.operators.checks import KeyTestResult
from civicmart.operators.frames import create_local_df
from civicmart.quality.key_tests import RESULTS_TABLE, read_test_results
from civicmart.sources.warehouse import Warehouse

ALERTS_TABLE = "test_alerts"
RAISED = "raised"
STANDING = "standing"
CLEARED = "cleared"

_TEST_SCHEMA = "model string, column_name string, test string, failures long"


def derive_alerts(
    results: Sequence[KeyTestResult], previous: Sequence[KeyTestResult]
) -> list[str | None]:
    """Return each test's alert state relative to the previous build; None if it fails in neither."""
    previously_failed = {result.test for result in previous if not result.passed}
    transitions = {
        (False, True): RAISED,
        (True, True): STANDING,
        (True, False): CLEARED,
    }
    return [
        transitions.get((test in previously_failed, failures > 0))
        for test, failures in results
    ]


def record_alerts(
    warehouse: Warehouse, results: Sequence[KeyTestResult], build: str
) -> None:
    """Idempotently append a recorded build's raised and cleared alerts to the alerts table."""
    builds = warehouse.table(RESULTS_TABLE).labels()
    prior_builds = builds[: builds.index(build)]
    previous = read_test_results(warehouse, prior_builds[-1]) if prior_builds else []
    rows = [
        (build, len(prior_builds) + 1, *_result_to_tuple(result), alert)
        for result, alert in zip(results, derive_alerts(results, previous), strict=True)
        if alert in (RAISED, CLEARED)
    ]
    if rows:
        schema = StructType.fromDDL(
            f"build string, build_no long, {_TEST_SCHEMA}, alert string"
        )
        warehouse.table(ALERTS_TABLE).append(
            create_local_df(warehouse.spark, rows, schema), build
        )


def alert_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per recorded build and test, with its alert and whether the build passed."""
    rows, previous = [], []
    for build_no, build in enumerate(warehouse.table(RESULTS_TABLE).labels(), start=1):
        results = read_test_results(warehouse, build)
        build_passed = all(result.passed for result in results)
        for result, alert in zip(
            results, derive_alerts(results, previous), strict=True
        ):
            rows.append((build_no, *_result_to_tuple(result), build_passed, alert))
        previous = results
    schema = StructType.fromDDL(
        f"build_no long, {_TEST_SCHEMA}, build_passed boolean, alert string"
    )
    return create_local_df(warehouse.spark, rows, schema)


def _result_to_tuple(result: KeyTestResult) -> tuple:
    return result.test.model, result.test.column, result.test.kind, result.failures
