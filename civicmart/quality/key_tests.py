"""Key constraint tests for the star schema, and the table that stores their results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmart.operators.checks import (
    NON_NEGATIVE,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    KeyTest,
    KeyTestResult,
    run_tests,
)
from civicmart.operators.frames import create_local_df, union_all
from civicmart.plans import DIMENSIONS, FACT, KEY_COLUMNS, MARTS
from civicmart.sources.warehouse import Warehouse

RESULTS_TABLE = "key_test_results"

# 22 tests: unique and non-null primary keys, non-null natural keys, and referential integrity.
KEY_TESTS = (
    *(
        KeyTest(mart, KEY_COLUMNS[mart], kind)
        for mart in MARTS
        for kind in (UNIQUE, NOT_NULL)
    ),
    KeyTest("dim_agency", "agency", NOT_NULL),
    KeyTest("dim_complaint_type", "complaint_type", NOT_NULL),
    KeyTest("dim_date", "full_date", NOT_NULL),
    KeyTest(FACT, "unique_key", NOT_NULL),
    *(KeyTest(FACT, KEY_COLUMNS[parent], NOT_NULL) for parent in DIMENSIONS),
    *(
        KeyTest(FACT, KEY_COLUMNS[parent], RELATIONSHIPS, parent)
        for parent in DIMENSIONS
    ),
)
# Opt-in custom test: a request must not be closed before it was created.
NON_NEGATIVE_RESOLUTION = KeyTest(FACT, "resolution_time_hours", NON_NEGATIVE)

_RESULT_SCHEMA = (
    "build string, model string, column_name string, test string, parent string, "
    "failures long, passed boolean"
)


def run_key_tests(
    warehouse: Warehouse, tests: Sequence[KeyTest] = KEY_TESTS
) -> list[KeyTestResult]:
    """Run tests on the published tables. A failing test does not stop the others."""
    models = {model for test in tests for model in (test.model, test.parent) if model}
    return run_tests({model: warehouse.read(model) for model in models}, tests)


def record_test_results(
    warehouse: Warehouse, results: Sequence[KeyTestResult], build: str
) -> None:
    """Idempotently append a build's results to the results table."""
    rows = [
        (
            build,
            test.model,
            test.column,
            test.kind,
            test.parent,
            failures,
            failures == 0,
        )
        for test, failures in results
    ]
    results_df = create_local_df(
        warehouse.spark, rows, StructType.fromDDL(_RESULT_SCHEMA)
    )
    warehouse.table(RESULTS_TABLE).append(results_df, build)


def read_test_results(warehouse: Warehouse, build: str) -> list[KeyTestResult] | None:
    """Return the results of an earlier build, or None if they were never recorded."""
    if not warehouse.table(RESULTS_TABLE).has(build):
        return None
    return [
        KeyTestResult(
            KeyTest(row.model, row.column_name, row.test, row.parent), row.failures
        )
        for row in _read_build_results(warehouse, build).collect()
    ]


def read_report(warehouse: Warehouse, build: str) -> DataFrame:
    """Return one row per test that a build ran."""
    return _read_build_results(warehouse, build).drop("build", "parent")


def find_failing_values(
    tables: Mapping[str, DataFrame], tests: Sequence[KeyTest] = KEY_TESTS
) -> DataFrame:
    """Return one row per test failure, with the offending ``value``.

    ``row_key`` identifies the failing row. For duplicates, ``row_count`` counts the occurrences.
    """

    def select_failures(test: KeyTest) -> DataFrame:
        key, count = (
            (test.column, "count")
            if test.kind == UNIQUE
            else (KEY_COLUMNS[test.model], 1)
        )
        return test.violations(tables).selectExpr(
            f"'{test.model}' AS model",
            f"'{test.column}' AS column_name",
            f"'{test.kind}' AS test",
            f"string({test.column}) AS value",
            f"string({key}) AS row_key",
            f"bigint({count}) AS row_count",
        )

    failed_tests = [
        result.test for result in run_tests(tables, tests) if not result.passed
    ]
    return union_all(map(select_failures, failed_tests or tests[:1]))


def _read_build_results(warehouse: Warehouse, build: str) -> DataFrame:
    return warehouse.read(RESULTS_TABLE).filter(F.col("build") == build)
