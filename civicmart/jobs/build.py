"""Full refresh: build and test staging, the four dimensions and the fact table.

Each build has a label. Rerunning an interrupted build with the same label skips tables that are
already published.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.checks import KeyTest, KeyTestResult
from civicmart.operators.frames import union_all
from civicmart.plans import DIMENSIONS, FACT, KEY_COLUMNS, MARTS, STAGING
from civicmart.plans.dimensions import all_dimensions
from civicmart.plans.facts import fct_service_requests
from civicmart.plans.staging import stage_requests
from civicmart.quality import alerts, key_tests
from civicmart.session import run_concurrently
from civicmart.sources.warehouse import Warehouse

BUILD_LOG_TABLE = "build_log"


@dataclass(frozen=True)
class BuildResult:
    """A build's test results and the marts it skipped."""

    label: str
    outcomes: Sequence[KeyTestResult]
    skipped: Sequence[str] = ()

    @property
    def passed(self) -> bool:
        return all(outcome.passed for outcome in self.outcomes)

    def failed_tests(self, model: str) -> int:
        return sum(test.model == model for test, failures in self.outcomes if failures)


def publish_staging(
    staged_df: DataFrame, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Publish staging as a view and return it.

    Every model reads staging, so the view is backed by a materialized table. This way the raw
    log is scanned and shuffled once per build, and all models see the same loads.
    """
    return warehouse.publish_view(
        STAGING, warehouse.publish_table(STAGING, staged_df, label)
    )


def publish_dimensions(
    staged_df: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Overwrite the four dimension tables concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda name_and_df: warehouse.publish_table(*name_and_df, label),
        all_dimensions(staged_df).items(),
    )


def publish_fact(
    staged_df: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Overwrite the fact table. The dimensions must be built from the same staging data.

    The table is partitioned by month and sorted by day, without a shuffle, for data skipping.
    """
    warehouse.publish_table(
        FACT, fct_service_requests(staged_df, warehouse.read("dim_agency")), label
    )


def build_star_schema(
    raw_df: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Publish all six models from the raw log, without testing them."""
    staged_df = publish_staging(stage_requests(raw_df), warehouse, label)
    publish_dimensions(staged_df, warehouse, label)
    publish_fact(staged_df, warehouse, label)


def build_and_test(
    staged_df: DataFrame,
    warehouse: Warehouse,
    label: str | None = None,
    gate: bool = False,
    custom_tests: Sequence[KeyTest] = (),
) -> BuildResult:
    """Publish all six models from staged requests, test them and record the results.

    ``custom_tests`` are treated like the built-in key tests. New failures and recoveries are
    written to the alerts table. With ``gate``, the fact table is only overwritten if all dimension
    tests pass; otherwise its last good version stays in place and is not tested.
    """
    tests = (*key_tests.KEY_TESTS, *custom_tests)
    label = label or uuid.uuid4().hex
    staged_df = publish_staging(staged_df, warehouse, label)
    gating_tests = [test for test in tests if gate and test.model in DIMENSIONS]

    outcomes = key_tests.read_test_results(warehouse, label)
    if outcomes is None:
        publish_dimensions(staged_df, warehouse, label)
        outcomes = key_tests.run_key_tests(warehouse, gating_tests)
        if all(outcome.passed for outcome in outcomes):
            publish_fact(staged_df, warehouse, label)
            outcomes += key_tests.run_key_tests(
                warehouse, [t for t in tests if t not in gating_tests]
            )
        key_tests.record_test_results(warehouse, outcomes, label)
    alerts.record_alerts(warehouse, outcomes, label)
    return BuildResult(
        label, outcomes, () if warehouse.table(FACT).has(label) else (FACT,)
    )


def log_build(warehouse: Warehouse, result: BuildResult) -> None:
    """Append one row per mart to the build log, with its test outcome and published row count."""
    log_table = warehouse.table(BUILD_LOG_TABLE)
    build_no = len(log_table.parts()) + 1

    def create_log_entry(model: str) -> DataFrame:
        table = warehouse.table(model)
        if table.exists():
            row_count_df = table.read().agg(F.count("*").alias("published_rows"))
        else:
            row_count_df = warehouse.spark.range(1).selectExpr(
                "bigint(NULL) AS published_rows"
            )
        failed_count = None if model in result.skipped else result.failed_tests(model)
        outcome = (
            "skipped"
            if failed_count is None
            else "failed" if failed_count else "passed"
        )
        return row_count_df.select(
            F.lit(build_no).cast("long").alias("build_no"),
            F.lit(model).alias("model"),
            F.lit(outcome).alias("outcome"),
            F.lit(failed_count).cast("long").alias("failed_tests"),
            "published_rows",
        )

    log_table.append(union_all(map(create_log_entry, MARTS)).coalesce(1), result.label)


def summarize_models(warehouse: Warehouse) -> DataFrame:
    """Return each published model's row count, distinct key count and min/max key as strings."""
    return union_all(
        warehouse.read(model)
        .groupBy(F.col(key).cast("string").alias("key"))
        .count()
        .selectExpr(
            f"'{model}' AS model",
            "coalesce(sum(count), 0) AS row_count",
            "count(key) AS key_count",
            "min(key) AS min_key",
            "max(key) AS max_key",
        )
        for model, key in KEY_COLUMNS.items()
    )
