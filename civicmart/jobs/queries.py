"""Named queries that run a warehouse job on the tables in a data directory and report the results.

Output is published to a scratch namespace unless a target is given. The data directory is never
modified.
"""

from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from civicmart.clocks import EARLIER_BUILD_TIME, RUN_CLOCK, SNAPSHOT_CLOCK
from civicmart.history import HISTORY_TABLE
from civicmart.ingest import RAW_TABLE
from civicmart.jobs import build, daily, incremental
from civicmart.jobs.ci import evaluate_candidate
from civicmart.jobs.dashboard import refresh_dashboard
from civicmart.operators.changes import compare_by_key
from civicmart.plans import DIMENSIONS, MARTS, STAGING
from civicmart.plans.dashboard import dashboard_view_from_raw, join_star
from civicmart.plans.facts import fact_by_lookup
from civicmart.plans.staging import filter_by_load_time, stage_requests, standardize
from civicmart.quality import alerts, key_tests
from civicmart.schemas import LOCATION
from civicmart.sources.inputs import INPUT_SCHEMAS, input_path, read_input, read_raw
from civicmart.sources.portal import TablePortal
from civicmart.sources.warehouse import Warehouse


def star_schema_build(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish the staging, dimension and fact tables; return their row counts and key ranges."""
    warehouse = target or Warehouse.scratch(spark)
    build.build_star_schema(read_raw(spark, data_dir), warehouse)
    return build.summarize_models(warehouse)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, run its 22 key tests and return the recorded failures per test."""
    warehouse = Warehouse.scratch(spark)
    result = build.build_and_test(stage_requests(read_raw(spark, data_dir)), warehouse)
    return key_tests.read_report(warehouse, result.label)


def key_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and list the values and rows that fail each key test."""
    return key_tests.find_failing_values(_build_and_read_marts(spark, data_dir))


def fct_by_lookup(
    spark: SparkSession, data_dir: str, null_safe: bool = True
) -> DataFrame:
    """Build the fact table by dimension lookups, keeping requests with null attributes."""
    warehouse = Warehouse.scratch(spark)
    staged = build.publish_staging(stage_requests(read_raw(spark, data_dir)), warehouse)
    build.publish_dimensions(staged, warehouse)
    return fact_by_lookup(
        staged, {name: warehouse.read(name) for name in DIMENSIONS}, null_safe
    )


def star_join_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published fact and dimension tables on their keys, as a reporting tool would."""
    return join_star(_build_and_read_marts(spark, data_dir))


def gated_build(
    spark: SparkSession, data_dir: str, first_build_at: datetime = EARLIER_BUILD_TIME
) -> DataFrame:
    """Build from the earlier loads, then all loads, gating the fact table on the dimension tests.

    Returns the build log.
    """
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for loads in (filter_by_load_time(raw, end=first_build_at), raw):
        result = build.build_and_test(stage_requests(loads), warehouse, gate=True)
        build.log_build(warehouse, result)
    return warehouse.read(build.BUILD_LOG_TABLE)


def build_test_alerts(
    spark: SparkSession, data_dir: str, first_build_at: datetime = EARLIER_BUILD_TIME
) -> DataFrame:
    """Build from the earlier loads, then all loads, and report which tests fail or recover.

    Both builds also test that no resolution time is negative.
    """
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    custom_tests = [key_tests.NON_NEGATIVE_RESOLUTION]
    for loads in (filter_by_load_time(raw, end=first_build_at), raw):
        build.build_and_test(
            stage_requests(loads), warehouse, custom_tests=custom_tests
        )
    return alerts.alert_history(warehouse)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = RUN_CLOCK,
    snapshot_at: datetime = SNAPSHOT_CLOCK,
    lookback_days: int = 1,
) -> DataFrame:
    """Run the daily job end to end and trace every request through the published tables."""
    portal = TablePortal(read_input(spark, data_dir, "portal_requests"))
    warehouse = _create_seeded_warehouse(spark, data_dir)
    daily.run_daily(portal, warehouse, clock, lookback_days, snapshot_at=snapshot_at)
    return daily.trace_requests(warehouse)


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = RUN_CLOCK,
    snapshot_at: datetime = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Test recovery: fail the daily job twice, restart it and summarise the published output.

    Failures are injected after the raw append, and again between writing and publishing the new
    history. Attempts share no state other than the warehouse directory.
    """
    portal = TablePortal(read_input(spark, data_dir, "portal_requests"))
    root = _create_seeded_warehouse(spark, data_dir).root
    for failure_step in (daily.Step.RAW_APPENDED, daily.Step.HISTORY_WRITTEN, None):
        warehouse = Warehouse(spark, root)
        on_step = _inject_failure_at(failure_step)
        with suppress(_SimulatedFailure):
            daily.run_daily(
                portal, warehouse, clock, snapshot_at=snapshot_at, on_step=on_step
            )
    return daily.summarize_run(warehouse, clock, snapshot_at)


def ci_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with standardised spellings in an isolated namespace and diff against production."""
    production = Warehouse.scratch(spark)
    candidate = Warehouse.scratch(spark)
    build.build_star_schema(read_raw(spark, data_dir), production)
    return evaluate_candidate(
        standardize(production.read(STAGING)), candidate, production
    ).differences


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalised dashboard table and return the metrics for the five panels."""
    view = dashboard_view_from_raw(read_raw(spark, data_dir))
    return refresh_dashboard(view, Warehouse.scratch(spark))


def fact_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = EARLIER_BUILD_TIME,
    first_merge_at: datetime = datetime(2026, 3, 22, tzinfo=UTC),
) -> DataFrame:
    """Build the fact table, upsert later loads in two increments and report each row's change."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    incremental.upsert_fact(raw, warehouse, built_at)
    baseline = warehouse.read(incremental.FACT_TABLE)
    incremental.upsert_fact(raw, warehouse, first_merge_at)
    incremental.upsert_fact(raw, warehouse)
    return compare_by_key(
        baseline, warehouse.read(incremental.FACT_TABLE), ["unique_key"]
    )


def dim_location_upsert(
    spark: SparkSession, data_dir: str, built_at: datetime = EARLIER_BUILD_TIME
) -> DataFrame:
    """Build the location dimension, upsert later loads and return the members that changed."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    incremental.upsert_locations(raw, warehouse, built_at)
    baseline = warehouse.read(incremental.LOCATIONS_TABLE)
    incremental.upsert_locations(raw, warehouse)
    members = compare_by_key(
        baseline, warehouse.read(incremental.LOCATIONS_TABLE), LOCATION
    )
    return members.filter("change_kind != 'unchanged'")


class _SimulatedFailure(Exception):
    """Raised to abort an attempt during the recovery test."""


def _inject_failure_at(failure_step: daily.Step | None) -> Callable[[daily.Step], None]:
    def on_step(step: daily.Step) -> None:
        if step is failure_step:
            raise _SimulatedFailure

    return on_step


def _build_and_read_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = Warehouse.scratch(spark)
    build.build_star_schema(read_raw(spark, data_dir), warehouse)
    return {name: warehouse.read(name) for name in MARTS}


def _create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the input raw log and history, read in place."""
    warehouse = Warehouse.scratch(spark)
    for name in (RAW_TABLE, HISTORY_TABLE):
        warehouse.table(name).adopt(input_path(data_dir, name), INPUT_SCHEMAS[name])
    return warehouse
