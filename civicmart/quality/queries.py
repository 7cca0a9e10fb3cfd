"""Named data quality queries on a data directory's raw log. Most return no rows when they pass."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civicmart.clocks import EARLIER_BUILD_TIME, RUN_CLOCK
from civicmart.plans import dimensions, facts
from civicmart.plans.dashboard import dashboard_requests
from civicmart.plans.staging import filter_by_load_time, stage_requests
from civicmart.quality import expectations, monitors, raw_checks, star_checks
from civicmart.schemas import JOIN_FIELDS
from civicmart.session import checkpoint
from civicmart.sources.inputs import read_raw
from civicmart.sources.warehouse import Warehouse


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate request keys in the raw log, flagging conflicts within the latest load."""
    return raw_checks.find_duplicate_requests(read_raw(spark, data_dir))


def missing_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged nulls in the fact table's join keys, with the last non-null value loaded."""
    return raw_checks.find_missing_values(read_raw(spark, data_dir))


def orphan_key_check(
    spark: SparkSession,
    data_dir: str,
    dimensions_built_at: datetime = EARLIER_BUILD_TIME,
) -> DataFrame:
    """Find foreign keys in a freshly built fact table that are missing from stale dimensions."""
    raw = read_raw(spark, data_dir)
    snapshot = stage_requests(
        filter_by_load_time(raw, end=dimensions_built_at), dimensions.ATTRIBUTES
    )
    stale_dimensions = dimensions.all_dimensions(checkpoint(snapshot))
    return star_checks.find_orphan_keys(facts.fact_from_raw(raw), stale_dimensions)


def negative_resolution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests in the fact table with a negative resolution time."""
    return star_checks.find_negative_resolutions(
        dashboard_requests(read_raw(spark, data_dir))
    )


def staging_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return raw timestamps and coordinates that cannot be parsed."""
    errors = raw_checks.find_cast_errors(read_raw(spark, data_dir))
    return Warehouse.scratch(spark).publish_table("unreadable_values", errors)


def surrogate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate key collisions between dimension members and count the affected requests."""
    staged = stage_requests(read_raw(spark, data_dir), (*JOIN_FIELDS, "agency_name"))
    return star_checks.find_key_collisions(checkpoint(staged))


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged requests that the fact table drops or duplicates, by agency and reason."""
    staged = stage_requests(
        read_raw(spark, data_dir), (*JOIN_FIELDS, "agency_name", "created_at")
    )
    return star_checks.fact_coverage(staged)


def request_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged requests and publish the rule violations."""
    violations = expectations.find_rule_violations(
        stage_requests(read_raw(spark, data_dir))
    )
    return Warehouse.scratch(spark).publish_table("rule_violations", violations)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_CLOCK
) -> DataFrame:
    """Check the latest load's age, overall and per agency, against warning and error thresholds."""
    return monitors.source_freshness(read_raw(spark, data_dir), as_of)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source field in the raw log."""
    return raw_checks.profile_columns(read_raw(spark, data_dir))


def load_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load day's null rates with the previous week and publish the raised alerts."""
    metrics = checkpoint(monitors.null_share_alerts(read_raw(spark, data_dir)))
    Warehouse.scratch(spark).publish_table("load_alerts", metrics.filter("alert"))
    return metrics
