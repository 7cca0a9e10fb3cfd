"""Named reports, computed from the raw log in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civicmart.clocks import EARLIER_BUILD_TIME, QUARTER_END
from civicmart.plans.dashboard import dashboard_requests
from civicmart.plans.staging import filter_by_load_time, stage_requests
from civicmart.reports import addresses, backlog, kpis, resolution, volume
from civicmart.sources.inputs import read_input, read_raw
from civicmart.sources.warehouse import Warehouse


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint volume per day."""
    return kpis.daily_volume(_requests(spark, data_dir))


def top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent complaint types."""
    return kpis.top_complaint_types(_requests(spark, data_dir))


def resolution_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average resolution time by borough."""
    return kpis.resolution_by_borough(_requests(spark, data_dir))


def open_vs_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of open and resolved requests."""
    return kpis.open_vs_resolved(_requests(spark, data_dir))


def scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total requests, average resolution time and number of agencies."""
    return kpis.scorecards(_requests(spark, data_dir))


def top_types_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent complaint types per agency."""
    return kpis.top_types_by_agency(_requests(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish KPIs for every combination of the four dashboard filters."""
    cube = kpis.kpi_cube(_requests(spark, data_dir))
    return Warehouse.scratch(spark).publish_table("kpi_cube", cube)


def kpi_restatement(
    spark: SparkSession, data_dir: str, reported_at: datetime = EARLIER_BUILD_TIME
) -> DataFrame:
    """Return reported daily metrics changed by late-arriving, corrected or newly closed requests."""
    raw = read_raw(spark, data_dir)
    reported = dashboard_requests(filter_by_load_time(raw, end=reported_at))
    return kpis.kpi_restatement(reported, dashboard_requests(raw), reported_at.date())


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume per borough with a moving average, weekly change and running total."""
    return volume.volume_trend(_requests(spark, data_dir))


def category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint category's share of requests per borough and month."""
    mapping = read_input(spark, data_dir, "complaint_categories")
    return volume.category_monthly_share(_requests(spark, data_dir), mapping)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's request volume by weekday and hour."""
    return volume.weekday_hour_profile(_requests(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a complaint type's volume spikes in a borough, such as after a storm."""
    return volume.volume_spikes(_requests(spark, data_dir))


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail resolution hours per agency and complaint type."""
    return resolution.resolution_percentiles(_requests(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail resolution times at second precision, per borough and overall."""
    return resolution.approx_resolution_percentiles(_requests(spark, data_dir))


def borough_service_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resolution times across boroughs, adjusted for complaint mix."""
    return resolution.borough_service_gap(_requests(spark, data_dir))


def due_date_compliance(
    spark: SparkSession, data_dir: str, as_of: datetime = QUARTER_END
) -> DataFrame:
    """Compute the share of requests closed by their due date, per agency and month."""
    staged = _staged(spark, data_dir, "agency", "closed_at", "due_at")
    return resolution.due_date_compliance(staged, as_of)


def resolution_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = QUARTER_END
) -> DataFrame:
    """Compute each agency's survival curve: the share of requests still open after N days."""
    staged = _staged(spark, data_dir, "agency", "created_at", "closed_at")
    return resolution.resolution_survival(staged, as_of)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opened, closed and backlog counts per agency and day."""
    return backlog.daily_backlog(_requests(spark, data_dir))


def open_request_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = QUARTER_END
) -> DataFrame:
    """Count open requests per agency and age band, with the oldest in each."""
    staged = _staged(spark, data_dir, "agency", "created_at", "closed_at", "due_at")
    return backlog.open_request_aging(staged, as_of)


def chronic_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty addresses with the most requests in each borough."""
    return addresses.chronic_locations(_requests(spark, data_dir))


def recurring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaints that recur at the same address within 30 days of closure."""
    return addresses.recurring_requests(_requests(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sketches and use them to estimate distinct addresses per month and borough."""
    sketches = addresses.daily_location_sketches(_requests(spark, data_dir))
    published = Warehouse.scratch(spark).publish_table(
        "daily_location_sketches", sketches
    )
    return addresses.distinct_locations(published)


def frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for a large share of the raw log (heavy hitters)."""
    return addresses.frequent_locations(read_raw(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_requests(read_raw(spark, data_dir))


def _staged(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    return stage_requests(read_raw(spark, data_dir), attributes)
