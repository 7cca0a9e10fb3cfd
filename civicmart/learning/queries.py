"""Named queries that train and apply models on the tables in a data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.clocks import EARLIER_BUILD_TIME, QUARTER_END
from civicmart.functions.geo import POINT
from civicmart.learning import categories, forecast, intake_models, zones
from civicmart.plans.dashboard import dashboard_requests
from civicmart.plans.staging import stage_requests
from civicmart.schemas import AGENCY, COMPLAINT
from civicmart.session import checkpoint, create_scratch_folder
from civicmart.sources.inputs import read_input, read_raw


def resolution_time_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 2, 15, tzinfo=UTC),
) -> DataFrame:
    """Train on data before ``cutoff`` and predict resolution hours for later requests."""
    requests = checkpoint(dashboard_requests(read_raw(spark, data_dir)))
    path = (create_scratch_folder(spark) / "resolution_time_model").path
    intake_models.train_resolution_model(requests, cutoff, path)
    holdout = requests.filter(F.col("created_at") >= cutoff)
    return intake_models.predict_resolution_hours(holdout, path)


def overdue_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 1, tzinfo=UTC),
    as_of: datetime = QUARTER_END,
) -> DataFrame:
    """Train on data before ``cutoff`` and predict overdue risk for later requests."""
    requests = intake_models.with_due_outcome(
        read_input(spark, data_dir, "portal_requests"), as_of
    )
    path = (create_scratch_folder(spark) / "overdue_risk_model").path
    intake_models.train_overdue_model(requests, cutoff, path)
    holdout = requests.filter(F.col("created_at") >= cutoff)
    return intake_models.predict_overdue_risk(holdout, path)


def volume_forecast(
    spark: SparkSession, data_dir: str, start: date = EARLIER_BUILD_TIME.date()
) -> DataFrame:
    """Return each agency's forecast and actual daily requests for two weeks from ``start``."""
    return forecast.forecast_volume(
        dashboard_requests(read_raw(spark, data_dir)), start
    )


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to one of twelve compact service zones for crew planning."""
    return zones.cluster_service_zones(stage_requests(read_raw(spark, data_dir), POINT))


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every unmapped complaint type."""
    staged = stage_requests(read_raw(spark, data_dir), (*AGENCY, *COMPLAINT))
    mapping = read_input(spark, data_dir, "complaint_categories")
    return categories.suggest_categories(staged, mapping)
