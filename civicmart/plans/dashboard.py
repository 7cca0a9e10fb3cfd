"""The denormalized view that backs the dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.skew import lookup_join
from civicmart.plans import dimensions, facts
from civicmart.plans.dimensions import CALENDAR, HASHED_DIMENSIONS, Calendar
from civicmart.plans.staging import stage_requests
from civicmart.schemas import AGENCY, COMPLAINT, LOCATION
from civicmart.session import checkpoint, run_concurrently

# Dashboard view columns, excluding the trailing request_count.
VIEW_COLUMNS = (
    "unique_key",
    "agency",
    "agency_name",
    *COMPLAINT,
    *LOCATION,
    "city",
    "latitude",
    "longitude",
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "day_of_week",
    "is_weekend",
    "resolution_time_hours",
    "is_resolved",
)


def select_complete_requests(
    staged_df: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Filter to the requests shown on the dashboard and add their creation date and measures."""
    return staged_df.filter(facts.is_complete(calendar)).select(
        "*", F.to_date("created_at").alias("full_date"), *facts.measures()
    )


def dashboard_requests(raw_df: DataFrame) -> DataFrame:
    """Return the dashboard's requests from the raw log, without joining any dimensions."""
    return select_complete_requests(stage_requests(raw_df, facts.FACT_ATTRIBUTES))


def dashboard_view(
    staged_df: DataFrame,
    agencies_df: DataFrame,
    locations_df: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return one row per complete request, with the attributes of all four dimensions.

    Dimensions are joined on natural keys rather than surrogate keys, so a duplicate surrogate key
    does not cause fan-out.
    """
    df = select_complete_requests(
        staged_df.select("unique_key", *facts.FACT_ATTRIBUTES), calendar
    )
    df = lookup_join(df, locations_df.drop("location_key"), LOCATION)
    df = lookup_join(df, dimensions.deduplicate_agencies(agencies_df), AGENCY)
    # Safe to broadcast: one row per calendar day, regardless of data volume.
    dates_df = F.broadcast(dimensions.dim_date(staged_df.sparkSession, calendar))
    return df.join(dates_df, "full_date").select(*VIEW_COLUMNS, facts.request_count())


def dashboard_view_from_raw(raw_df: DataFrame) -> DataFrame:
    """Build the dashboard view from the raw log, without an existing star schema."""
    staged_df = checkpoint(
        stage_requests(raw_df, (*dimensions.ATTRIBUTES, "created_at", "closed_at"))
    )
    dim_dfs = [dimensions.dim_agency(staged_df), dimensions.dim_location(staged_df)]
    return dashboard_view(
        staged_df, *run_concurrently(raw_df.sparkSession, checkpoint, dim_dfs)
    )


def join_star(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Join the published fact table to its dimensions on surrogate keys, as a BI tool would.

    The result matches the dashboard view if all key tests pass; duplicate keys cause fan-out.
    """
    df = marts["fct_service_requests"]
    for dimension in HASHED_DIMENSIONS:
        df = lookup_join(df, marts[dimension.name], [dimension.key])
    df = lookup_join(df, marts["dim_date"], ["date_key"])
    return df.select(*VIEW_COLUMNS, facts.request_count())
