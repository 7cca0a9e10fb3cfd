"""Proximity searches for duplicate detection and ZIP code imputation."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.geo import POINT, has_valid_point, great_circle_distance_metres
from civicmart.functions.text import is_zip_code
from civicmart.functions.times import HOUR, SECOND, elapsed_whole_units
from civicmart.operators.skew import lookup_join
from civicmart.operators.spatial import find_previous_nearby_event, find_nearest_value
from civicmart.schemas import LOCATION
from civicmart.session import checkpoint

PLACEHOLDER_ZIP = "00000"


def find_nearby_duplicates(
    requests: DataFrame,
    locations: DataFrame,
    radius_m: float = 100,
    lookback: timedelta = 6 * HOUR,
) -> DataFrame:
    """Match each request to the latest earlier request nearby with the same complaint type.

    Matches must fall within ``radius_m`` metres and the ``lookback`` period. Coordinates come from
    the location dimension.
    """
    order_by = ["created_at", "unique_key"]
    geocoded = locations.filter(has_valid_point()).select(*LOCATION, *POINT)
    events = lookup_join(
        requests.select(*LOCATION, "complaint_type", *order_by), geocoded, LOCATION
    )
    # Checkpoint to avoid recomputing the join, since the search reads the events more than once.
    events = checkpoint(events.drop(*LOCATION))
    return find_previous_nearby_event(
        events, ["complaint_type"], order_by, radius_m, lookback
    ).select(
        "event.unique_key",
        F.col("match.unique_key").alias("match_key"),
        elapsed_whole_units(SECOND, "match.created_at", "event.created_at").alias(
            "seconds_apart"
        ),
        great_circle_distance_metres("event", "match").alias("metres_apart"),
    )


def propose_zip_codes(
    staged: DataFrame, locations: DataFrame, radius_m: int = 200
) -> DataFrame:
    """Propose the nearest known ZIP code for each request with valid coordinates but no ZIP code.

    The proposal is null if there is no candidate within ``radius_m`` metres.
    """
    needs_zip = F.isnull("incident_zip") & has_valid_point()
    requests_without_zip = staged.filter(needs_zip).select("unique_key", *POINT)
    has_valid_zip = is_zip_code("incident_zip") & (
        F.col("incident_zip") != PLACEHOLDER_ZIP
    )
    candidates = locations.filter(has_valid_zip & has_valid_point())
    nearest = checkpoint(
        find_nearest_value(requests_without_zip, candidates, "incident_zip", radius_m)
    )
    return lookup_join(requests_without_zip, nearest, POINT, "left").selectExpr(
        "unique_key", "incident_zip AS proposed_zip", "metres_away"
    )
