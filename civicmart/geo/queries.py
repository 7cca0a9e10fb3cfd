"""Named geospatial queries over the raw log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civicmart.functions.geo import POINT
from civicmart.geo import aliases, maps, proximity
from civicmart.plans.dashboard import select_complete_requests
from civicmart.plans.dimensions import PLACEMENT, dim_location
from civicmart.plans.facts import FACT_ATTRIBUTES
from civicmart.plans.staging import stage_requests
from civicmart.schemas import LOCATION
from civicmart.session import checkpoint
from civicmart.sources.inputs import read_raw


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per grid cell at three zoom levels for the dashboard map."""
    return maps.geo_density(
        stage_requests(read_raw(spark, data_dir), (*FACT_ATTRIBUTES, *POINT))
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-density grid cells into regions."""
    return maps.hotspot_regions(stage_requests(read_raw(spark, data_dir), POINT))


def location_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve locations to sites by matching coordinates or normalized spellings."""
    return aliases.location_aliases(
        stage_requests(read_raw(spark, data_dir), (*LOCATION, *POINT))
    )


def nearby_duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate requests: same complaint type, within 100 metres and 6 hours."""
    staged = checkpoint(
        stage_requests(read_raw(spark, data_dir), (*FACT_ATTRIBUTES, *PLACEMENT))
    )
    return proximity.find_nearby_duplicates(
        select_complete_requests(staged), checkpoint(dim_location(staged))
    )


def missing_zip_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the nearest known ZIP code for requests the fact table excludes for lacking one."""
    staged = checkpoint(
        stage_requests(read_raw(spark, data_dir), (*LOCATION, *PLACEMENT))
    )
    return proximity.propose_zip_codes(staged, dim_location(staged))
