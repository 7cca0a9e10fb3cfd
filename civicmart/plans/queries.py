"""Named queries that each build one model from the raw log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civicmart.plans import dashboard, dimensions, facts, staging
from civicmart.schemas import COMPLAINT, LOCATION
from civicmart.sources.inputs import read_input, read_raw
from civicmart.sources.warehouse import Warehouse


def stg_requests(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Register a temp view of the latest loaded version of each request, with typed columns."""
    staged_df = staging.stage_requests(read_raw(spark, data_dir), strict=strict)
    staged_df.createOrReplaceTempView("stg_requests")
    return staged_df


def standardized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged requests with text columns trimmed and uppercased."""
    return staging.standardize(staging.stage_requests(read_raw(spark, data_dir)))


def dim_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the distinct agency codes and names with a surrogate key."""
    staged_df = staging.stage_requests(
        read_raw(spark, data_dir), dimensions.AGENCIES.member
    )
    return Warehouse.scratch(spark).publish_table(
        "dim_agency", dimensions.dim_agency(staged_df)
    )


def dim_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the distinct complaint types and descriptors with a surrogate key."""
    staged_df = staging.stage_requests(read_raw(spark, data_dir), COMPLAINT)
    dim_df = dimensions.dim_complaint_type(staged_df)
    return Warehouse.scratch(spark).publish_table("dim_complaint_type", dim_df)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per address, with the city and coordinates of its northernmost request."""
    staged_df = staging.stage_requests(
        read_raw(spark, data_dir), (*LOCATION, *dimensions.PLACEMENT)
    )
    return Warehouse.scratch(spark).publish_table(
        "dim_location", dimensions.dim_location(staged_df)
    )


def categorized_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint type dimension with a reporting category ("Other" if unmapped)."""
    staged_df = staging.stage_requests(read_raw(spark, data_dir), COMPLAINT)
    mapping_df = read_input(spark, data_dir, "complaint_categories")
    return dimensions.categorized_complaint_types(staged_df, mapping_df)


def fct_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table of requests that match all four dimensions."""
    fact_df = facts.fact_from_raw(read_raw(spark, data_dir))
    return Warehouse.scratch(spark).publish_table("fct_service_requests", fact_df)


def fct_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one fact row per request, including requests with null attributes."""
    staged_df = staging.stage_requests(read_raw(spark, data_dir), facts.FACT_ATTRIBUTES)
    return facts.fct_all_requests(staged_df)


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a temp view of complete requests with the attributes of all four dimensions."""
    view_df = dashboard.dashboard_view_from_raw(read_raw(spark, data_dir))
    view_df.createOrReplaceTempView("dashboard_view")
    return view_df
