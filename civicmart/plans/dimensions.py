"""The four star schema dimensions. Strings are compared exactly, and null is a valid value."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions import ColumnOrName, as_column
from civicmart.functions.keys import surrogate_key
from civicmart.functions.times import date_key, is_weekend, start_of_day, weekday_name
from civicmart.operators.calendar import date_spine
from civicmart.operators.ranking import max_row_per_group
from civicmart.schemas import AGENCY, COMPLAINT, LOCATION
from civicmart.session import checkpoint


@dataclass(frozen=True)
class HashedDimension:
    """A dimension whose surrogate ``key`` is a hash of ``natural_key``.

    ``member`` lists the columns that define the dimension's grain.
    """

    name: str
    key: str
    natural_key: tuple[str, ...]
    member: tuple[str, ...]

    def hashed_key(self) -> Column:
        return surrogate_key(*self.natural_key).alias(self.key)


AGENCIES = HashedDimension("dim_agency", "agency_key", AGENCY, (*AGENCY, "agency_name"))
COMPLAINTS = HashedDimension(
    "dim_complaint_type", "complaint_type_key", COMPLAINT, COMPLAINT
)
LOCATIONS = HashedDimension("dim_location", "location_key", LOCATION, LOCATION)
HASHED_DIMENSIONS = (AGENCIES, COMPLAINTS, LOCATIONS)

# Each address takes these values from its top request, ranked by these columns descending.
PLACEMENT = ("latitude", "longitude", "city")

# Staging columns required to build the dimensions.
ATTRIBUTES = (*AGENCIES.member, *COMPLAINT, *LOCATION, *PLACEMENT)

UNMAPPED_CATEGORY = "Other"


@dataclass(frozen=True)
class Calendar:
    """The warehouse's reporting date range; ``end`` is exclusive."""

    start: date
    end: date

    def covers(self, timestamp: ColumnOrName) -> Column:
        timestamp = as_column(timestamp)
        return (timestamp >= start_of_day(self.start)) & (
            timestamp < start_of_day(self.end)
        )


CALENDAR = Calendar(date(2010, 1, 1), date(2030, 1, 1))


def dim_agency(staged_df: DataFrame) -> DataFrame:
    """Return the distinct agency codes and names.

    The surrogate key hashes only the code, so a code with multiple names has duplicate keys.
    """
    return _distinct_members(staged_df, AGENCIES)


def deduplicate_agencies(agencies_df: DataFrame) -> DataFrame:
    """Deduplicate the agency dimension by key, keeping the maximum name for each code."""
    return agencies_df.groupBy("agency_key", "agency").agg(
        F.max("agency_name").alias("agency_name")
    )


def dim_complaint_type(staged_df: DataFrame) -> DataFrame:
    """Return the distinct complaint types and descriptors."""
    return _distinct_members(staged_df, COMPLAINTS)


def dim_location(staged_df: DataFrame) -> DataFrame:
    """Return one row per address, with the city and coordinates of its northernmost request."""
    northernmost_df = max_row_per_group(staged_df, LOCATION, PLACEMENT)
    return northernmost_df.select(
        LOCATIONS.hashed_key(), *LOCATION, "city", "latitude", "longitude"
    )


def dim_date(spark: SparkSession, calendar: Calendar = CALENDAR) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    date_col = "full_date"
    return date_spine(spark, calendar.start, calendar.end).select(
        date_key(date_col).alias("date_key"),
        date_col,
        F.year(date_col).cast("long").alias("year"),
        F.quarter(date_col).cast("long").alias("quarter"),
        F.month(date_col).cast("long").alias("month"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        weekday_name(date_col).alias("day_of_week"),
        is_weekend(date_col).alias("is_weekend"),
    )


def all_dimensions(
    staged_df: DataFrame, calendar: Calendar = CALENDAR
) -> dict[str, DataFrame]:
    """Return all four dimensions by name. Agencies and complaint types share one eager scan."""
    members_df = checkpoint(
        staged_df.select(*AGENCIES.member, *COMPLAINTS.member).distinct()
    )
    return {
        "dim_agency": dim_agency(members_df),
        "dim_complaint_type": dim_complaint_type(members_df),
        "dim_location": dim_location(staged_df),
        "dim_date": dim_date(staged_df.sparkSession, calendar),
    }


def deduplicate_category_mapping(mapping_df: DataFrame) -> DataFrame:
    """Drop nulls from the manually maintained mapping and keep the minimum category per type."""
    return (
        mapping_df.dropna()
        .groupBy("complaint_type")
        .agg(F.min("category").alias("category"))
    )


def categorize(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Add ``category`` and ``is_mapped`` to dimension or aggregate rows by ``complaint_type``."""
    return df.join(
        deduplicate_category_mapping(mapping_df), "complaint_type", "left"
    ).select(
        *df.columns,
        F.coalesce("category", F.lit(UNMAPPED_CATEGORY)).alias("category"),
        F.isnotnull("category").alias("is_mapped"),
    )


def categorized_complaint_types(
    staged_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Return the complaint type dimension with each member's category and request count."""
    counts_df = staged_df.groupBy(*COMPLAINT).agg(F.count("*").alias("requests"))
    return categorize(counts_df, mapping_df).select(
        COMPLAINTS.hashed_key(), *COMPLAINT, "category", "is_mapped", "requests"
    )


def _distinct_members(staged_df: DataFrame, dimension: HashedDimension) -> DataFrame:
    members_df = staged_df.select(*dimension.member).distinct()
    return members_df.select(dimension.hashed_key(), *dimension.member)
