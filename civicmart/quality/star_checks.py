"""Diagnostic checks for dropped, duplicated and invalid rows in the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.rows import all_not_null
from civicmart.operators.frames import union_all
from civicmart.plans import DIMENSIONS, KEY_COLUMNS
from civicmart.plans.dimensions import (
    CALENDAR,
    HASHED_DIMENSIONS,
    Calendar,
    HashedDimension,
)
from civicmart.schemas import AGENCY, COMPLAINT, LOCATION


def find_orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned foreign keys, each with its fact row count and lowest request key."""
    columns = [KEY_COLUMNS[name] for name in DIMENSIONS]
    foreign_keys = (
        fact.withColumn("date_key", F.col("date_key").cast("string"))
        .unpivot("unique_key", columns, "column_name", "key_value")
        .filter("key_value IS NOT NULL")
    )
    dimension_keys = union_all(
        dimensions[name].selectExpr(
            f"'{column}' AS column_name", f"string({column}) AS key_value"
        )
        for name, column in zip(DIMENSIONS, columns, strict=True)
    )
    return (
        foreign_keys.groupBy("key_value", "column_name")
        .agg(
            F.count("*").alias("fact_rows"), F.min("unique_key").alias("first_request")
        )
        .join(dimension_keys, ["column_name", "key_value"], "left_anti")
    )


def find_negative_resolutions(requests: DataFrame) -> DataFrame:
    """Find requests closed at least an hour before creation; smaller gaps truncate to 0 hours."""
    return requests.filter("resolution_time_hours < 0").select(
        "unique_key", "agency", "created_at", "closed_at", "resolution_time_hours"
    )


def find_key_collisions(staged: DataFrame) -> DataFrame:
    """Find hashed keys shared by multiple members of a dimension and count affected requests."""

    def find_collisions(dimension: HashedDimension) -> DataFrame:
        model = F.lit(dimension.name).alias("model")
        return (
            staged.groupBy(*dimension.member)
            .count()
            .groupBy(model, dimension.hashed_key().alias("key_value"))
            .agg(F.count("*").alias("members"), F.sum("count").alias("requests"))
            .filter("members > 1")
        )

    return union_all(map(find_collisions, HASHED_DIMENSIONS))


def fact_coverage(staged: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Count the requests dropped by each dimension join and the resulting fact rows, per agency.

    The key tests cannot detect these drops because unmatched requests never reach the fact table.
    """
    matches = {
        "lost_agency": all_not_null(AGENCY),
        "lost_location": all_not_null(LOCATION),
        "lost_date": F.isnotnull("created_at") & calendar.covers("created_at"),
        "lost_complaint": all_not_null(COMPLAINT),
    }
    outcomes = [*matches, "kept"]
    outcome = F.coalesce(
        *[F.when(~match, reason) for reason, match in matches.items()], F.lit("kept")
    )
    counts = staged.groupBy("agency", "agency_name", outcome.alias("fate")).count()
    per_agency = counts.groupBy("agency").agg(
        F.sum("count").alias("staged"),
        *[F.expr(f"sum(if(fate = '{name}', count, 0)) AS {name}") for name in outcomes],
        F.count_distinct(F.struct("agency_name")).alias("names"),
    )
    return per_agency.withColumn("fact_rows", F.expr("kept * names")).drop("names")
