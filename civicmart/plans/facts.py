"""The service request fact table: foreign keys, resolution time and a resolved flag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.keys import surrogate_key
from civicmart.functions.rows import all_not_null
from civicmart.functions.times import HOUR, date_key, elapsed_whole_units
from civicmart.operators.changes import DELETED
from civicmart.operators.skew import lookup_join
from civicmart.plans.dimensions import CALENDAR, HASHED_DIMENSIONS, Calendar, dim_agency
from civicmart.plans.staging import stage_requests
from civicmart.schemas import AGENCY, JOIN_FIELDS
from civicmart.session import checkpoint

# Staging columns required to build the fact table.
FACT_ATTRIBUTES = (*JOIN_FIELDS, "created_at", "closed_at")


def is_complete(calendar: Calendar = CALENDAR) -> Column:
    """Return whether all join keys are non-null and ``created_at`` is in range. Never null."""
    return all_not_null([*JOIN_FIELDS, "created_at"]) & calendar.covers("created_at")


def measures() -> list[Column]:
    """Return the resolution time in whole hours (may be negative) and the resolved flag."""
    return [
        elapsed_whole_units(HOUR, "created_at", "closed_at").alias(
            "resolution_time_hours"
        ),
        F.isnotnull("closed_at").alias("is_resolved"),
    ]


def request_count() -> Column:
    """Return a constant 1 measure for tools that can only aggregate by sum."""
    return F.expr("1L AS request_count")


def fct_service_requests(
    staged_df: DataFrame, agencies_df: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return fact rows for requests matching all four dimensions built from the same staging data.

    Foreign keys are derived from each request's own values, so three of the four joins reduce to a
    filter. Only the agency join is needed: a code with multiple names matches multiple rows and
    fans out the request.
    """
    complete_df = staged_df.filter(is_complete(calendar)).select(
        "unique_key", *FACT_ATTRIBUTES
    )
    return lookup_join(complete_df, agencies_df.select(*AGENCY), AGENCY).select(
        *_fact_columns(calendar)
    )


def fact_from_raw(raw_df: DataFrame) -> DataFrame:
    """Build the fact table from the raw log, without an existing star schema."""
    staged_df = checkpoint(stage_requests(raw_df, (*FACT_ATTRIBUTES, "agency_name")))
    return fct_service_requests(staged_df, checkpoint(dim_agency(staged_df)))


def fct_all_requests(staged_df: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return exactly one fact row per request, including incomplete requests.

    Null attributes hash to their own dimension members. Missing or out-of-range creation dates get
    a null ``date_key``.
    """
    return staged_df.select(*_fact_columns(calendar), request_count())


def fact_changes(
    staged_df: DataFrame, *extra_cols: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return a fact table change set that upserts complete requests and deletes incomplete ones."""
    return staged_df.select(
        *_fact_columns(calendar), *extra_cols, (~is_complete(calendar)).alias(DELETED)
    )


def fact_by_lookup(
    staged_df: DataFrame, dimensions: Mapping[str, DataFrame], null_safe: bool = False
) -> DataFrame:
    """Build the fact table by joining existing dimensions, which may be stale or external.

    Requests that fail any dimension lookup are dropped. With ``null_safe``, null attributes match
    members with the same nulls, and a missing or out-of-range creation date gets a null
    ``date_key``.
    """
    df = staged_df.select(
        "unique_key", *FACT_ATTRIBUTES, F.to_date("created_at").alias("full_date")
    )
    # Join locations first: that join may be salted, and a salted join reads its input twice.
    for dimension in reversed(HASHED_DIMENSIONS):
        dim_df = dimensions[dimension.name].select(
            dimension.key, *dimension.natural_key
        )
        df = lookup_join(df, dim_df, dimension.natural_key, null_safe=null_safe)
    dates_df = dimensions["dim_date"].select("date_key", "full_date")
    df = lookup_join(df, dates_df, ["full_date"], "left" if null_safe else "inner")
    foreign_keys = ["date_key", *(dimension.key for dimension in HASHED_DIMENSIONS)]
    return df.select(_request_key(), "unique_key", *foreign_keys, *measures())


def _request_key() -> Column:
    return surrogate_key("unique_key").alias("service_request_key")


def _fact_columns(calendar: Calendar) -> list[Column | str]:
    created_date_key = F.when(
        calendar.covers("created_at"), date_key(F.to_date("created_at"))
    )
    return [
        _request_key(),
        "unique_key",
        created_date_key.alias("date_key"),
        *(dimension.hashed_key() for dimension in HASHED_DIMENSIONS),
        *measures(),
    ]
