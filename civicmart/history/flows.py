"""Request lifecycle analysis: status transitions, time in status and reopened requests."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.times import elapsed_hours
from civicmart.history.versions import get_ordered_versions


def status_transitions(history: DataFrame) -> DataFrame:
    """Compute the frequency and average duration of each status transition."""
    versions = (
        get_ordered_versions(history)
        .with_next("next", F.struct("status", "valid_from"))
        .rows
    )
    transitions = (
        versions.filter("next IS NOT NULL")
        .groupBy(F.expr("status AS from_status"), F.expr("next.status AS to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("unique_key").alias("requests"),
            F.avg(elapsed_hours("valid_from", "next.valid_from")).alias("avg_hours"),
        )
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return transitions.select(
        "from_status",
        "to_status",
        "transitions",
        "requests",
        share.alias("share"),
        "avg_hours",
    )


def time_in_status(history: DataFrame, staged: DataFrame, until: datetime) -> DataFrame:
    """Compute the hours requests spent in each status before ``until``, per agency.

    Each version's end is capped at the next version's start to avoid double-counting overlaps.
    """
    versions = (
        get_ordered_versions(history).with_next("next_from", F.col("valid_from")).rows
    )
    effective_end = F.least("valid_to", "next_from", F.lit(until))
    hours = F.greatest(elapsed_hours("valid_from", effective_end), F.lit(0.0))
    request_totals = versions.groupBy("unique_key", "status").agg(
        F.count("*").alias("versions"),
        F.sum(hours).alias("hours"),
        F.max(hours).alias("longest"),
    )
    return (
        request_totals.join(staged.select("unique_key", "agency"), "unique_key", "left")
        .groupBy("agency", "status")
        .agg(
            F.sum("versions").alias("versions"),
            F.count("*").alias("requests"),
            F.sum("hours").alias("total_hours"),
            F.max("longest").alias("max_hours"),
            F.avg("hours").alias("hours_per_request"),
        )
    )


def reopened_requests(history: DataFrame) -> DataFrame:
    """Return requests that transitioned out of Closed, with their full status path.

    Building the path string collects all of a request's statuses into one row. To limit the cost,
    this is done only for reopened requests, and only after deduplication.
    """
    is_closed = F.col("status").rlike(r"(?i)^ *closed *\z")
    reopened_at = F.when(F.col("was_closed") & ~is_closed, F.col("valid_from"))
    versions = (
        get_ordered_versions(history.filter("status IS NOT NULL"))
        .with_previous("was_closed", is_closed)
        .transform(lambda df: df.withColumn("reopened_at", reopened_at))
        .with_previous("reopened_before", F.col("reopened_at"))
        .with_next("reopened_after", F.col("reopened_at"))
        .rows.filter(
            "coalesce(reopened_before, reopened_at, reopened_after) IS NOT NULL"
        )
    )
    status_path = F.sort_array(F.collect_list(F.struct("valid_from", "status")))[
        "status"
    ]
    return versions.groupBy("unique_key").agg(
        F.count("reopened_at").alias("reopenings"),
        F.min("reopened_at").alias("first_reopened_at"),
        F.max_by(is_closed, "valid_from").alias("closed_again"),
        F.array_join(status_path, " > ").alias("status_path"),
    )
