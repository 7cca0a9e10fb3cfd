"""Reports on addresses with repeat requests. The data may be heavily skewed toward one address."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.rows import all_not_null, most_frequent_value
from civicmart.functions.times import (
    DAY,
    HOUR,
    elapsed_micros,
    elapsed_whole_units,
    to_micros,
)
from civicmart.operators.ranking import top_n_per_group
from civicmart.operators.sequences import PartitionedSequences
from civicmart.operators.skew import count_rows_per_bucket, hash_bucket, lookup_join
from civicmart.reports.kpis import month_start, request_total
from civicmart.schemas import LOCATION
from civicmart.session import checkpoint

# A sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def chronic_locations(requests: DataFrame, size: int = 20) -> DataFrame:
    """Return each borough's top addresses by request count, with active days and longest streak."""
    daily = checkpoint(
        requests.groupBy(*LOCATION, "full_date", "complaint_type").count()
    )
    totals = daily.groupBy(*LOCATION).agg(F.sum("count").alias("requests"))
    top = checkpoint(
        top_n_per_group(totals, ["borough"], [F.desc("requests"), *LOCATION[1:]], size)
    )
    group_cols = [*LOCATION, "place", "requests"]
    details = lookup_join(daily, top, LOCATION)

    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("full_date")
    )
    activity_stats = (
        details.select(*group_cols, "full_date")
        .distinct()
        .withColumn("streak", F.date_sub("full_date", row_number))
        .groupBy(*group_cols, "streak")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("active_days"), F.max("count").alias("longest_streak")
        )
    )
    complaint_stats = (
        details.groupBy(*group_cols, "complaint_type")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("complaint_types"),
            most_frequent_value("complaint_type", "count").alias("top_complaint_type"),
        )
    )
    return activity_stats.join(complaint_stats, group_cols).select(
        *group_cols,
        "active_days",
        "complaint_types",
        "longest_streak",
        "top_complaint_type"
    )


def recurring_requests(requests: DataFrame, within: timedelta = 30 * DAY) -> DataFrame:
    """Find requests created soon after the same complaint type was closed at the same address.

    Creation and closure events are ordered by time per address and complaint type, and each
    creation is matched to the latest preceding closure. This avoids a self-join.
    """
    partition_cols = [*LOCATION, "complaint_type"]
    event_expr = F.expr("""inline(array(
            struct(created_at AS at, false AS is_closure),
            struct(if(closed_at >= created_at, closed_at, NULL) AS at, true AS is_closure)
        ))""")
    checkpointed = checkpoint(
        requests.select(*partition_cols, "unique_key", "created_at", "closed_at")
    )
    events = checkpointed.select(*partition_cols, "unique_key", event_expr).filter(
        "at IS NOT NULL"
    )
    # On equal timestamps creation events sort first, so they only match strictly earlier closures.
    return (
        PartitionedSequences.of(
            events, partition_cols, ["at", "is_closure", "unique_key"]
        )
        .with_previous(
            "previous", F.when(F.col("is_closure"), F.struct("at", "unique_key"))
        )
        .rows.filter(
            ~F.col("is_closure")
            & (elapsed_micros("previous.at", "at") <= to_micros(within))
        )
        .select(
            "unique_key",
            "complaint_type",
            F.col("previous.unique_key").alias("previous_key"),
            elapsed_whole_units(HOUR, "previous.at", "at").alias("gap_hours"),
        )
    )


def daily_location_sketches(requests: DataFrame) -> DataFrame:
    """Count requests and build a mergeable HyperLogLog sketch of addresses per day and borough."""
    sketch = F.hll_sketch_agg(F.xxhash64(*LOCATION), SKETCH_PRECISION)
    return requests.groupBy("full_date", "borough").agg(
        request_total(), sketch.alias("sketch")
    )


def distinct_locations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per month and borough from daily sketches; null marks a total."""
    return (
        sketches.select("*", month_start())
        .cube("month_start", "borough")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_locations"),
        )
    )


def frequent_locations(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find addresses that account for at least ``min_share`` of raw rows with a complete address.

    The first pass counts rows per hash bucket. An address's count cannot exceed its bucket's, so
    the second pass only counts addresses in at most ``1 / min_share`` buckets. Counts are exact.
    """
    with_address = raw.filter(all_not_null(LOCATION))
    bucket_counts = count_rows_per_bucket(with_address, LOCATION)
    total = sum(bucket_counts.values())
    hot_buckets = [
        bucket for bucket, count in bucket_counts.items() if count / total >= min_share
    ]
    return (
        with_address.filter(hash_bucket(LOCATION).isin(hot_buckets))
        .groupBy(*LOCATION)
        .agg(
            F.count("*").alias("approx_rows"),
            F.lit(total).cast("long").alias("total_rows"),
        )
        .filter(F.try_divide("approx_rows", "total_rows") >= min_share)
    )
