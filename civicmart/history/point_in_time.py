"""Point-in-time queries on the status history.

A version is valid over the half-open interval ``[valid_from, valid_to)``. If versions overlap in a
corrupted history, the one with the latest ``valid_from`` takes precedence.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.times import HOUR, elapsed_whole_units

# Days per block. Each block is a bitmask stored in a long, with one bit per day.
_BLOCK_DAYS = 62


def status_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each request's status at ``as_of``, hours in it, and whether it changed later."""
    has_started = F.col("valid_from") <= as_of
    is_active = has_started & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    requests = history.groupBy("unique_key").agg(
        F.max(F.when(is_active, F.struct("valid_from", "status"))).alias("version"),
        F.bool_or(~has_started).alias("changed_later"),
    )
    return requests.filter("version IS NOT NULL").select(
        "unique_key",
        "version.status",
        "version.valid_from",
        elapsed_whole_units(HOUR, "version.valid_from", as_of).alias("hours_in_status"),
        "changed_later",
    )


def daily_status_counts(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count requests per status at the end of each day (midnight) in the inclusive date range.

    To avoid exploding versions into one row per day, each is encoded as a bitmask of the days it
    covers. Bits covered by later versions of the same request are cleared, and identical masks are
    aggregated before being exploded.
    """

    def to_day_offset(timestamp_col: str) -> Column:
        """Return the offset from ``start_date`` of the first day ending at or after a timestamp."""
        previous_microsecond = F.timestamp_micros(F.unix_micros(timestamp_col) - 1)
        return F.datediff(F.to_date(previous_microsecond), F.lit(start_date))

    num_days = (end_date - start_date).days + 1
    day_ranges = (
        history.withColumn("start", F.greatest(to_day_offset("valid_from"), F.lit(0)))
        .withColumn("stop", F.least(to_day_offset("valid_to"), F.lit(num_days)))
        .filter("start < stop")
        # Keep one version per day range to bound the rows per request, however many are stored.
        .groupBy("unique_key", "start", "stop")
        .agg(F.max(F.struct("valid_from", "status")).alias("version"))
    )

    def prefix_mask_sql(offset_col: str) -> str:
        return f"(shiftleft(1L, least(greatest({offset_col} - block, 0), {_BLOCK_DAYS})) - 1)"

    block_starts = F.expr(
        f"sequence(start - start % {_BLOCK_DAYS}, stop - 1, {_BLOCK_DAYS})"
    )
    later_versions_window = (
        Window.partitionBy("unique_key", "block")
        .orderBy(F.desc("version.valid_from"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mask_counts = (
        day_ranges.withColumn("block", F.explode(block_starts))
        .withColumn(
            "covered", F.expr(f"{prefix_mask_sql('stop')} ^ {prefix_mask_sql('start')}")
        )
        .withColumn("hidden", F.bit_or("covered").over(later_versions_window))
        .groupBy(
            "version.status",
            "block",
            F.expr("covered & ~coalesce(hidden, 0) AS visible"),
        )
        .count()
    )
    return (
        mask_counts.withColumn(
            "bit", F.expr(f"explode(sequence(0, {_BLOCK_DAYS - 1}))")
        )
        .filter("bit_get(visible, bit) = 1")
        .groupBy(
            F.date_add(F.lit(start_date), F.expr("block + bit")).alias("full_date"),
            "status",
        )
        .agg(F.sum("count").alias("requests"))
    )
