"""Time interval operators: as-of joins and sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.times import elapsed_micros, to_micros
from civicmart.operators.skew import lookup_join
from civicmart.session import checkpoint


class AsOfTimeline:
    """As-of join lookup for a log with unique timestamps and a few entries per day, like a run log.

    An entry is valid from its timestamp until the next entry's; with ``forward``, from just after
    the previous entry's through its own. Entries are exploded to one row per day of validity, so a
    row is only compared with that day's entries, and no rows are shuffled while the log is small.
    """

    def __init__(self, entries: DataFrame, timestamp_col: str, forward: bool = False):
        self._instant = timestamp_col
        self._forward = forward
        boundary = (F.lag if forward else F.lead)(timestamp_col).over(
            Window.orderBy(timestamp_col)
        )
        days = F.sequence(
            F.to_date(timestamp_col), F.to_date(F.coalesce("_edge", timestamp_col))
        )
        self._filed = checkpoint(
            entries.withColumn("_edge", boundary).withColumn("_day", F.explode(days))
        )
        [date_range] = self._filed.agg(F.min("_day"), F.max("_day")).collect()
        self._first_day, self._last_day = (
            F.lit(day).cast("date") for day in date_range
        )

    def join(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Join each row to the entry valid at its timestamp, dropping unmatched rows."""
        day = F.least(
            F.greatest(F.to_date(timestamp_col), self._first_day), self._last_day
        )
        candidates = lookup_join(df.withColumn("_day", day), self._filed, ["_day"])
        return candidates.filter(self._answers_for(F.col(timestamp_col))).drop(
            "_day", "_edge"
        )

    def _answers_for(self, timestamp: Column) -> Column:
        entry_time = F.col(self._instant)
        boundary = F.col("_edge")
        if self._forward:
            return (timestamp <= entry_time) & (
                boundary.isNull() | (timestamp > boundary)
            )
        return (timestamp >= entry_time) & (boundary.isNull() | (timestamp < boundary))


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add ``chain_start``, the start of each per-key session of intervals at most ``max_gap`` apart.

    All intervals of a key are processed in one task, so callers should first reduce them to a few
    per ``max_gap`` period.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = elapsed_micros(max_prior_end, start_col) <= to_micros(max_gap)
    with_starts = intervals.withColumn(
        "chain_start", F.when(same_session, None).otherwise(F.col(start_col))
    )
    return with_starts.withColumn("chain_start", F.max("chain_start").over(window))
