"""Detect bursts of calls with the same complaint type and address."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.parsing import read_time
from civicmart.functions.times import HOUR, to_micros
from civicmart.operators.changes import DELETED
from civicmart.operators.intervals import sessionize_intervals
from civicmart.operators.skew import lookup_join
from civicmart.schemas import LOCATION
from civicmart.sources.warehouse import Warehouse
from civicmart.streaming.job import StreamJob
from civicmart.streaming.state import aggregate_with_new_flag

_BURST_KEYS = (*LOCATION, "complaint_type")


class LocationBursts(StreamJob):
    """Maintain sessions in which consecutive calls are at most ``max_gap`` apart.

    Calls are append-only, so sessions can only grow or merge. Each batch is merged with the stored
    sessions, including those below ``min_calls``, without rereading earlier calls.
    """

    name = "location_bursts"
    columns = (*_BURST_KEYS, "unique_key", "created_date")
    is_stateful = True

    def __init__(
        self, warehouse: Warehouse, max_gap: timedelta = 6 * HOUR, min_calls: int = 3
    ):
        super().__init__(warehouse)
        self.max_gap = max_gap
        self.min_calls = min_calls

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate calls across loads. A corrected address or time counts as a new call."""
        calls = stream.select(
            *_BURST_KEYS, "unique_key", read_time("created_date").alias("called_at")
        )
        distinct_calls = aggregate_with_new_flag(calls.dropna(), calls.columns)
        return distinct_calls.filter("is_new").select(*_BURST_KEYS, "called_at")

    def apply(self, batch: DataFrame, label: str) -> None:
        # Calls in a bucket share a session, so pre-aggregate hot keys down to a few rows per day.
        time_bucket = F.floor(
            F.unix_micros("called_at") / to_micros(self.max_gap)
        ).alias("slot")
        sessions = (
            batch.groupBy(*_BURST_KEYS, time_bucket)
            .agg(
                F.min("called_at").alias("first_call"),
                F.max("called_at").alias("last_call"),
                F.count("*").alias("calls"),
            )
            .drop("slot")
        )
        if self.table.exists():
            batch_keys = batch.select(*_BURST_KEYS).distinct()
            sessions = lookup_join(
                self.table.read(), batch_keys, _BURST_KEYS, "left_semi"
            ).unionByName(sessions)
        self.table.merge(self._joined(sessions), [*_BURST_KEYS, "first_call"], label)

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("calls") >= self.min_calls)

    def _joined(self, sessions: DataFrame) -> DataFrame:
        """Return an upsert for each merged session and a delete for each session it supersedes."""
        sessionized = sessionize_intervals(
            sessions, _BURST_KEYS, "first_call", "last_call", self.max_gap
        )
        start_times = F.explode(F.array_distinct(F.array("chain_start", "first_call")))
        return (
            sessionized.withColumn("first_call", start_times)
            .groupBy(*_BURST_KEYS, "first_call")
            .agg(
                F.max("last_call").alias("last_call"),
                F.sum("calls").alias("calls"),
                F.bool_or(F.expr("first_call != chain_start")).alias(DELETED),
            )
        )
