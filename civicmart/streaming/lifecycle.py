"""Streaming jobs that track each request's lifecycle across loads.

A late-arriving load can invalidate results derived from newer loads. These jobs therefore store
the load history in a table and recompute every request affected by a batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.parsing import read_time
from civicmart.history import VERSION_KEY
from civicmart.history.snapshots import HISTORY_ATTRIBUTES, compute_history_changes
from civicmart.operators.changes import DELETED, prefilter_by_changed_keys
from civicmart.operators.frames import join_on
from civicmart.operators.ranking import max_row_per_group
from civicmart.operators.scd2 import with_is_current
from civicmart.operators.sequences import PartitionedSequences, keep_greatest
from civicmart.operators.skew import lookup_join
from civicmart.plans.staging import required_raw_columns, raw_fields, tie_break_fields
from civicmart.session import checkpoint
from civicmart.sources.warehouse import Table
from civicmart.streaming.job import StreamJob

_REQUEST_KEY = ["unique_key"]
_LOAD_KEY = [*_REQUEST_KEY, "_loaded_at"]
_IS_NEW_ARRIVAL = "_arrived"
_IS_WINNER = "_won"


class _LoadHistoryJob(StreamJob):
    # Staged attributes used by the job. Other columns only break ties between rows of one load.
    attributes: Sequence[str]

    @property
    def seen(self) -> Table:
        return self.warehouse.table(f"{self.name}_loads")

    def remember(
        self, batch: DataFrame, label: str
    ) -> tuple[DataFrame, PartitionedSequences]:
        """Store a batch and return its stored rows and the load history of the affected requests.

        For a large batch, the history also includes other requests within its key range. The
        batch's loads are flagged ``_IS_NEW_ARRIVAL`` even if a failed attempt already stored them.
        """
        previous_loads = self.seen.read() if self.seen.exists() else None
        self.seen.append(batch, label)
        new_loads = self.seen.read_part(label)
        loads = new_loads.withColumn(_IS_NEW_ARRIVAL, F.lit(True))
        if previous_loads is not None:
            candidate_loads = prefilter_by_changed_keys(
                previous_loads, new_loads, "unique_key"
            )
            loads = loads.unionByName(
                candidate_loads.withColumn(_IS_NEW_ARRIVAL, F.lit(False))
            )
        return new_loads, _deduplicate_loads(loads, raw_fields(self.attributes))


def _deduplicate_loads(df: DataFrame, fields: Sequence[str]) -> PartitionedSequences:
    """Keep one row per request and load, as in staging, with ``fields`` packed into a struct.

    The remaining tie-break fields make up most of a row, so they are shuffled only for conflicting
    loads: those whose rows differ in a selected field that ranks below an unselected one.
    """
    tie_breakers = tie_break_fields(fields)
    selected_fields = [name for name in tie_breakers if name in fields]
    low_priority_fields = F.struct(
        *[name for i, name in enumerate(selected_fields) if name != tie_breakers[i]]
    )
    conflict_flags = df.groupBy(*_LOAD_KEY).agg(
        (F.min(low_priority_fields) != F.max(low_priority_fields)).alias("contested")
    )
    conflict_keys = checkpoint(conflict_flags.filter("contested").select(*_LOAD_KEY))
    conflicts_df = lookup_join(
        df, conflict_keys, _LOAD_KEY, "left_semi", null_safe=True
    )
    resolved_df = max_row_per_group(
        conflicts_df, _LOAD_KEY, [*tie_breakers, _IS_NEW_ARRIVAL]
    )

    def pack_candidates(source_df: DataFrame, is_winner: bool) -> DataFrame:
        payload = F.struct(*selected_fields).alias("fields")
        return source_df.select(
            *_LOAD_KEY, payload, _IS_NEW_ARRIVAL, F.lit(is_winner).alias(_IS_WINNER)
        )

    candidates = pack_candidates(df, False).union(pack_candidates(resolved_df, True))
    deduplicate = keep_greatest([_IS_WINNER, "fields", _IS_NEW_ARRIVAL])
    loads = PartitionedSequences.of(
        candidates, _REQUEST_KEY, ["_loaded_at"], deduplicate, counted=df
    )
    return loads.transform(lambda loads_df: loads_df.drop(_IS_WINNER))


class StatusHistory(_LoadHistoryJob):
    """Maintain an SCD Type 2 history with one version per load that changes a request's status."""

    name = "status_history_live"
    attributes = HISTORY_ATTRIBUTES
    columns = required_raw_columns(attributes)

    def apply(self, batch: DataFrame, label: str) -> None:
        _, loads = self.remember(batch, label)
        self.table.merge(
            compute_history_changes(loads, _IS_NEW_ARRIVAL), VERSION_KEY, label
        )

    def result(self) -> DataFrame:
        return with_is_current(self.table.read())


class OverdueAlerts(_LoadHistoryJob):
    """Raise one alert per request that is open past its due time, and clear it on closure.

    The job uses the latest load timestamp as its clock and stores it with each batch. Future alerts
    are stored with ``is_raised`` set to false, so they are raised when due even if the request is
    never loaded again.
    """

    name = "overdue_alerts"
    attributes = ("agency", "closed_at", "due_at")
    columns = required_raw_columns(attributes)

    def apply(self, batch: DataFrame, label: str) -> None:
        if self.table.has(label):
            return
        new_loads, loads = self.remember(batch, label)
        previous_clock = self.table.details().get("clock")
        latest_load_micros = F.unix_micros(F.max("_loaded_at"))
        [(current_clock,)] = new_loads.agg(
            F.greatest(latest_load_micros, F.lit(previous_clock))
        ).collect()
        is_due = F.col("alert_at") <= F.timestamp_micros(
            F.lit(current_clock).cast("long")
        )
        batch_keys = new_loads.select(*_REQUEST_KEY).distinct()
        alerts = join_on(
            compute_first_overdue(loads),
            batch_keys,
            _REQUEST_KEY,
            "left_semi",
            null_safe=True,
        )
        if self.table.exists() and current_clock != previous_clock:
            due_alerts = (
                self.table.read().filter(~F.col("is_raised") & is_due).drop("is_raised")
            )
            alerts = alerts.unionByName(
                due_alerts.join(new_loads, _REQUEST_KEY, "left_anti")
            )
        changes = alerts.withColumns(
            {"is_raised": is_due, DELETED: F.isnull("alert_at")}
        )
        self.table.draft_merge(changes, _REQUEST_KEY, clock=current_clock).publish(
            label
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("is_raised").drop("is_raised")


def compute_first_overdue(loads: PartitionedSequences) -> DataFrame:
    """Return each request's first overdue time, past or future, as ``alert_at`` (null if never)."""
    timestamp_cols = {
        "closed_at": read_time("fields.closed_date"),
        "due_at": read_time("fields.due_date"),
    }
    timeline = (
        loads.transform(lambda df: df.withColumns(timestamp_cols))
        .with_next("next_load", F.col("_loaded_at"))
        .with_next("cleared_at", F.when(F.isnotnull("closed_at"), F.col("_loaded_at")))
        .rows.withColumn("alert_at", F.greatest("_loaded_at", "due_at"))
    )
    becomes_overdue = F.expr(
        "closed_at IS NULL AND due_at IS NOT NULL AND (next_load IS NULL OR due_at < next_load)"
    )
    alert = F.when(
        becomes_overdue, F.struct("alert_at", "fields.agency", "due_at", "cleared_at")
    )
    first_alerts = timeline.groupBy("unique_key").agg(F.min(alert).alias("alert"))
    return first_alerts.select("unique_key", "alert.*")
