"""Write the status history through incremental snapshots or a full replay of the raw log."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.keys import surrogate_key
from civicmart.functions.times import format_timestamp_label
from civicmart.history import VERSION_KEY
from civicmart.operators import scd2
from civicmart.operators.changes import DELETED
from civicmart.operators.intervals import AsOfTimeline
from civicmart.operators.sequences import PartitionedSequences, keep_greatest
from civicmart.plans.staging import DEDUP_ORDER, pack_fields, raw_fields, cast_requests
from civicmart.schemas import STATUS_HISTORY
from civicmart.sources.layouts import open_versions_filter
from civicmart.sources.warehouse import FULL, Table

# Staged attributes stored on each version. Only a status change creates a new version.
HISTORY_ATTRIBUTES = ("status", "created_at")
TRACKED = ("status",)

REPAIRED_LABEL = "repaired"
_LABEL_PREFIX = "snapshot-"
_TRACKED_FIELDS = [f"fields.{name}" for name in TRACKED]


def status_key() -> Column:
    """Return the surrogate key of a status version."""
    return surrogate_key("unique_key", F.unix_micros("valid_from"))


def take_snapshot(
    staged: DataFrame,
    history_table: Table,
    as_of: datetime,
    before_publishing: Callable[[], None] = lambda: None,
) -> None:
    """Close the versions whose status has changed and open new ones, effective at ``as_of``.

    The first snapshot creates the table, or deduplicates and rewrites an imported history. Later
    snapshots compare only open versions and never rewrite closed ones. Rerunning a published
    snapshot is a no-op, and a new snapshot's ``as_of`` must not precede the latest one.
    """
    label = _LABEL_PREFIX + format_timestamp_label(as_of)
    labels = history_table.labels()
    if label in labels:
        return
    latest_label = max(
        (name for name in labels if name.startswith(_LABEL_PREFIX)), default=label
    )
    if label < latest_label:
        raise ValueError(f"{as_of} lies before the history's {latest_label}")

    current = staged.select("unique_key", *HISTORY_ATTRIBUTES, "_loaded_at")
    scd2_args = current, ["unique_key"], TRACKED, as_of
    key_exprs = {"status_key": F.coalesce("status_key", status_key())}
    if labels and labels[-1] in (latest_label, REPAIRED_LABEL):
        versions = scd2.update_open_versions(
            history_table.read(open_versions_filter()), *scd2_args
        ).withColumns(key_exprs)
        changes = (
            versions.filter(scd2.CHANGED)
            .drop(scd2.CHANGED)
            .withColumn(DELETED, F.lit(False))
        )
        draft = history_table.draft_merge(changes, VERSION_KEY)
    else:
        versions = scd2.apply_snapshot(
            history_table.read_or_empty(STATUS_HISTORY), *scd2_args
        )
        draft = history_table.draft(
            versions.withColumns(key_exprs).drop(scd2.CHANGED), FULL
        )
    before_publishing()
    draft.publish(label)


def replay_history(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Rebuild the history by replaying the snapshots of all logged runs in a single pass.

    A forward as-of join assigns each raw row to the next snapshot, and only the latest row per
    request and snapshot is kept. The cost therefore does not grow with the number of snapshots.
    """
    snapshot_times = runs.select("snapshot_at").dropna().distinct()
    timeline = AsOfTimeline(snapshot_times, "snapshot_at", forward=True)
    joined = timeline.join(
        pack_fields(raw, raw_fields(HISTORY_ATTRIBUTES)), "_loaded_at"
    )
    observations = PartitionedSequences.of(
        joined, ["unique_key"], ["snapshot_at"], keep_greatest(DEDUP_ORDER)
    )
    return _to_history_schema(
        scd2.mark_versions(observations, _TRACKED_FIELDS).filter("starts_version")
    )


def compute_history_changes(loads: PartitionedSequences, is_new_col: str) -> DataFrame:
    """Return the history upserts and deletes caused by packed loads flagged in ``is_new_col``."""
    return _to_history_schema(
        scd2.revise_versions(loads, _TRACKED_FIELDS, is_new_col), DELETED
    )


def _to_history_schema(versions: DataFrame, *flag_cols: str) -> DataFrame:
    """Unpack each version's raw fields and cast to the history schema, keeping ``flag_cols``."""
    columns = (*HISTORY_ATTRIBUTES, "valid_from", "valid_to", *flag_cols)
    return (
        cast_requests(versions.select("*", "fields.*"), columns)
        .withColumn("status_key", status_key())
        .select(*STATUS_HISTORY.names, *flag_cols)
    )
