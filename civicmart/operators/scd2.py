"""Type 2 slowly changing dimensions (SCD2): one row per version, with a validity interval."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.rows import is_distinct_from
from civicmart.operators.changes import DELETED
from civicmart.operators.frames import union_all
from civicmart.operators.sequences import PartitionedSequences

# Flag column marking the versions that a snapshot opened or closed.
CHANGED = "_changed"


def apply_snapshot(
    history_df: DataFrame,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Return the full history after ``update_open_versions``, with duplicate versions removed."""
    closed_df = (
        history_df.filter("valid_to IS NOT NULL")
        .distinct()
        .withColumn(CHANGED, F.lit(False))
    )
    return closed_df.union(
        update_open_versions(
            history_df.filter("valid_to IS NULL"),
            snapshot_df,
            keys,
            tracked_cols,
            as_of,
        )
    )


def update_open_versions(
    open_df: DataFrame,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Merge a snapshot into the open versions.

    An open version is closed at ``as_of`` if its ``tracked_cols`` differ from the snapshot row for
    its key. A snapshot row with no identical open version opens a new one. Comparisons are
    null-safe. All other versions are unchanged, including those whose key is missing from
    ``snapshot_df``. ``CHANGED`` flags the versions that this snapshot opened or closed.

    Both inputs share one shuffle, with each key's snapshot row sorted after its open versions.
    ``snapshot_df`` has one row per key, so only the open versions are checked for hot keys.
    """
    state = F.struct(*tracked_cols)
    is_new = F.col("_is_new")
    incoming_df = snapshot_df.withColumns(
        {"valid_from": F.lit(as_of), "_is_new": F.lit(True)}
    )
    combined_df = union_all([open_df.withColumn("_is_new", F.lit(False)), incoming_df])
    order = ["_is_new", "valid_from"]
    merged_df = (
        PartitionedSequences.of(
            combined_df, keys, order, lambda df, _: df.distinct(), counted=open_df
        )
        .with_next("_now", F.when(is_new, state))
        .with_previous("_is_known", F.when(~is_distinct_from("_now", state), True))
        .rows.filter(~is_new | F.isnull("_is_known"))
    )
    is_outdated = F.isnotnull("_now") & is_distinct_from("_now", state)
    versions_df = merged_df.withColumns(
        {CHANGED: is_new | is_outdated, "valid_to": F.when(is_outdated, as_of)}
    )
    return versions_df.select(*open_df.columns, CHANGED)


def mark_versions(
    observations: PartitionedSequences, tracked_cols: Sequence[str]
) -> DataFrame:
    """Derive SCD2 versions from each key's timestamped observations in a single batch.

    Adds three columns: ``starts_version``, true for a key's first observation and whenever
    ``tracked_cols`` change; ``valid_from``, the observation's timestamp; and ``valid_to``, the
    start of the next version.
    """
    [time_col] = observations.order
    state = F.struct(*tracked_cols)
    starts_version = is_distinct_from("_previous", state)
    df = (
        observations.with_previous("_previous", state)
        .with_next("valid_to", F.when(starts_version, F.col(time_col)))
        .rows
    )
    return df.withColumns(
        {"starts_version": starts_version, "valid_from": F.col(time_col)}
    ).drop("_previous")


def revise_versions(
    observations: PartitionedSequences, tracked_cols: Sequence[str], is_new_col: str
) -> DataFrame:
    """Return the version upserts and deletes caused by observations flagged in ``is_new_col``.

    A new observation, even a late-arriving one, affects at most three rows: itself, the version it
    falls within or closes, and the next observation. Affected rows that do not start a version are
    flagged ``DELETED``.
    """
    [time_col], is_new = observations.order, F.col(is_new_col)
    flagged = observations.with_previous("_follows_arrival", is_new)
    df = mark_versions(
        flagged.with_next("_next_arrival", F.when(is_new, F.col(time_col))),
        tracked_cols,
    )
    is_affected = F.expr(
        "starts_version AND _next_arrival <= coalesce(valid_to, _next_arrival)"
    )
    return (
        df.filter(is_new | F.col("_follows_arrival") | is_affected)
        .withColumn(DELETED, ~F.col("starts_version"))
        .drop("starts_version", "_follows_arrival", "_next_arrival")
    )


def with_is_current(history_df: DataFrame) -> DataFrame:
    """Add an ``is_current`` flag that is true for open versions."""
    return history_df.withColumn("is_current", F.isnull("valid_to"))
