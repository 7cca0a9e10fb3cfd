"""Repair a status history corrupted by interrupted or duplicate runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.rows import is_distinct_from
from civicmart.history.snapshots import REPAIRED_LABEL, TRACKED
from civicmart.history.versions import get_ordered_versions
from civicmart.schemas import STATUS_HISTORY
from civicmart.sources.warehouse import FULL, Table


def rebuild_versions(history: DataFrame) -> DataFrame:
    """Rebuild a contiguous history per request, merging consecutive versions with the same status.

    ``valid_from`` is the source of truth, and ``valid_to`` is recomputed from it. Each merged group
    keeps the values of its first version. ``stored_rows`` counts the source rows in the group, and
    ``repaired`` flags whether the result differs from what was stored.
    """
    tracked_values = F.struct(*TRACKED)
    changed_at = F.when(
        is_distinct_from("previous", tracked_values), F.col("valid_from")
    )
    versions = (
        get_ordered_versions(history, STATUS_HISTORY.names)
        .with_previous("previous", tracked_values)
        .with_previous("continues", changed_at)
        .with_next("ends", changed_at)
        .rows.withColumn("stretch", F.coalesce(changed_at, "continues"))
    )
    merged_versions = versions.groupBy("unique_key", "stretch", "ends").agg(
        F.min_by(F.struct(*STATUS_HISTORY.names), "valid_from").alias("first"),
        F.sum("copies").alias("stored_rows"),
    )
    is_repaired = (F.col("stored_rows") > 1) | is_distinct_from(
        "first.valid_to", "ends"
    )
    return (
        merged_versions.select(
            "first.*", "stored_rows", is_repaired.alias("repaired"), "ends"
        )
        .withColumn("valid_to", F.col("ends"))
        .drop("ends")
    )


def repair_history(corrupted_history: DataFrame, history_table: Table) -> DataFrame:
    """Publish and return the repaired history, which later snapshots merge into."""
    history_table.draft(rebuild_versions(corrupted_history), FULL).publish(
        REPAIRED_LABEL
    )
    return history_table.read()
