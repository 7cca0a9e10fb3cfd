"""Partition layouts and partition pruning filters for the large warehouse tables."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmart.history import HISTORY_TABLE
from civicmart.ingest import RAW_TABLE
from civicmart.plans import FACT


class PartitionLayout(NamedTuple):
    """A partition ``column`` derived from the ``sql`` expression, with rows sorted by ``order``."""

    column: str
    sql: str
    order: tuple[str, ...] = ()


LAYOUTS = {
    RAW_TABLE: PartitionLayout("_load_date", "to_date(_loaded_at)"),
    FACT: PartitionLayout("_month", "date_key div 100", ("date_key",)),
    HISTORY_TABLE: PartitionLayout("_is_open", "int(valid_to IS NULL)"),
}

KEY_PARTITION = "_key_partition"
KEY_PARTITIONS = 32


def key_layout(key: Sequence[str]) -> PartitionLayout:
    """Return a hash-partitioned layout in which the key alone determines a row's partition.

    Request keys are sequential and updates mostly affect recent ones, so keys that differ only
    in their last five characters are colocated.
    """
    key_sql = ", ".join(f"`{name}`" for name in key)
    if "unique_key" in key:
        key_sql = "left(unique_key, length(unique_key) - 5)"
    return PartitionLayout(
        KEY_PARTITION, f"pmod(xxhash64({key_sql}), {KEY_PARTITIONS})", tuple(key)
    )


def load_date_filter(start: datetime | None, end: datetime | None) -> Column:
    """Build a raw log partition filter for a load time range; None leaves that side unbounded."""
    load_date = F.col("_load_date")
    predicate = F.lit(True)
    if start is not None:
        predicate &= load_date >= start.astimezone(UTC).date()
    return (
        predicate
        if end is None
        else predicate & (load_date <= end.astimezone(UTC).date())
    )


def creation_month_filter(start: date, end: date) -> Column:
    """Build a fact table partition filter for the months of ``start`` through ``end``."""
    return F.col("_month").between(
        start.year * 100 + start.month, end.year * 100 + end.month
    )


def open_versions_filter() -> Column:
    """Build a history table partition filter for open versions."""
    return F.col("_is_open") == 1
